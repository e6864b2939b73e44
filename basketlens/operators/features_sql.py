"""Plain-SQL statements of the per-user metrics and feature tables."""

from basketlens.operators.common_sql import CLEAN_ORDERS_CTE, r4

# Per-user line statistics over lines joined to the clean orders, with the
# catalogue left-joined for the diversity counts.
_PROFILES = f"""WITH {CLEAN_ORDERS_CTE},
op AS (
    SELECT user_id, count(*) AS total_orders, max(order_number) AS max_order_number,
           coalesce(sum(days_since_prior_order), 0) AS lifespan,
           avg(coalesce(days_since_prior_order, 0)) AS avg_order_gap,
           max(days_since_prior_order) AS max_order_gap,
           sum(order_hour_of_day) AS hour_sum, count(order_hour_of_day) AS hour_count
    FROM o GROUP BY user_id),
lj AS (
    SELECT o.user_id, l.order_id, l.product_id, l.reordered, p.product_id AS known_id,
           p.department_id, p.aisle_id
    FROM order_products_prior l JOIN o ON l.order_id = o.order_id
    LEFT JOIN products p ON l.product_id = p.product_id),
bp AS (
    SELECT user_id, count(product_id) AS total_products, count(DISTINCT product_id) AS unique_products,
           count(DISTINCT order_id) AS total_order_check, sum(reordered) AS reordered_sum,
           count(known_id) AS matched,
           count(DISTINCT department_id) AS departments, count(DISTINCT aisle_id) AS aisles
    FROM lj GROUP BY user_id),
m AS (
    SELECT op.user_id, op.total_orders, op.max_order_number, op.lifespan, op.avg_order_gap, op.max_order_gap,
           bp.total_products, bp.unique_products, bp.total_order_check,
           {r4('bp.total_products', 'bp.total_order_check')} AS avg_basket_size,
           {r4('bp.reordered_sum', 'bp.total_products')} AS reorder_ratio,
           CASE WHEN bp.matched > 0 THEN bp.departments END AS unique_department,
           CASE WHEN bp.matched > 0 THEN bp.aisles END AS unique_aisle,
           op.total_orders AS frequency, op.lifespan AS recency_net,
           CASE WHEN op.lifespan <> 0 THEN op.total_orders / op.lifespan END AS order_frequency_rate,
           CAST(CASE WHEN op.max_order_gap >= 30 THEN 1 ELSE 0 END AS INTEGER) AS churned,
           op.hour_sum, op.hour_count
    FROM op LEFT JOIN bp ON op.user_id = bp.user_id)"""

_BASKETS = f"""WITH {CLEAN_ORDERS_CTE},
sizes AS (SELECT l.order_id, count(l.product_id) AS size FROM order_products_prior l
          WHERE l.order_id IN (SELECT order_id FROM o) GROUP BY l.order_id),
ub AS (SELECT o.user_id, sum(s.size) AS items, count(*) AS baskets FROM sizes s JOIN o ON s.order_id = o.order_id
       GROUP BY o.user_id)"""

USER_ORDER_COUNTS_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT user_id, count(DISTINCT order_id) AS total_orders FROM o GROUP BY user_id"""

USER_AVG_GAP_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT user_id, avg(days_since_prior_order) AS avg_gap FROM o GROUP BY user_id"""

USER_AVG_BASKET_SQL = f"""{_BASKETS}
SELECT user_id, {r4('items', 'baskets')} AS avg_products_bought FROM ub"""

USER_LIFETIME_PRODUCTS_SQL = f"""{_BASKETS}
SELECT user_id, CAST(items AS BIGINT) AS lifetime_products FROM ub"""

USER_ORDERS_AND_BASKET_SQL = f"""{_BASKETS},
hi AS (SELECT user_id, max(order_number) AS total_orders FROM o GROUP BY user_id)
SELECT ub.user_id, hi.total_orders, {r4('ub.items', 'ub.baskets')} AS avg_basket_size
FROM ub JOIN hi ON ub.user_id = hi.user_id"""

USER_MASTER_FEATURES_SQL = f"""{_PROFILES}
SELECT user_id, total_orders, max_order_number, lifespan, avg_order_gap, max_order_gap, total_products,
       unique_products, total_order_check, avg_basket_size, reorder_ratio, unique_department, unique_aisle,
       frequency, recency_net, order_frequency_rate, churned
FROM m"""

USER_FEATURE_STORE_SQL = f"""{_PROFILES}
SELECT user_id, total_orders, max_order_number, avg_order_gap, total_products, unique_products,
       avg_basket_size, reorder_ratio, unique_department, unique_aisle,
       CASE WHEN unique_department IS NOT NULL THEN {r4('hour_sum', 'hour_count')} END AS avg_order_hour
FROM m"""

USER_RECENCY_SQL = f"""WITH {CLEAN_ORDERS_CTE},
run AS (SELECT user_id, sum(coalesce(days_since_prior_order, 0)) OVER (
            PARTITION BY user_id ORDER BY order_number
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
        FROM o),
last AS (SELECT user_id, max(running) AS last_day FROM run GROUP BY user_id)
SELECT user_id, last_day, (SELECT max(last_day) FROM last) AS global_max_day,
       (SELECT max(last_day) FROM last) - last_day AS true_recency_days
FROM last"""

TOP_USERS_BY_ORDERS_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT user_id, max(order_number) AS total_orders FROM o GROUP BY user_id
ORDER BY total_orders DESC, user_id LIMIT 10"""
