"""Plain-SQL statements of the cohort and repeat-purchase analyses."""

from basketlens.operators.common_sql import CLEAN_ORDERS_CTE

CUSTOMER_RETENTION_COHORTS_SQL = f"""WITH {CLEAN_ORDERS_CTE},
cohort AS (
    SELECT user_id, order_dow AS first_order_dow FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place FROM o
    ) WHERE place = 1
),
counts AS (
    SELECT first_order_dow, order_number, count(DISTINCT user_id) AS retained_users
    FROM o JOIN cohort USING (user_id) GROUP BY ALL
)
SELECT c.first_order_dow, c.order_number, c.retained_users,
       CASE WHEN s.retained_users > 0
            THEN ((20000 * c.retained_users + s.retained_users) // (2 * s.retained_users)) / 10000 END AS retention_rate
FROM counts c LEFT JOIN counts s ON s.order_number = 1 AND s.first_order_dow IS NOT DISTINCT FROM c.first_order_dow"""

REORDER_INTERVAL_BY_PRODUCT_SQL = f"""WITH {CLEAN_ORDERS_CTE},
purchases AS (
    SELECT DISTINCT user_id, product_id, order_number
    FROM o JOIN order_products_prior USING (order_id) WHERE product_id IS NOT NULL
),
pairs AS (
    SELECT *, lag(order_number) OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS before FROM purchases
),
gaps AS (
    SELECT p.user_id, p.product_id, p.order_number, sum(coalesce(o.days_since_prior_order, 0)) AS days
    FROM pairs p JOIN o ON o.user_id = p.user_id AND o.order_number > p.before AND o.order_number <= p.order_number
    GROUP BY ALL
)
SELECT product_id, count(*) AS intervals, avg(days) AS mean_days FROM gaps GROUP BY product_id"""

BASKET_POSITION_REORDER_RATES_SQL = """
SELECT add_to_cart_order, count(*) AS lines, count(*) FILTER (reordered = 1) AS reordered_lines,
       count(*) FILTER (reordered = 1) / nullif(count(reordered), 0) AS reorder_rate
FROM order_products_prior GROUP BY add_to_cart_order"""

FIRST_ORDER_PRODUCT_LIFESPAN_SQL = f"""WITH {CLEAN_ORDERS_CTE},
lifespan AS (SELECT user_id, max(order_number) AS orders FROM o GROUP BY user_id),
firsts AS (
    SELECT DISTINCT user_id, product_id FROM o JOIN order_products_prior USING (order_id) WHERE order_number = 1
),
overall AS (SELECT avg(orders) AS mean FROM lifespan WHERE user_id IN (SELECT user_id FROM firsts))
SELECT f.product_id, p.product_name, count(*) AS users, avg(l.orders) AS avg_lifespan_orders,
       avg(l.orders) / (SELECT mean FROM overall) AS lifespan_lift
FROM firsts f JOIN lifespan l USING (user_id) LEFT JOIN products p ON p.product_id = f.product_id
WHERE f.product_id IS NOT NULL GROUP BY f.product_id, p.product_name"""
