"""Plain-SQL statements of the basket, lifetime-value and product-volume analyses."""

from basketlens.operators.common_sql import CLEAN_ORDERS_CTE, r4

_LIFETIME = f"""WITH {CLEAN_ORDERS_CTE},
lp AS (SELECT o.user_id, count(l.product_id) AS lifetime_products
       FROM order_products_prior l JOIN o ON l.order_id = o.order_id GROUP BY o.user_id)"""

ORDER_BASKET_SIZES_SQL = """SELECT order_id, count(product_id) AS basket_size
FROM order_products_prior GROUP BY order_id"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH sizes AS (
    SELECT order_id, count(product_id) AS basket_size FROM order_products_prior GROUP BY order_id)
SELECT basket_size, count(*) AS orders, {r4('count(*)', '(SELECT count(*) FROM sizes)')} AS share
FROM sizes GROUP BY basket_size ORDER BY basket_size"""

CLV_DISTRIBUTION_SQL = f"""{_LIFETIME}
SELECT CAST(floor(lifetime_products / 10) * 10 AS BIGINT) AS bin_start, count(*) AS users
FROM lp GROUP BY 1 ORDER BY 1"""

CLV_CONCENTRATION_SQL = f"""{_LIFETIME},
vals AS (SELECT lifetime_products AS v, count(*) AS users FROM lp GROUP BY lifetime_products)
SELECT v AS lifetime_products, users,
       {r4('(SELECT count(*) FROM lp WHERE lp.lifetime_products >= vals.v)', '(SELECT count(*) FROM lp)')}
           AS cum_user_share,
       {r4('(SELECT sum(lifetime_products) FROM lp WHERE lp.lifetime_products >= vals.v)',
           '(SELECT sum(lifetime_products) FROM lp)')} AS cum_product_share
FROM vals ORDER BY lifetime_products"""

PRODUCT_POPULARITY_SQL = f"""WITH {CLEAN_ORDERS_CTE},
stats AS (
    SELECT l.product_id, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
           count(DISTINCT o.user_id) AS users,
           CASE WHEN count(l.reordered) > 0
                THEN count(*) FILTER (WHERE l.reordered = 1) / count(l.reordered) END AS reorder_share
    FROM order_products_prior l LEFT JOIN o ON l.order_id = o.order_id
    WHERE l.product_id IS NOT NULL GROUP BY l.product_id)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, s.product_id) AS INTEGER) AS rank,
       s.product_id, p.product_name, lines, orders, users, reorder_share
FROM stats s LEFT JOIN products p ON s.product_id = p.product_id"""

DEPARTMENT_REORDER_RATES_SQL = """WITH g AS (
    SELECT p.department_id, p.aisle_id, count(*) AS lines,
           count(*) FILTER (WHERE l.reordered = 1) AS reordered_lines, count(l.reordered) AS known
    FROM order_products_prior l JOIN products p ON l.product_id = p.product_id
    GROUP BY p.department_id, p.aisle_id)
SELECT g.department_id, g.aisle_id, d.department, a.aisle, g.lines, g.reordered_lines,
       CASE WHEN known > 0 THEN reordered_lines / known END AS reorder_rate
FROM g LEFT JOIN departments d ON g.department_id = d.department_id
LEFT JOIN aisles a ON g.aisle_id = a.aisle_id"""

BUILD_ORDER_FACTS_SQL = f"""WITH {CLEAN_ORDERS_CTE},
per_order AS (
    SELECT l.order_id, count(l.product_id) AS basket_size, count(DISTINCT l.product_id) AS distinct_products,
           coalesce(sum(l.reordered), 0) AS reordered_items,
           count(*) FILTER (WHERE p.product_id IS NULL) AS unknown_product_lines
    FROM order_products_prior l LEFT JOIN products p ON l.product_id = p.product_id GROUP BY l.order_id)
SELECT o.order_id, o.user_id, o.order_number, o.order_hour_of_day, o.days_since_prior_order,
       coalesce(basket_size, 0) AS basket_size, coalesce(distinct_products, 0) AS distinct_products,
       CAST(coalesce(reordered_items, 0) AS BIGINT) AS reordered_items,
       coalesce(unknown_product_lines, 0) AS unknown_product_lines,
       sum(coalesce(o.days_since_prior_order, 0)) OVER (PARTITION BY o.user_id ORDER BY o.order_number
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_days
FROM o LEFT JOIN per_order po ON o.order_id = po.order_id"""

STREAM_TOP_PRODUCTS_SQL = """WITH c AS (
    SELECT product_id, count(*) AS lines FROM order_products_prior WHERE product_id IS NOT NULL
    GROUP BY product_id),
top AS (SELECT * FROM c ORDER BY lines DESC, product_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, top.product_id) AS INTEGER) AS rank,
       top.product_id, p.product_name, top.lines
FROM top LEFT JOIN products p ON top.product_id = p.product_id ORDER BY rank"""
