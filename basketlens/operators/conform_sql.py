"""Plain-SQL statements of the feed conformance and audit queries."""

from basketlens.operators.common_sql import CLEAN_ORDERS_CTE

DEDUPE_ORDERS_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT * FROM deduped"""

CONFORM_ORDERS_SQL = """SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       days_since_prior_order, loaded_at
FROM user_orders WHERE user_id IS NOT NULL AND order_number IS NOT NULL"""

PRIMARY_KEY_VIOLATIONS_SQL = """SELECT order_id, count(*) AS n_rows FROM user_orders
GROUP BY order_id HAVING count(*) > 1"""

TABLE_ROW_COUNTS_SQL = """SELECT 'user_orders' AS table_name, count(*) AS n_rows FROM user_orders
UNION ALL SELECT 'order_products_prior', count(*) FROM order_products_prior
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'aisles', count(*) FROM aisles
UNION ALL SELECT 'departments', count(*) FROM departments"""

LINE_INTEGRITY_AUDIT_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT 'unknown_order' AS issue,
       (SELECT count(*) FROM order_products_prior l
        WHERE l.order_id NOT IN (SELECT order_id FROM deduped)) AS n_lines
UNION ALL
SELECT 'unknown_product',
       (SELECT count(*) FROM order_products_prior l
        WHERE l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM products))
UNION ALL
SELECT 'repeated_line',
       (SELECT count(*) FROM order_products_prior)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_products_prior))"""

ORDER_NUMBER_GAP_AUDIT_SQL = f"""WITH {CLEAN_ORDERS_CTE},
per_user AS (
    SELECT user_id, max(order_number) AS max_order_number, count(*) AS n_orders,
           count(DISTINCT order_number) AS distinct_numbers,
           count(DISTINCT order_number) FILTER (WHERE order_number >= 1) AS in_range
    FROM o GROUP BY user_id)
SELECT user_id, max_order_number, n_orders,
       greatest(max_order_number, 0) - in_range AS missing_numbers,
       n_orders - distinct_numbers AS repeated_numbers
FROM per_user
WHERE greatest(max_order_number, 0) - in_range > 0 OR n_orders - distinct_numbers > 0"""
