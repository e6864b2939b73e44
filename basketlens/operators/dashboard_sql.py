"""Plain-SQL statement of the dashboard counts."""

from basketlens.operators.common_sql import CLEAN_ORDERS_CTE

BUILD_DASHBOARD_CUBE_SQL = f"""WITH {CLEAN_ORDERS_CTE},
items AS (
    SELECT p.department_id, o.order_dow, o.order_hour_of_day, l.reordered, o.order_id, o.user_id
    FROM order_products_prior l JOIN o USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
)
SELECT grouping(department_id) = 1 AS all_departments, grouping(order_dow) = 1 AS all_dows,
       grouping(order_hour_of_day) = 1 AS all_hours, department_id, order_dow, order_hour_of_day,
       count(*) AS lines, count(*) FILTER (reordered = 1) AS reordered_lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users
FROM items GROUP BY CUBE (department_id, order_dow, order_hour_of_day)"""
