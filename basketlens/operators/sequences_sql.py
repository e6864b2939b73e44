"""Plain-SQL statements of the order-sequence and time-of-day analyses."""

from basketlens.operators.common_sql import CLEAN_ORDERS_CTE

ORDER_TIMELINE_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_id, user_id, order_number,
       sum(days_since_prior_order) OVER (PARTITION BY user_id ORDER BY order_number
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_days
FROM o"""

FIRST_LAST_ORDER_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT o.order_id, o.user_id, o.order_number, ends.first_order, ends.last_order
FROM o JOIN (
    SELECT user_id, min(order_number) AS first_order, max(order_number) AS last_order FROM o GROUP BY user_id
) ends ON ends.user_id = o.user_id"""

PREVIOUS_ORDER_GAP_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_id, user_id, order_number, days_since_prior_order,
       lag(days_since_prior_order) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS prev_gap
FROM o"""

ORDERS_BY_HOUR_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_hour_of_day, count(*) AS orders FROM o GROUP BY order_hour_of_day ORDER BY order_hour_of_day"""

ORDERS_BY_DOW_HOUR_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_dow, order_hour_of_day, count(*) AS orders,
       count(*) / (SELECT count(*) FROM o) AS share
FROM o GROUP BY order_dow, order_hour_of_day"""
