"""Plain-SQL statements of the order history and the time to churn."""

from basketlens.operators.common_sql import CLEAN_ORDERS_CTE

TIME_TO_CHURN_CURVE_SQL = f"""WITH {CLEAN_ORDERS_CTE},
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place FROM o),
timed AS (
    SELECT a.user_id, a.place, any_value(a.days_since_prior_order) AS gap,
           coalesce(sum(b.days_since_prior_order) FILTER (b.place > 1), 0) AS day
    FROM placed a JOIN placed b ON b.user_id = a.user_id AND b.place <= a.place GROUP BY a.user_id, a.place
),
churn AS (SELECT user_id, min(place) AS place FROM timed WHERE place > 1 AND gap >= 30 GROUP BY user_id),
ends AS (
    SELECT t.user_id, max(t.day) AS day, any_value(c.place) IS NOT NULL AS churned
    FROM timed t LEFT JOIN churn c USING (user_id) WHERE c.place IS NULL OR t.place < c.place GROUP BY t.user_id
),
days AS (
    SELECT d.day, (SELECT count(*) FROM ends e WHERE e.day >= d.day) AS at_risk,
           count(*) FILTER (churned) AS churned, count(*) FILTER (NOT churned) AS censored
    FROM ends d GROUP BY d.day
)
SELECT day, at_risk, churned, censored,
       (SELECT product(1 - p.churned / p.at_risk) FROM days p WHERE p.day <= days.day) AS survival_rate
FROM days"""

BUILD_ORDER_HISTORY_FEATURES_SQL = f"""WITH {CLEAN_ORDERS_CTE},
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place FROM o),
so_far AS (
    SELECT a.order_id, count(DISTINCT b.order_id) AS orders_so_far, count(l.order_id) AS products_so_far,
           count(DISTINCT l.product_id) AS unique_products_so_far, count(DISTINCT l.order_id) AS filled,
           coalesce(sum(l.reordered), 0) AS reorders
    FROM placed a JOIN placed b ON b.user_id = a.user_id AND b.place <= a.place
    LEFT JOIN order_products_prior l ON l.order_id = b.order_id GROUP BY a.order_id
),
gaps AS (
    SELECT a.order_id, avg(b.days_since_prior_order) AS avg_gap_so_far
    FROM placed a JOIN placed b ON b.user_id = a.user_id AND b.place <= a.place GROUP BY a.order_id
)
SELECT a.order_id, a.user_id, a.order_number, s.orders_so_far, g.avg_gap_so_far, s.products_so_far,
       s.unique_products_so_far, s.products_so_far / nullif(s.filled, 0) AS avg_basket_so_far,
       s.reorders / nullif(s.products_so_far, 0) AS reorder_ratio_so_far, n.days_since_prior_order AS next_gap,
       CAST(n.days_since_prior_order >= 30 AS INTEGER) AS long_gap_follows
FROM placed a JOIN so_far s USING (order_id) JOIN gaps g USING (order_id)
LEFT JOIN placed n ON n.user_id = a.user_id AND n.place = a.place + 1"""
