"""Plain-SQL statements of the promotion plan and the recommendation backtest."""

from basketlens.operators.affinity_sql import PRODUCT_RECOMMENDATIONS_SQL
from basketlens.operators.common_sql import CLEAN_ORDERS_CTE

BUILD_PROMOTION_PLAN_SQL = f"""WITH {CLEAN_ORDERS_CTE},
recommended AS ({PRODUCT_RECOMMENDATIONS_SQL}),
dows AS (
    SELECT user_id, order_dow, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, order_dow) AS place
    FROM o WHERE order_dow IS NOT NULL GROUP BY user_id, order_dow
),
hours AS (
    SELECT user_id, order_hour_of_day, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, order_hour_of_day) AS place
    FROM o WHERE order_hour_of_day IS NOT NULL GROUP BY user_id, order_hour_of_day
),
bought AS (SELECT user_id, product_id, count(DISTINCT order_id) AS n FROM o JOIN order_products_prior USING (order_id) GROUP BY ALL),
staples AS (
    SELECT b.user_id, p.product_id, p.product_name, row_number() OVER (PARTITION BY b.user_id ORDER BY b.n DESC, b.product_id) AS place
    FROM bought b JOIN products p ON p.product_id = b.product_id
),
ideas AS (
    SELECT b.user_id, r.recommended_id, sum(r.pair_orders) AS n FROM bought b JOIN recommended r ON r.product_id = b.product_id
    WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.user_id = b.user_id AND x.product_id = r.recommended_id) GROUP BY ALL
),
suggestions AS (
    SELECT i.user_id, p.product_id, p.product_name, row_number() OVER (PARTITION BY i.user_id ORDER BY i.n DESC, i.recommended_id) AS place
    FROM ideas i JOIN products p ON p.product_id = i.recommended_id
)
SELECT u.user_id, d.order_dow AS best_dow, h.order_hour_of_day AS best_hour, s.product_id AS staple_id, s.product_name AS staple_name,
       g.product_id AS suggested_id, g.product_name AS suggested_name
FROM (SELECT DISTINCT user_id FROM o) u
LEFT JOIN dows d ON d.user_id = u.user_id AND d.place = 1 LEFT JOIN hours h ON h.user_id = u.user_id AND h.place = 1
LEFT JOIN staples s ON s.user_id = u.user_id AND s.place = 1 LEFT JOIN suggestions g ON g.user_id = u.user_id AND g.place = 1"""

# The statement of the recommendations is reused over the lines that are left for training.
RECOMMENDATION_BACKTEST_SQL = f"""WITH {CLEAN_ORDERS_CTE},
filled AS (
    SELECT user_id, order_id, row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS place,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM o WHERE order_id IN (SELECT order_id FROM order_products_prior)
),
withheld AS (SELECT order_id FROM filled WHERE place = 1 AND n > 1),
basket AS (SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE order_id IN (SELECT order_id FROM withheld)),
training AS (SELECT * FROM order_products_prior WHERE order_id NOT IN (SELECT order_id FROM withheld)),
recommended AS ({PRODUCT_RECOMMENDATIONS_SQL.replace("FROM order_products_prior", "FROM training")}),
popular AS (SELECT product_id, count(DISTINCT order_id) AS n FROM training GROUP BY product_id ORDER BY n DESC, product_id LIMIT 6),
popular_ranks AS (
    SELECT c.product_id, p.product_id AS popular_id, row_number() OVER (PARTITION BY c.product_id ORDER BY p.n DESC, p.product_id) AS rank
    FROM (SELECT DISTINCT product_id FROM basket) c JOIN popular p ON p.product_id <> c.product_id
),
cases AS (
    SELECT r.rank, EXISTS (SELECT 1 FROM basket x WHERE x.order_id = b.order_id AND x.product_id = r.recommended_id) AS hit,
           EXISTS (SELECT 1 FROM basket x WHERE x.order_id = b.order_id AND x.product_id = q.popular_id) AS popular_hit
    FROM basket b JOIN recommended r ON r.product_id = b.product_id
    LEFT JOIN popular_ranks q ON q.product_id = b.product_id AND q.rank = r.rank
)
SELECT rank, count(*) AS shown, count(*) FILTER (hit) AS hits, count(*) FILTER (popular_hit) AS popular_hits,
       count(*) FILTER (hit) / count(*) AS hit_rate, count(*) FILTER (popular_hit) / count(*) AS popular_hit_rate
FROM cases GROUP BY rank"""
