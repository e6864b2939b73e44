"""Plain-SQL statements of the segment and category-loyalty analyses."""

from basketlens.operators.common_sql import CLEAN_ORDERS_CTE, r4

_BASKET_LABEL = ("CASE WHEN basket >= 15 THEN 'HIGH BASKET SIZE' WHEN basket >= 8 THEN 'MEDIUM BASKET SIZE' "
                 "ELSE 'LOW BASKET SIZE' END")
_DIVERSITY_LABEL = ("CASE WHEN depts >= 10 THEN 'HIGH EXPLORER' WHEN depts >= 5 THEN 'MODERATE EXPLORER' "
                    "ELSE 'LOW EXPLORER' END")
_SPEED_LABEL = ("CASE WHEN gap <= 7 THEN 'FAST BUYERS' WHEN gap <= 14 THEN 'REGULAR BUYERS' "
                "ELSE 'SLOW BUYERS' END")
_LOYALTY_LABEL = ("CASE WHEN ratio >= 0.6 THEN 'HIGH LOYALITY' WHEN ratio >= 0.3 THEN 'MEDIUM LOYALITY' "
                  "ELSE 'LOW LOYALITY' END")

_USERS = f"""WITH {CLEAN_ORDERS_CTE},
hi AS (SELECT user_id, max(order_number) AS highest, avg(days_since_prior_order) AS gap FROM o GROUP BY user_id),
sizes AS (SELECT l.order_id, count(l.product_id) AS size FROM order_products_prior l
          WHERE l.order_id IN (SELECT order_id FROM o) GROUP BY l.order_id),
ub AS (SELECT o.user_id, {r4('sum(s.size)', 'count(*)')} AS basket, sum(s.size) AS items
       FROM sizes s JOIN o ON s.order_id = o.order_id GROUP BY o.user_id),
ud AS (SELECT o.user_id, count(DISTINCT p.department_id) AS depts
       FROM order_products_prior l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
       GROUP BY o.user_id),
seg AS (SELECT ub.user_id, {_BASKET_LABEL} AS basket_segment, {_DIVERSITY_LABEL} AS diversity_segment,
               {_SPEED_LABEL} AS speed_segment
        FROM ub JOIN ud ON ub.user_id = ud.user_id JOIN hi ON ub.user_id = hi.user_id),
dept_counts AS (SELECT o.user_id, p.department_id, count(*) AS n
                FROM order_products_prior l JOIN o ON l.order_id = o.order_id
                JOIN products p ON l.product_id = p.product_id GROUP BY o.user_id, p.department_id),
fav AS (SELECT user_id, department_id AS favourite_department, n AS purchases FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, department_id ASC NULLS LAST) AS rk
            FROM dept_counts) WHERE rk = 1),
loy AS (SELECT o.user_id, {r4('sum(l.reordered)', 'count(l.product_id)')} AS ratio,
               max(o.order_number) AS m
        FROM order_products_prior l JOIN o ON l.order_id = o.order_id GROUP BY o.user_id)"""

USER_SEGMENTS_SQL = f"""{_USERS}
SELECT user_id, basket_segment, diversity_segment, speed_segment FROM seg"""

LIFESPAN_BY_BASKET_SEGMENT_SQL = f"""{_USERS}
SELECT {_BASKET_LABEL} AS basket_segment, {r4('sum(hi.highest)', 'count(*)')} AS user_avg_lifespan_orders
FROM ub JOIN hi ON ub.user_id = hi.user_id GROUP BY 1"""

LIFESPAN_BY_DIVERSITY_SEGMENT_SQL = f"""{_USERS}
SELECT {_DIVERSITY_LABEL} AS diversity_segment, {r4('sum(hi.highest)', 'count(*)')} AS user_avg_lifespan_orders
FROM ud JOIN hi ON ud.user_id = hi.user_id GROUP BY 1"""

LIFESPAN_BY_SPEED_SEGMENT_SQL = f"""{_USERS}
SELECT {_SPEED_LABEL} AS speed_segment, {r4('sum(highest)', 'count(*)')} AS user_avg_lifespan_orders
FROM hi GROUP BY 1"""

FAVOURITE_DEPARTMENT_SQL = f"""{_USERS}
SELECT user_id, favourite_department, purchases FROM fav"""

LIFESPAN_BY_FAVOURITE_DEPARTMENT_SQL = f"""{_USERS}
SELECT favourite_department, {r4('sum(hi.highest)', 'count(*)')} AS average_orders
FROM fav JOIN hi ON fav.user_id = hi.user_id GROUP BY favourite_department
ORDER BY average_orders DESC, favourite_department NULLS LAST"""

LOYALTY_SURVIVAL_SQL = f"""{_USERS},
obs AS (SELECT order_number, count(DISTINCT user_id) AS total_users_active FROM o GROUP BY order_number)
SELECT order_number AS order_numbers, total_users_active, 'HIGH LOYALITY' AS CUSTOMER_SEGMENT
FROM obs WHERE EXISTS (SELECT 1 FROM loy WHERE loy.ratio >= 0.6 AND obs.order_number <= loy.m)
ORDER BY order_numbers"""

_SEGMENT_CURVE = """,
lab_last AS (SELECT lab.label, lab.user_id, max(o.order_number) AS last_level
             FROM lab JOIN o ON lab.user_id = o.user_id GROUP BY lab.label, lab.user_id),
lab_levels AS (SELECT DISTINCT lab.label, o.order_number AS level FROM lab JOIN o ON lab.user_id = o.user_id),
curve AS (SELECT lv.label, lv.level, count(u.user_id) AS users_alive,
                 count(u.user_id) FILTER (WHERE u.last_level = lv.level) AS churned_users,
                 (SELECT count(*) FROM lab_last t WHERE t.label IS NOT DISTINCT FROM lv.label) AS total
          FROM lab_levels lv LEFT JOIN lab_last u
            ON u.label IS NOT DISTINCT FROM lv.label AND u.last_level >= lv.level
          GROUP BY lv.label, lv.level)"""

SEGMENT_SURVIVAL_CURVE_SQL = f"""{_USERS},
lab AS (SELECT u.user_id, {_LOYALTY_LABEL} AS label
        FROM (SELECT DISTINCT user_id FROM o) u LEFT JOIN loy ON u.user_id = loy.user_id){_SEGMENT_CURVE}
SELECT label AS segment, level AS order_level, users_alive, churned_users,
       {r4('users_alive', 'total')} AS survival_rate, {r4('churned_users', 'users_alive')} AS hazard_rate
FROM curve ORDER BY segment, order_level"""

DEPARTMENT_SURVIVAL_CURVE_SQL = f"""{_USERS},
lab AS (SELECT user_id, favourite_department AS label FROM fav){_SEGMENT_CURVE}
SELECT label AS favourite_department, level AS order_level, users_alive, churned_users,
       {r4('users_alive', 'total')} AS survival_rate, {r4('churned_users', 'users_alive')} AS hazard_rate
FROM curve ORDER BY favourite_department, order_level"""

RETENTION_BY_SPEED_SEGMENT_SQL = f"""{_USERS},
lab AS (SELECT user_id, {_SPEED_LABEL} AS speed_segment FROM hi),
obs AS (SELECT lab.speed_segment, o.order_number, count(DISTINCT o.user_id) AS retained_users
        FROM o JOIN lab ON o.user_id = lab.user_id GROUP BY lab.speed_segment, o.order_number)
SELECT speed_segment, order_number, retained_users,
       {r4('retained_users', '(SELECT max(f.retained_users) FROM obs f WHERE f.speed_segment = obs.speed_segment AND f.order_number = 1)')}
       AS retention_rate
FROM obs ORDER BY speed_segment, order_number"""

CHURN_RATE_BY_SEGMENT_SQL = f"""{_USERS},
churn AS (SELECT user_id, CASE WHEN max(days_since_prior_order) >= 30 THEN 1 ELSE 0 END AS churned
          FROM o GROUP BY user_id)
SELECT basket_segment, diversity_segment, speed_segment, count(*) AS users,
       CAST(sum(churned) AS BIGINT) AS churned_users, {r4('sum(churned)', 'count(*)')} AS churn_rate
FROM seg JOIN churn ON seg.user_id = churn.user_id GROUP BY 1, 2, 3"""

CLV_BY_SEGMENT_SQL = f"""{_USERS}
SELECT basket_segment, diversity_segment, speed_segment, count(*) AS users,
       {r4('sum(ub.items)', 'count(*)')} AS avg_lifetime_products,
       CAST(sum(ub.items) AS BIGINT) AS total_lifetime_products
FROM seg JOIN ub ON seg.user_id = ub.user_id GROUP BY 1, 2, 3"""
