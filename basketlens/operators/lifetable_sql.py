"""Plain-SQL statements of the retention, survival and hazard analyses."""

from basketlens.operators.common_sql import CLEAN_ORDERS_CTE, r4

_LAST = f"""WITH {CLEAN_ORDERS_CTE},
last AS (SELECT user_id, max(order_number) AS last_level FROM o GROUP BY user_id),
levels AS (SELECT DISTINCT order_number AS level FROM o)"""

USERS_BY_ORDER_NUMBER_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_number, count(DISTINCT user_id) AS user_with_this_order
FROM o GROUP BY order_number ORDER BY order_number"""

RETENTION_CURVE_SQL = f"""WITH {CLEAN_ORDERS_CTE},
obs AS (SELECT order_number, count(DISTINCT user_id) AS retained_users FROM o GROUP BY order_number)
SELECT order_number, retained_users,
       {r4('retained_users', '(SELECT retained_users FROM obs WHERE order_number = 1)')} AS retention_rate
FROM obs ORDER BY order_number"""

RETENTION_SERIES_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_number, count(DISTINCT user_id) AS users FROM o GROUP BY order_number ORDER BY order_number"""

USER_MAX_ORDERS_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT user_id, max(order_number) AS maximum_orders FROM o GROUP BY user_id"""

LIFESPAN_DISTRIBUTION_SQL = f"""{_LAST}
SELECT last_level AS maximum_orders, count(*) AS total_customers FROM last GROUP BY last_level
ORDER BY maximum_orders"""

LIFECYCLE_FUNNEL_SQL = f"""WITH {CLEAN_ORDERS_CTE},
staged AS (SELECT CASE WHEN order_number = 1 THEN 'Order 1' WHEN order_number = 2 THEN 'Order 2'
                       WHEN order_number = 3 THEN 'Order 3' ELSE 'Order 4+' END AS lifecycle_stage,
                  order_number FROM o)
SELECT lifecycle_stage, count(*) AS users FROM staged GROUP BY lifecycle_stage
ORDER BY min(order_number), lifecycle_stage"""

SURVIVAL_TABLE_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_number AS order_numbers, count(DISTINCT user_id) AS total_users_active
FROM o GROUP BY order_number ORDER BY order_numbers"""

SURVIVAL_RATE_SQL = f"""{_LAST},
alive AS (SELECT l.level, count(u.user_id) AS alive FROM levels l LEFT JOIN last u ON u.last_level >= l.level
          GROUP BY l.level)
SELECT level AS order_numbers, {r4('alive', '(SELECT count(*) FROM last)')} AS survival_rate
FROM alive ORDER BY order_numbers"""

SURVIVAL_SERIES_SQL = f"""{_LAST}
SELECT l.level AS order_level, count(u.user_id) AS users_alive
FROM levels l LEFT JOIN last u ON u.last_level >= l.level GROUP BY l.level"""

HAZARD_PERCENT_SQL = f"""{_LAST},
ended AS (SELECT last_level AS level, count(*) AS ended FROM last GROUP BY last_level),
obs AS (SELECT order_number AS level, count(DISTINCT user_id) AS observed FROM o GROUP BY order_number),
units AS (SELECT e.level, obs.observed, (e.ended * 20000 + obs.observed) // (2 * obs.observed) AS u
          FROM ended e JOIN obs ON e.level = obs.level WHERE e.ended > 0)
SELECT level AS churn_orders, observed AS total_users_active,
       printf('%d.%02d%%', u // 100, u % 100) AS hazard_rate
FROM units ORDER BY churn_orders"""

SURVIVAL_HAZARD_TABLE_SQL = f"""{_LAST},
alive AS (SELECT l.level, count(u.user_id) AS users_alive, count(u.user_id) FILTER (WHERE u.last_level = l.level)
                 AS churned_users
          FROM levels l LEFT JOIN last u ON u.last_level >= l.level GROUP BY l.level)
SELECT level AS order_level, users_alive, churned_users,
       {r4('users_alive', '(SELECT count(*) FROM last)')} AS survival_rate,
       {r4('churned_users', 'users_alive')} AS hazard_rate
FROM alive ORDER BY order_level"""

BUILD_RETENTION_REPORT_SQL = f"""{_LAST},
obs AS (SELECT order_number AS level, count(DISTINCT user_id) AS users_observed FROM o GROUP BY order_number),
alive AS (SELECT l.level, count(u.user_id) AS users_alive, count(u.user_id) FILTER (WHERE u.last_level = l.level)
                 AS churned_users
          FROM levels l LEFT JOIN last u ON u.last_level >= l.level GROUP BY l.level)
SELECT a.level AS order_level, obs.users_observed,
       {r4('obs.users_observed', '(SELECT users_observed FROM obs WHERE level = 1)')} AS retention_rate,
       a.users_alive, a.churned_users,
       {r4('a.users_alive', '(SELECT count(*) FROM last)')} AS survival_rate,
       {r4('a.churned_users', 'a.users_alive')} AS hazard_rate
FROM alive a JOIN obs ON a.level = obs.level ORDER BY order_level"""
