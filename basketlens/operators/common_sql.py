"""Shared pieces of the plain-SQL statements of the analyses.

Each operator module has a sibling ``*_sql`` module stating what its
analyses return in portable SQL over the stored tables (``user_orders``,
``order_products_prior``, ``products``, ``aisles``, ``departments``).  The
tests run these statements on an embedded engine and compare them with the
Spark results; they are written in the direct form (range joins, window
re-ranking) so that they check the Spark plans' rewrites independently.
"""

# The feed reduced to its first arrival per order_id, then rows without a
# user or an order number removed.
CLEAN_ORDERS_CTE = """
first_rows AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_at NULLS LAST, user_id NULLS LAST, eval_set NULLS LAST, order_number NULLS LAST,
                 order_dow NULLS LAST, order_hour_of_day NULLS LAST, days_since_prior_order NULLS LAST) AS rn
    FROM user_orders
),
deduped AS (
    SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
           days_since_prior_order, loaded_at
    FROM first_rows WHERE rn = 1
),
o AS (
    SELECT * FROM deduped WHERE user_id IS NOT NULL AND order_number IS NOT NULL
)"""


def r4(n: str, d: str) -> str:
    """n/d rounded half up to four places, NULL when d is 0 (integer arithmetic)."""
    return (f"(CASE WHEN ({d}) <> 0 THEN CAST((CAST({n} AS BIGINT) * 20000 + CAST({d} AS BIGINT)) "
            f"// (2 * CAST({d} AS BIGINT)) AS DOUBLE) / 10000 END)")
