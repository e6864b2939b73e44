"""Plain-SQL statements of the product-affinity analyses (direct pair enumeration)."""

from basketlens.operators.common_sql import r4

_ITEMS = """items AS (SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2)"""

PRODUCT_PAIRS_SQL = f"""WITH {_ITEMS}
SELECT product_a, product_b, pair_orders FROM pairs WHERE pair_orders >= 2"""

_RECS = f"""WITH {_ITEMS},
support AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
both_ways AS (SELECT product_a AS product_id, product_b AS recommended_id, pair_orders FROM pairs
              WHERE pair_orders >= 2
              UNION ALL
              SELECT product_b, product_a, pair_orders FROM pairs WHERE pair_orders >= 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY pair_orders DESC, recommended_id)
                  AS rk FROM both_ways),
recs AS (SELECT r.product_id, r.recommended_id, r.pair_orders, {r4('r.pair_orders', 's.n')} AS confidence,
                CAST(r.rk AS INTEGER) AS rank
         FROM ranked r JOIN support s ON r.product_id = s.product_id WHERE r.rk <= 5)"""

PRODUCT_RECOMMENDATIONS_SQL = f"""{_RECS}
SELECT product_id, recommended_id, pair_orders, confidence, rank FROM recs"""

BUILD_RECOMMENDATIONS_SQL = f"""{_RECS}
SELECT r.product_id, p.product_name, r.recommended_id, q.product_name AS recommended_name, r.pair_orders,
       r.confidence, r.rank
FROM recs r LEFT JOIN products p ON r.product_id = p.product_id
LEFT JOIN products q ON r.recommended_id = q.product_id"""

_SETS = """items AS (SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL),
params AS (SELECT greatest(2, CAST(ceil(0.001 * count(DISTINCT order_id)) AS BIGINT)) AS min_orders,
                  count(DISTINCT order_id) AS n_orders FROM order_products_prior),
s1 AS (SELECT product_id AS p1, count(*) AS support FROM items GROUP BY 1
       HAVING count(*) >= (SELECT min_orders FROM params)),
f AS (SELECT * FROM items WHERE product_id IN (SELECT p1 FROM s1)),
s2 AS (SELECT a.product_id AS p1, b.product_id AS p2, count(*) AS support
       FROM f a JOIN f b ON a.order_id = b.order_id AND a.product_id < b.product_id
       GROUP BY 1, 2 HAVING count(*) >= (SELECT min_orders FROM params)),
s3 AS (SELECT a.product_id AS p1, b.product_id AS p2, c.product_id AS p3, count(*) AS support
       FROM f a JOIN f b ON a.order_id = b.order_id AND a.product_id < b.product_id
       JOIN f c ON a.order_id = c.order_id AND b.product_id < c.product_id
       WHERE (a.product_id, b.product_id) IN (SELECT (p1, p2) FROM s2)
         AND (a.product_id, c.product_id) IN (SELECT (p1, p2) FROM s2)
         AND (b.product_id, c.product_id) IN (SELECT (p1, p2) FROM s2)
       GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT min_orders FROM params)),
sets AS (SELECT 1 AS size, p1 AS product_1, CAST(NULL AS BIGINT) AS product_2, CAST(NULL AS BIGINT) AS product_3,
                support AS support_orders FROM s1
         UNION ALL SELECT 2, p1, p2, NULL, support FROM s2
         UNION ALL SELECT 3, p1, p2, p3, support FROM s3)"""

FREQUENT_ITEMSETS_SQL = f"""WITH {_SETS}
SELECT CAST(size AS INTEGER) AS size, product_1, product_2, product_3, support_orders FROM sets"""

ASSOCIATION_RULES_SQL = f"""WITH {_SETS},
rules AS (SELECT [product_2] AS antecedent, product_1 AS consequent, support_orders FROM sets WHERE size = 2
          UNION ALL SELECT [product_1], product_2, support_orders FROM sets WHERE size = 2
          UNION ALL SELECT [product_2, product_3], product_1, support_orders FROM sets WHERE size = 3
          UNION ALL SELECT [product_1, product_3], product_2, support_orders FROM sets WHERE size = 3
          UNION ALL SELECT [product_1, product_2], product_3, support_orders FROM sets WHERE size = 3),
sup AS (SELECT CASE WHEN size = 1 THEN [product_1] ELSE [product_1, product_2] END AS antecedent,
               support_orders AS a_support FROM sets WHERE size <= 2),
single AS (SELECT product_1 AS consequent, support_orders AS c_support FROM sets WHERE size = 1)
SELECT r.antecedent, r.consequent, r.support_orders,
       r.support_orders / sup.a_support AS confidence,
       (r.support_orders / sup.a_support) / (single.c_support / (SELECT n_orders FROM params)) AS lift
FROM rules r JOIN sup ON r.antecedent = sup.antecedent JOIN single ON r.consequent = single.consequent
WHERE r.support_orders / sup.a_support >= 0.05"""
