WITH baskets AS (SELECT DISTINCT SalesOrderID AS basket, ProductID AS item FROM order_detail),
counts AS (SELECT item, COUNT(*) AS n FROM baskets GROUP BY item),
total AS (SELECT COUNT(DISTINCT basket) AS t FROM baskets),
pairs AS (
  SELECT a.item AS product_a, b.item AS product_b, COUNT(*) AS together
  FROM baskets a JOIN baskets b ON a.basket = b.basket AND a.item < b.item
  GROUP BY 1, 2 HAVING COUNT(*) >= 5
)
SELECT p.product_a, p.product_b, CAST(p.together AS BIGINT) AS together, CAST(ca.n AS BIGINT) AS baskets_a,
       CAST(p.together AS DOUBLE) / ca.n AS confidence_a_to_b,
       CAST(p.together AS DOUBLE) * total.t / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs p
JOIN counts ca ON ca.item = p.product_a
JOIN counts cb ON cb.item = p.product_b
CROSS JOIN total
