WITH fact AS ({{fact_sales}}),
per AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_id, CAST(SUM(total_value) AS DECIMAL(38,6)) AS revenue
  FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY revenue DESC, product_id) AS rk FROM per)
SELECT order_year, CAST(rk AS INTEGER) AS rank, product_id, REPLACE(p.Name, '''', ' ') AS product, revenue
FROM r LEFT JOIN product p ON p.ProductID = r.product_id
WHERE rk <= 10
