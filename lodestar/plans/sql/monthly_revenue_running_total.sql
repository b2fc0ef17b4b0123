WITH fact AS ({{fact_sales}}),
per AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(SUM(total_value) AS DECIMAL(38,6)) AS revenue
  FROM fact WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_month, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY substr(order_month, 1, 4) ORDER BY order_month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS year_to_date
FROM per
