WITH fact AS ({{fact_sales}}),
per AS (
  SELECT territory_id, CAST(year(order_date) AS INTEGER) AS order_year, CAST(SUM(total_value) AS DECIMAL(38,6)) AS revenue
  FROM fact WHERE order_date IS NOT NULL AND territory_id IS NOT NULL GROUP BY 1, 2
)
SELECT c.territory_id, c.order_year, c.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(c.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM per c LEFT JOIN per p ON p.territory_id = c.territory_id AND p.order_year = c.order_year - 1
