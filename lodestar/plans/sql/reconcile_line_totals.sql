WITH fact AS ({{fact_sales}}),
s AS (
  SELECT strftime(h.OrderDate, '%Y-%m') AS order_month, COUNT(*) AS n, SUM(d.LineTotal) AS total
  FROM order_detail d LEFT JOIN order_header h ON h.SalesOrderID = d.SalesOrderID GROUP BY 1
),
f AS (SELECT strftime(order_date, '%Y-%m') AS order_month, COUNT(*) AS n, SUM(total_value) AS total FROM fact GROUP BY 1)
SELECT COALESCE(s.order_month, f.order_month) AS order_month,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS source_lines, CAST(COALESCE(s.total, 0) AS DECIMAL(38,6)) AS source_total,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS fact_rows, CAST(COALESCE(f.total, 0) AS DECIMAL(38,6)) AS fact_total,
       CAST(COALESCE(f.total, 0) - COALESCE(s.total, 0) AS DECIMAL(38,6)) AS difference
FROM s FULL OUTER JOIN f ON s.order_month IS NOT DISTINCT FROM f.order_month
