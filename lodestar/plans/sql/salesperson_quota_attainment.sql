WITH latest AS ({{latest_order_lines}}),
r AS (
  SELECT h.SalesPersonID AS id, year(h.OrderDate) AS y, SUM(l.LineTotal) AS rev
  FROM latest l JOIN order_header h ON h.SalesOrderID = l.SalesOrderID
  WHERE h.SalesPersonID IS NOT NULL GROUP BY 1, 2
),
years AS (SELECT unnest(range(2021, 2025)) AS y)
SELECT s.BusinessEntityID, CAST(years.y AS INTEGER) AS order_year,
       CAST(COALESCE(r.rev, 0) AS DECIMAL(38,6)) AS revenue, s.SalesQuota AS quota,
       CASE WHEN s.SalesQuota IS NULL OR s.SalesQuota = 0 THEN NULL
            ELSE CAST(COALESCE(r.rev, 0) AS DOUBLE) / CAST(s.SalesQuota AS DOUBLE) END AS attainment
FROM salesperson s CROSS JOIN years
LEFT JOIN r ON r.id = s.BusinessEntityID AND r.y = years.y
