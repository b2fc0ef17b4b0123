WITH latest AS ({{latest_order_lines}}),
per AS (
  SELECT h.TerritoryID, t."Group" AS continent, CAST(SUM(l.LineTotal) AS DECIMAL(38,6)) AS revenue
  FROM latest l
  JOIN order_header h ON h.SalesOrderID = l.SalesOrderID
  JOIN sales_territory t ON t.TerritoryID = h.TerritoryID
  GROUP BY 1, 2
)
SELECT TerritoryID, continent, revenue,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY continent) AS DOUBLE) AS continent_share,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) AS total_share
FROM per
