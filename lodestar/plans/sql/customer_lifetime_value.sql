WITH latest AS ({{latest_order_lines}}),
l AS (
  SELECT l.SalesOrderID, l.LineTotal, h.OrderDate, h.CustomerID
  FROM latest l JOIN order_header h ON h.SalesOrderID = l.SalesOrderID
  WHERE h.CustomerID IS NOT NULL
),
per AS (
  SELECT CustomerID, MIN(OrderDate) AS first_order, MAX(OrderDate) AS last_order,
         COUNT(DISTINCT SalesOrderID) AS orders, CAST(SUM(LineTotal) AS DECIMAL(38,6)) AS revenue
  FROM l GROUP BY CustomerID
)
SELECT CustomerID, first_order, last_order, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(CAST(sign(revenue) * ((2 * abs(CAST(revenue * 1000000 AS HUGEINT)) + orders) // (2 * orders))
                 AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS avg_order_value
FROM per
