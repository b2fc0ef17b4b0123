WITH o AS (SELECT CustomerID, OrderDate, SalesOrderID FROM order_header WHERE CustomerID IS NOT NULL),
g AS (
  SELECT CustomerID, OrderDate,
         epoch_us(OrderDate) - lag(epoch_us(OrderDate)) OVER (PARTITION BY CustomerID ORDER BY OrderDate, SalesOrderID) AS gap
  FROM o
)
SELECT CustomerID, CAST(COUNT(*) AS BIGINT) AS orders,
       (epoch_us(MAX(OrderDate)) - epoch_us(MIN(OrderDate))) / 1e6 / 86400 / (COUNT(*) - 1) AS avg_gap_days,
       MAX(gap) / 1e6 / 86400 AS max_gap_days
FROM g GROUP BY CustomerID HAVING COUNT(*) >= 2
