WITH latest AS ({{latest_order_lines}})
SELECT l.ProductID, strftime(h.OrderDate, '%Y-%m') AS order_month,
       MIN(l.UnitPrice) AS min_price, MAX(l.UnitPrice) AS max_price,
       CAST(COUNT(DISTINCT l.UnitPrice) AS BIGINT) AS distinct_prices, p.ListPrice AS list_price
FROM latest l
JOIN order_header h ON h.SalesOrderID = l.SalesOrderID
LEFT JOIN product p ON p.ProductID = l.ProductID
GROUP BY l.ProductID, order_month, p.ListPrice
