SELECT h.OnlineOrderFlag AS online, CAST(COALESCE(s.n, 0) AS BIGINT) AS line_count, CAST(COUNT(*) AS BIGINT) AS orders
FROM order_header h
LEFT JOIN (SELECT SalesOrderID, COUNT(DISTINCT SalesOrderDetailID) AS n FROM order_detail GROUP BY 1) s
       ON s.SalesOrderID = h.SalesOrderID
GROUP BY 1, 2
