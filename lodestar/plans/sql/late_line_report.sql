SELECT strftime(h.OrderDate, '%Y-%m') AS order_month, CAST(COUNT(*) AS BIGINT) AS line_rows,
       CAST(SUM(CASE WHEN d.ModifiedDate > h.OrderDate + INTERVAL 30 DAY THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(SUM(CASE WHEN d.ModifiedDate > h.OrderDate + INTERVAL 30 DAY THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS late_share
FROM order_detail d LEFT JOIN order_header h ON h.SalesOrderID = d.SalesOrderID
GROUP BY 1
