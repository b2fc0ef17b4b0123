WITH l AS (SELECT SalesOrderID, COUNT(*) AS n FROM order_detail GROUP BY 1)
SELECT h.SalesOrderID, 'no_lines' AS issue, CAST(0 AS BIGINT) AS line_rows
FROM order_header h WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.SalesOrderID = h.SalesOrderID)
UNION ALL
SELECT l.SalesOrderID, 'no_header', CAST(l.n AS BIGINT)
FROM l WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.SalesOrderID = l.SalesOrderID)
