WITH o AS (
  SELECT DISTINCT h.CustomerID, year(h.OrderDate) * 12 + month(h.OrderDate) - 1 AS m
  FROM order_header h
  WHERE h.CustomerID IS NOT NULL
    AND EXISTS (SELECT 1 FROM order_detail d WHERE d.SalesOrderID = h.SalesOrderID)
),
c AS (SELECT CustomerID, MIN(m) AS cohort FROM o GROUP BY CustomerID),
s AS (SELECT cohort, COUNT(*) AS n FROM c GROUP BY cohort)
SELECT printf('%04d-%02d', c.cohort // 12, c.cohort % 12 + 1) AS cohort_month,
       CAST(o.m - c.cohort AS INTEGER) AS months_since,
       CAST(COUNT(*) AS BIGINT) AS active_customers, CAST(s.n AS BIGINT) AS cohort_size,
       CAST(COUNT(*) AS DOUBLE) / s.n AS retention
FROM o JOIN c USING (CustomerID) JOIN s ON s.cohort = c.cohort
GROUP BY c.cohort, o.m - c.cohort, s.n
