WITH fact AS ({{fact_sales}}),
per AS (
  SELECT employee_id, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(SUM(total_value) AS DECIMAL(38,6)) AS revenue, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
  FROM fact WHERE employee_id <> 0 AND order_date IS NOT NULL GROUP BY 1, 2
),
de AS (
  SELECT p.BusinessEntityID AS employee_id,
         CONCAT(p.FirstName, ' ', p.MiddleName, ' ', REPLACE(p.LastName, '''', ' ')) AS full_name
  FROM hr_employee e JOIN person p ON p.BusinessEntityID = e.BusinessEntityID
)
SELECT per.employee_id, order_year, de.full_name AS name, revenue, orders,
       CAST(rank() OVER (PARTITION BY order_year ORDER BY revenue DESC) AS INTEGER) AS rank
FROM per LEFT JOIN de ON de.employee_id = per.employee_id
