WITH fact_lines AS (
  SELECT d.LineTotal,
         GREATEST(COUNT(edh.BusinessEntityID), 1) AS fact_rows
  FROM (SELECT row_number() OVER () AS line_no, * FROM order_detail) d
  LEFT JOIN order_header soh ON soh.SalesOrderID = d.SalesOrderID
  LEFT JOIN salesperson sp ON soh.SalesPersonID = sp.BusinessEntityID
  LEFT JOIN hr_employee emp ON emp.BusinessEntityID = sp.BusinessEntityID
  LEFT JOIN department_history edh ON emp.BusinessEntityID = edh.BusinessEntityID
  GROUP BY d.line_no, d.LineTotal
)
SELECT CAST(fact_rows AS INTEGER) AS fact_rows, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(LineTotal) AS DECIMAL(38,6)) AS value_in,
       CAST(SUM(LineTotal * fact_rows) AS DECIMAL(38,6)) AS value_out
FROM fact_lines GROUP BY fact_rows
