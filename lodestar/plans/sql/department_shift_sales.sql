WITH fact AS ({{fact_sales}})
SELECT f.department_id, f.shift_id, d.Name AS department, s.Name AS shift,
       CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(SUM(f.total_value) AS DECIMAL(38,6)) AS revenue
FROM fact f
LEFT JOIN department d ON d.DepartmentID = f.department_id
LEFT JOIN work_shift s ON s.ShiftID = f.shift_id
GROUP BY f.department_id, f.shift_id, d.Name, s.Name
