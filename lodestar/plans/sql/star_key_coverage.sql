WITH fact AS ({{fact_sales}}),
dim_customer AS ({{dim_customer}}),
dim_employee AS ({{dim_employee}}),
dim_product AS ({{dim_product}}),
dim_department AS ({{dim_department}}),
dim_shift AS ({{dim_shift}}),
dim_territory AS ({{dim_territory}})
SELECT 'customer_id' AS key_column, 'dim_customer' AS dimension, CAST(COUNT(*) AS BIGINT) AS fact_rows,
       CAST(COUNT(*) FILTER (WHERE f.customer_id IS NULL) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE f.customer_id = 0 AND NOT EXISTS (SELECT 1 FROM dim_customer x WHERE x.customer_id = f.customer_id)) AS BIGINT) AS unknown_keys,
       CAST(COUNT(*) FILTER (WHERE f.customer_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_customer x WHERE x.customer_id = f.customer_id)) AS BIGINT) AS missing_rows,
       CAST(COUNT(DISTINCT f.customer_id) FILTER (WHERE f.customer_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_customer x WHERE x.customer_id = f.customer_id)) AS BIGINT) AS missing_values
FROM fact f
UNION ALL
SELECT 'employee_id' AS key_column, 'dim_employee' AS dimension, CAST(COUNT(*) AS BIGINT) AS fact_rows,
       CAST(COUNT(*) FILTER (WHERE f.employee_id IS NULL) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE f.employee_id = 0 AND NOT EXISTS (SELECT 1 FROM dim_employee x WHERE x.employee_id = f.employee_id)) AS BIGINT) AS unknown_keys,
       CAST(COUNT(*) FILTER (WHERE f.employee_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_employee x WHERE x.employee_id = f.employee_id)) AS BIGINT) AS missing_rows,
       CAST(COUNT(DISTINCT f.employee_id) FILTER (WHERE f.employee_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_employee x WHERE x.employee_id = f.employee_id)) AS BIGINT) AS missing_values
FROM fact f
UNION ALL
SELECT 'product_id' AS key_column, 'dim_product' AS dimension, CAST(COUNT(*) AS BIGINT) AS fact_rows,
       CAST(COUNT(*) FILTER (WHERE f.product_id IS NULL) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE f.product_id = 0 AND NOT EXISTS (SELECT 1 FROM dim_product x WHERE x.product_id = f.product_id)) AS BIGINT) AS unknown_keys,
       CAST(COUNT(*) FILTER (WHERE f.product_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_product x WHERE x.product_id = f.product_id)) AS BIGINT) AS missing_rows,
       CAST(COUNT(DISTINCT f.product_id) FILTER (WHERE f.product_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_product x WHERE x.product_id = f.product_id)) AS BIGINT) AS missing_values
FROM fact f
UNION ALL
SELECT 'department_id' AS key_column, 'dim_department' AS dimension, CAST(COUNT(*) AS BIGINT) AS fact_rows,
       CAST(COUNT(*) FILTER (WHERE f.department_id IS NULL) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE f.department_id = 0 AND NOT EXISTS (SELECT 1 FROM dim_department x WHERE x.department_id = f.department_id)) AS BIGINT) AS unknown_keys,
       CAST(COUNT(*) FILTER (WHERE f.department_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_department x WHERE x.department_id = f.department_id)) AS BIGINT) AS missing_rows,
       CAST(COUNT(DISTINCT f.department_id) FILTER (WHERE f.department_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_department x WHERE x.department_id = f.department_id)) AS BIGINT) AS missing_values
FROM fact f
UNION ALL
SELECT 'shift_id' AS key_column, 'dim_shift' AS dimension, CAST(COUNT(*) AS BIGINT) AS fact_rows,
       CAST(COUNT(*) FILTER (WHERE f.shift_id IS NULL) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE f.shift_id = 0 AND NOT EXISTS (SELECT 1 FROM dim_shift x WHERE x.shift_id = f.shift_id)) AS BIGINT) AS unknown_keys,
       CAST(COUNT(*) FILTER (WHERE f.shift_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_shift x WHERE x.shift_id = f.shift_id)) AS BIGINT) AS missing_rows,
       CAST(COUNT(DISTINCT f.shift_id) FILTER (WHERE f.shift_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_shift x WHERE x.shift_id = f.shift_id)) AS BIGINT) AS missing_values
FROM fact f
UNION ALL
SELECT 'territory_id' AS key_column, 'dim_territory' AS dimension, CAST(COUNT(*) AS BIGINT) AS fact_rows,
       CAST(COUNT(*) FILTER (WHERE f.territory_id IS NULL) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE f.territory_id = 0 AND NOT EXISTS (SELECT 1 FROM dim_territory x WHERE x.territory_id = f.territory_id)) AS BIGINT) AS unknown_keys,
       CAST(COUNT(*) FILTER (WHERE f.territory_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_territory x WHERE x.territory_id = f.territory_id)) AS BIGINT) AS missing_rows,
       CAST(COUNT(DISTINCT f.territory_id) FILTER (WHERE f.territory_id <> 0 AND NOT EXISTS (SELECT 1 FROM dim_territory x WHERE x.territory_id = f.territory_id)) AS BIGINT) AS missing_values
FROM fact f
