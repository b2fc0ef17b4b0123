WITH fact AS ({{fact_sales}})
SELECT f.territory_id, strftime(f.order_date, '%Y-%m') AS order_month, t.Name AS territory, t."Group" AS continent,
       CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(SUM(f.quantity) AS BIGINT) AS quantity,
       CAST(SUM(f.total_value) AS DECIMAL(38,6)) AS revenue
FROM fact f LEFT JOIN sales_territory t ON t.TerritoryID = f.territory_id
GROUP BY f.territory_id, order_month, t.Name, t."Group"
