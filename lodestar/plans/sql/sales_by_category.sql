WITH fact AS ({{fact_sales}})
SELECT product_category_id, product_subcategory_id,
       CAST(SUM(total_value) AS DECIMAL(38,6)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM fact GROUP BY 1, 2
