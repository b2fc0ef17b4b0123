SELECT ProductID AS product_id, REPLACE(Name, '''', ' ') AS product, COALESCE(Color, '') AS color
FROM product
