WITH latest AS (
  SELECT DISTINCT ON (SalesOrderDetailID) * FROM order_detail ORDER BY SalesOrderDetailID, ModifiedDate DESC
), priced AS (
  SELECT h.OnlineOrderFlag, strftime(h.OrderDate, '%Y-%m') AS order_month, s.ProductCategoryID AS product_category_id, l.LineTotal, l.OrderQty,
    (SELECT c.UnitCost FROM product_cost c
     WHERE c.ProductID = l.ProductID AND c.OnlineOrderFlag = h.OnlineOrderFlag AND c.StartDate <= h.OrderDate
       AND (c.EndDate IS NULL OR h.OrderDate < c.EndDate + INTERVAL 1 DAY)
     ORDER BY c.StartDate DESC LIMIT 1) AS unit_cost
  FROM latest l JOIN order_header h ON h.SalesOrderID = l.SalesOrderID
  LEFT JOIN product p ON p.ProductID = l.ProductID
  LEFT JOIN product_subcategory s ON s.ProductSubcategoryID = p.ProductSubcategoryID
), sums AS (
  SELECT OnlineOrderFlag, order_month, product_category_id,
    CAST(COALESCE(SUM(LineTotal) FILTER (unit_cost IS NOT NULL), 0) AS DECIMAL(38,6)) AS revenue,
    CAST(COALESCE(SUM(CAST(OrderQty * unit_cost AS DECIMAL(38,6))), 0) AS DECIMAL(38,6)) AS cost,
    CAST(COALESCE(SUM(LineTotal) FILTER (unit_cost IS NULL), 0) AS DECIMAL(38,6)) AS uncosted_revenue
  FROM priced GROUP BY 1, 2, 3
)
SELECT OnlineOrderFlag, order_month, product_category_id, revenue, cost, CAST(revenue - cost AS DECIMAL(38,6)) AS profit,
  CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin, uncosted_revenue
FROM sums
