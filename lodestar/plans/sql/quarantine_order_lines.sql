WITH g AS (
  SELECT *, row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID, CarrierTrackingNumber, OrderQty,
                                            ProductID, SpecialOfferID, UnitPrice, UnitPriceDiscount, LineTotal,
                                            ModifiedDate) AS copy_no
  FROM order_detail
)
SELECT SalesOrderID, SalesOrderDetailID, CarrierTrackingNumber, OrderQty, ProductID, SpecialOfferID,
       UnitPrice, UnitPriceDiscount, LineTotal, ModifiedDate,
       CASE WHEN NOT EXISTS (SELECT 1 FROM order_header h WHERE h.SalesOrderID = g.SalesOrderID) THEN 'missing_header'
            WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.ProductID = g.ProductID) THEN 'unknown_product'
            WHEN OrderQty IS NULL OR OrderQty <= 0 THEN 'bad_quantity'
            WHEN LineTotal IS DISTINCT FROM ROUND(OrderQty * UnitPrice * (1 - UnitPriceDiscount), 6) THEN 'total_mismatch'
            WHEN copy_no > 1 THEN 'duplicate' END AS reason
FROM g
