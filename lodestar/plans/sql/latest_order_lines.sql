SELECT SalesOrderID, SalesOrderDetailID, CarrierTrackingNumber, OrderQty, ProductID, SpecialOfferID,
       UnitPrice, UnitPriceDiscount, LineTotal, ModifiedDate
FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderDetailID ORDER BY ModifiedDate DESC) AS version_rank
      FROM order_detail)
WHERE version_rank = 1
