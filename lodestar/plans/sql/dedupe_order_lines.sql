SELECT DISTINCT SalesOrderID, SalesOrderDetailID, CarrierTrackingNumber, OrderQty, ProductID, SpecialOfferID,
       UnitPrice, UnitPriceDiscount, LineTotal, ModifiedDate
FROM order_detail
