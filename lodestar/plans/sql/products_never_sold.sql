SELECT ProductID, Name, SellEndDate FROM product p
WHERE NOT EXISTS (SELECT 1 FROM order_detail d WHERE d.ProductID = p.ProductID)
