SELECT CustomerID, PersonID, AccountNumber FROM sales_customer c
WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.CustomerID = c.CustomerID)
