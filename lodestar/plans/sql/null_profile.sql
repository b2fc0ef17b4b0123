SELECT 'work_shift' AS table_name, 'ShiftID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ShiftID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ShiftID") AS BIGINT) AS distinct_values
FROM work_shift
UNION ALL
SELECT 'work_shift' AS table_name, 'Name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Name") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Name", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Name") AS BIGINT) AS distinct_values
FROM work_shift
UNION ALL
SELECT 'work_shift' AS table_name, 'StartTime' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("StartTime") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("StartTime", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "StartTime") AS BIGINT) AS distinct_values
FROM work_shift
UNION ALL
SELECT 'work_shift' AS table_name, 'EndTime' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("EndTime") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("EndTime", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "EndTime") AS BIGINT) AS distinct_values
FROM work_shift
UNION ALL
SELECT 'work_shift' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM work_shift
UNION ALL
SELECT 'department' AS table_name, 'DepartmentID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("DepartmentID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "DepartmentID") AS BIGINT) AS distinct_values
FROM department
UNION ALL
SELECT 'department' AS table_name, 'Name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Name") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Name", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Name") AS BIGINT) AS distinct_values
FROM department
UNION ALL
SELECT 'department' AS table_name, 'GroupName' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("GroupName") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("GroupName", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "GroupName") AS BIGINT) AS distinct_values
FROM department
UNION ALL
SELECT 'department' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM department
UNION ALL
SELECT 'sales_territory' AS table_name, 'TerritoryID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("TerritoryID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "TerritoryID") AS BIGINT) AS distinct_values
FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'Name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Name") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Name", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Name") AS BIGINT) AS distinct_values
FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'CountryRegionCode' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("CountryRegionCode") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("CountryRegionCode", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "CountryRegionCode") AS BIGINT) AS distinct_values
FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'Group' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Group") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Group", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Group") AS BIGINT) AS distinct_values
FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM sales_territory
UNION ALL
SELECT 'product_subcategory' AS table_name, 'ProductSubcategoryID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ProductSubcategoryID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ProductSubcategoryID") AS BIGINT) AS distinct_values
FROM product_subcategory
UNION ALL
SELECT 'product_subcategory' AS table_name, 'ProductCategoryID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ProductCategoryID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ProductCategoryID") AS BIGINT) AS distinct_values
FROM product_subcategory
UNION ALL
SELECT 'product_subcategory' AS table_name, 'Name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Name") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Name", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Name") AS BIGINT) AS distinct_values
FROM product_subcategory
UNION ALL
SELECT 'product_subcategory' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM product_subcategory
UNION ALL
SELECT 'product' AS table_name, 'ProductID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ProductID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ProductID") AS BIGINT) AS distinct_values
FROM product
UNION ALL
SELECT 'product' AS table_name, 'Name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Name") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Name", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Name") AS BIGINT) AS distinct_values
FROM product
UNION ALL
SELECT 'product' AS table_name, 'ProductNumber' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ProductNumber") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("ProductNumber", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ProductNumber") AS BIGINT) AS distinct_values
FROM product
UNION ALL
SELECT 'product' AS table_name, 'Color' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Color") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Color", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Color") AS BIGINT) AS distinct_values
FROM product
UNION ALL
SELECT 'product' AS table_name, 'ListPrice' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ListPrice") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ListPrice") AS BIGINT) AS distinct_values
FROM product
UNION ALL
SELECT 'product' AS table_name, 'ProductSubcategoryID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ProductSubcategoryID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ProductSubcategoryID") AS BIGINT) AS distinct_values
FROM product
UNION ALL
SELECT 'product' AS table_name, 'SellStartDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("SellStartDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "SellStartDate") AS BIGINT) AS distinct_values
FROM product
UNION ALL
SELECT 'product' AS table_name, 'SellEndDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("SellEndDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "SellEndDate") AS BIGINT) AS distinct_values
FROM product
UNION ALL
SELECT 'product' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM product
UNION ALL
SELECT 'person' AS table_name, 'BusinessEntityID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("BusinessEntityID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "BusinessEntityID") AS BIGINT) AS distinct_values
FROM person
UNION ALL
SELECT 'person' AS table_name, 'PersonType' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("PersonType") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("PersonType", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "PersonType") AS BIGINT) AS distinct_values
FROM person
UNION ALL
SELECT 'person' AS table_name, 'Title' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Title") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Title", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Title") AS BIGINT) AS distinct_values
FROM person
UNION ALL
SELECT 'person' AS table_name, 'FirstName' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("FirstName") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("FirstName", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "FirstName") AS BIGINT) AS distinct_values
FROM person
UNION ALL
SELECT 'person' AS table_name, 'MiddleName' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("MiddleName") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("MiddleName", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "MiddleName") AS BIGINT) AS distinct_values
FROM person
UNION ALL
SELECT 'person' AS table_name, 'LastName' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("LastName") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("LastName", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "LastName") AS BIGINT) AS distinct_values
FROM person
UNION ALL
SELECT 'person' AS table_name, 'Suffix' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Suffix") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Suffix", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Suffix") AS BIGINT) AS distinct_values
FROM person
UNION ALL
SELECT 'person' AS table_name, 'EmailPromotion' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("EmailPromotion") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "EmailPromotion") AS BIGINT) AS distinct_values
FROM person
UNION ALL
SELECT 'person' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM person
UNION ALL
SELECT 'sales_customer' AS table_name, 'CustomerID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("CustomerID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "CustomerID") AS BIGINT) AS distinct_values
FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'PersonID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("PersonID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "PersonID") AS BIGINT) AS distinct_values
FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'StoreID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("StoreID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "StoreID") AS BIGINT) AS distinct_values
FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'TerritoryID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("TerritoryID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "TerritoryID") AS BIGINT) AS distinct_values
FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'AccountNumber' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("AccountNumber") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("AccountNumber", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "AccountNumber") AS BIGINT) AS distinct_values
FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM sales_customer
UNION ALL
SELECT 'hr_employee' AS table_name, 'BusinessEntityID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("BusinessEntityID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "BusinessEntityID") AS BIGINT) AS distinct_values
FROM hr_employee
UNION ALL
SELECT 'hr_employee' AS table_name, 'JobTitle' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("JobTitle") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("JobTitle", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "JobTitle") AS BIGINT) AS distinct_values
FROM hr_employee
UNION ALL
SELECT 'hr_employee' AS table_name, 'Gender' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Gender") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Gender", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Gender") AS BIGINT) AS distinct_values
FROM hr_employee
UNION ALL
SELECT 'hr_employee' AS table_name, 'HireDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("HireDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "HireDate") AS BIGINT) AS distinct_values
FROM hr_employee
UNION ALL
SELECT 'hr_employee' AS table_name, 'ManagerID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ManagerID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ManagerID") AS BIGINT) AS distinct_values
FROM hr_employee
UNION ALL
SELECT 'hr_employee' AS table_name, 'SalariedFlag' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("SalariedFlag") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "SalariedFlag") AS BIGINT) AS distinct_values
FROM hr_employee
UNION ALL
SELECT 'hr_employee' AS table_name, 'CurrentFlag' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("CurrentFlag") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "CurrentFlag") AS BIGINT) AS distinct_values
FROM hr_employee
UNION ALL
SELECT 'hr_employee' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM hr_employee
UNION ALL
SELECT 'salesperson' AS table_name, 'BusinessEntityID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("BusinessEntityID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "BusinessEntityID") AS BIGINT) AS distinct_values
FROM salesperson
UNION ALL
SELECT 'salesperson' AS table_name, 'TerritoryID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("TerritoryID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "TerritoryID") AS BIGINT) AS distinct_values
FROM salesperson
UNION ALL
SELECT 'salesperson' AS table_name, 'SalesQuota' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("SalesQuota") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "SalesQuota") AS BIGINT) AS distinct_values
FROM salesperson
UNION ALL
SELECT 'salesperson' AS table_name, 'Bonus' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Bonus") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Bonus") AS BIGINT) AS distinct_values
FROM salesperson
UNION ALL
SELECT 'salesperson' AS table_name, 'CommissionPct' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("CommissionPct") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "CommissionPct") AS BIGINT) AS distinct_values
FROM salesperson
UNION ALL
SELECT 'salesperson' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM salesperson
UNION ALL
SELECT 'department_history' AS table_name, 'BusinessEntityID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("BusinessEntityID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "BusinessEntityID") AS BIGINT) AS distinct_values
FROM department_history
UNION ALL
SELECT 'department_history' AS table_name, 'DepartmentID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("DepartmentID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "DepartmentID") AS BIGINT) AS distinct_values
FROM department_history
UNION ALL
SELECT 'department_history' AS table_name, 'ShiftID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ShiftID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ShiftID") AS BIGINT) AS distinct_values
FROM department_history
UNION ALL
SELECT 'department_history' AS table_name, 'StartDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("StartDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "StartDate") AS BIGINT) AS distinct_values
FROM department_history
UNION ALL
SELECT 'department_history' AS table_name, 'EndDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("EndDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "EndDate") AS BIGINT) AS distinct_values
FROM department_history
UNION ALL
SELECT 'department_history' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM department_history
UNION ALL
SELECT 'order_header' AS table_name, 'SalesOrderID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("SalesOrderID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "SalesOrderID") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'RevisionNumber' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("RevisionNumber") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "RevisionNumber") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'OrderDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("OrderDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "OrderDate") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'DueDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("DueDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "DueDate") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'ShipDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ShipDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ShipDate") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'Status' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Status") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Status") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'OnlineOrderFlag' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("OnlineOrderFlag") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "OnlineOrderFlag") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'CustomerID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("CustomerID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "CustomerID") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'SalesPersonID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("SalesPersonID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "SalesPersonID") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'TerritoryID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("TerritoryID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "TerritoryID") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'Comment' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("Comment") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Comment", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "Comment") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_header' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM order_header
UNION ALL
SELECT 'order_detail' AS table_name, 'SalesOrderID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("SalesOrderID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "SalesOrderID") AS BIGINT) AS distinct_values
FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'SalesOrderDetailID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("SalesOrderDetailID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "SalesOrderDetailID") AS BIGINT) AS distinct_values
FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'CarrierTrackingNumber' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("CarrierTrackingNumber") AS BIGINT) AS nulls, CAST(COUNT(*) FILTER (WHERE regexp_full_match("CarrierTrackingNumber", '\s*')) AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "CarrierTrackingNumber") AS BIGINT) AS distinct_values
FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'OrderQty' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("OrderQty") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "OrderQty") AS BIGINT) AS distinct_values
FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'ProductID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ProductID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ProductID") AS BIGINT) AS distinct_values
FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'SpecialOfferID' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("SpecialOfferID") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "SpecialOfferID") AS BIGINT) AS distinct_values
FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'UnitPrice' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("UnitPrice") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "UnitPrice") AS BIGINT) AS distinct_values
FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'UnitPriceDiscount' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("UnitPriceDiscount") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "UnitPriceDiscount") AS BIGINT) AS distinct_values
FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'LineTotal' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("LineTotal") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "LineTotal") AS BIGINT) AS distinct_values
FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'ModifiedDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT("ModifiedDate") AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks,
       CAST(COUNT(DISTINCT "ModifiedDate") AS BIGINT) AS distinct_values
FROM order_detail
