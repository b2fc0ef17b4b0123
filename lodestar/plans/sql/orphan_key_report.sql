SELECT 'sales_customer.PersonID' AS source, 'person.BusinessEntityID' AS target,
       CAST(COUNT(s.PersonID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.PersonID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM person x WHERE x.BusinessEntityID = s.PersonID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.PersonID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM person x WHERE x.BusinessEntityID = s.PersonID)) AS BIGINT) AS orphan_values
FROM sales_customer s
UNION ALL
SELECT 'hr_employee.BusinessEntityID' AS source, 'person.BusinessEntityID' AS target,
       CAST(COUNT(s.BusinessEntityID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.BusinessEntityID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM person x WHERE x.BusinessEntityID = s.BusinessEntityID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.BusinessEntityID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM person x WHERE x.BusinessEntityID = s.BusinessEntityID)) AS BIGINT) AS orphan_values
FROM hr_employee s
UNION ALL
SELECT 'salesperson.BusinessEntityID' AS source, 'person.BusinessEntityID' AS target,
       CAST(COUNT(s.BusinessEntityID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.BusinessEntityID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM person x WHERE x.BusinessEntityID = s.BusinessEntityID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.BusinessEntityID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM person x WHERE x.BusinessEntityID = s.BusinessEntityID)) AS BIGINT) AS orphan_values
FROM salesperson s
UNION ALL
SELECT 'hr_employee.ManagerID' AS source, 'hr_employee.BusinessEntityID' AS target,
       CAST(COUNT(s.ManagerID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.ManagerID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM hr_employee x WHERE x.BusinessEntityID = s.ManagerID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.ManagerID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM hr_employee x WHERE x.BusinessEntityID = s.ManagerID)) AS BIGINT) AS orphan_values
FROM hr_employee s
UNION ALL
SELECT 'department_history.BusinessEntityID' AS source, 'hr_employee.BusinessEntityID' AS target,
       CAST(COUNT(s.BusinessEntityID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.BusinessEntityID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM hr_employee x WHERE x.BusinessEntityID = s.BusinessEntityID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.BusinessEntityID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM hr_employee x WHERE x.BusinessEntityID = s.BusinessEntityID)) AS BIGINT) AS orphan_values
FROM department_history s
UNION ALL
SELECT 'department_history.DepartmentID' AS source, 'department.DepartmentID' AS target,
       CAST(COUNT(s.DepartmentID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.DepartmentID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM department x WHERE x.DepartmentID = s.DepartmentID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.DepartmentID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM department x WHERE x.DepartmentID = s.DepartmentID)) AS BIGINT) AS orphan_values
FROM department_history s
UNION ALL
SELECT 'department_history.ShiftID' AS source, 'work_shift.ShiftID' AS target,
       CAST(COUNT(s.ShiftID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.ShiftID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM work_shift x WHERE x.ShiftID = s.ShiftID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.ShiftID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM work_shift x WHERE x.ShiftID = s.ShiftID)) AS BIGINT) AS orphan_values
FROM department_history s
UNION ALL
SELECT 'product.ProductSubcategoryID' AS source, 'product_subcategory.ProductSubcategoryID' AS target,
       CAST(COUNT(s.ProductSubcategoryID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.ProductSubcategoryID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product_subcategory x WHERE x.ProductSubcategoryID = s.ProductSubcategoryID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.ProductSubcategoryID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product_subcategory x WHERE x.ProductSubcategoryID = s.ProductSubcategoryID)) AS BIGINT) AS orphan_values
FROM product s
UNION ALL
SELECT 'sales_customer.TerritoryID' AS source, 'sales_territory.TerritoryID' AS target,
       CAST(COUNT(s.TerritoryID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.TerritoryID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sales_territory x WHERE x.TerritoryID = s.TerritoryID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.TerritoryID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sales_territory x WHERE x.TerritoryID = s.TerritoryID)) AS BIGINT) AS orphan_values
FROM sales_customer s
UNION ALL
SELECT 'salesperson.TerritoryID' AS source, 'sales_territory.TerritoryID' AS target,
       CAST(COUNT(s.TerritoryID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.TerritoryID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sales_territory x WHERE x.TerritoryID = s.TerritoryID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.TerritoryID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sales_territory x WHERE x.TerritoryID = s.TerritoryID)) AS BIGINT) AS orphan_values
FROM salesperson s
UNION ALL
SELECT 'order_header.TerritoryID' AS source, 'sales_territory.TerritoryID' AS target,
       CAST(COUNT(s.TerritoryID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.TerritoryID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sales_territory x WHERE x.TerritoryID = s.TerritoryID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.TerritoryID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sales_territory x WHERE x.TerritoryID = s.TerritoryID)) AS BIGINT) AS orphan_values
FROM order_header s
UNION ALL
SELECT 'order_header.CustomerID' AS source, 'sales_customer.CustomerID' AS target,
       CAST(COUNT(s.CustomerID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.CustomerID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sales_customer x WHERE x.CustomerID = s.CustomerID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.CustomerID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sales_customer x WHERE x.CustomerID = s.CustomerID)) AS BIGINT) AS orphan_values
FROM order_header s
UNION ALL
SELECT 'order_header.SalesPersonID' AS source, 'salesperson.BusinessEntityID' AS target,
       CAST(COUNT(s.SalesPersonID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.SalesPersonID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM salesperson x WHERE x.BusinessEntityID = s.SalesPersonID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.SalesPersonID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM salesperson x WHERE x.BusinessEntityID = s.SalesPersonID)) AS BIGINT) AS orphan_values
FROM order_header s
UNION ALL
SELECT 'order_detail.SalesOrderID' AS source, 'order_header.SalesOrderID' AS target,
       CAST(COUNT(s.SalesOrderID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.SalesOrderID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_header x WHERE x.SalesOrderID = s.SalesOrderID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.SalesOrderID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_header x WHERE x.SalesOrderID = s.SalesOrderID)) AS BIGINT) AS orphan_values
FROM order_detail s
UNION ALL
SELECT 'order_detail.ProductID' AS source, 'product.ProductID' AS target,
       CAST(COUNT(s.ProductID) AS BIGINT) AS checked_rows,
       CAST(COUNT(s.ProductID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product x WHERE x.ProductID = s.ProductID)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT s.ProductID) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product x WHERE x.ProductID = s.ProductID)) AS BIGINT) AS orphan_values
FROM order_detail s
