SELECT DepartmentID AS department_id, Name AS department, GroupName AS group_name,
       CONCAT(CAST(DepartmentID AS VARCHAR), ' - ', Name) AS department_description
FROM department
