SELECT TerritoryID AS territory_id, Name AS territory, CountryRegionCode AS country, "Group" AS continent
FROM sales_territory
