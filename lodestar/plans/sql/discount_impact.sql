WITH latest AS ({{latest_order_lines}})
SELECT SpecialOfferID, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(OrderQty) AS BIGINT) AS quantity,
       CAST(SUM(OrderQty * UnitPrice) AS DECIMAL(38,6)) AS gross,
       CAST(SUM(LineTotal) AS DECIMAL(38,6)) AS net,
       CAST(SUM(OrderQty * UnitPrice) - SUM(LineTotal) AS DECIMAL(38,6)) AS discount
FROM latest GROUP BY SpecialOfferID
