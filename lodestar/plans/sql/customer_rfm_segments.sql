WITH clv AS ({{customer_lifetime_value}}),
b AS (
  SELECT CustomerID,
         CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_order)) / 86400000000.0) AS INTEGER) AS recency_days,
         orders, revenue
  FROM clv
),
s AS (
  SELECT CustomerID, recency_days, orders, revenue,
         CAST(ntile(5) OVER (ORDER BY recency_days DESC, CustomerID) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY orders, CustomerID) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY revenue, CustomerID) AS INTEGER) AS m_score
  FROM b
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s
