-- uses: fact_keys
SELECT dimension, member_key, count(*) AS fact_rows, min(OrderDateKey) AS first_order_date_key
FROM fact_keys WHERE member_key IS NOT NULL AND NOT known
GROUP BY ALL
