SELECT * EXCLUDE (source), source, count(*) OVER (PARTITION BY orderid) AS header_rows
FROM (
    SELECT *, 'main' AS source FROM main_orders
    UNION ALL BY NAME
    SELECT * REPLACE (customerid::VARCHAR AS customerid), 'branch' AS source FROM branch_orders)
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY source = 'branch', enteredat DESC) = 1
