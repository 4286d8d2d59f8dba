WITH known_days AS (
    SELECT DISTINCT moment::DATE AS known_day, strftime(moment, '%Y%m%d')::INT AS date_key
    FROM (SELECT unnest([orderdate, requireddate, shippeddate]) AS moment
          FROM main_orders WHERE enteredat < TIMESTAMP '2024-07-01')),
headers AS (
    SELECT orderid, 'main' AS source, orderdate, shippeddate FROM main_orders
    UNION ALL
    SELECT orderid, 'branch', orderdate, shippeddate FROM branch_orders)
SELECT orderid AS OrderID, source, o.date_key AS OrderDateKey, s.date_key AS ShippedDateKey,
       (orderdate IS NOT NULL AND o.date_key IS NULL)
           OR (shippeddate IS NOT NULL AND s.date_key IS NULL) AS missing_day
FROM headers
LEFT JOIN known_days o ON o.known_day = orderdate::DATE
LEFT JOIN known_days s ON s.known_day = shippeddate::DATE
