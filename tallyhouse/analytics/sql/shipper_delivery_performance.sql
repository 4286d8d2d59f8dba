-- uses: current_orders
WITH timed AS (
    SELECT *, year(orderdate)::INT AS order_year,
           if(shippeddate::DATE >= orderdate::DATE, shippeddate::DATE - orderdate::DATE, NULL)::INT AS days_taken
    FROM current_orders WHERE orderdate IS NOT NULL)
SELECT shipvia, order_year, companyname AS shipper_name, count(*) AS order_count,
       count(shippeddate) AS shipped_orders, count(*) FILTER (shippeddate::DATE > requireddate::DATE) AS late_orders,
       avg(days_taken) AS mean_days,
       list(days_taken ORDER BY days_taken NULLS LAST)[(count(days_taken) + 1) // 2] AS median_days,
       list(days_taken ORDER BY days_taken NULLS LAST)[(9 * count(days_taken) + 9) // 10] AS p90_days,
       sum(freight)::DECIMAL(29, 4) AS freight
FROM timed LEFT JOIN main_shippers ON shipperid = shipvia
GROUP BY shipvia, order_year, companyname
