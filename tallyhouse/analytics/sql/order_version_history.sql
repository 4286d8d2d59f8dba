WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM branch_orders)
    QUALIFY row(orderdate, shippeddate, shipvia, freight) IS DISTINCT FROM
            lag(row(orderdate, shippeddate, shipvia, freight)) OVER (PARTITION BY orderid ORDER BY enteredat))
SELECT orderid, (row_number() OVER in_time)::INT AS "version", orderdate, shippeddate, shipvia, freight,
       enteredat AS valid_from, lead(enteredat) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY orderid ORDER BY enteredat)
