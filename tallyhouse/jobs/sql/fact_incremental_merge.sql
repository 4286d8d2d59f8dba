-- uses: stacked_lines
-- The fact is rebuilt in full as of the end of each batch, and the four states are compared.
WITH batches (batch, batch_end) AS (
    VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2024-07-01'), (3, TIMESTAMP '2024-10-01'),
           (4, TIMESTAMP 'infinity')),
batch_lines AS (
    SELECT * FROM stacked_lines JOIN batches ON enteredat < batch_end
    QUALIFY row_number() OVER (
        PARTITION BY batch, orderid, productid
        ORDER BY source = 'branch', enteredat, unitprice NULLS LAST, quantity NULLS LAST, discount NULLS LAST) = 1),
batch_headers AS (
    SELECT *
    FROM (SELECT *, 0 AS source_rank FROM main_orders
          UNION ALL BY NAME
          SELECT * REPLACE (customerid::VARCHAR AS customerid), 1 AS source_rank FROM branch_orders)
    JOIN batches ON enteredat < batch_end
    QUALIFY row_number() OVER (PARTITION BY batch, orderid ORDER BY source_rank, enteredat DESC) = 1),
states AS (
    SELECT l.batch, {
        'OrderID': l.orderid, 'CustomerID': customerid, 'EmployeeID': employeeid, 'ShipperID': shipvia,
        'ProductID': productid, 'OrderDateKey': strftime(orderdate, '%Y%m%d')::INT,
        'ShippedDateKey': strftime(shippeddate, '%Y%m%d')::INT, 'OrderQuantity': quantity,
        'SaleUnitPrice': unitprice, 'Discount': discount,
        'SalesAmount': (quantity * unitprice * (1 - discount))::DECIMAL(37, 8), 'Freight': freight} AS state
    FROM batch_lines l LEFT JOIN batch_headers h ON h.batch = l.batch AND h.orderid = l.orderid),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY state.OrderID, state.ProductID ORDER BY batch)),
histories AS (
    SELECT arg_max(state, batch) AS latest, min(batch) AS first_batch, max(batch) AS last_changed_batch
    FROM changes GROUP BY state.OrderID, state.ProductID)
SELECT latest.*, first_batch, last_changed_batch FROM histories
