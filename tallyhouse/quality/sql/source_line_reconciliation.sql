-- uses: stacked_lines
WITH kept AS (
    SELECT * FROM stacked_lines WHERE orderid IS NOT NULL AND productid IS NOT NULL
    QUALIFY count(DISTINCT source) OVER (PARTITION BY orderid) = 2
        AND row_number() OVER (
            PARTITION BY source, orderid, productid
            ORDER BY enteredat, unitprice NULLS LAST, quantity NULLS LAST, discount NULLS LAST) = 1)
SELECT orderid, productid,
       CASE WHEN b.source IS NULL THEN 'main_only'
            WHEN m.source IS NULL THEN 'branch_only'
            WHEN m.unitprice IS DISTINCT FROM b.unitprice OR m.quantity IS DISTINCT FROM b.quantity
                 OR m.discount IS DISTINCT FROM b.discount THEN 'different'
            ELSE 'equal' END AS status,
       m.unitprice AS main_unitprice, b.unitprice AS branch_unitprice, m.quantity AS main_quantity,
       b.quantity AS branch_quantity, m.discount AS main_discount, b.discount AS branch_discount
FROM (SELECT * FROM kept WHERE source = 'main') m
FULL JOIN (SELECT * FROM kept WHERE source = 'branch') b USING (orderid, productid)
