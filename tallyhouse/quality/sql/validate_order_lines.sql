-- uses: stacked_lines
SELECT * FROM (SELECT source, orderid, productid, unitprice, quantity, discount, enteredat, concat_ws(',',
    CASE WHEN orderid IS NULL OR productid IS NULL THEN 'missing_key' END,
    CASE WHEN unitprice IS NULL OR quantity IS NULL OR discount IS NULL THEN 'missing_measure' END,
    CASE WHEN quantity <= 0 THEN 'bad_quantity' END,
    CASE WHEN unitprice < 0 THEN 'bad_price' END,
    CASE WHEN discount < 0 OR discount > 1 THEN 'bad_discount' END,
    CASE WHEN orderid IS NOT NULL
          AND orderid NOT IN (SELECT orderid FROM main_orders UNION SELECT orderid FROM branch_orders)
         THEN 'unknown_order' END,
    CASE WHEN productid IS NOT NULL
          AND productid NOT IN (SELECT productid FROM main_products UNION SELECT id FROM branch_products)
         THEN 'unknown_product' END) AS reasons
FROM stacked_lines)
WHERE reasons != ''
