-- uses: consolidate_order_lines
WITH supplied AS (
    SELECT supplierid, productid, orderid, l.quantity * l.unitprice * (1 - l.discount) AS amount
    FROM consolidate_order_lines l JOIN main_products USING (productid)),
sold AS (
    SELECT supplierid, count(DISTINCT productid) AS products, count(DISTINCT orderid) AS orders, sum(amount) AS amount
    FROM supplied GROUP BY supplierid),
best AS (
    SELECT supplierid, productid FROM supplied GROUP BY supplierid, productid
    QUALIFY row_number() OVER (PARTITION BY supplierid ORDER BY coalesce(sum(amount), 0) DESC, productid) = 1),
listed AS (SELECT supplierid, count(*) AS products FROM main_products GROUP BY supplierid)
SELECT supplierid, companyname, country, coalesce(listed.products, 0) AS products_listed,
       coalesce(sold.products, 0) AS products_sold, coalesce(sold.orders, 0) AS order_count,
       coalesce(amount, 0)::DOUBLE AS sales, best.productid AS best_productid
FROM main_suppliers
LEFT JOIN listed USING (supplierid) LEFT JOIN sold USING (supplierid) LEFT JOIN best USING (supplierid)
