-- uses: dim_products_from_main
WITH price_list AS (SELECT DISTINCT id, product_name, category, list_price FROM branch_products)
SELECT ProductKey, ProductName, CategoryName, coalesce(list_price, p.StandardPrice) AS StandardPrice, UnitsInStock,
       if(list_price IS NOT NULL AND list_price IS DISTINCT FROM p.StandardPrice, 'updated', 'unchanged') AS "action",
       p.StandardPrice AS previous_price
FROM dim_products_from_main p LEFT JOIN price_list ON id = ProductKey
UNION ALL
SELECT id, product_name, category, list_price, NULL, 'inserted', NULL
FROM price_list WHERE id NOT IN (SELECT productid FROM main_products)
