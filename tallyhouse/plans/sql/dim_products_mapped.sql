-- uses: dim_products_from_main
SELECT *, 'main' AS source FROM dim_products_from_main
UNION ALL
SELECT DISTINCT id, product_name, category, list_price, NULL::INT, 'branch'
FROM branch_products WHERE id NOT IN (SELECT productid FROM main_products)
