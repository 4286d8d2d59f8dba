-- uses: dim_customers_from_main
SELECT *, 'main' AS source FROM dim_customers_from_main
UNION ALL
SELECT DISTINCT id::VARCHAR, company,
       CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL THEN concat_ws(' ', first_name, last_name) END,
       country_region, city, notes, 'branch'
FROM branch_contacts
WHERE kind = 'customer' AND id::VARCHAR NOT IN (SELECT customerid FROM main_customers)
