SELECT source, record_key,
       nullif(regexp_replace(lower(company), '[^\p{L}\p{Nd}]', '', 'g'), '') AS clean_name,
       nullif(regexp_replace(lower(city), '[^\p{L}\p{Nd}]', '', 'g'), '') AS clean_city,
       regexp_replace(phone, '[^0-9]', '', 'g') AS digits
FROM (
    SELECT 'main' AS source, customerid AS record_key, companyname AS company, city, phone FROM main_customers
    UNION
    SELECT 'branch', id::VARCHAR, company, city, business_phone FROM branch_contacts WHERE kind = 'customer')
