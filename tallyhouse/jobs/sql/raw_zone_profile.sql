-- uses: union_sources, consolidate_order_lines, consolidate_by_key, customer_notes
-- uses: consolidated_products, consolidated_suppliers
WITH profiles (table_name, row_count, names, kinds, filled, chars) AS (
    SELECT 'Orders', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM union_sources)),
           list_value(UNPACK(typeof(min(COLUMNS(*))))), list_value(UNPACK(count(nullif(COLUMNS(*)::VARCHAR, '')))),
           list_value(UNPACK(sum(length(COLUMNS(*)::VARCHAR))))
    FROM union_sources
    UNION ALL
    SELECT 'OrderDetails', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM consolidate_order_lines)),
           list_value(UNPACK(typeof(min(COLUMNS(*))))), list_value(UNPACK(count(nullif(COLUMNS(*)::VARCHAR, '')))),
           list_value(UNPACK(sum(length(COLUMNS(*)::VARCHAR))))
    FROM consolidate_order_lines
    UNION ALL
    SELECT 'Customers_SQL', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM consolidate_by_key)),
           list_value(UNPACK(typeof(min(COLUMNS(*))))), list_value(UNPACK(count(nullif(COLUMNS(*)::VARCHAR, '')))),
           list_value(UNPACK(sum(length(COLUMNS(*)::VARCHAR))))
    FROM consolidate_by_key
    UNION ALL
    SELECT 'Customers_Access_Notes', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM customer_notes)),
           list_value(UNPACK(typeof(min(COLUMNS(*))))), list_value(UNPACK(count(nullif(COLUMNS(*)::VARCHAR, '')))),
           list_value(UNPACK(sum(length(COLUMNS(*)::VARCHAR))))
    FROM customer_notes HAVING count(*) > 0
    UNION ALL
    SELECT 'Products', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM consolidated_products)),
           list_value(UNPACK(typeof(min(COLUMNS(*))))), list_value(UNPACK(count(nullif(COLUMNS(*)::VARCHAR, '')))),
           list_value(UNPACK(sum(length(COLUMNS(*)::VARCHAR))))
    FROM consolidated_products
    UNION ALL
    SELECT 'Suppliers', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM consolidated_suppliers)),
           list_value(UNPACK(typeof(min(COLUMNS(*))))), list_value(UNPACK(count(nullif(COLUMNS(*)::VARCHAR, '')))),
           list_value(UNPACK(sum(length(COLUMNS(*)::VARCHAR))))
    FROM consolidated_suppliers
    UNION ALL
    SELECT 'Categories', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_categories)),
           list_value(UNPACK(typeof(min(COLUMNS(*))))), list_value(UNPACK(count(nullif(COLUMNS(*)::VARCHAR, '')))),
           list_value(UNPACK(sum(length(COLUMNS(*)::VARCHAR))))
    FROM main_categories
    UNION ALL
    SELECT 'Employees', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_employees)),
           list_value(UNPACK(typeof(min(COLUMNS(*))))), list_value(UNPACK(count(nullif(COLUMNS(*)::VARCHAR, '')))),
           list_value(UNPACK(sum(length(COLUMNS(*)::VARCHAR))))
    FROM main_employees
    UNION ALL
    SELECT 'Shippers', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_shippers)),
           list_value(UNPACK(typeof(min(COLUMNS(*))))), list_value(UNPACK(count(nullif(COLUMNS(*)::VARCHAR, '')))),
           list_value(UNPACK(sum(length(COLUMNS(*)::VARCHAR))))
    FROM main_shippers)
SELECT table_name, unnest(names) AS column_name, row_count, unnest(filled) AS filled_count,
       if(unnest(kinds) = 'VARCHAR', ifnull(unnest(chars), 0), NULL)::BIGINT AS text_chars
FROM profiles
