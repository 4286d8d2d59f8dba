WITH branch_customers AS (SELECT * EXCLUDE (kind) FROM branch_contacts WHERE kind = 'customer'),
branch_suppliers AS (SELECT * EXCLUDE (kind) FROM branch_contacts WHERE kind = 'supplier')
SELECT split_part(table_name, '_', 1) AS source, table_name, unnest(names) AS column_name,
       generate_subscripts(names, 1)::INT AS "position", row_count, row_count - unnest(filled) AS null_count
FROM (
    SELECT 'main_orders', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_orders)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM main_orders
    UNION ALL
    SELECT 'main_order_details', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_order_details)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM main_order_details
    UNION ALL
    SELECT 'main_customers', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_customers)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM main_customers
    UNION ALL
    SELECT 'main_products', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_products)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM main_products
    UNION ALL
    SELECT 'main_categories', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_categories)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM main_categories
    UNION ALL
    SELECT 'main_employees', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_employees)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM main_employees
    UNION ALL
    SELECT 'main_shippers', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_shippers)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM main_shippers
    UNION ALL
    SELECT 'main_suppliers', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM main_suppliers)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM main_suppliers
    UNION ALL
    SELECT 'branch_orders', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM branch_orders)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM branch_orders
    UNION ALL
    SELECT 'branch_order_details', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM branch_order_details)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM branch_order_details
    UNION ALL
    SELECT 'branch_products', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM branch_products)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM branch_products
    UNION ALL
    SELECT 'branch_customers', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM branch_customers)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM branch_customers
    UNION ALL
    SELECT 'branch_suppliers', count(*), (SELECT list(column_name) FROM (DESCRIBE FROM branch_suppliers)),
           list_value(UNPACK(count(COLUMNS(*))))
    FROM branch_suppliers
) profiles (table_name, row_count, names, filled)
