-- uses: union_sources, consolidate_order_lines, consolidate_by_key, consolidated_products, consolidated_suppliers
SELECT *, primary_rows + secondary_rows - kept_rows AS duplicates_removed
FROM (
    SELECT 'Orders', (SELECT count(*) FROM main_orders), (SELECT count(*) FROM branch_orders),
           (SELECT count(*) FROM union_sources)
    UNION ALL
    SELECT 'OrderDetails', (SELECT count(*) FROM main_order_details),
           (SELECT count(*) FROM branch_order_details), (SELECT count(*) FROM consolidate_order_lines)
    UNION ALL
    SELECT 'Customers', (SELECT count(*) FROM main_customers),
           (SELECT count(*) FROM branch_contacts WHERE kind = 'customer'),
           (SELECT count(*) FROM consolidate_by_key)
    UNION ALL
    SELECT 'Products', (SELECT count(*) FROM main_products), (SELECT count(*) FROM branch_products),
           (SELECT count(*) FROM consolidated_products)
    UNION ALL
    SELECT 'Suppliers', (SELECT count(*) FROM main_suppliers),
           (SELECT count(*) FROM branch_contacts WHERE kind = 'supplier'),
           (SELECT count(*) FROM consolidated_suppliers)
) counts (table_name, primary_rows, secondary_rows, kept_rows)
