-- uses: consolidated_suppliers
SELECT supplierid AS SupplierKey, companyname AS SupplierCompanyName, country AS Country
FROM consolidated_suppliers
