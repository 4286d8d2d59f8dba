-- uses: consolidate_by_key
SELECT customerid AS CustomerKey, companyname AS CustomerCompanyName, contactname AS CustomerContactName,
       country AS CustomerCountry, city AS CustomerCity, notes AS CustomerNotes
FROM consolidate_by_key
