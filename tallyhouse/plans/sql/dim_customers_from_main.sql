SELECT customerid AS CustomerKey, companyname AS CustomerCompanyName, contactname AS CustomerContactName,
       country AS CustomerCountry, city AS CustomerCity, NULL::VARCHAR AS CustomerNotes
FROM main_customers
