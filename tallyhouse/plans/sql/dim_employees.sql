SELECT employeeid AS EmployeeKey, lastname AS LastName, firstname AS FirstName, title AS Title,
       city AS City, country AS Country
FROM main_employees
