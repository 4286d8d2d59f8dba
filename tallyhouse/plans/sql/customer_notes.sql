SELECT id AS CustomerID, notes AS Notes FROM branch_contacts WHERE kind = 'customer' AND notes IS NOT NULL
