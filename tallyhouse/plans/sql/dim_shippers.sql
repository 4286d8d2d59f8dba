SELECT shipperid AS ShipperKey, companyname AS ShipperCompanyName FROM main_shippers
