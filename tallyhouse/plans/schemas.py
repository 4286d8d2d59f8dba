"""Schemas for the six dimensions and the fact table. Each dimension's first column is its key."""

DIMENSION_SCHEMAS = {
    "DimDate": """
        DateKey int, Date date, Year int, Quarter int, Month int, Day int, DayName string,
        MonthName string""",
    "DimCustomers": """
        CustomerKey string, CustomerCompanyName string, CustomerContactName string, CustomerCountry string,
        CustomerCity string, CustomerNotes string""",
    "DimProducts": """
        ProductKey bigint, ProductName string, CategoryName string, StandardPrice decimal(19,4),
        UnitsInStock int""",
    "DimEmployees": """
        EmployeeKey bigint, LastName string, FirstName string, Title string, City string, Country string""",
    "DimShippers": "ShipperKey bigint, ShipperCompanyName string",
    "DimSuppliers": "SupplierKey bigint, SupplierCompanyName string, Country string",
}

FACT = "FactSales"
FACT_STAGING = "FactSales_Staging"
FACT_KEY = ("OrderID", "ProductID")
FACT_SCHEMA = """
    OrderID bigint, CustomerID string, EmployeeID bigint, ShipperID bigint, ProductID bigint,
    OrderDateKey int, ShippedDateKey int, OrderQuantity int, SaleUnitPrice decimal(19,4),
    Discount decimal(5,4), SalesAmount decimal(37,8), Freight decimal(19,4)"""

STAR_SCHEMAS = {**DIMENSION_SCHEMAS, FACT: FACT_SCHEMA}

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "CustomerID": "DimCustomers",
    "ProductID": "DimProducts",
    "EmployeeID": "DimEmployees",
    "ShipperID": "DimShippers",
    "OrderDateKey": "DimDate",
    "ShippedDateKey": "DimDate",
}
