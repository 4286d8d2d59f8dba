"""Synthetic source tables small enough to verify results by hand."""

from tests.support import make_header, line

TABLES = {
    "main_orders": [
        make_header(
            1,
            "2020-01-31",
            requireddate="2020-02-28",
            shippeddate="2020-02-03",
            customerid="AAAAA",
            employeeid=1,
            shipvia=1,
            freight=10,
        ),
        make_header(
            2,
            "2020-02-03",
            requireddate="2020-02-29",
            customerid="BBBBB",
            employeeid=2,
            shipvia=2,
            freight=5,
        ),
        make_header(
            3, "2020-04-01", customerid="AAAAA", employeeid=1, shipvia=1, freight=0
        ),
    ],
    "main_order_details": [
        line(1, 10, 20, 2),
        line(1, 11, 10, 4, "0.25"),
        line(2, 10, 20, 5, "0.3"),
    ],
    "branch_order_details": [
        line(1, 10, 99, 9),
        line(2, 11, 10, 3, None),
        line(9, 11, 10, 1),
    ],
    "main_customers": [
        {
            "customerid": "AAAAA",
            "companyname": 'Alpha; "the first"\nLtd',
            "country": "Northland",
        },
        {
            "customerid": "BBBBB",
            "companyname": " Bêta ",
            "country": "Southland",
            "postalcode": "01234",
        },
    ],
    "branch_contacts": [
        {"id": 8, "kind": "customer", "company": "Gamma", "notes": ""},
        {
            "id": 7,
            "kind": "customer",
            "company": "Delta",
            "city": "Port",
            "notes": "pays late",
        },
        {"id": 9, "kind": "customer", "company": "Epsilon"},
        {"id": 1, "kind": "supplier", "company": "Mill", "notes": "not a customer"},
    ],
    "main_products": [
        {
            "productid": 10,
            "productname": "Tea",
            "categoryid": 1,
            "unitprice": 20,
            "supplierid": 1,
        },
        {
            "productid": 11,
            "productname": "Tea",
            "categoryid": 1,
            "unitprice": 10,
            "supplierid": 1,
        },
    ],
    "branch_products": [
        {"id": 11, "product_name": "Green tea", "list_price": 12},
        {"id": 12, "product_name": "Jam", "category": "Sweets", "list_price": 3},
    ],
    "main_categories": [{"categoryid": 1, "categoryname": "Drinks"}],
    "main_employees": [
        {"employeeid": 1, "firstname": "Ash", "lastname": "One"},
        {"employeeid": 2, "lastname": "Two", "reportsto": 1},
    ],
    "main_shippers": [
        {"shipperid": 1, "companyname": "Cart"},
        {"shipperid": 2, "companyname": "Barge"},
    ],
    "main_suppliers": [
        {"supplierid": 1, "companyname": "Farm", "country": "Northland"}
    ],
}
