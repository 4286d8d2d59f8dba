"""Source table schemas for the main and branch order systems."""

MAIN = "main"
BRANCH = "branch"

MAIN_SCHEMAS = {
    "main_orders": """
        orderid bigint, customerid string, employeeid bigint, orderdate timestamp_ntz,
        requireddate timestamp_ntz, shippeddate timestamp_ntz, shipvia bigint, freight decimal(19,4),
        shipcountry string, enteredat timestamp_ntz""",
    "main_order_details": """
        orderid bigint, productid bigint, unitprice decimal(19,4), quantity int, discount decimal(5,4),
        enteredat timestamp_ntz""",
    "main_customers": """
        customerid string, companyname string, contactname string, contacttitle string, address string,
        city string, region string, postalcode string, country string, phone string, fax string""",
    "main_products": """
        productid bigint, productname string, supplierid bigint, categoryid bigint, quantityperunit string,
        unitprice decimal(19,4), unitsinstock int, unitsonorder int, reorderlevel int,
        discontinued boolean""",
    "main_categories": "categoryid bigint, categoryname string",
    "main_employees": """
        employeeid bigint, lastname string, firstname string, title string, city string, country string,
        reportsto bigint""",
    "main_shippers": "shipperid bigint, companyname string, phone string",
    "main_suppliers": """
        supplierid bigint, companyname string, contactname string, contacttitle string, address string,
        city string, region string, postalcode string, country string, phone string, fax string,
        homepage string""",
}

BRANCH_SCHEMAS = {
    "branch_orders": """
        orderid bigint, employeeid bigint, customerid bigint, orderdate timestamp_ntz,
        shippeddate timestamp_ntz, shipvia bigint, freight decimal(19,4), payment_type string,
        enteredat timestamp_ntz""",
    "branch_order_details": """
        orderid bigint, productid bigint, quantity int, unitprice decimal(19,4), discount decimal(5,4),
        line_status string, enteredat timestamp_ntz""",
    "branch_contacts": """
        id bigint, kind string, company string, last_name string, first_name string, email_address string,
        job_title string, business_phone string, home_phone string, mobile_phone string, fax_number string,
        address string, city string, state_province string, zip_postal_code string, country_region string,
        web_page string, notes string, attachments string""",
    "branch_products": """
        id bigint, supplier_ids string, product_code string, product_name string, description string,
        standard_cost decimal(19,4), list_price decimal(19,4), reorder_level int, target_level int,
        quantity_per_unit string, discontinued boolean, minimum_reorder_quantity int, category string,
        attachments string""",
}

SOURCE_SCHEMAS = MAIN_SCHEMAS | BRANCH_SCHEMAS

# The branch system stores customers and suppliers in one table. The catalog exposes them as separate tables.
CONTACTS = "branch_contacts"
CONTACT_KINDS = {"branch_customers": "customer", "branch_suppliers": "supplier"}

# Transactional tables that grow with every order. ``enteredat`` holds each row's entry timestamp.
ORDER_TABLES = (
    "main_orders",
    "main_order_details",
    "branch_orders",
    "branch_order_details",
)

# Minimum schemas required for a refresh, for order systems whose tables differ from those above (e.g. no
# entry timestamps, or separate branch customer and supplier tables). Other columns pass through.
ESSENTIAL_SCHEMAS = {
    "main_orders": """
        orderid bigint, customerid string, employeeid bigint, orderdate timestamp_ntz,
        requireddate timestamp_ntz, shippeddate timestamp_ntz, shipvia bigint, freight decimal(19,4)""",
    "main_order_details": """
        orderid bigint, productid bigint, unitprice decimal(19,4), quantity int, discount decimal(5,4)""",
    "main_customers": "customerid string, companyname string, contactname string, city string, country string",
    "main_products": """
        productid bigint, productname string, categoryid bigint, unitprice decimal(19,4), unitsinstock int""",
    "main_categories": "categoryid bigint, categoryname string",
    "main_employees": """
        employeeid bigint, lastname string, firstname string, title string, city string, country string""",
    "main_shippers": "shipperid bigint, companyname string",
    "main_suppliers": "supplierid bigint, companyname string, country string",
    # These columns accept any type because they are cast to the main system's types.
    # They are required because branch sales would be silently dropped without them.
    "branch_orders": "orderid void, customerid void, orderdate void",
    "branch_order_details": "orderid void, productid void, unitprice void, quantity void, discount void",
    "branch_customers": "",
    "branch_products": "",
    "branch_suppliers": "",
}
