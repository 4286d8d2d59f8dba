"""Synthetic source tables covering the edge cases that their schemas allow.

Values are drawn from small pools, so ties, duplicate names and duplicate keys are common.
"""

import random
from datetime import datetime, timedelta

FLOAT_UNSAFE_INT = 2**53 + 1

TEXTS = [
    "Alder",
    "alder",
    "Alder ",
    "",
    " ",
    'a;b "c" \\',
    "two\nlines\r\nthree",
    "Café",
    "Café",
    "倉📦",
    None,
]
NAMES = [
    "Oak Stores",
    "OAK  STORES",
    "Oak Store",
    "Oka Stores",
    "Elm Café",
    "Elm Cafe",
    "倉📦庫",
    "A",
    "--",
    None,
]
PHONES = [
    "+1 555 0100-11",
    "(1) 555 0100.11",
    "555 0100 22",
    "000 000-0000",
    "ext. 12",
    "",
    None,
    None,
]
PRICES = [0, 1, 1, "2.5", "-3.3333", "0.0001", "123456.7891", None]
QUANTITIES = [0, 1, 1, 2, 7, -1, 2_000_000, None]
DISCOUNTS = [0, 0, "0.1", "0.3333", 1, "-0.05", "9.9999", None]
SUPPLIER_LISTS = [
    "21;22",
    " 21 ; 021;x;99",
    "",
    ";;",
    "22\n",
    "2 2;-21;" + "1" * 19,
    "٢١;23",
    None,
]

# Month ends, a leap day, both daylight saving transitions, and timestamps around the default cutoffs.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2022-12-31 23:59:59.999999",
        "2023-03-12 02:30",
        "2023-11-05 01:30",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-02-29 12:00",
        "2024-03-03 02:30",
        "2024-06-30 23:59:59.999999",
        "2024-07-01",
        "2024-10-01",
        "2024-12-30 08:00:00.000001",
    )
]
DELAYS = [
    timedelta(days=days, microseconds=micros)
    for days in (0, 0, 0, -1, 7, 14)
    for micros in (0, 0, -1, 1)
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate a set of source tables that satisfies the sources' unique and not-null key constraints."""
    choice = random.Random(seed).choice
    order_ids = [*range(-1, 38), 89, 97, FLOAT_UNSAFE_INT]
    product_ids = [*range(8), FLOAT_UNSAFE_INT]
    customer_ids = [
        "A",
        "a",
        "A ",
        "",
        "1",
        "2",
        *(f"C{number}" for number in range(14)),
    ]

    def random_timestamp() -> datetime:
        return choice(TIMESTAMPS) + choice(DELAYS)

    def random_nullable_timestamp() -> datetime | None:
        return choice(
            [random_timestamp(), random_timestamp(), random_timestamp(), None]
        )

    def random_text_fields(*columns: str) -> dict:
        return {column: choice(TEXTS) for column in columns}

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + [choice(rows) for _ in range(len(rows) // 4)]

    def make_header(orderid: int, enteredat: datetime, customerid: object) -> dict:
        return {
            "orderid": orderid,
            "enteredat": enteredat,
            "customerid": customerid,
            "employeeid": choice([*range(14), None]),
            "orderdate": random_nullable_timestamp(),
            "shippeddate": random_nullable_timestamp(),
            "shipvia": choice([1, 2, 99, None]),
            "freight": choice(PRICES),
        }

    def make_line(orderid: int | None, productid: int | None) -> dict:
        measures = {
            "unitprice": choice(PRICES),
            "quantity": choice(QUANTITIES),
            "discount": choice(DISCOUNTS),
        }
        return {
            "orderid": orderid,
            "productid": productid,
            "enteredat": random_timestamp(),
            **measures,
        }

    header_versions = sorted(
        {(choice(order_ids[15:]), random_timestamp()) for _ in range(50)}
    )
    return {
        "main_orders": [
            make_header(
                orderid,
                random_timestamp(),
                choice([*customer_ids[:9], "unknown", None]),
            )
            | {
                "requireddate": choice(
                    [
                        random_nullable_timestamp(),
                        random_nullable_timestamp(),
                        datetime(2099, 12, 31),
                    ]
                )
            }
            | random_text_fields("shipcountry")
            for orderid in [*order_ids[:28], FLOAT_UNSAFE_INT]
        ],
        "branch_orders": add_duplicates(
            [
                make_header(*version, choice([1, 2, 3, FLOAT_UNSAFE_INT, None]))
                | random_text_fields("payment_type")
                for version in header_versions
            ]
        ),
        "main_order_details": add_duplicates(
            [
                make_line(choice(order_ids), choice([*product_ids, 50]))
                for _ in range(500)
            ]
        ),
        "branch_order_details": add_duplicates(
            [
                make_line(
                    choice([*order_ids[10:], None, None]),
                    choice([*product_ids, 20, None]),
                )
                | random_text_fields("line_status")
                for _ in range(200)
            ]
        ),
        "main_customers": [
            {
                "customerid": key,
                "companyname": choice(NAMES),
                "phone": choice(PHONES),
                "city": choice(TEXTS[:5]),
            }
            | random_text_fields("contactname", "address", "postalcode", "country")
            for key in customer_ids
        ],
        "branch_contacts": add_duplicates(
            [
                {
                    "id": key,
                    "kind": (
                        "customer"
                        if key < 15
                        else choice(["supplier", "supplier", "Customer"])
                    ),
                }
                | {
                    "company": choice(NAMES),
                    "business_phone": choice(PHONES),
                    "city": choice(TEXTS[:5]),
                }
                | random_text_fields(
                    "first_name", "last_name", "address", "country_region", "notes"
                )
                for key in range(1, 25)
            ]
        ),
        "main_products": [
            {
                "productid": key,
                "productname": choice(NAMES),
                "unitprice": choice(PRICES),
            }
            | {
                "categoryid": choice([1, 2, 3, 4, 77, None]),
                "supplierid": choice([1, 2, 9, None]),
            }
            | {
                column: choice([0, 5, 2**31 - 1, None])
                for column in ("unitsinstock", "unitsonorder", "reorderlevel")
            }
            | {"discontinued": choice([False, False, True, None])}
            for key in [*product_ids, 30]
        ],
        "branch_products": add_duplicates(
            [
                {"id": key, "product_name": choice(NAMES), "list_price": choice(PRICES)}
                | {"supplier_ids": SUPPLIER_LISTS[key % len(SUPPLIER_LISTS)]}
                | random_text_fields("category", "description")
                for key in range(4, 22)
            ]
        ),
        "main_categories": [
            {"categoryid": key, "categoryname": name}
            for key, name in enumerate(["Oil; Salt", "", "Oil; Salt", None], 1)
        ],
        "main_employees": [
            {"employeeid": key, "reportsto": choice([*range(13), None])}
            | {
                "firstname": choice(["Ash", None]),
                "lastname": choice(["One", "Two", None]),
                "city": choice(["X", None]),
            }
            for key in range(12)
        ],
        "main_shippers": [
            {"shipperid": key} | random_text_fields("companyname", "phone")
            for key in (1, 2, 3)
        ],
        "main_suppliers": [
            {"supplierid": key}
            | random_text_fields("companyname", "country", "homepage")
            for key in (1, 2, 3)
        ],
    }
