"""Tests for reports, audits and analytics against hand-calculated results, including ties and boundary values.

The four synthetic orders total 40, 40, 70 and 50. Order 2 is in both sources, so the standard fact table duplicates it.
"""

from datetime import date

import pytest

from tallyhouse.analytics import products
from tallyhouse.analytics import queries as analytics
from tallyhouse.plans import queries as plans
from tallyhouse.plans.star import open_star
from tallyhouse.quality import queries as quality
from tallyhouse.reports import queries as reports
from tallyhouse.reports import sales
from tests.support import (
    assert_same_rows,
    make_header,
    line,
    collect_sorted_rows,
    write_sources,
)


def order(
    orderid, orderdate, customerid, employeeid, shipvia, freight, **extra_fields
) -> dict:
    foreign_keys = {
        "customerid": customerid,
        "employeeid": employeeid,
        "shipvia": shipvia,
    }
    return make_header(
        orderid, orderdate, freight=freight, **foreign_keys, **extra_fields
    )


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("four-orders"),
        main_orders=[
            order(
                1,
                "2023-11-30",
                "A",
                1,
                1,
                8,
                requireddate="2023-12-02",
                shippeddate="2023-12-02 23:00",
            ),
            order(
                2,
                "2023-12-01",
                "C",
                2,
                1,
                6,
                requireddate="2023-12-01",
                shippeddate="2023-12-05",
            ),
            order(3, "2024-01-01", "A", 3, 2, 7, requireddate="2024-01-01"),
            order(4, "2024-01-02", "unknown", 9, None, 4, enteredat="2024-08-01"),
        ],
        branch_orders=[order(2, "2023-12-01", 7, 2, 1, 6)],
        main_order_details=[
            *(line(1, 1, 10, 2), line(1, 3, 5, 4)),
            *(line(2, 2, 10, 2), line(2, 3, 5, 8, "0.5")),
            *(line(3, 1, 12, 5), line(3, 2, 10, 1)),
            line(4, 4, 50, 1),
        ],
        branch_order_details=[line(1, 1, 10, 2), line(1, 3, 6, 4), line(2, 2, 10, 2)],
        main_customers=table(
            "customerid country", ("A", "North"), ("B", "North"), ("C", "South")
        ),
        main_products=table(
            "productid productname categoryid supplierid unitsinstock reorderlevel",
            *(
                (1, "Tea", 1, 1, 10, 10),
                (2, "Ale", 1, 1, 11, 10),
                (3, "Jam", 2, 2),
                (4, "Wax", None, 2),
            ),
        ),
        main_categories=table("categoryid categoryname", (1, "Drinks"), (2, "Sweets")),
        main_employees=table(
            "employeeid firstname lastname reportsto",
            (1, "A", "A"),
            (2, "B", "B", 1),
            (3, "C", "C", 2),
        ),
        main_shippers=table("shipperid companyname", (1, "Cart"), (2, "Barge")),
        main_suppliers=table("supplierid", (1,), (2,), (3,)),
        branch_contacts=table(
            "id kind company", (5, "supplier", "Mill"), (6, "customer", "Inn")
        ),
        branch_products=table("id supplier_ids", (1, "5; 6;x;5"), (2, "")),
    )


def test_category_reports(spark, folder):
    expected = [
        ("Sweets", 20, 60, 2, 1, 60.61),
        ("Drinks", 12, 130, 3, 2, 36.36),
        (None, 1, 50, 1, 1, 3.03),
    ]
    assert reports.category_volume(spark, folder).collect() == expected
    assert reports.top_categories(spark, folder, count=1).collect() == [
        (1, *expected[0])
    ]
    assert collect_sorted_rows(
        reports.category_comparison(spark, folder).filter("CategoryName = 'Drinks'")
    ) == [
        ("Drinks", 3, 2, "TotalQuantity", 12),
        ("Drinks", 3, 2, "TotalSales", 130),
    ]


def test_country_reports_exclude_unknown_customers(spark, folder):
    expected = [("North", 110, 2, 1, 27.5), ("South", 40, 1, 1, 20)]
    assert reports.sales_by_country(spark, folder).collect() == expected
    assert reports.top_countries(spark, folder, count=1).collect() == [
        (1, *expected[0])
    ]


def test_order_with_multiple_customers_counts_once_per_country(spark):
    rows = [
        (1, "A", 5.0),
        (1, "B", 5.0),
        (1, "C", 5.0),
        (2, "A", 2.0),
        (None, "B", None),
    ]
    star = {
        "FactSales": spark.createDataFrame(
            rows, "OrderID long, CustomerID string, SalesAmount double"
        ),
        "DimCustomers": spark.createDataFrame(
            [("A", "N"), ("B", "N"), ("C", "S")], ["CustomerKey", "CustomerCountry"]
        ),
    }
    assert sales.sales_by_country(star).table().collect() == [
        ("N", 12, 2, 2, 4),
        ("S", 5, 1, 1, 5),
    ]


def test_top_n_reports_break_ties_by_name(spark, folder):
    top_products_df = reports.top_products(spark, folder, count=3).select(
        "Rank", "ProductName", "TotalSales"
    )
    assert top_products_df.collect() == [(1, "Tea", 80), (2, "Jam", 60), (3, "Ale", 50)]
    top_employees_df = reports.top_employees(spark, folder).select(
        "EmployeeName", "TotalSales"
    )
    assert top_employees_df.collect() == [("B B", 80), ("C C", 70), ("A A", 40)]
    north_df = analytics.top_products_per_country(spark, folder, count=1).filter(
        "country = 'North'"
    )
    assert collect_sorted_rows(north_df) == [
        ("North", 2023, 1, 1, 20, 1),
        ("North", 2024, 1, 1, 60, 1),
    ]


def test_late_arriving_order_has_no_date_key(spark, folder):
    assert collect_sorted_rows(
        plans.date_key_lookup(spark, folder).filter("OrderID IN (1, 4)")
    ) == [
        (1, "main", 20231130, 20231202, False),
        (4, "main", None, None, True),
    ]


def test_bridge_allocates_product_evenly_across_distinct_suppliers(spark, folder):
    bridge_df = plans.product_supplier_bridge(spark, folder)
    assert collect_sorted_rows(bridge_df) == [
        (1, 5, True, "Mill", 0.5),
        (1, 6, False, None, 0.5),
    ]


def test_audits_report_dropped_and_double_counted_sales(spark, folder):
    audit_by_key = {
        row[0]: row[1:]
        for row in quality.referential_integrity_audit(spark, folder).collect()
    }
    assert audit_by_key["CustomerID"] == (0, 6, 3, 2, 90) and audit_by_key[
        "ShipperID"
    ] == (1, 8, 0, 0, 0)
    unreconciled_df = (
        quality.report_reconciliation(spark, folder)
        .filter("NOT reconciled")
        .select("report", "difference")
    )
    assert collect_sorted_rows(unreconciled_df) == [
        ("employee_performance", 50),
        ("sales_by_country", 90),
    ]
    assert quality.duplicate_header_impact(spark, folder).collect() == [
        (2, 1, 1, 2, 40, 40)
    ]
    line_status_df = quality.source_line_reconciliation(spark, folder).select(
        "orderid", "productid", "status"
    )
    assert collect_sorted_rows(line_status_df) == [
        (1, 1, "equal"),
        (1, 3, "different"),
        (2, 2, "equal"),
        (2, 3, "main_only"),
    ]


def test_growth_trend_and_subtotals(spark, folder):
    drinks_filter = "category = 'Drinks'"
    growth_df = (
        analytics.monthly_sales_growth(spark, folder)
        .filter(drinks_filter)
        .orderBy("month_start")
    )
    assert growth_df.select("month_growth", "year_to_date").collect() == [
        (None, 20),
        (0, 40),
        (2.5, 70),
    ]
    trend_df = analytics.category_sales_trend(spark, folder).filter(drinks_filter)
    assert_same_rows(trend_df.collect(), [("Drinks", 3, 25.0, 35 / 3, 0.75)])
    cube_df = analytics.sales_cube(spark, folder).filter(
        f"rolled_up = 7 OR rolled_up = 5 AND {drinks_filter}"
    )
    assert [row[4:] for row in collect_sorted_rows(cube_df)] == [
        (4, 10, 110, 3),
        (7, 23, 200, 4),
    ]


def test_price_volume_mix_decomposes_sales_change(spark, folder):
    assert collect_sorted_rows(analytics.sales_price_volume_mix(spark, folder)) == [
        ("Drinks", 2024, 40, 70, 20, 0, 10, 0),
        ("Sweets", 2024, 40, 0, 0, 0, 0, -40),
        (None, 2024, 0, 50, 0, 0, 0, 50),
    ]


def test_products_at_threshold_get_lower_abc_class_and_reorder_flag(spark, folder):
    star = open_star(spark, folder)
    classes_df = products.assign_abc_classes(
        star.lines, a_percent=65, b_percent=85
    ).select("productid", "abc_class")
    assert collect_sorted_rows(classes_df) == [(1, "A"), (2, "C"), (3, "B"), (4, "A")]
    reorder_df = products.build_stock_reorder_report(
        star.current_fact, star.sources["main_products"], days=2
    )
    assert collect_sorted_rows(reorder_df)[:3] == [
        (1, 5, 10, 4, True),
        (2, 1, 11, 22, False),
        (3, 0, 0, None, False),
    ]


def test_discount_impact_and_supplier_sales(spark, folder):
    discounted_df = analytics.discount_impact(spark, folder).filter("discount > 0")
    assert discounted_df.collect() == [("Sweets", 0.5, 1, 8, 40, 20, 20)]
    suppliers_df = analytics.supplier_sales(spark, folder).drop(
        "companyname", "country"
    )
    assert collect_sorted_rows(suppliers_df) == [
        (1, 2, 2, 3, 110, 1),
        (2, 2, 2, 3, 90, 4),
        (3, 0, 0, 0, 0, None),
    ]


def test_cohort_retention_and_employee_hierarchy_sales(spark, folder):
    cohorts_df = analytics.customer_cohort_retention(spark, folder).filter(
        "months_since > 0"
    )
    assert cohorts_df.collect() == [(date(2023, 11, 1), 2, 1, 1, 1, 1)]
    hierarchy_df = analytics.employee_hierarchy_sales(spark, folder)
    assert collect_sorted_rows(hierarchy_df) == [
        (1, 3, 2, 40, 150),
        (2, 2, 1, 40, 110),
        (3, 1, 0, 70, 70),
    ]


def test_shipping_on_required_date_counts_as_on_time(spark, folder):
    assert collect_sorted_rows(analytics.shipper_delivery_performance(spark, folder))[
        0
    ] == (1, 2023, "Cart", 2, 2, 1, 3, 2, 4, 14)
    backlog_by_day = {
        row[0].isoformat(): row[1:]
        for row in analytics.open_order_backlog(spark, folder).collect()
    }
    days = ("2023-12-01", "2023-12-02", "2023-12-05", "2024-01-02")
    assert [backlog_by_day[day] for day in days] == [
        (1, 0, 2, 0),
        (0, 1, 1, 1),
        (0, 1, 0, 0),
        (1, 0, 2, 1),
    ]
    freight_df = analytics.freight_allocation(spark, folder).filter("orderid = 3")
    assert_same_rows(freight_df.collect(), [(3, 1, 7, 6.0), (3, 2, 7, 1.0)])
