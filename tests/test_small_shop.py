"""Test queries on a small dataset against hand-calculated results."""

from tallyhouse.plans import queries as plans
from tallyhouse.plans.star import open_star
from tallyhouse.reports import queries as reports
from tallyhouse.reports.adhoc import run_sql
from tests.support import make_header, line, collect_sorted_rows, write_sources


def test_audit_counts_lines_deduplicated_across_sources(spark, shop):
    assert ("OrderDetails", 3, 3, 5, 1) in collect_sorted_rows(
        plans.consolidation_audit(spark, shop)
    )


def test_date_dimension_contains_only_source_dates(spark, shop):
    days = collect_sorted_rows(plans.dim_date(spark, shop))
    assert [day[0] for day in days] == [
        20200131,
        20200203,
        20200228,
        20200229,
        20200401,
    ]
    assert days[3][2:] == (2020, 1, 2, 29, "Saturday", "February")


def test_fact_keeps_orphan_lines_and_repeats_freight(spark, shop):
    fact_df = plans.fact_sales(spark, shop).select(
        "OrderID", "ProductID", "OrderDateKey", "SalesAmount", "Freight"
    )
    assert collect_sorted_rows(fact_df) == [
        (1, 10, 20200131, 40, 10),
        (1, 11, 20200131, 30, 10),
        (2, 10, 20200203, 70, 5),
        (2, 11, 20200203, None, 5),
        (9, 11, None, 10, None),
    ]


def test_monthly_reports_exclude_undated_lines_and_break_ties_by_earliest_month(
    spark, shop
):
    assert reports.monthly_sales_trend(spark, shop).collect() == [
        (2020, 1, "January", 70, 1, "2020-01", "January 2020"),
        (2020, 2, "February", 70, 1, "2020-02", "February 2020"),
    ]
    assert reports.monthly_sales_summary(spark, shop).collect() == [
        ("2020-01", "2020-02", 140, 70, 70, "January 2020", 70, "January 2020")
    ]


def test_control_totals_count_non_null_amounts_and_shipping_status_counts_lines(
    spark, shop
):
    assert reports.fact_verification(spark, shop).collect() == [
        (3, 4, 150, 37.5, 20200131, 20200203)
    ]
    assert reports.shipping_status(spark, shop).collect() == [
        ("Livré", 2, 70, 1, 40),
        ("Non Livré", 3, 80, 2, 60),
    ]


def test_products_are_grouped_by_name_and_null_first_name_gives_null_employee_name(
    spark, shop
):
    assert reports.product_performance(spark, shop).collect() == [
        ("Tea", "Drinks", 15, 150, 3, 14)
    ]
    assert [
        row.EmployeeName for row in reports.employee_performance(spark, shop).collect()
    ] == [None, "Ash One"]


def test_header_in_both_sources_doubles_fact_rows_but_not_order_count(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        main_orders=[make_header(1, "2020-01-01 09:00")],
        branch_orders=[make_header(1, "2020-01-01 17:00")],
        main_order_details=[line(1, 1), line(1, 2)],
    )
    assert plans.fact_sales(spark, source_dir).count() == 4
    assert plans.fact_sales_current(spark, source_dir).count() == 2
    assert reports.monthly_sales_trend(spark, source_dir).select(
        "MonthlySales", "TotalOrders"
    ).collect() == [(4, 1)]


def test_run_sql_resolves_warehouse_tables_and_binds_parameters(spark, shop):
    statement = """SELECT count(*), (SELECT count(*) FROM DimSuppliers)
                   FROM FactSales JOIN DimCustomers ON CustomerKey = CustomerID WHERE CustomerCountry = :country"""
    assert run_sql(
        spark, open_star(spark, shop), statement, {"country": "Northland"}
    ).collect() == [(2, 2)]
