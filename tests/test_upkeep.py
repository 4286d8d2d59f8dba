"""Test incremental merges, backfills, dimension changes, ingestion and validation."""

from datetime import datetime

import pytest

from tallyhouse.jobs.backfill import MonthlyFact
from tallyhouse.jobs.incremental import IncrementalFact
from tallyhouse.jobs.ingest import ingest_csv
from tallyhouse.jobs.surrogate_keys import SurrogateKeyWarehouse
from tallyhouse.plans.star import Star
from tallyhouse.quality.validation import validate_and_write_lines
from tallyhouse.sources.catalog import ParquetCatalog, filter_by_entry_time
from tallyhouse.storage.order_ranges import OrderRanges
from tests.support import (
    make_header,
    line,
    collect_sorted_rows,
    unreadable,
    write_sources,
)

CUTOFF = datetime(2024, 1, 1)


def test_out_of_order_merges_match_full_rebuild_and_are_idempotent(
    spark, awkward_sources, tmp_path
):
    sources = ParquetCatalog(spark, awkward_sources)
    later = filter_by_entry_time(sources, start=CUTOFF)
    earlier = filter_by_entry_time(sources, end=CUTOFF)
    fact = IncrementalFact(spark, str(tmp_path))
    for batch_id, batch, cumulative in [(1, later, later), (2, earlier, sources)]:
        assert fact.merge(batch_id, batch) > 0
        assert collect_sorted_rows(
            fact.read().drop("first_batch", "last_changed_batch")
        ) == collect_sorted_rows(Star(cumulative).current_fact)
    merged_rows = collect_sorted_rows(fact.read())
    assert fact.merge(2, earlier) == 0
    assert fact.merge(3, later) == 0
    assert (
        collect_sorted_rows(IncrementalFact(spark, str(tmp_path)).read()) == merged_rows
    )


def test_merge_reads_only_affected_partitions(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        main_orders=[make_header(order) for order in (1, 11, 21)],
        main_order_details=[
            line(1, 1),
            line(11, 1),
            line(21, 1),
            line(11, 2, enteredat="2024-02-01"),
        ],
    )
    sources = ParquetCatalog(spark, source_dir)
    fact = IncrementalFact(spark, str(tmp_path / "fact"), OrderRanges(10))
    fact.merge(1, filter_by_entry_time(sources, end=CUTOFF))
    with unreadable(tmp_path.glob("fact/*/*/part=[02]/*.parquet")):
        assert fact.merge(2, filter_by_entry_time(sources, start=CUTOFF)) == 1
    assert collect_sorted_rows(fact.read().select("OrderID", "first_batch")) == [
        (1, 1),
        (11, 1),
        (11, 2),
        (21, 1),
    ]


def test_surrogate_keys_are_stable_and_never_reused(spark, tmp_path):
    def load_warehouse(load_id: int, customer_ids: list[str]) -> dict:
        source_dir = write_sources(
            tmp_path / f"load{load_id}",
            main_customers=[
                {"customerid": customer_id} for customer_id in customer_ids
            ],
            branch_contacts=[{"id": 7, "kind": "customer"}] * 2,
            main_suppliers=[{"supplierid": 5}],
            main_products=[{"productid": 1, "supplierid": 5}],
            branch_products=[{"id": 1}, {"id": 2}],
            main_orders=[
                make_header(1, customerid="7"),
                make_header(3, customerid="nobody"),
            ],
            branch_orders=[make_header(2, customerid=7)],
            main_order_details=[line(1, 1), line(2, 2), line(3, 3)],
        )
        warehouse.load(ParquetCatalog(spark, source_dir))
        return {
            row[:2]: row.surrogate_key
            for row in warehouse.dimension("customer").collect()
        }

    warehouse = SurrogateKeyWarehouse(spark, str(tmp_path / "warehouse"))
    initial_keys = load_warehouse(1, ["7", "gone"])
    assert initial_keys == {
        (None, None): 0,
        ("branch", "7"): 1,
        ("main", "7"): 2,
        ("main", "gone"): 3,
    }
    assert load_warehouse(2, ["0 new", "7"]) == initial_keys | {("main", "0 new"): 4}
    keys_df = warehouse.fact().select(
        "OrderID", "customer_key", "product_key", "supplier_key"
    )
    assert collect_sorted_rows(keys_df) == [(1, 2, 2, 1), (2, 1, 1, 0), (3, 0, 0, 0)]
    supplier_usage_df = warehouse.usage().filter("dimension = 'supplier'")
    assert collect_sorted_rows(
        supplier_usage_df.select("surrogate_key", "fact_rows")
    ) == [(0, 2), (1, 1)]


def test_decimal_exceeding_scale_is_quarantined_not_rounded(spark, tmp_path):
    prices = ["1.2345", "1.234500", "12", "25E-4", "1.23456", "0.00004", "4E-5"]
    (tmp_path / "in.csv").write_text(
        "id;price\n" + "".join(f"{n};{price}\n" for n, price in enumerate(prices))
    )
    result = ingest_csv(
        spark,
        str(tmp_path / "in.csv"),
        "id int, price decimal(19,4)",
        str(tmp_path),
        "Prices",
    )
    assert collect_sorted_rows(result.loaded.selectExpr("double(price)")) == [
        (0.0025,),
        (1.2345,),
        (1.2345,),
        (12,),
    ]
    assert collect_sorted_rows(result.quarantined.select("id", "reason")) == [
        (n, "bad_value") for n in (4, 5, 6)
    ]


def test_backfill_rewrites_only_changed_months_and_clears_stale_partition(
    spark, tmp_path
):
    late_date = "2024-02-01"
    source_dir = write_sources(
        tmp_path / "sources",
        main_orders=[
            make_header(1, "2020-01-05"),
            make_header(2, "2020-02-05"),
            make_header(3, "2020-03-05", enteredat=late_date),
        ],
        branch_order_details=[line(1, 1, 2, 3), line(2, 1, 2, 3), line(3, 1)],
        # January's late-arriving line is a no-op. February's changes the row but not its total.
        main_order_details=[
            line(1, 1, 2, 3, enteredat=late_date),
            line(2, 1, 3, 2, enteredat=late_date),
        ],
    )
    sources = ParquetCatalog(spark, source_dir)
    fact = MonthlyFact(spark, str(tmp_path / "fact"))
    fact.load(Star(filter_by_entry_time(sources, end=CUTOFF)).fact)
    files_before = set(fact.read().inputFiles())
    assert set(fact.backfill(sources, CUTOFF)) == {202002, 202003, None}
    (unchanged_file,) = files_before & set(fact.read().inputFiles())
    assert "202001" in unchanged_file
    assert collect_sorted_rows(fact.read()) == collect_sorted_rows(Star(sources).fact)
    assert fact.backfill(sources, CUTOFF) == []


def test_ingest_quarantines_malformed_records_with_raw_text(spark, tmp_path):
    # These records are deliberately corrupted for the test.
    invalid_records = {
        "2;n/a;": "bad_value",
        "3;1.5;": "bad_value",
        "4;1;2024": "bad_value",
        "5;1;2024-02-30 00:00:00": "bad_value",
        "6;1": "bad_field_count",
        "7;1;;": "bad_field_count",
        '8;"1;': "bad_field_count",
    }
    valid_records = ['1;"2";2024-03-10 02:30:00.5', ";;"]
    (tmp_path / "in.csv").write_text(
        "\r\n".join(["id;quantity;at", *invalid_records, *valid_records])
    )
    schema = "id bigint, quantity int, at timestamp_ntz"
    result = ingest_csv(
        spark, str(tmp_path / "in.csv"), schema, str(tmp_path / "out"), "Lines"
    )
    assert collect_sorted_rows(result.loaded) == [
        (1, 2, datetime(2024, 3, 10, 2, 30, 0, 500_000)),
        (None, None, None),
    ]
    assert (
        dict(result.quarantined.select("record", "reason").collect()) == invalid_records
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest_csv(
            spark,
            str(tmp_path / "in.csv"),
            "quantity int, id bigint, at date",
            str(tmp_path / "out"),
            "Lines",
        )


def test_validation_splits_input_and_counts_violations_per_rule(spark, shop, tmp_path):
    result = validate_and_write_lines(spark, ParquetCatalog(spark, shop), str(tmp_path))
    assert result.accepted.count() == 4
    assert collect_sorted_rows(result.quarantined.select("orderid", "reasons")) == [
        (2, "missing_measure"),
        (9, "unknown_order"),
    ]
    assert collect_sorted_rows(result.rule_counts) == [
        ("branch", "missing_measure", 1),
        ("branch", "unknown_order", 1),
    ]
