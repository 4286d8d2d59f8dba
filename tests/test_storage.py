"""Test the CSV dialect, versioned tables and scratch space."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.storage import tables
from tallyhouse.storage.csv_zone import read_csv, write_csv
from tallyhouse.storage.files import Folder
from tallyhouse.storage.order_ranges import OrderRanges
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.storage.tables import (
    MissingTableError,
    PartitionedTable,
    VersionedTable,
    find_unreferenced_folders,
)
from tests.support import in_fixed_order, collect_sorted_rows


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        'a;b "c"',
        "back\\slash\\",
        "x\ny\r\nz\r",
        " padded ",
        "01234",
        "Café 倉📦",
        "#hash",
        "",
        "n" * 70_000,
    ]
    schema = "text string, id bigint, amount decimal(37,8), moment timestamp_ntz, day date, flag boolean"
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 1)
    rows = [
        (text, 2**63 - 1, Decimal("0.00000001"), timestamp, date(2099, 12, 31), True)
        for text in texts
    ]
    rows.append((None,) * 6)
    for _ in range(2):
        assert write_csv(
            spark.createDataFrame(rows, schema), str(tmp_path / "table")
        ) == len(rows)
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "table"), schema)
    ) == in_fixed_order(rows)


def test_csv_output_format(spark, tmp_path):
    df = spark.sql(
        """SELECT 'say "hi"' AS a, int(NULL) AS b, CAST(0 AS decimal(37,8)) AS c, date'2020-01-31' AS d"""
    )
    write_csv(df, str(tmp_path / "table"))
    (csv_path,) = tmp_path.glob("table/*.csv")
    assert csv_path.read_text() == 'a;b;c;d\n"say ""hi""";;0.00000000;2020-01-31\n'


def test_single_column_csv_preserves_empty_records(spark, tmp_path):
    write_csv(
        spark.createDataFrame([("",), (" ",), (None,)], "Notes string"),
        str(tmp_path / "table"),
    )
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "table"), "Notes string")
    ) == [("",), ("",), (" ",)]


def test_csv_accepts_integers_formatted_as_floats(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(
        b"key;stock\r\n9007199254740993.0;100\r\n;10.00\r\n"
    )
    df = read_csv(spark, str(tmp_path / "old.csv"), "key bigint, stock int")
    assert collect_sorted_rows(df) == [(2**53 + 1, 100), (None, 10)]


# These files are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content",
    [
        "key;stock\n1.5;1\n",
        "key;stock\n1;3000000000\n",
        "stock;key\n1;2\n",
        "key;stock\n1\n",
    ],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="is not a valid|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), "key bigint, stock int").collect()


def test_versioned_table_provides_snapshot_reads_and_atomic_writes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "Numbers")
    with pytest.raises(MissingTableError, match="Numbers"):
        table.read()
    assert table.replace(spark.range(2)) == 2
    snapshot_df = table.read()
    with pytest.raises(Exception, match="boom"):
        table.replace(
            spark.range(80).selectExpr("if(id < 79, id, raise_error('boom')) AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(spark.sql("SELECT 'new' AS word"))
    assert collect_sorted_rows(table.read()) == [("new",)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    unreferenced = find_unreferenced_folders(spark, str(tmp_path))
    assert any(folder in snapshot_df.inputFiles()[0] for folder in unreferenced)
    assert not any(folder in table.read().inputFiles()[0] for folder in unreferenced)


def test_appends_are_compacted_with_limited_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_FOLD", 3)
    table = VersionedTable(spark, str(tmp_path), "Numbers", "id bigint")
    assert table.read().count() == 0
    for batch_id in range(13):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_sorted_rows(table.read()) == [(row_id,) for row_id in range(13)]
    assert len(table.version().folders) == 3
    assert spark.read.parquet(f"{tmp_path}/Numbers/rows-*").count() == 13 + 12 + 9
    assert table.has_batch(12) and not table.has_batch(13)


def test_order_range_filter_covers_given_orders_and_skips_gaps(spark):
    ids_df = spark.range(-50, 500).toDF("orderid")
    ranges = OrderRanges(ids_per_part=10, parts=20)
    orders_df = spark.createDataFrame(
        [(-21,), (3,), (5,), (42,), (242,), (77,), (None,)], "orderid bigint"
    )
    assert collect_sorted_rows(ids_df.filter(ranges.covering(orders_df))) == [
        (n,) for n in (-21, 3, 4, 5, *range(42, 243))
    ]
    assert ids_df.filter(ranges.covering(orders_df.limit(0))).isEmpty()


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "Parts", "id int", F.expr("int(id div 10)")
    )
    table.replace(spark.createDataFrame([(1,), (11,), (21,), (None,)], "id int"))
    files_before = table.read_parts([2]).inputFiles()
    table.replace(spark.createDataFrame([(2,)], "id int"), [0, 1, None])
    assert collect_sorted_rows(table.read()) == [(2,), (21,)]
    assert table.read_parts([2]).inputFiles() == files_before


def test_add_record_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_record("note.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.add_record("note.json", {"by": "second"})
    assert folder.read_record("note.json") == {"by": "first"}


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "step")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "step")
