"""Tests for date, measure and text column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import dates, measures, text


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_date_keys_ignore_time_of_day_and_round_trip(spark):
    timestamps_df = spark.sql(
        "SELECT explode(array(timestamp_ntz'2024-02-29 23:59:59.999999', NULL)) AS moment"
    )
    keys_df = timestamps_df.select(dates.to_date_key("moment").alias("key"))
    assert keys_df.select(
        "key",
        dates.year_from_key("key"),
        dates.month_from_key("key"),
        dates.date_from_key("key"),
    ).collect() == [
        (20240229, 2024, 202402, date(2024, 2, 29)),
        (None, None, None, None),
    ]


def test_local_to_instant_preserves_microseconds_in_dst_gap(spark):
    dst_gap_df = spark.sql("SELECT timestamp_ntz'2023-03-12 02:30:00.000001' AS moment")
    assert (
        dst_gap_df.select(F.unix_micros(dates.local_to_instant("moment"))).first()[0]
        == 1678588200_000001
    )


def test_net_amount_is_exact_at_input_type_limits(spark):
    rows = [
        (2**31 - 1, Decimal("999999999999999.9999"), Decimal("-9.9999")),
        (1, Decimal(1), None),
    ]
    schema = "quantity int, unitprice decimal(19,4), discount decimal(5,4)"
    expected = Decimal(f"{(2**31 - 1) * 9999999999999999999 * 109999}e-8")
    assert evaluate(spark, schema, rows, measures.net_amount()) == [expected, None]


def test_arithmetic_on_totals_preserves_eight_decimal_places(spark):
    rows = [(Decimal("-100000000000000000000.00000001"), Decimal("0.00000002"), 3)]
    schema = "total decimal(38,8), other decimal(38,8), times bigint"
    total, other, multiplier = map(F.col, ["total", "other", "times"])
    assert evaluate(spark, schema, rows, measures.subtract_exact(total, other)) == [
        Decimal("-100000000000000000000.00000003")
    ]
    assert evaluate(
        spark, schema, rows, measures.multiply_exact(total, multiplier)
    ) == [Decimal("-300000000000000000000.00000003")]


def test_percentage_rounds_half_to_even(spark):
    percentage = measures.percentage(F.col("part"), F.col("whole"), places=2)
    rows = [(1015, 100_000), (1025, 100_000), (1, 3), (1, 0)]
    assert evaluate(spark, "part bigint, whole bigint", rows, percentage) == [
        1.02,
        1.02,
        33.33,
        None,
    ]


def test_normalize_text_keeps_only_letters_and_digits(spark):
    rows = [(" Café & Co. 2 ",), ("Café",), ("СКЛАД 倉📦",), ("--",), (None,)]
    assert evaluate(spark, "t string", rows, text.normalize_text("t")) == [
        "caféco2",
        "cafe",
        "склад倉",
        None,
        None,
    ]


def test_normalize_phone_returns_null_for_placeholders(spark):
    rows = [("+1 (555) 010-0",), ("000 000-0000",), ("ext. 12",), (None,)]
    assert evaluate(spark, "t string", rows, text.normalize_phone("t")) == [
        "15550100",
        None,
        None,
        None,
    ]


def test_trigrams_use_unicode_code_points(spark):
    rows = [("aaaa",), ("a𠀀bc",), ("ab",)]
    assert evaluate(spark, "t string", rows, text.trigrams("t")) == [
        ["aaa"],
        ["a𠀀b", "𠀀bc"],
        [],
    ]
