"""Streaming file sources (feeds): folders where an order system lands new rows as Parquet files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import wall_clock
from tallyhouse.operators.columns import conform_to_schema, ensure_columns
from tallyhouse.sources.schemas import SOURCE_SCHEMAS

# Sentinel ``enteredat`` value that identifies the end-of-feed marker.
END_OF_FEED = datetime(9000, 1, 1)


def read_feed(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a source table's feed as a streaming DataFrame with the table's declared schema.

    Each micro-batch reads all available files. Files within a delivery are unordered, so a delivery is never split.
    """
    return spark.readStream.schema(SOURCE_SCHEMAS[table_name]).parquet(folder)


def close_feed(spark: SparkSession, folder: str, table_name: str) -> None:
    """Append an end-of-feed marker so that ``LineHeaderJoinJob`` flushes its buffered lines.

    A watermark only advances when a later row arrives, so the marker is one record with a far-future timestamp.
    """
    schema = SOURCE_SCHEMAS[table_name]
    marker = (
        spark.range(1, numPartitions=1)
        .toDF("orderid")
        .withColumn("enteredat", wall_clock(END_OF_FEED))
    )
    conform_to_schema(ensure_columns(marker, schema), schema).write.parquet(
        folder, mode="append"
    )


def drop_end_of_feed_marker(df: DataFrame) -> DataFrame:
    """Filter out the end-of-feed marker."""
    return df.filter(~F.equal_null("enteredat", wall_clock(END_OF_FEED)))
