"""Profiling queries for the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import union_all
from tallyhouse.operators.profile import profile_nulls
from tallyhouse.sources.catalog import extract
from tallyhouse.sources.readers import FileSource
from tallyhouse.sources.schemas import BRANCH, MAIN, MAIN_SCHEMAS


def extract_tables(
    spark: SparkSession, source_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Extract and validate all source tables, and return row and null counts for each column."""
    source = FileSource(source_dir, file_format)
    return union_all(
        profile_nulls(df).select(
            F.lit(MAIN if name in MAIN_SCHEMAS else BRANCH).alias("source"),
            F.lit(name).alias("table_name"),
            "*",
        )
        for name, df in extract(spark, source, source).tables.items()
    )
