"""Write jobs that run on a directory of Parquet extracts. Each reads back and returns its output.

Outputs go under ``output_dir``, which defaults to a new directory in the cluster's shared scratch space.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import dimension_upkeep
from tallyhouse.jobs.backfill import MonthlyFact, compare_months
from tallyhouse.jobs.incremental import IncrementalFact
from tallyhouse.operators.columns import format_schema, union_all
from tallyhouse.operators.profile import profile_completeness
from tallyhouse.plans import dimensions
from tallyhouse.plans.queries import DEFAULT_CUTOFF
from tallyhouse.plans.schemas import FACT, STAR_SCHEMAS
from tallyhouse.plans.star import Star, open_star
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.catalog import ParquetCatalog, filter_by_entry_time
from tallyhouse.sources.readers import FileSource
from tallyhouse.storage.csv_zone import read_csv
from tallyhouse.storage.scratch import new_scratch_path

DEFAULT_BATCH_ENDS = (datetime(2024, 1, 1), datetime(2024, 7, 1), datetime(2024, 10, 1))


def fact_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_ends: Sequence[datetime] = DEFAULT_BATCH_ENDS,
) -> DataFrame:
    """Merge the order tables into a fact table in batches by entry time, and return that table.

    The last batch covers everything after ``batch_ends``. It is submitted twice to simulate a scheduler
    retry after a missed acknowledgement; the retry is a no-op.
    """
    sources = ParquetCatalog(spark, source_dir)
    fact = IncrementalFact(spark, output_dir or new_scratch_path(spark, "incremental"))
    batch_windows = list(enumerate(pairwise([None, *batch_ends, None]), start=1))
    for batch, (start, end) in [*batch_windows, batch_windows[-1]]:
        fact.merge(batch, filter_by_entry_time(sources, start, end))
    return fact.read()


def late_month_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the monthly fact table as of ``loaded_at``, backfill later rows, and compare each month before and after."""
    sources = ParquetCatalog(spark, source_dir)
    fact = MonthlyFact(spark, output_dir or new_scratch_path(spark, "backfill"))
    fact.load(Star(filter_by_entry_time(sources, end=loaded_at)).fact)
    before = fact.read()
    rewritten_months = fact.backfill(sources, since=loaded_at)
    return compare_months(before, fact.read(), rewritten_months)
