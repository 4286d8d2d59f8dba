"""Jobs that train, score and evaluate models on a directory of Parquet extracts, and return the scores.

Each job writes its tables and model under ``output_dir``, which defaults to a new directory in shared scratch
space. Evaluation metrics are logged and written to the ``Metrics`` table in the same directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.trends import aggregate_monthly_category_sales
from tallyhouse.functions.dates import to_date_key, wall_clock
from tallyhouse.matching.customers import build_branch_profiles, build_main_profiles
from tallyhouse.models import (
    categories,
    churn,
    customer_links,
    forecast,
    late_shipments,
    segments,
)
from tallyhouse.plans.queries import DEFAULT_CUTOFF
from tallyhouse.plans.schemas import FACT
from tallyhouse.plans.star import open_star_for_joins
from tallyhouse.reports.sales import sales_by_country
from tallyhouse.sources.catalog import ParquetCatalog
from tallyhouse.storage.scratch import materialize, materialize_all, new_scratch_path
from tallyhouse.storage.tables import save


def customer_segments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) metrics and assigned segment."""
    output_dir = output_dir or new_scratch_path(spark, "segments")
    customers = segments.compute_rfm_metrics(
        open_star_for_joins(spark, source_dir).current_fact
    )
    segmented = save(
        segments.assign_segments(customers, count), "CustomerSegments", output_dir
    )
    save(segments.describe_segments(segmented), "Segments", output_dir)
    return segmented.drop("point")
