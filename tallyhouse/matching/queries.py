"""Record matching queries over a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.matching import customers, master, products
from tallyhouse.plans.star import open_star
from tallyhouse.sources.catalog import ParquetCatalog
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.storage.tables import save


def customer_match_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find branch customers that likely match a main customer with a different key and spelling."""
    return customers.find_match_candidates(*_load_customer_profiles(spark, source_dir))


def customer_identity_clusters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the mapping from each customer record to its identity cluster."""
    clusters = customers.build_identity_clusters(
        *_load_customer_profiles(spark, source_dir)
    )
    return save(clusters, "CustomerClusters", output_dir)


def customer_master(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one master record per business, along with the mapping from source records to master records."""
    output_dir = output_dir or new_scratch_path(spark, "customer-master")
    star = open_star(spark, source_dir)
    clusters = customer_identity_clusters(spark, source_dir, output_dir)
    main = star.sources["main_customers"]
    branch = star.sources["branch_customers"]
    return save(
        master.build_master_records(clusters, main, branch, star.sourced_fact),
        "CustomerMaster",
        output_dir,
    )


def similar_product_names(
    spark: SparkSession, source_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Find products with similar names across the two catalogs, regardless of id."""
    sources = ParquetCatalog(spark, source_dir)
    return products.find_similar_names(
        sources["main_products"], sources["branch_products"], min_similarity
    )


def _load_customer_profiles(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = ParquetCatalog(spark, source_dir)
    return customers.build_main_profiles(
        sources["main_customers"]
    ), customers.build_branch_profiles(sources["branch_customers"])
