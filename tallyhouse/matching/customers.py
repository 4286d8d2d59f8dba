"""Rule-based matching of customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text, normalize_phone
from tallyhouse.operators.components import (
    connected_components,
    build_edges_from_shared_keys,
)
from tallyhouse.operators.similarity import edit_distance_join
from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.storage.scratch import materialize, materialize_all


def build_main_profiles(customers: DataFrame) -> DataFrame:
    """Return each main customer's ``customerid`` and identifying fields, normalised for matching."""
    return customers.select(
        "customerid",
        normalize_text("companyname").alias("name"),
        F.col("companyname").alias("name_as_typed"),
        normalize_text("contactname").alias("contact"),
        normalize_text("address").alias("address"),
        normalize_text("city").alias("city"),
        normalize_text("postalcode").alias("postcode"),
        normalize_phone("phone").alias("phone"),
    )


def build_branch_profiles(customers: DataFrame) -> DataFrame:
    """Return the same profile fields keyed by ``branch_id``. Rows that share an id must be exact duplicates."""
    conformed = customers.dropDuplicates(["id"]).selectExpr(
        "id AS customerid",
        "company AS companyname",
        "concat_ws(' ', first_name, last_name) AS contactname",
        "address",
        "city",
        "zip_postal_code AS postalcode",
        "business_phone AS phone",
    )
    return build_main_profiles(conformed).withColumnRenamed("customerid", "branch_id")


def find_match_candidates(main: DataFrame, branch: DataFrame) -> DataFrame:
    """Return all pairs of profiles in the same city whose names are within an edit distance of two.

    ``is_best`` flags the closest main customer for each branch customer, breaking ties by smallest id.
    Each distinct name and city is compared only once, however many customers share it.
    """
    main, branch = materialize_all(
        main.selectExpr("customerid", "city AS block", "name AS text"),
        branch.selectExpr("branch_id", "city AS block", "name AS text"),
    )
    name_pairs = edit_distance_join(main.dropna(), branch.dropna())
    candidates = materialize(
        adaptive_skew_join(
            name_pairs,
            main.withColumnRenamed("text", "left_text"),
            ["block", "left_text"],
        )
    )
    join_keys = ["block", "right_text"]
    best_matches = candidates.groupBy(*join_keys).agg(
        F.expr("min(struct(distance, customerid)).customerid AS best")
    )
    candidates_with_best = adaptive_skew_join(candidates, best_matches, join_keys)
    pairs = adaptive_skew_join(
        candidates_with_best, branch.withColumnRenamed("text", "right_text"), join_keys
    )
    return pairs.selectExpr(
        "branch_id", "customerid", "distance", "customerid = best AS is_best"
    )


def build_identity_clusters(main: DataFrame, branch: DataFrame) -> DataFrame:
    """Cluster profiles that are transitively linked by a shared phone number or a shared name and city.

    Returns one row per record: ``record_id``, ``cluster_id`` (the cluster's smallest record id) and ``cluster_size``.
    """
    match_keys_sql = "array(phone, name || ' in ' || city) AS links"
    records = materialize(
        main.selectExpr("'main:' || customerid AS record_id", match_keys_sql).union(
            branch.selectExpr("'branch:' || branch_id AS record_id", match_keys_sql)
        )
    )
    record_keys = records.select("record_id", F.explode("links").alias("link"))
    components = connected_components(
        build_edges_from_shared_keys(record_keys, "record_id", "link")
    ).toDF("record_id", "cluster_id")
    clustered = records.join(components, "record_id", "left").selectExpr(
        "record_id", "coalesce(cluster_id, record_id) AS cluster_id"
    )
    non_root_counts = components.groupBy("cluster_id").agg(
        F.count("*").alias("followers")
    )
    return adaptive_skew_join(
        clustered, non_root_counts, ["cluster_id"], "left"
    ).selectExpr(
        "record_id", "cluster_id", "1 + coalesce(followers, 0) AS cluster_size"
    )
