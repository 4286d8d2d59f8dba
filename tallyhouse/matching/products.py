"""Fuzzy name matching between the two product catalogs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.similarity import trigram_similarity_join
from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.storage.scratch import materialize_all


def find_similar_names(
    main_products: DataFrame, branch_products: DataFrame, min_similarity: float
) -> DataFrame:
    """Return branch and main product pairs whose normalised names meet the trigram similarity threshold.

    Ids are not used for matching; ``same_id`` flags whether they are equal. Duplicate names are compared only once.
    """
    main, branch = materialize_all(
        main_products.select("productid", normalize_text("productname").alias("text")),
        branch_products.select(
            F.col("id").alias("branch_id"), normalize_text("product_name").alias("text")
        ).distinct(),
    )
    pairs = trigram_similarity_join(main, branch, min_similarity)
    pairs = adaptive_skew_join(
        pairs, main.withColumnRenamed("text", "left_text"), ["left_text"]
    )
    pairs = adaptive_skew_join(
        pairs, branch.withColumnRenamed("text", "right_text"), ["right_text"]
    )
    return pairs.selectExpr(
        "branch_id", "productid", "similarity", "branch_id = productid AS same_id"
    )
