"""Supervised record linkage from branch to main customers, with labels from orders recorded in both systems.

``main`` and ``branch`` are the customer profiles built by ``tallyhouse.matching.customers``.
"""

import math
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import edit_similarity
from tallyhouse.models.training import fit_and_save, with_probability
from tallyhouse.operators.consolidate import deduplicate_by_key
from tallyhouse.operators.lookup import look_up
from tallyhouse.operators.skew import after_fan_out, adaptive_skew_join
from tallyhouse.sources.schemas import BRANCH
from tallyhouse.storage.scratch import materialize

FIELDS = ("name", "name_as_typed", "contact", "address", "city", "postcode", "phone")

# Normalised similarity separates different businesses. Absolute edit distance separates multiple
# registrations of the same business, which differ by only a character or two.
_SIMILARITY_FIELDS = ("name", "address", "city")
_EDIT_DISTANCE_FIELDS = ("name", "name_as_typed", "contact", "phone")
FEATURES = (
    *(f"{field}_likeness" for field in _SIMILARITY_FIELDS),
    *(f"{field}_nearness" for field in _EDIT_DISTANCE_FIELDS),
)

# Two records share a block if they match on one of these fields and on the full value, prefix or suffix of another.
_BLOCKING_FIELDS = ("name", "contact", "address", "postcode", "phone")
_AFFIX_LENGTH = 6

# Defer a signature to the second pass if its frequency exceeds this multiple of the record's rarest signature.
_RARITY_RATIO = 8

# Minimum feature mean for a high-confidence match: identical names, contact and phone, and a very similar address.
# The model score is unsuitable here: it is trained on random negatives and can be confident in the wrong chain store.
_HIGH_CONFIDENCE_THRESHOLD = 0.95
_FEATURE_MEAN_SQL = f"({' + '.join(FEATURES)}) / {len(FEATURES)}"

_PAIRS_PER_TASK = 100_000


def find_known_pairs(
    main_orders: DataFrame, branch_orders: DataFrame, main_customers: DataFrame
) -> DataFrame:
    """Map ``branch_id`` to ``known_customerid`` where all orders found in both systems agree on one main customer."""
    branch_order_keys = (
        branch_orders.selectExpr("orderid", "customerid AS branch_id")
        .dropna()
        .distinct()
    )
    shared_orders = adaptive_skew_join(
        branch_order_keys, main_orders.select("orderid", "customerid"), ["orderid"]
    )
    return (
        adaptive_skew_join(
            shared_orders.drop("orderid").distinct(),
            main_customers.select("customerid"),
            ["customerid"],
            "semi",
        )
        .groupBy("branch_id")
        .agg(F.expr("if(count(1) = 1, min(customerid), NULL) AS known_customerid"))
        .dropna()
    )


def find_shared_signatures(main: DataFrame, branch: DataFrame) -> DataFrame:
    """Return the signatures of each main ``customerid`` that also occur in the branch. Only these can produce pairs."""
    main_signatures = _signatures(
        main.groupBy(*FIELDS).agg(F.min("customerid").alias("customerid")), "customerid"
    )
    branch_signatures = _signatures(branch, "branch_id").select("signature")
    return materialize(
        main_signatures.join(after_fan_out(branch_signatures), "signature", "semi")
    )


def generate_candidate_pairs(
    main: DataFrame, branch: DataFrame, shared_signatures: DataFrame | None = None
) -> DataFrame:
    """Generate first-pass candidate pairs of ``branch_id`` and ``customerid``.

    A profile's blocking signatures cover all its fields and tolerate a typo in any of them. Each branch customer is
    paired, without a cap, with every main customer that shares one of its most selective signatures: those nearly as
    rare as its rarest. A chain's name and phone therefore match all its stores only if the record has nothing more
    selective. Main customers with identical fields would score the same, so only the smallest id is kept.

    Pass ``shared_signatures`` to reuse a precomputed result of ``find_shared_signatures``.
    """
    shared_signatures = (
        find_shared_signatures(main, branch)
        if shared_signatures is None
        else shared_signatures
    )
    signature_counts = shared_signatures.groupBy("signature").agg(
        F.count("*").alias("holders")
    )
    branch_signatures = adaptive_skew_join(
        after_fan_out(_signatures(branch, "branch_id")), signature_counts, ["signature"]
    )
    rare_signatures = branch_signatures.withColumn(
        "rarest", F.min("holders").over(Window.partitionBy("branch_id"))
    )
    rare_signatures = rare_signatures.filter(
        F.col("holders") <= _RARITY_RATIO * F.col("rarest")
    )
    return (
        adaptive_skew_join(rare_signatures, shared_signatures, ["signature"])
        .select("branch_id", "customerid")
        .distinct()
    )


def generate_all_candidate_pairs(
    main: DataFrame, branch: DataFrame, shared_signatures: DataFrame | None = None
) -> DataFrame:
    """Generate all pairs that share a signature, without the frequency filter of ``generate_candidate_pairs``."""
    join_inputs = _signatures(branch, "branch_id"), (
        find_shared_signatures(main, branch)
        if shared_signatures is None
        else shared_signatures
    )
    return (
        adaptive_skew_join(*map(after_fan_out, join_inputs), ["signature"])
        .select("branch_id", "customerid")
        .distinct()
    )


def add_similarity_features(
    pairs: DataFrame, main: DataFrame, branch: DataFrame
) -> DataFrame:
    """Add the ``FEATURES`` columns to id pairs, imputing a neutral value when a field is null on either side."""
    joined = pairs.join(
        branch.select("branch_id", F.struct(*FIELDS).alias("branch")), "branch_id"
    )
    joined = adaptive_skew_join(
        joined,
        main.select("customerid", F.struct(*FIELDS).alias("main")),
        ["customerid"],
    )
    features = [
        *(
            F.coalesce(edit_similarity(f"main.{f}", f"branch.{f}"), F.lit(0.5))
            for f in _SIMILARITY_FIELDS
        ),
        *(
            F.expr(f"1 / (1 + coalesce(levenshtein(main.{f}, branch.{f}), 3))")
            for f in _EDIT_DISTANCE_FIELDS
        ),
    ]
    return joined.select(
        *pairs.columns,
        *(feature.alias(name) for feature, name in zip(features, FEATURES)),
    )


def train(
    known: DataFrame, main: DataFrame, branch: DataFrame, output_dir: str
) -> PipelineModel | None:
    """Fit and save a classifier that separates known matches from sampled negative pairs.

    Each branch customer's negative example is the known match of the next customer in a pseudo-random order.
    Returns None if the known pairs cover fewer than two main customers.
    """
    num_pairs, num_main_customers = known.select(
        F.count("*"), F.count_distinct("known_customerid")
    ).first()
    if num_main_customers < 2:
        return None
    id_hash = F.xxhash64("branch_id")
    window = Window.partitionBy(
        F.pmod(id_hash, F.lit(math.ceil(num_pairs / _PAIRS_PER_TASK)))
    ).orderBy(id_hash)
    examples = (
        known.withColumn("stranger", F.lead("known_customerid").over(window))
        .selectExpr(
            "*",
            "explode(array(known_customerid, nullif(stranger, known_customerid))) AS customerid",
        )
        .selectExpr(
            "branch_id", "customerid", "double(customerid = known_customerid) AS label"
        )
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(maxIter=30, regParam=1e-2, tol=1e-4),
    ]
    return fit_and_save(
        Pipeline(stages=stages),
        materialize(add_similarity_features(examples, main, branch)),
        output_dir,
    )


def select_best_matches(model: PipelineModel | None, compared: DataFrame) -> DataFrame:
    """Return the highest-scoring candidate for each branch customer, if its score is at least 0.5.

    Without a model, the score is the mean of the features.
    """
    if model is None:
        scored = compared.withColumn("score", F.expr(_FEATURE_MEAN_SQL))
    else:
        scored = with_probability(model, compared, "score")
    best_matches = deduplicate_by_key(
        scored, ["branch_id"], [F.desc("score"), "customerid"]
    )
    return best_matches.filter("score >= 0.5").selectExpr(
        "branch_id", "customerid AS matched_customerid", "score"
    )


def match_customers(
    model: PipelineModel | None, main: DataFrame, branch: DataFrame
) -> DataFrame:
    """Accept high-confidence best matches from the first pass, then match the rest against all candidate pairs."""
    shared_signatures = find_shared_signatures(main, branch)
    compared = materialize(
        add_similarity_features(
            generate_candidate_pairs(main, branch, shared_signatures), main, branch
        )
    )
    confident_pairs = compared.filter(
        F.expr(_FEATURE_MEAN_SQL) >= _HIGH_CONFIDENCE_THRESHOLD
    )
    confident_pairs = confident_pairs.selectExpr(
        "branch_id", "customerid AS matched_customerid"
    )
    matched = materialize(
        select_best_matches(model, compared).join(
            confident_pairs, confident_pairs.columns, "semi"
        )
    )
    unmatched = branch.join(matched, "branch_id", "anti")
    return matched.unionByName(
        select_best_matches(
            model,
            add_similarity_features(
                generate_all_candidate_pairs(main, unmatched, shared_signatures),
                main,
                branch,
            ),
        )
    )


def remap_customer_ids(fact: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace branch customer ids with main ids where a mapping exists. ``fact`` must have ``header_source``.

    Matches from shared orders take precedence over model predictions; ``linked_by`` records which was used.
    """
    links = mapping.selectExpr(
        f"'{BRANCH}' AS header_source",
        "string(branch_id) AS CustomerID",
        "coalesce(known_customerid, matched_customerid) AS linked_id",
        "nvl2(known_customerid, 'orders', 'model') AS linked_by",
    )
    linked = look_up(fact, links.dropna(), ["header_source", "CustomerID"], "left")
    columns = {
        "source_customerid": F.col("CustomerID"),
        "CustomerID": F.coalesce("linked_id", "CustomerID"),
    }
    return linked.withColumns(columns).select(
        *fact.columns[:-1], "source_customerid", "header_source", "linked_by"
    )


def summarize_unlinked_sales(linked: DataFrame) -> DataFrame:
    """Return the fact row count and total sales for each unmapped branch customer id."""
    unlinked = linked.filter(
        f"header_source = '{BRANCH}' AND linked_by IS NULL"
    ).groupBy("source_customerid")
    return unlinked.agg(
        F.count("*").alias("fact_rows"), F.sum("SalesAmount").alias("sales")
    )


def _signatures(profiles: DataFrame, key: str) -> DataFrame:
    """Return one row per profile and blocking signature.

    One signature hashes the whole profile. The rest hash each blocking field with the full value, prefix or
    suffix of another field, and are skipped if either field is null.
    """
    signatures = [f"xxhash64({', '.join(FIELDS)})"]
    for blocking_field, field in product(_BLOCKING_FIELDS, (*_BLOCKING_FIELDS, "city")):
        parts = (
            field,
            f"left({field}, {_AFFIX_LENGTH})",
            f"right({field}, {_AFFIX_LENGTH})",
        )
        signatures += [
            f"nvl2({blocking_field} || {field}, xxhash64('{blocking_field} {part}', {blocking_field}, {part}), NULL)"
            for part in parts
            if field != blocking_field
        ]
    return profiles.selectExpr(
        key, f"explode(array({', '.join(signatures)})) AS signature"
    ).dropna()
