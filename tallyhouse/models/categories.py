"""A naive Bayes classifier that predicts product categories from product names.

The model is stored as two tables and applied with a join, so it keeps the full vocabulary at any catalog size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.storage.tables import save

SMOOTHING = 0.3

# Sentinel added to every name, so null names still yield a token. Its count per category is the product count.
_MARKER = "#"


@dataclass(frozen=True)
class CategoryModel:
    """``words`` holds word counts by category; ``categories`` holds log priors and unseen-word log probabilities."""

    words: DataFrame
    categories: DataFrame


def is_training_product(holdout_modulus: int) -> Column:
    """Return true for categorised products, excluding the test set of ids divisible by ``holdout_modulus``."""
    return F.isnotnull("CategoryName") & (F.col("ProductKey") % holdout_modulus != 0)


def train(products: DataFrame, output_dir: str) -> CategoryModel:
    """Count the words of ``ProductName`` by ``CategoryName``, save the model and return the saved copy."""
    counts = (
        products.select("CategoryName", _explode_name_words())
        .groupBy("word", "CategoryName")
        .count()
    )
    counts_by_category = F.map_from_entries(
        F.collect_list(F.struct("CategoryName", "count"))
    )
    words = save(
        counts.groupBy("word").agg(counts_by_category.alias("counts")),
        "CategoryWords",
        output_dir,
    )
    totals = words.selectExpr("word", "explode(counts) AS (category, count)").groupBy(
        "category"
    )
    totals = totals.agg(
        F.expr("sum(count) AS words"),
        F.expr(f"sum(if(word = '{_MARKER}', count, 0)) AS products"),
    )
    categories = totals.select(
        "category",
        F.log(F.col("products") / F.sum("products").over(Window.partitionBy())).alias(
            "log_prior"
        ),
        F.log(SMOOTHING / (F.col("words") + SMOOTHING * words.count())).alias(
            "log_unseen"
        ),
    )
    return CategoryModel(words, save(categories, "CategoryPriors", output_dir))


def predict(model: CategoryModel, products: DataFrame) -> DataFrame:
    """Return each product's ``known_category`` and ``predicted_category`` (null if the model is empty)."""

    def score_category(candidate: Column) -> Column:
        def add_log_likelihood(acc: Column, counts: Column) -> Column:
            return (
                acc
                + candidate["log_unseen"]
                + F.log1p(
                    F.coalesce(counts[candidate["category"]], F.lit(0)) / SMOOTHING
                )
            )

        # Round so that ties do not depend on the order in which collect_list returns the words.
        neg_log_prob = F.round(
            -F.aggregate("evidence", candidate["log_prior"], add_log_likelihood), 9
        )
        return F.struct(
            neg_log_prob.alias("surprise"), candidate["category"].alias("category")
        )

    product_words = products.select(
        F.expr("ProductKey AS productid"),
        F.expr("CategoryName AS known_category"),
        _explode_name_words(),
    )
    by_product = adaptive_skew_join(
        product_words, model.words, ["word"], "left"
    ).groupBy("productid", "known_category")
    candidates = model.categories.select(F.collect_list(F.struct("*"))).scalar()
    scoring_input = by_product.agg(
        F.collect_list("counts").alias("evidence")
    ).withColumn("options", candidates)
    best_category = F.array_min(F.transform("options", score_category))["category"]
    return scoring_input.select(
        "productid", "known_category", best_category.alias("predicted_category")
    )


def _explode_name_words() -> Column:
    """Tokenise ``ProductName`` and explode it into one row per distinct word."""
    name = F.lower(F.concat_ws(" ", F.lit(_MARKER), "ProductName"))
    words = F.regexp_extract_all(
        name, F.lit(rf"^{_MARKER}|[\p{{L}}\p{{M}}\p{{Nd}}]+"), 0
    )
    return F.explode(F.array_distinct(words)).alias("word")
