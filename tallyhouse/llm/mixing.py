"""Mix the sources of a corpus to target weights using weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is its source's cumulative word count
divided by the source's target. Merging all queues by finish time keeps every prefix of the mix in proportion, and the
mix is cut off at the budget.

Sizes are in words. Documents without words, including null texts, are never selected. A null source is treated as a
separate source, and null IDs and duplicate rows are treated as ordinary documents. Empty input produces an empty mix.
Result columns replace input columns of the same name. Documents are never truncated, and ties in finish time are
broken by the shuffled order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    materialize_records,
    text_or_empty,
    unpack_records,
    word_count,
)
from tallyhouse.operators.ranking import (
    add_row_numbers,
    add_running_total_per_group,
    add_running_totals,
)
from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.storage.scratch import materialize


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``."""

    records: DataFrame
    targets: DataFrame
    served: DataFrame

    def documents(self) -> DataFrame:
        """Return each input row, unchanged, once for every time it was selected."""
        return unpack_records(self.records.join(self.served, "row_id"))

    def stream(self) -> DataFrame:
        """Return the selected rows with their zero-based ``epoch`` and ``position`` in the mix."""
        return unpack_records(
            self.records.join(self.served, "row_id"), "epoch", "position"
        )

    def usage(self) -> DataFrame:
        """Return every input row with its ``size``, its source's ``source_size`` and ``target``, and words ``taken``."""
        selection_counts = self.served.groupBy("row_id").agg(
            F.count("*").alias("times")
        )
        usage_df = adaptive_skew_join(
            self.records.join(selection_counts, "row_id", "left"),
            self.targets,
            ["queue"],
        )
        usage_df = usage_df.withColumn(
            "taken", F.coalesce("times", F.lit(0)) * F.col("size")
        )
        return unpack_records(usage_df, "size", "source_size", "target", "taken")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    size: Column | None = None,
) -> MixResult:
    """Fill a budget of ``budget_share`` times the corpus size, selecting each document at most ``max_epochs`` times.

    ``weights`` has the columns ``source`` and ``weight``; sources without a positive weight are excluded. A source's
    shortfall is redistributed among the others by weight. ``size`` overrides the word count of ``text``.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    records = materialize_records(
        documents,
        _null_safe_source_key(),
        size.alias("size"),
        F.col("doc_id").cast("long").alias("doc_id"),
    )
    source_sizes = records.groupBy("queue").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(source_sizes.join(source_weights, "queue", "left"))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = materialize(_allocate_budget(sources, budget, max_epochs))

    candidates = (
        records.filter("size > 0")
        .drop("record")
        .withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
    )
    candidates = candidates.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    sort_keys = ["epoch", "draw", "content", "row_id"]
    queued = add_running_total_per_group(
        candidates, "queue", sort_keys, "words_so_far", F.col("size")
    )
    scheduled = adaptive_skew_join(queued, targets.filter("target > 0"), ["queue"])
    scheduled = scheduled.select(
        (F.col("words_so_far") / F.col("target")).alias("finish"), "size", *sort_keys
    )
    merged = add_running_totals(
        scheduled,
        ["finish", *sort_keys],
        {"spent": F.col("size"), "position": F.lit(1)},
    )
    selected = merged.filter(F.col("spent") <= budget).selectExpr(
        "row_id", "epoch", "position - 1 AS position"
    )
    return MixResult(records, targets, selected)


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to the sources round-robin, in code point order with nulls last."""
    numbered = add_row_numbers(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("number") - 1) % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("queue")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate ``min(capacity, level * weight)`` to each source, at the water-filling level that exhausts the budget.

    Sources saturate in order of capacity per unit weight. Assuming that only the first i are saturated gives a lower
    bound on the level, which is exact for the correct i. The level is therefore the maximum of these bounds.
    """
    capacity = F.col("source_size") * max_epochs
    weighted = sources.filter("weight IS NOT NULL")
    running_totals = add_running_totals(
        weighted,
        [capacity / F.col("weight"), "queue"],
        {"full": capacity, "weights": F.col("weight")},
    )
    remaining_budget = budget - (F.col("full") - capacity)
    remaining_weight = F.col("weights_overall") - F.col("weights") + F.col("weight")
    level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(capacity.cast("double"), F.coalesce("weight", F.lit(0.0)) * level)
    return sources.select("queue", "source_size", target.alias("target"))
