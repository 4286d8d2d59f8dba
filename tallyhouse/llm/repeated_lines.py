"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import document_key, record, text_or_empty, unpack_records
from tallyhouse.llm.edit_join import line_id
from tallyhouse.llm.expressions import count_below, let
from tallyhouse.llm.relative_edit_join import find_similar_lines_relative
from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.storage.scratch import materialize_large

_WHITESPACE = " \t\r\f\v"


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = 20, percent: int = 5
) -> DataFrame:
    """Remove each line that matches an earlier input line, in the same document or another.

    Two lines match if their edit distance is at most ``max_edits`` or ``percent`` of the longer line's length,
    whichever is larger: a line may be a whole paragraph, in which replacing one word costs several edits.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines are kept. Lines shorter than
    ``min_chars`` must match exactly, since two edits can turn one short word into another.

    Replaces ``text`` and adds or replaces ``n_lines``; ``n_links``, the number of distinct near duplicates summed over
    the document's lines; and ``removed``, which lists each removed ``line`` (zero-based) with its earliest match as
    ``of_doc_id``, ``of_line`` and ``edits``. Other columns pass through. A null text stays null and has no lines.
    Documents are ordered by id, nulls last, then by text hash; duplicate rows count as one document and get the same
    result. Lines are compared in full regardless of length. Empty input produces empty output.
    """
    raw_lines = documents.select(
        document_key().alias("key"), text_or_empty().alias("text")
    )
    raw_lines = raw_lines.select(
        "key", F.posexplode(_split_lines(F.col("text"))).alias("number", "line")
    )
    lines = raw_lines.withColumn("line", _trim_line(F.col("line"))).filter("line != ''")
    occurrences = materialize_large(
        lines.select("key", "number", line_id(F.col("line")).alias("id"))
    )
    similar_pairs = find_similar_lines_relative(
        lines.filter(F.length("line") >= min_chars), max_edits, percent
    )

    removed_entry = F.struct(
        F.col("number").alias("line"),
        F.col("earliest.place.key.doc_id").alias("of_doc_id"),
        F.col("earliest.place.number").alias("of_line"),
        F.col("earliest.edits").alias("edits"),
    )
    matches = (
        adaptive_skew_join(
            occurrences, _find_recurring_lines(occurrences, similar_pairs), ["id"]
        )
        .drop("id")
        .distinct()
    )
    per_document = matches.groupBy("key").agg(
        F.sum("n_links").alias("n_links"),
        F.sort_array(
            F.collect_list(F.when(_place() != F.col("earliest.place"), removed_entry))
        ).alias("removed"),
    )
    records = documents.select(document_key().alias("key"), record(documents))
    records = records.join(materialize_large(per_document), "key", "left")
    text = F.col("record.text").cast("string")
    removed = F.coalesce("removed", F.array())
    output_columns = {
        "text": F.when(
            F.size(removed) > 0, _drop_lines(text, removed["line"])
        ).otherwise(text),
        "n_lines": F.coalesce(F.array_size(_split_lines(text)), F.lit(0)).cast("long"),
        "n_links": F.coalesce("n_links", F.lit(0)),
        "removed": removed,
    }
    return unpack_records(records.withColumns(output_columns), *output_columns)


def _find_recurring_lines(
    occurrences: DataFrame, similar_pairs: DataFrame
) -> DataFrame:
    """Return ``n_links`` and the ``earliest`` match, itself included, per line ``id`` with an exact or near duplicate."""
    line_stats = occurrences.groupBy("id").agg(
        F.min(_place()).alias("place"), F.count("*").alias("copies")
    )
    symmetric_pairs = similar_pairs.selectExpr(
        "stack(2, `left`, `right`, `right`, `left`) AS (id, partner)", "edits"
    )
    matches = symmetric_pairs.join(line_stats, "id").selectExpr(
        "partner AS id", "struct(place, edits) AS offer"
    )
    match_stats = matches.groupBy("id").agg(
        F.min("offer").alias("offer"), F.count("*").alias("n_links")
    )
    recurring = line_stats.join(match_stats, "id", "left").filter(
        "copies > 1 OR n_links > 0"
    )
    return recurring.selectExpr(
        "id",
        "coalesce(n_links, 0) AS n_links",
        "least(struct(place, 0 AS edits), offer) AS earliest",
    )


def _place() -> Column:
    return F.struct(F.col("key.doc_id").isNull().alias("has_no_id"), "key", "number")


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. Spark's ``btrim`` scans the whole line, so it is called only when needed."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return F.when(is_padded, F.btrim(line, F.lit(_WHITESPACE))).otherwise(line)


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from the text. ``line_numbers`` must be sorted in ascending order."""

    def filter_lines(to_drop: Column) -> Column:
        return F.filter(
            _split_lines(text),
            lambda _, i: ~F.get(to_drop, count_below(to_drop, i)).eqNullSafe(i),
        )

    return F.array_join(let(line_numbers, filter_lines), "\n")
