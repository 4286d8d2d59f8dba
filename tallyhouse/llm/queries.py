"""Queries that run each corpus operator on a folder of tables and report one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.contamination import flag_contamination
from tallyhouse.llm.corpus import (
    id_hash_bucket,
    read_table,
    text_or_empty,
    word_count,
    words,
)
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.personal_data import find_personal_data, fit_span_classifier
from tallyhouse.llm.repeated_lines import remove_repeated_lines
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.sharding import assign_shards, shard_for_key
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target, for a mix 150% the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = documents.select(
        "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    mix = mix_sources(
        doc_sizes, assign_cyclic_weights(documents, SOURCE_WEIGHTS), size=F.col("size")
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the shard count grew by one."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(doc_metadata, SHARDS).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), SHARDS + 1)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% five-word shingle similarity and flag the id to keep in each group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as part of 13-grams seen in an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.array_join(words(F.col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a model trained on six sevenths of the corpus."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), learn_from=id_hash_bucket(7) != 2
    )
    return scores.drop("token_scores")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels table, holding out a fifth of the ids for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(id_hash_bucket(5) != 0)
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    held_out = F.coalesce(id_hash_bucket(5) == 0, F.lit(True))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as comma-separated ``item:edits``."""
    flagged = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    items = F.array_join(
        F.transform(
            "matches", lambda match: F.concat_ws(":", match["item_id"], match["edits"])
        ),
        ",",
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        items.alias("items"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines removed for being within two edits or 5% of an earlier line, and hash the remaining text."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        F.size("removed").cast("long").alias("n_removed"),
        "n_links",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
        F.to_json("removed").alias("removed"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span.certain)
    return find_personal_data(documents, fit_span_classifier(documents)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
