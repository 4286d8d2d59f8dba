"""Preprocess raw documents into training shards.

Run it as ``spark-submit corpus_pipeline.py CORPUS OUTPUT``. The corpus directory contains the tables ``documents``,
``labels`` and ``benchmark``; the output directory must not already exist.

Each stage takes the previous stage's output and preserves all of its columns. The last stage adds ``shard`` and
``slot``, overwriting any existing columns with those names. All columns are nullable, and empty input produces empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.contamination import drop_contaminated
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import SHARDS, SOURCE_WEIGHTS, toxicity_model
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import build_session
from tallyhouse.storage.scratch import materialize_large


def without_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the corpus labels. Null text scores as empty; duplicates score equally."""
    return drop_toxic(docs, toxicity_model(spark, corpus_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Keep all texts with no words."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the corpus's benchmark. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, corpus_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Resample sources (including null) to their weights, using each row at most twice. Drop texts with no words."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def sharded(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Assign each row a shard by id (including null ids) and a unique slot, even for duplicate rows."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each stage's output as Parquet in the shared scratch directory."""
    docs = read_table(spark, corpus_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_large(stage(spark, docs, corpus_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.corpus), arguments.output)
