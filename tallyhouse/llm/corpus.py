"""Shared helpers for corpus operators: table access, tokenization and row identity.

A documents table has an integer ``doc_id`` and a string ``text``. Both may be null or duplicated, so results are
joined back to their rows on id and text together, or on a materialized row id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import quoted
from tallyhouse.storage.scratch import materialize_large

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the tokens produced by ``words``."""
    return F.size(words(text)).cast("long")


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_columns``, to avoid column name collisions."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def document_key() -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of the text. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def id_hash_bucket(num_buckets: int) -> Column:
    """Bucket rows by the CRC-32 of ``doc_id`` as a string, so that any engine can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_buckets


def record(df: DataFrame) -> Column:
    """Pack all columns into a ``record`` struct to avoid collisions with an operator's intermediate columns."""
    return F.struct(*map(quoted, df.columns)).alias("record")


def materialize_records(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Materialize each row as a ``record`` struct with a unique ``row_id``, a ``content`` hash and ``extra_columns``.

    Sorting by content hash and then row id gives a total order that is deterministic except among identical rows.
    """
    packed_df = df.select(record(df), *extra_columns)
    content_hash = F.xxhash64(F.col("record").cast("string"))
    return materialize_large(
        packed_df.withColumns(
            {"row_id": F.monotonically_increasing_id(), "content": content_hash}
        )
    )


def unpack_records(df: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the ``record`` struct and append ``result_columns``, replacing any fields with the same names."""
    passthrough_columns = [
        name
        for name in df.schema["record"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("record")[name].alias(name) for name in passthrough_columns),
        *result_columns,
    )
