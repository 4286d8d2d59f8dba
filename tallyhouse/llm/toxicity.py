"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). Each feature is the log-scaled rate of an n-gram per thousand
characters, so a word carries more weight in a short text than in a long one. Text is lowercased, and each run of
non-alphanumeric characters is collapsed to a single space.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import document_key, select_id_and_text, text_or_empty
from tallyhouse.storage.scratch import materialize_large

NGRAM_SIZES = (4, 5, 6)
HASH_BITS = 21
MAX_EXAMPLES = 30_000

# G-test critical value at p = 0.0001. N-grams below it are treated as having a log-count ratio of 0.
_SIGNIFICANCE_THRESHOLD = 15.1
# Cap per-document counts and require several toxic documents, so one document cannot mark an n-gram as toxic.
_MAX_TERM_COUNT = 4
_MIN_DOC_FREQUENCY = 3
_PRIOR_COUNT = 2.0
_PRIOR_CHARACTERS = 200
_L2_PENALTY = 0.3
_SPACE = ord(" ")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with ``weights`` for the n-gram hash ``slots``. All other slots have zero weight."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. The text must be non-null and is not truncated."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            slot_to_feature = _build_feature_index(self.slots)
            for texts in batches:
                logits = [np.zeros(0)]
                for chunk in arrays.split_batches([pa.record_batch({"text": texts})]):
                    doc_indices, features, rates = _compute_feature_rates(
                        chunk["text"], slot_to_feature
                    )
                    logits.append(
                        np.bincount(
                            doc_indices, rates * self.weights[features], chunk.num_rows
                        )
                        + self.bias
                    )
                yield pa.array(np.exp(-np.logaddexp(0, -np.concatenate(logits))))

        return toxicity(text)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train the classifier on a hash-based sample of at most ``max_examples`` labelled document ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Labels with a null in either column or no matching document are
    ignored, ids with conflicting labels count as toxic, and rows are deduplicated. If either class is missing, the
    model returns a constant score, which is below 0.5 unless all examples are toxic.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"]).join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") != 0).alias("toxic")
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    examples = select_id_and_text(documents, document_key().alias("key")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize_large(examples.dropDuplicates(["key"]).drop("key"))
    num_examples, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    slots, ratios = (
        _log_count_ratios(examples)
        if 0 < num_toxic < num_examples
        else (np.zeros(0, np.int64), np.zeros(0))
    )
    if not len(slots):
        return ToxicityModel(
            slots, ratios, math.log((num_toxic + 0.5) / (num_examples - num_toxic + 1))
        )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    vectors = examples.mapInArrow(
        partial(_build_feature_vectors, slots=slots, ratios=ratios), schema
    )
    estimator = LogisticRegression(
        regParam=_L2_PENALTY / num_examples,
        standardization=False,
        maxIter=100,
        tol=1e-4,
    )
    lr_model = estimator.fit(materialize_large(vectors))
    return ToxicityModel(
        slots, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with the toxicity probability (0 to 1), without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts are scored from the
    bias alone. Other columns pass through, including nulls, and empty input gives empty output. Text is not truncated.
    """
    return documents.withColumn("score", model.probability(text_or_empty()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``score_toxicity`` score is below ``threshold``, leaving all columns unchanged."""
    return documents.filter(model.probability(text_or_empty()) < threshold)


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots significantly associated with the label, and their toxic-to-clean log-count ratios."""
    counts = materialize_large(_count_ngrams(examples))
    total_toxic, total_clean = (
        total or 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    shares = {
        "toxic": total_toxic / (total_toxic + total_clean),
        "clean": total_clean / (total_toxic + total_clean),
    }
    slot_total = F.col("toxic") + F.col("clean")
    log_likelihood_ratio = sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (slot_total * share))
        for name, share in shares.items()
    )
    toxic_freq, clean_freq = (
        F.col(name) / share + _PRIOR_COUNT for name, share in shares.items()
    )
    is_significant = (2 * log_likelihood_ratio > _SIGNIFICANCE_THRESHOLD) & (
        (toxic_freq < clean_freq) | (F.col("texts") >= _MIN_DOC_FREQUENCY)
    )
    significant_slots = counts.filter(is_significant).select(
        "slot", F.log(toxic_freq / clean_freq).alias("ratio")
    )
    # Safe to collect: there is at most one row per slot, regardless of the number of examples.
    ratio_table = significant_slots.toArrow().sort_by("slot")
    return ratio_table["slot"].to_numpy(), ratio_table["ratio"].to_numpy()


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` occurrences per ``slot``, along with its toxic document frequency (``texts``)."""
    counts = examples.select("text", "toxic").mapInArrow(
        _count_partition_ngrams, "slot long, toxic long, clean long, texts long"
    )
    return counts.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate one partition for ``_count_ngrams``, so a frequent n-gram emits only one row per task."""
    toxic_counts, clean_counts, toxic_doc_counts = np.zeros((3, 2**HASH_BITS), np.int64)
    all_slots = np.arange(2**HASH_BITS, dtype=np.int32)
    for chunk in arrays.split_batches(batches, arrays.CHUNK_BYTES // 4):
        doc_indices, slots, counts, _ = _count_features(chunk["text"], all_slots)
        is_toxic = np.asarray(chunk["toxic"])[doc_indices]
        counts = np.minimum(counts, _MAX_TERM_COUNT)
        np.add.at(toxic_counts, slots[is_toxic], counts[is_toxic])
        np.add.at(clean_counts, slots[~is_toxic], counts[~is_toxic])
        np.add.at(toxic_doc_counts, slots[is_toxic], 1)
    seen = np.flatnonzero(toxic_counts + clean_counts)
    yield pa.record_batch(
        {
            "slot": seen,
            "toxic": toxic_counts[seen],
            "clean": clean_counts[seen],
            "texts": toxic_doc_counts[seen],
        }
    )


def _build_feature_vectors(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray, ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield batches of labels and scaled features, with the features in Spark's sparse vector layout."""
    slot_to_feature = _build_feature_index(slots)
    for chunk in arrays.split_batches(batches):
        doc_indices, features, rates = _compute_feature_rates(
            chunk["text"], slot_to_feature
        )
        offsets = np.searchsorted(doc_indices, np.arange(chunk.num_rows + 1)).astype(
            np.int32
        )
        fields = {
            "type": np.zeros(chunk.num_rows, np.int8),
            "size": np.full(chunk.num_rows, len(slots), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, rates * ratios[features]),
        }
        vectors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        yield pa.record_batch(
            {"label": chunk["toxic"].cast(pa.float64()), "features": vectors}
        )


def _build_feature_index(slots: np.ndarray) -> np.ndarray:
    slot_to_feature = np.full(2**HASH_BITS, -1, np.int32)
    slot_to_feature[slots] = np.arange(len(slots))
    return slot_to_feature


def _compute_feature_rates(
    texts: pa.Array, slot_to_feature: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document and feature indices from ``_count_features``, with log-scaled rates instead of counts."""
    doc_indices, features, counts, lengths = _count_features(texts, slot_to_feature)
    return (
        doc_indices,
        features,
        np.log1p(1000 * counts / (lengths[doc_indices] + _PRIOR_CHARACTERS)),
    )


def _count_features(
    texts: pa.Array, slot_to_feature: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted sparse counts (document indices, feature indices, counts) and each normalised text's length."""
    code_points, offsets = _normalize_code_points(texts)
    is_feature, key_arrays = slot_to_feature >= 0, []
    for size, slots in _hash_ngrams(code_points):
        starts = np.flatnonzero(is_feature[slots])
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        key_arrays.append(
            ((doc_indices << HASH_BITS) + slot_to_feature[slots[starts]])[
                starts + size <= offsets[doc_indices + 1]
            ]
        )
    keys = np.sort(np.concatenate(key_arrays))
    run_starts = np.flatnonzero(arrays.is_run_start(keys))
    return (
        *np.divmod(keys[run_starts], 2**HASH_BITS),
        np.diff(run_starts, append=len(keys)),
        np.diff(offsets),
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalised code points of the space-padded texts, and the text boundary offsets."""
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = arrays.lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    code_points = _build_char_folding_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the hash slot of the n-gram starting at each position."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    hashes = code_points * multiplier
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = hashes[:-1]
        hashes += code_points[size - 1 :]
        hashes *= multiplier
        if size in NGRAM_SIZES:
            yield size, (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)


@cache
def _build_char_folding_table() -> np.ndarray:
    """Build the code point normalisation table. Code points outside the BMP, such as emoji, are unchanged."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x10000] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, range(0x10000))
    ]
    return table
