"""Score documents with a hierarchical Pitman-Yor bigram model trained on the corpus itself.

No words or bigrams are pruned, so the model grows with the corpus and is never collected on one machine. Bigrams are
hash-partitioned into buckets on both words, which spreads even the most frequent context across buckets. Words are
hash-partitioned too.

"Customers", "tables" and "dishes" are Chinese restaurant process terms; a dish is the word that follows a context.
Each Gibbs sweep is one round trip: bigram buckets send their table counts by word, word buckets resample the root and
return the parent weights, and bigram buckets resample their table counts. A token's probability is the mean of its
predictive probabilities over the last few sweeps.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, blocks
from tallyhouse.llm.arrays import Words
from tallyhouse.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    BlockGroup,
    Parcels,
    filter_by_topic,
    hash_to_bucket,
    map_block_groups,
    map_blocks,
)
from tallyhouse.llm.corpus import select_id_and_text
from tallyhouse.llm.pitman_yor import PitmanYorParams
from tallyhouse.storage.scratch import materialize_large

_END_OF_TEXT = 0
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "perplexity double, token_scores array<double>, copies long"
)


@dataclass(frozen=True)
class SamplerConfig:
    """Hyperparameters for both model levels, and the number of burn-in and sampling sweeps."""

    contexts: PitmanYorParams = PitmanYorParams(discount=0.9, strength=50.0)
    root: PitmanYorParams = PitmanYorParams(discount=0.75, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0


def score_documents(
    documents: DataFrame,
    learn_from: Column,
    sampler: SamplerConfig = SamplerConfig(),
    parcel_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents matching ``learn_from``, then score all documents.

    Tokens are the ASCII-lowercased words plus one end-of-text token; a null or empty text has only that token. Each
    row yields ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    (log10 probability under an add-one unigram model), the model's ``score`` (log10 probability), its ``perplexity``
    and the ``token_scores`` that sum to the score. All out-of-vocabulary words are treated as a single word.

    Rows whose condition is null are held out. IDs may be null or duplicated, every duplicate row is counted, and other
    columns are ignored. With no training data all scores are 0, and empty input produces an empty result.
    Texts are never truncated.
    """
    if sampler.samples < 1:
        raise ValueError("At least one sample is needed")
    batches = Parcels.deal(
        select_id_and_text(
            documents, F.coalesce(learn_from, F.lit(False)).alias("learn")
        ),
        parcel_bytes,
    )
    layout = _BucketLayout(batches.count)
    word_ids = map_block_groups(layout.number_words, batches.send(layout.send_words))
    encoded = materialize_large(batches.send(layout.encode, word_ids))
    bigram_counts = materialize_large(
        map_block_groups(
            layout.count_pairs, map_blocks(layout.send_training_pairs, encoded)
        )
    )
    bigrams = filter_by_topic(bigram_counts, "pairs")
    samples = list(_run_gibbs_sweeps(sampler, layout, bigram_counts))[
        -sampler.samples :
    ]

    scorer = _Scorer(
        sampler, layout, {sample.number: sample.counts for sample in samples}
    )
    bigram_requests = map_blocks(scorer.send_pairs, encoded)
    bigram_responses = map_block_groups(
        scorer.answer_pairs,
        bigram_requests,
        bigrams,
        *(sample.seating for sample in samples),
    )
    word_requests = map_blocks(scorer.send_words, encoded)
    word_responses = map_block_groups(
        scorer.answer_words, word_requests, *(sample.root for sample in samples)
    )
    scores = blocks.finish(
        scorer.score,
        _SCORES_SCHEMA,
        encoded,
        materialize_large(bigram_responses),
        word_responses,
    )
    return blocks.expand_duplicates(scores)


class _Encoded(NamedTuple):
    """A tokenized batch of documents. Each token is an index into ``words``, which holds corpus-wide word IDs."""

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    copies: np.ndarray
    learn: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, group: BlockGroup) -> "_Encoded":
        return cls(*group.read("encoded", len(cls._fields)))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context and next word of each distinct bigram, and each token's bigram index.

        The end-of-text token is the context for the first token of the next text.
        """
        contexts = np.roll(self.tokens, 1)
        unique_indices, token_to_bigram = arrays.factorize(
            _bigram_keys(contexts, self.tokens)
        )
        return contexts[unique_indices], self.tokens[unique_indices], token_to_bigram


class _Bigrams(NamedTuple):
    """A bucket's bigrams, sorted by key. ``contexts`` and ``dishes`` (next words) are indices into ``words``."""

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    customers: np.ndarray


class _GibbsState(NamedTuple):
    """One sweep's context-level table counts, the root counts sampled from them, and the root totals."""

    number: int
    seating: DataFrame
    root: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class _BucketLayout:
    """Partitions words and bigrams into buckets. Word ID n is entry ``n // buckets`` of bucket ``n % buckets``."""

    buckets: int

    def send_words(self, batch: pa.Table, group: BlockGroup) -> Iterator[Blocks]:
        hashes = arrays.distinct(_hash_tokens(batch)[0])
        return group.send("words", hash_to_bucket(hashes, self.buckets), hashes)

    def number_words(self, group: BlockGroup) -> Iterator[Blocks]:
        return group.answer(
            "words",
            arrays.factorize(*group.read("words", 1))[1] * self.buckets + group.address,
        )

    def encode(self, batch: pa.Table, group: BlockGroup) -> Iterator[Blocks]:
        hashes, lengths = _hash_tokens(batch)
        unique_indices, tokens = arrays.factorize(hashes)
        (ids,) = group.answers(
            "words", hash_to_bucket(hashes[unique_indices], self.buckets), 1
        )
        sorted_indices, codes = arrays.factorize(ids)
        columns = [
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
            batch["copies"],
            batch["learn"],
        ]
        yield group.keep(
            "encoded",
            *(column.to_numpy() for column in columns),
            lengths,
            ids[sorted_indices],
            codes[tokens],
        )

    def send_training_pairs(self, group: BlockGroup) -> Iterator[Blocks]:
        batch = _Encoded.read(group)
        contexts, next_words, token_to_bigram = batch.pairs()
        counts = _sum_by_index(
            token_to_bigram, np.repeat(batch.copies * batch.learn, batch.lengths)
        )
        contexts = batch.words[contexts[counts > 0]]
        next_words = batch.words[next_words[counts > 0]]
        return group.send(
            "counts",
            self.pair_bucket(contexts, next_words),
            contexts,
            next_words,
            counts[counts > 0],
        )

    def count_pairs(self, group: BlockGroup) -> Iterator[Blocks]:
        """Aggregate a bucket's bigram counts and initialize each table count between 1 and the bigram's count."""
        contexts, next_words, counts = group.read("counts", 3)
        unique_indices, bigram_codes = arrays.factorize(
            _bigram_keys(contexts, next_words)
        )
        ids = np.concatenate([contexts[unique_indices], next_words[unique_indices]])
        sorted_indices, word_codes = arrays.factorize(ids)
        bigrams = _Bigrams(
            ids[sorted_indices],
            *np.split(word_codes, 2),
            _sum_by_index(bigram_codes, counts),
        )
        yield group.keep("pairs", *bigrams)
        yield from self.report_tables(
            group, bigrams, np.rint(bigrams.customers**0.8).astype(np.int64)
        )

    def report_tables(
        self, group: BlockGroup, bigrams: _Bigrams, tables: np.ndarray
    ) -> Iterator[Blocks]:
        """Send each word's customer and table counts as a context, and its table count as a next word, to its bucket."""
        aggregations = (
            (bigrams.contexts, bigrams.customers),
            (bigrams.contexts, tables),
            (bigrams.dishes, tables),
        )
        columns = [
            _sum_by_index(words, counts, len(bigrams.words))
            for words, counts in aggregations
        ]
        yield from group.send(
            "by word",
            bigrams.words % self.buckets,
            bigrams.words // self.buckets,
            *columns,
        )
        yield group.count("context tables", tables.sum())

    def pair_bucket(self, contexts: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        return hash_to_bucket(
            arrays.mix64(arrays.mix64(contexts) + next_words.astype(np.uint64)),
            self.buckets,
        )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep. ``counts`` holds the totals from the previous sweep."""

    sampler: SamplerConfig
    layout: _BucketLayout
    number: int
    counts: dict[str, int]

    def reseat_root(self, group: BlockGroup) -> Iterator[Blocks]:
        """Resample the root table counts, then sample each word's probability and its new-table weight as a context.

        The root has one customer per context-level table.
        """
        root = self.sampler.root
        rng = self._random(1, group.address)
        word_indices, *columns = group.read("by word", 4)
        customers, tables, root_customers = (
            _sum_by_index(word_indices, column) for column in columns
        )
        total_customers = self.counts["context tables"]
        total_tables = self.counts["root tables"]
        # The vocabulary size is unknown in the first sweep, so every word gets a single table.
        uniform = 1 / (self.counts["vocabulary"] + 1) if self.number else 0.0
        weight = root.draw_appetite(total_tables, self._random(0, 0)) * uniform
        root_tables = root.draw_tables(
            root_customers, np.full(len(customers), weight), rng
        )
        mean = np.clip(
            root.predict(
                root_customers, root_tables, total_customers, total_tables, uniform
            ),
            1e-18,
            1 - 1e-9,
        )
        precision = root.strength + total_customers
        draws = self.sampler.contexts.draw_appetite(tables, rng), rng.beta(
            mean * precision, (1 - mean) * precision
        )
        yield from group.answer(
            "by word",
            *(
                values.astype(np.float32).view(np.int32)[word_indices]
                for values in draws
            ),
        )
        yield group.keep(
            f"root {self.number}", customers, tables, root_customers, root_tables
        )
        yield group.count("tokens", customers.sum())
        yield group.count("vocabulary", np.count_nonzero(customers))
        yield group.count("root customers", root_customers.sum())
        yield group.count("root tables", root_tables.sum())

    def reseat_contexts(self, group: BlockGroup) -> Iterator[Blocks]:
        """Resample a bucket's bigram table counts and pass through the root step's output for this bucket."""
        bigrams = _Bigrams(*group.read("pairs", 4))
        responses = group.answers("by word", bigrams.words % self.layout.buckets, 2)
        new_table_weights, parent_probs = (
            bits.astype(np.int32).view(np.float32).astype(np.float64)
            for bits in responses
        )
        weight = new_table_weights[bigrams.contexts] * parent_probs[bigrams.dishes]
        tables = self.sampler.contexts.draw_tables(
            bigrams.customers, weight, self._random(2, group.address)
        )
        yield group.keep(f"seating {self.number + 1}", tables[bigrams.customers > 1])
        yield from self.layout.report_tables(group, bigrams, tables)
        yield group.keep_all_but("pairs", "by word")

    def _random(self, stream_id: int, bucket: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.sampler.seed, self.number, stream_id, bucket]
        )


@dataclass(frozen=True)
class _Scorer:
    """Looks up each batch's distinct bigrams and words and scores its tokens. ``samples`` maps sweeps to totals."""

    sampler: SamplerConfig
    layout: _BucketLayout
    samples: dict[int, dict[str, int]]

    def send_pairs(self, group: BlockGroup) -> Iterator[Blocks]:
        batch = _Encoded.read(group)
        contexts, next_words = (batch.words[indices] for indices in batch.pairs()[:2])
        return group.send(
            "pair lookup",
            self.layout.pair_bucket(contexts, next_words),
            contexts,
            next_words,
        )

    def answer_pairs(self, group: BlockGroup) -> Iterator[Blocks]:
        """Return each requested bigram's customer count and its table count summed over the samples.

        The sum is sufficient because predictions are linear in these counts.
        """
        bigrams = _Bigrams(*group.read("pairs", 4))
        tables = np.full(len(bigrams.customers), len(self.samples))
        tables[bigrams.customers > 1] = sum(
            group.read(f"seating {iteration}", 1)[0] for iteration in self.samples
        )
        known_keys = _bigram_keys(
            bigrams.words[bigrams.contexts], bigrams.words[bigrams.dishes]
        )
        indices = arrays.find(known_keys, _bigram_keys(*group.read("pair lookup", 2)))
        return group.answer(
            "pair lookup",
            np.append(bigrams.customers, 0)[indices],
            np.append(tables, 0)[indices],
        )

    def send_words(self, group: BlockGroup) -> Iterator[Blocks]:
        words = _Encoded.read(group).words
        return group.send(
            "word lookup", words % self.layout.buckets, words // self.layout.buckets
        )

    def answer_words(self, group: BlockGroup) -> Iterator[Blocks]:
        """Return each requested word's count, then its context table, root customer and root table counts per sample."""
        (word_indices,) = group.read("word lookup", 1)
        roots = [group.read(f"root {iteration}", 4) for iteration in self.samples]
        columns = [roots[0][0], *(column for root in roots for column in root[1:])]
        word_indices = np.minimum(word_indices, len(columns[0]))
        return group.answer(
            "word lookup", *(np.append(column, 0)[word_indices] for column in columns)
        )

    def score(self, group: BlockGroup) -> pa.Table:
        batch = _Encoded.read(group)
        n_samples = len(self.samples)
        contexts, next_words, token_to_bigram = batch.pairs()
        bigram_buckets = self.layout.pair_bucket(
            batch.words[contexts], batch.words[next_words]
        )
        bigram_customers, bigram_tables = group.answers(
            "pair lookup", bigram_buckets, 2
        )
        word_counts, *sample_stats = group.answers(
            "word lookup", batch.words % self.layout.buckets, 1 + 3 * n_samples
        )
        probability = np.zeros(len(contexts))
        for counts, (tables, *root_stats) in zip(
            self.samples.values(), batched(sample_stats, 3)
        ):
            train_tokens = counts["tokens"]
            vocab_size = counts["vocabulary"] + 1
            parent_probs = self.sampler.root.predict(
                *root_stats,
                counts["root customers"],
                counts["root tables"],
                1 / vocab_size,
            )
            context_stats = (
                bigram_customers,
                bigram_tables / n_samples,
                word_counts[contexts],
                tables[contexts],
            )
            probability += (
                self.sampler.contexts.predict(*context_stats, parent_probs[next_words])
                / n_samples
            )
        offsets = arrays.lengths_to_offsets(batch.lengths)
        token_scores = np.log10(probability)[token_to_bigram]
        score = np.add.reduceat(token_scores, offsets[:-1])
        return pa.table(
            {
                "doc_id": pa.array(batch.doc_ids, mask=batch.lacks_id > 0),
                "held_out": batch.learn == 0,
                "n_tokens": batch.lengths,
                "n_known": arrays.sum_segments(
                    (word_counts > 0)[batch.tokens], offsets
                ),
                "train_tokens": np.full(len(score), train_tokens),
                "base_score": np.add.reduceat(
                    np.log10((word_counts + 1) / (train_tokens + vocab_size))[
                        batch.tokens
                    ],
                    offsets[:-1],
                ),
                "score": score,
                "perplexity": 10 ** (-score / batch.lengths),
                "token_scores": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), token_scores
                ),
                "copies": batch.copies,
            }
        )


def _run_gibbs_sweeps(
    sampler: SamplerConfig, layout: _BucketLayout, bigram_counts: DataFrame
) -> Iterator[_GibbsState]:
    """Yield each state of the Markov chain, starting with the initial state.

    Each sweep is materialized, so a failure recomputes at most one sweep.
    """
    state = bigram_counts
    counts = blocks.totals(bigram_counts)
    last_iteration = sampler.burn_in + sampler.samples
    for iteration in range(last_iteration + 1):
        sweep = _GibbsSweep(sampler, layout, iteration, counts)
        context_tables = filter_by_topic(state, f"seating {iteration}")
        state = map_block_groups(sweep.reseat_root, filter_by_topic(state, "by word"))
        if iteration < last_iteration:
            state = materialize_large(
                map_block_groups(
                    sweep.reseat_contexts,
                    state,
                    filter_by_topic(bigram_counts, "pairs"),
                )
            )
        else:
            state = materialize_large(state.filter("topic != 'by word'"))
        counts = blocks.totals(state)
        yield _GibbsState(
            iteration,
            context_tables,
            filter_by_topic(state, f"root {iteration}"),
            counts,
        )


def _hash_tokens(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes in a batch and the token count of each text."""
    words = Words.of(pc.ascii_lower(batch["text"]))
    return np.insert(words.hashes, words.bounds[1:], _END_OF_TEXT), words.counts + 1


def _bigram_keys(contexts: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Pack each bigram into a 64-bit key.

    Keys are exact below four billion distinct words. Beyond that they are hashes, which need only be unique per bucket.
    """
    return (contexts << 32) + next_words


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(indices, values, min_length).astype(np.int64)
