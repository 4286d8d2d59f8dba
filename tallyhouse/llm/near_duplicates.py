"""Group near-duplicate documents by word shingle similarity, using HyperMinHash.

1. Sketch every text. Texts with identical shingle sets collapse into one node.
2. Nodes that share an LSH band join the candidate group of that band's first node, its leader.
3. Split candidate groups into blocks of bounded size. Within a block, a pair is verified on its full shingle sets if it
   passes the sketch estimate and is not already connected. Each task emits only the edges of a spanning forest.
4. At this point, a multi-block group is mostly one connected component. Nodes outside it (strays) are compared with
   all other nodes in the group, two blocks at a time, so no edge is missed and the main component is never compared
   with itself.
5. Many strays indicate texts that share a template and little else. Such groups are first split by prefix filtering
   on their rarest shingles, which also preserves every edge.

Texts without words, including nulls, match nothing. Rows with a null or duplicate ID are treated as ordinary documents,
with null IDs sorting last; identical rows count as duplicates. Empty input produces an empty result. Texts are never
truncated, and the similarity threshold is inclusive.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, hyperminhash
from tallyhouse.llm.corpus import (
    document_key,
    select_id_and_text,
    record,
    unpack_records,
)
from tallyhouse.llm.hyperminhash import REGISTERS, ShingleSets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.skew import repartition_for_fan_out, adaptive_skew_join
from tallyhouse.storage.scratch import materialize, materialize_large

BLOCK_DOCUMENTS = 1_000

# A document occupies one block slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 1_000
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def group_near_duplicates(
    documents: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``, and group them.

    For every row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its group) and ``kept``
    (true for the first row of each group). Other columns are ignored.
    """
    return _build_duplicate_groups(
        documents, _JaccardMatcher(percent, shingle_words), block_documents
    ).drop("key")


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return the one row per group that ``group_near_duplicates`` marks as ``kept``, with all columns unchanged."""
    representatives = _build_duplicate_groups(
        documents, _JaccardMatcher(percent, shingle_words), BLOCK_DOCUMENTS
    ).filter("kept")
    keyed = documents.select(document_key().alias("key"), record(documents))
    deduplicated = top_n_per_group(
        keyed, ["key"], [F.xxhash64(F.col("record").cast("string"))], 1, "copy"
    )
    return unpack_records(deduplicated.join(representatives, "key", "semi"))


@dataclass(frozen=True)
class _JaccardMatcher:
    """The Jaccard threshold and shingle size, and the Arrow batch operations that depend on them."""

    percent: int
    shingle_words: int

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            sets = ShingleSets.of(chunk["text"], self.shingle_words)
            registers = arrays.from_byte_buffers(
                sets.registers(), 2 * REGISTERS * np.arange(chunk.num_rows + 1)
            )
            columns = [chunk["key"], sets.sizes, *sets.digests(), registers]
            yield pa.record_batch(
                columns, names=["key", "n_shingles", *_DIGEST_COLUMNS, "registers"]
            )

    def band(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hyperminhash.compute_band_keys(
                _decode_registers(batch), self.percent / 100
            )
            yield pa.record_batch(
                {
                    "band": keys.ravel(),
                    "row_id": np.repeat(batch["row_id"], keys.shape[1]),
                }
            )

    def shingle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            sets = ShingleSets.of(chunk["text"], self.shingle_words)
            yield pa.record_batch(
                {
                    "shingle": sets.hashes.view(np.int64),
                    "node": np.repeat(chunk["node"], sets.sizes),
                }
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges between the component labels of matching nodes, within a tile's one block or across its two."""
        labels = tile["label"].to_numpy().copy()
        candidates = dict(self._candidates(tile, labels))
        edges = []
        if candidates:
            overlap = _ShingleOverlap(
                tile["text"],
                np.concatenate([list(candidates), *candidates.values()]),
                self,
            )
            for probe, others in candidates.items():
                others = others[labels[others] != labels[probe]]
                matched_labels = (
                    set(labels[others[overlap.suffices(probe, others)]].tolist())
                    if len(others)
                    else ()
                )
                if matched_labels:
                    edges += [(label, labels[probe]) for label in matched_labels]
                    labels[np.isin(labels, list(matched_labels))] = labels[probe]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T),
            names=["node", "neighbour"],
        )

    def _candidates(
        self, tile: pa.Table, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        first = tile["first"][0].as_py()
        second = tile["second"][0].as_py()
        registers = _decode_registers(tile)
        sizes = tile["n_shingles"].to_numpy()
        block = tile["block"].to_numpy()
        targets = np.flatnonzero(block == second)
        for probe in np.flatnonzero(block == first):
            others = targets[targets > probe] if first == second else targets
            size = sizes[probe]
            passes_size_filter = 100 * np.minimum(
                sizes[others], size
            ) >= self.percent * np.maximum(sizes[others], size)
            others = others[passes_size_filter & (labels[others] != labels[probe])]
            if len(others):
                sketches = registers[probe], size, registers[others], sizes[others]
                others = others[
                    hyperminhash.select_candidates(self.percent / 100, *sketches)
                ]
            if len(others):
                yield probe, others


class _ShingleOverlap:
    """Computes exact intersections between the full shingle sets of selected rows in a tile."""

    def __init__(
        self, texts: pa.ChunkedArray, rows: np.ndarray, matcher: _JaccardMatcher
    ) -> None:
        self.rows = arrays.distinct(rows)
        self.percent = matcher.percent
        sets = ShingleSets.of(texts.take(self.rows), matcher.shingle_words)
        unique_indices, self.shingles = arrays.factorize(sets.hashes)
        self.bounds = sets.bounds
        self.sizes = sets.sizes
        self.holder = np.full(len(unique_indices), -1)

    def suffices(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        probe = np.searchsorted(self.rows, row)
        others = np.searchsorted(self.rows, other_rows)
        self.holder[self.shingles[self.bounds[probe] : self.bounds[probe + 1]]] = probe
        other_shingles = self.shingles[
            arrays.concat_ranges(self.bounds[others], self.sizes[others])
        ]
        intersection = arrays.sum_segments(
            self.holder[other_shingles] == probe,
            arrays.lengths_to_offsets(self.sizes[others]),
        )
        return 100 * intersection >= self.percent * (
            self.sizes[probe] + self.sizes[others] - intersection
        )


def _build_duplicate_groups(
    documents: DataFrame, matcher: _JaccardMatcher, block_documents: int
) -> DataFrame:
    texts = select_id_and_text(documents, document_key().alias("key")).drop("doc_id")
    schema = "key struct<doc_id long, text_hash long>, n_shingles long, digest_high long, digest_low long"
    sketches = texts.mapInArrow(matcher.sketch, f"{schema}, registers binary")
    sketches = materialize_large(
        sketches.withColumn("row_id", F.monotonically_increasing_id())
    )
    non_empty = sketches.filter("n_shingles > 0")
    node_by_digest = non_empty.groupBy(_DIGEST_COLUMNS).agg(
        F.min("row_id").alias("node")
    )
    rows = adaptive_skew_join(
        sketches.drop("registers"), node_by_digest, _DIGEST_COLUMNS, "left"
    )
    rows = materialize_large(
        rows.select(
            "row_id", "key", "n_shingles", F.coalesce("node", "row_id").alias("node")
        )
    )

    members = materialize_large(_build_candidate_groups(non_empty, rows, matcher))
    candidate_sketches = non_empty.withColumnRenamed("row_id", "node").join(
        members, "node", "semi"
    )
    nodes = candidate_sketches.join(texts, "key").select("node", "registers", "text")
    nodes = materialize_large(nodes.dropDuplicates(["node"]))
    rows = _with_component_labels(
        rows, _find_components(members, nodes, matcher, block_documents)
    )

    first_row = F.min(
        F.struct(F.col("key.doc_id").isNull().alias("has_no_id"), "key", "row_id")
    ).alias("first")
    return adaptive_skew_join(
        rows, rows.groupBy("label").agg(first_row), ["label"]
    ).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.key.doc_id AS component_id",
        "row_id = first.row_id AS kept",
        "key",
    )


def _build_candidate_groups(
    sketches: DataFrame, rows: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Pair each ``leader`` with itself and every other ``node`` in the LSH bands that it leads."""
    bands = sketches.select("row_id", "registers").mapInArrow(
        matcher.band, "band long, row_id long"
    )
    shared_bands = (
        bands.groupBy("band")
        .agg(F.min("row_id").alias("leader"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    candidates = (
        adaptive_skew_join(bands, shared_bands, ["band"])
        .filter("row_id != leader")
        .select("leader", "row_id")
        .distinct()
    )
    pairs = candidates.join(rows, "row_id").filter("node != leader")
    members = pairs.select(
        "leader", F.explode(F.array("leader", "node")).alias("node")
    ).distinct()
    return members.join(rows.selectExpr("row_id AS node", "n_shingles"), "node")


def _find_components(
    members: DataFrame, nodes: DataFrame, matcher: _JaccardMatcher, block_documents: int
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a node with a smaller ID."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_keys = ["leader", "first", "second"]
        tile_nodes = adaptive_skew_join(
            tiles.select(*tile_keys, "block", "node", "label", "n_shingles"),
            nodes,
            ["node"],
        )
        grouped = repartition_for_fan_out(tile_nodes, *tile_keys).groupBy(tile_keys)
        edges = grouped.applyInArrow(
            lambda rows: matcher.link(rows), "node long, neighbour long"
        )
        return materialize_large(edges.distinct())

    members = members.withColumn(
        "places", F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)
    )
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("places") / block_documents).alias("blocks")
    )
    members = materialize(adaptive_skew_join(members, block_counts, ["leader"]))
    roots = connected_components(find_edges(_build_diagonal_tiles(members)))
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return roots
    unresolved = materialize(
        _select_unresolved_groups(
            _with_component_labels(multi_block_members, roots).drop("blocks"),
            block_documents,
        )
    )
    templated = unresolved.filter("stray_blocks > 1")
    if not templated.isEmpty():
        regrouped = _select_unresolved_groups(
            _regroup_by_prefix_filter(templated, nodes, matcher), block_documents
        )
        unresolved = unresolved.filter("stray_blocks = 1").unionByName(regrouped)
    new_edges = find_edges(_pairs_of_blocks(unresolved))
    return (
        roots if new_edges.isEmpty() else connected_components(new_edges.union(roots))
    )


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the leader to each so that a large duplicate group stays connected."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("node") == F.col("leader"), all_blocks).otherwise(
        F.array(_assign_block("blocks"))
    )
    assigned = members.withColumn("block", F.explode(blocks))
    return assigned.withColumns(
        {"first": F.col("block"), "second": F.col("block"), "label": F.col("node")}
    )


def _select_unresolved_groups(members: DataFrame, block_documents: int) -> DataFrame:
    """Return members of groups that have nodes outside their ``main`` component, with main and stray block counts."""
    components = members.groupBy("leader", "label").agg(F.sum("places").alias("places"))
    group_stats = components.groupBy("leader").agg(
        F.max(F.struct("places", "label"))["label"].alias("main"),
        F.ceil(F.max("places") / block_documents).alias("main_blocks"),
        F.ceil((F.sum("places") - F.max("places")) / block_documents).alias(
            "stray_blocks"
        ),
    )
    return adaptive_skew_join(
        members, group_stats.filter("stray_blocks > 0"), ["leader"]
    )


def _regroup_by_prefix_filter(
    members: DataFrame, nodes: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Build new candidate groups that cover every edge among these nodes, by prefix filtering (Xiao et al., 2008).

    With shingles sorted from rare to common, the entire overlap of two matching nodes lies at or after their first
    shared shingle. So only a prefix of each list can produce a match, and that prefix is shorter for the smaller node.
    """
    distinct_members = materialize(
        members.select("node", "label", "n_shingles", "places").distinct()
    )
    percent = matcher.percent
    texts = nodes.join(distinct_members, "node", "semi").select("node", "text")
    shingles = materialize_large(
        texts.mapInArrow(matcher.shingle, "shingle long, node long")
    )
    shared_shingles = adaptive_skew_join(
        shingles, shingles.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    prefixes = shared_shingles.withColumn("ahead", suffix_length.cast("long")).join(
        distinct_members, "node"
    )
    prefixes = materialize_large(
        prefixes.filter(f"100 * ahead >= {percent:d} * n_shingles")
    )
    groups = prefixes.groupBy("shingle").agg(
        F.min("node").alias("leader"),
        F.expr(
            f"min(label) < max(label) AND any({100 + percent:d} * ahead >= {2 * percent:d} * n_shingles) AS open"
        ),
    )
    regrouped = adaptive_skew_join(prefixes, groups.filter("open"), ["shingle"]).select(
        "leader", *distinct_members.columns
    )
    return materialize_large(regrouped.distinct())


def _pairs_of_blocks(members: DataFrame) -> DataFrame:
    """Build tiles that pair the nodes outside a group's main component with every node in the group."""
    is_stray = F.col("label") != F.col("main")
    stray_blocks = F.col("stray_blocks")
    block = F.when(is_stray, _assign_block("stray_blocks")).otherwise(
        stray_blocks + _assign_block("main_blocks")
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_stray, stray_blocks + F.col("main_blocks")).otherwise(stray_blocks)
        - 1,
    )
    paired = members.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    return paired.withColumns(
        {"first": F.least("block", "partner"), "second": F.greatest("block", "partner")}
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), F.col(block_count_col))


def _with_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        adaptive_skew_join(nodes, roots, ["node"], "left")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )


def _decode_registers(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        arrays.to_byte_buffers(rows["registers"])[0]
        .view(np.uint16)
        .reshape(-1, REGISTERS)
    )
