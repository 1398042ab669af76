"""Near-duplicate removal with SetSketch: LSH banding, likelihood-based filtering and exact Jaccard verification.

Identical shingle sets are deduplicated into one *node*, and nodes with the same band key share a *bucket*. Only the
connected components are needed, so buckets avoid an all-pairs comparison. Members are compared with a few *pivots*,
which are then removed from the bucket, and a bucket is resolved once its remaining members are in one component. A
cluster of near-duplicates therefore costs about one comparison per member.

Large buckets that remain unresolved hold texts that are similar but below the threshold, such as pages built from one
template. Their members are rebucketed by their rarest shingles (an exact prefix filter) and compared with a growing
number of pivots.

Candidate pairs are never emitted as rows. Nodes are partitioned into blocks, and each task processes a *tile*: the
nodes from two blocks that need to be compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize, materialize_and_clean_up
from tillhouse.llm.arrays import (
    to_list_array,
    distinct_per_row,
    unpack_list_array,
    map_slices,
    mix64,
    split_by_size,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    unpack_string_array,
)
from tillhouse.llm.corpus import DOCUMENT_KEY, select_keyed_texts, join_findings
from tillhouse.llm.setsketch import JointLikelihood, SetSketch
from tillhouse.llm.words import split_words
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    broadcast_if_small,
    lookup,
    materialize_for_join,
    salted_lookup,
)
from tillhouse.operators.ranking import with_rank

# Unresolved buckets with more members than this are split by prefix filtering on rare shingles.
CROWD = 16
# The first pass uses one pivot per bucket. The second uses all members in about this many blocks, and each later pass
# multiplies the block count by this factor.
GROWTH = 16
# Block size limits. A task holds at most two blocks.
BLOCK_NODES = 2048
BLOCK_SHINGLES = 2**20
_PAIRS_AT_ONCE = 2**14


@dataclass(frozen=True)
class LinkConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    With 42 bands of six registers, the probability that a pair shares no bucket is 3 in a million at 80% similarity
    and 2 in a billion at 85%. The likelihood filter has a false negative rate of about ``exp(-evidence)``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch: SetSketch = SetSketch()
    band_size: int = 6
    evidence: float = 18.0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.band_size <= self.sketch.size
        ):
            raise ValueError(
                "Shingles cannot be empty, the share lies between 1 and 100, and a band fits the sketch."
            )


def duplicate_components(
    documents: DataFrame, linking: LinkConfig = LinkConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Texts are split on whitespace, ASCII letters
    are case-insensitive, and shingles are compared by 64-bit hash. A text shorter than a shingle counts as one shingle,
    and long texts are never truncated. Null texts and texts without words are never linked.

    Each input row produces one output row, even if its id is null or duplicated: all rows with the smallest id are
    kept, and a null id is kept only if its component has no other id. Extra columns are ignored regardless of their
    names, and empty input produces empty output.
    """
    keyed_texts = select_keyed_texts(documents)
    schema = "doc_id BIGINT, text_key BIGINT, n_shingles BIGINT, digest BINARY, registers BINARY"
    sketches = materialize(
        map_slices(keyed_texts, partial(_sketch_batch, linking), schema)
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(
            F.min(F.struct(F.isnull("doc_id"), *DOCUMENT_KEY)).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    labels = materialize_and_clean_up(
        documents.sparkSession, lambda: _find_components(keyed_texts, nodes, linking)
    )

    clustered = lookup(nodes, broadcast_if_small(labels), ["node"]).filter(
        "copies > 1 OR component IS NOT NULL"
    )
    clustered = materialize(
        clustered.selectExpr(
            "digest", "coalesce(component, node) AS component", "first.doc_id"
        )
    )
    min_ids = materialize(
        clustered.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    )
    id_map = materialize(
        salted_lookup(clustered, min_ids, ["component"], by="digest").select(
            "digest", "smallest"
        )
    )
    labeled = salted_lookup(
        sketches.select("doc_id", "n_shingles", "digest"),
        id_map,
        ["digest"],
        by="doc_id",
    )
    return labeled.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with the row offsets."""
    return distinct_per_row(*split_words(texts).shingles(size))


def _sketch_batch(linking: LinkConfig, batch: pa.RecordBatch) -> dict:
    shingles, offsets = shingle_sets(batch["text"], linking.shingle_words)
    digests = np.stack(
        [row_sums(terms, offsets, np.uint64) for terms in (shingles, mix64(shingles))],
        axis=1,
    )
    matrices = {
        "digest": digests,
        "registers": linking.sketch.registers(shingles, offsets),
    }
    packed = {
        name: pa.array([row.tobytes() for row in matrix], pa.binary())
        for name, matrix in matrices.items()
    }
    return (
        {name: batch[name] for name in DOCUMENT_KEY}
        | {"n_shingles": np.diff(offsets)}
        | packed
    )


def _find_components(
    keyed_texts: DataFrame, nodes: DataFrame, linking: LinkConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares a bucket with another node."""
    candidates = _assign_blocks(materialize(_shared_buckets(nodes, linking)))
    sets = materialize(
        _load_shingle_sets(
            keyed_texts,
            lookup(nodes, candidates.select("node"), ["node"], "left_semi"),
            linking,
        )
    )
    labels = candidates.selectExpr("node", "block", "node AS component")
    members = candidates.selectExpr(
        "explode(buckets) AS bucket", "node", "priority", "block", "node AS component"
    )
    members = _unresolved_bucket_members(members)
    pivot_blocks = 0
    while not members.isEmpty():
        is_pivot = F.expr(
            f"node = head OR pmod(xxhash64({pivot_blocks}, block), {2**32}) / {2**32} * spread < {pivot_blocks}"
        )
        tiles = lookup(
            _seats(members.withColumn("is_pivot", is_pivot)), sets, ["node"]
        ).groupBy("low", "high")
        links = materialize(
            tiles.applyInArrow(
                lambda tile: _verify_tile_links(linking, tile), "a BIGINT, b BIGINT"
            )
        )
        if not links.isEmpty():
            merges = materialize(
                connected_components(links).toDF("component", "merged")
            )
            relabeled = salted_lookup(labels, merges, ["component"], by="node")
            labels = materialize(
                relabeled.selectExpr(
                    "node", "block", "coalesce(merged, component) AS component"
                )
            )
        members = _unresolved_bucket_members(
            _with_component_labels(members.filter(~is_pivot), labels)
        )
        if (
            not pivot_blocks
            and not (oversized := members.filter(f"size > {CROWD}")).isEmpty()
        ):
            rebucketed = _prefix_filter_buckets(
                lookup(sets, oversized.select("node"), ["node"], "left_semi"), linking
            )
            members = members.filter(f"size <= {CROWD}").union(
                _unresolved_bucket_members(_with_component_labels(rebucketed, labels))
            )
        pivot_blocks = max(pivot_blocks, 1) * GROWTH
    return labels.drop("block")


def _shared_buckets(nodes: DataFrame, linking: LinkConfig) -> DataFrame:
    """Return each node's shared ``buckets``, their total size (``priority``) and smallest node (``neighbour``)."""

    def compute_band_keys(batch: pa.RecordBatch) -> dict:
        keys = linking.sketch.band_keys(
            _unpack_registers(batch["registers"]), linking.band_size
        ).view(np.int64)
        buckets = to_list_array(
            keys.reshape(-1), np.arange(len(keys) + 1) * keys.shape[1]
        )
        return {
            "node": batch["node"],
            "n_shingles": batch["n_shingles"],
            "buckets": buckets,
        }

    schema = "node BIGINT, n_shingles BIGINT, buckets ARRAY<BIGINT>"
    banded = map_slices(
        nodes.select("node", "n_shingles", "registers"),
        compute_band_keys,
        schema,
        "registers",
    )
    members = banded.selectExpr("node", "n_shingles", "explode(buckets) AS bucket")
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("count(*) AS size"), F.expr("min(node) AS first")
    )
    shared = lookup(
        members,
        materialize_for_join(bucket_stats.filter("size > 1")),
        ["bucket"],
        "inner",
    )
    return shared.groupBy("node", "n_shingles").agg(
        F.expr("collect_list(bucket) AS buckets"),
        F.expr("sum(size) AS priority"),
        F.expr("min(first) AS neighbour"),
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Partition the nodes into blocks of bounded weight, ordered so that most neighbours are co-located."""
    weighted = candidates.withColumn(
        "weight", F.col("n_shingles") + BLOCK_SHINGLES // BLOCK_NODES
    )
    ranked = with_rank(weighted, ["neighbour", "node"], "rank", {"so_far": "weight"})
    return materialize(
        ranked.selectExpr(
            "node", "buckets", "priority", f"so_far DIV {BLOCK_SHINGLES} AS block"
        )
    )


def _load_shingle_sets(
    keyed_texts: DataFrame, nodes: DataFrame, linking: LinkConfig
) -> DataFrame:
    def compute_shingles(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], linking.shingle_words)
        return {
            "node": batch["node"],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    texts = join_findings(
        keyed_texts,
        nodes.select("node", *(f"first.{name}" for name in DOCUMENT_KEY)),
        "inner",
    )
    sets = map_slices(
        texts.select("node", "text").distinct(),
        compute_shingles,
        "node BIGINT, shingles ARRAY<BIGINT>",
    )
    return sets.join(nodes.select("node", "registers"), "node")


def _with_component_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(
        members.select("bucket", "node", "priority"),
        broadcast_if_small(labels),
        ["node"],
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with per-bucket statistics.

    ``size`` is the member count, ``head`` is the highest-priority node, and ``spread`` is an upper bound on the number
    of blocks that the members occupy.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("count(*) AS size"),
        F.expr("max((priority, node)).node AS head"),
        F.expr("least(count(*), max(block) - min(block) + 1) AS spread"),
        F.expr("min(component) < max(component) AS is_mixed"),
    )
    unresolved = materialize(bucket_stats.filter("is_mixed").drop("is_mixed"))
    return materialize(
        salted_lookup(members, unresolved, ["bucket"], by="node", how="inner")
    )


def _prefix_filter_buckets(sets: DataFrame, linking: LinkConfig) -> DataFrame:
    """Bucket ``sets`` by prefix shingle, so that any linked pair shares the bucket of its rarest common shingle.

    With shingles ordered rarest first, a pair's whole intersection lies at or after that shingle. This gives a size
    filter: ``priority`` is the largest size that a matching set can have if this is their first common shingle, so each
    set's ``priority`` must be at least the size of the other.
    """
    postings = sets.selectExpr(
        "node", "bigint(size(shingles)) AS n_shingles", "explode(shingles) AS bucket"
    )
    shared_counts = materialize(postings.groupBy("bucket").count().filter("count > 1"))
    remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    )
    ranked = salted_lookup(
        postings, shared_counts, ["bucket"], by="node", how="inner"
    ).withColumn("remaining", remaining)
    prefixes = ranked.filter(f"100L * remaining >= {linking.percent} * n_shingles")
    max_match_size = F.expr(
        f"{100 + linking.percent}L * remaining DIV {linking.percent} - n_shingles"
    )
    prefixes = materialize(prefixes.withColumn("priority", max_match_size))
    bounds = prefixes.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest"), F.max("priority").alias("widest")
    )
    with_bounds = salted_lookup(prefixes, materialize(bounds), ["bucket"], by="node")
    return with_bounds.filter("priority >= smallest AND widest >= n_shingles")


def _seats(members: DataFrame) -> DataFrame:
    """Return one row per node and tile (blocks ``low`` and ``high``), with the ``buckets`` to compare it in."""
    block_stats = members.groupBy("bucket", F.col("block").alias("other")).agg(
        F.expr("any(is_pivot) AS has_pivot"),
        F.expr("min(component) AS lowest"),
        F.expr("max(component) AS highest"),
    )
    member_blocks = salted_lookup(
        members, materialize(block_stats), ["bucket"], by="node", how="inner"
    )
    to_compare = member_blocks.filter(
        "(is_pivot OR has_pivot) AND (component > lowest OR component < highest)"
    )
    tile = [
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    grouped = to_compare.groupBy(*tile, "node", "block", "component")
    return grouped.agg(F.collect_list(F.struct("bucket", "is_pivot")).alias("buckets"))


def _verify_tile_links(linking: LinkConfig, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs and return a spanning forest of links between components ``a`` and ``b``."""
    shingles, offsets = unpack_list_array(tile["shingles"].combine_chunks())
    sets = np.split(shingles.to_numpy().view(np.uint64), offsets[1:-1])
    sizes = np.diff(offsets)
    registers = _unpack_registers(tile["registers"].combine_chunks())
    components = tile["component"].to_numpy()
    labels = components.copy()
    candidates = candidate_pairs(tile)
    for rows in split_by_size(candidates.sum(axis=1), _PAIRS_AT_ONCE):
        pairs = np.argwhere(candidates[rows] & (labels[rows, None] != labels)) + [
            rows.start,
            0,
        ]
        likelihood = JointLikelihood(linking.sketch, registers, sizes, *pairs.T)
        for left, right in pairs[
            likelihood.may_reach(linking.percent / 100, linking.evidence)
        ].tolist():
            if labels[left] != labels[right]:
                nearest = sets[right].take(
                    sets[right].searchsorted(sets[left]), mode="clip"
                )
                overlap = np.count_nonzero(nearest == sets[left])
                if 100 * overlap >= linking.percent * (
                    sizes[left] + sizes[right] - overlap
                ):
                    labels[labels == labels[right]] = labels[left]
    return pa.table(
        [*np.unique(np.stack([components, labels])[:, components != labels], axis=1)],
        names=["a", "b"],
    )


def candidate_pairs(tile: pa.Table) -> np.ndarray:
    """Return a boolean matrix of the row pairs that share a bucket in which at least one of them is a pivot.

    Each pair is marked once, and in only one tile.
    """
    entries, offsets = unpack_list_array(tile["buckets"].combine_chunks())
    order = np.argsort(entries.field("bucket").to_numpy())
    buckets, is_pivot = (
        field.to_numpy(zero_copy_only=False)[order] for field in entries.flatten()
    )
    rows = offsets_to_row_indices(offsets)[order]
    bucket_offsets = run_offsets(buckets).tolist()
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    blocks = tile["block"].to_numpy()
    for bucket in map(slice, bucket_offsets, bucket_offsets[1:]):
        is_candidate[rows[bucket][is_pivot[bucket], None], rows[bucket]] = True
    order_keys = blocks if blocks.min() < blocks.max() else np.arange(len(tile))
    return (is_candidate | is_candidate.T) & (order_keys[:, None] < order_keys)


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return unpack_string_array(packed)[0].view(np.uint16).reshape(len(packed), -1)
