"""N-gram Jaccard similarity self-join that computes each document's link count and near-duplicate class.

1. Deduplicate identical texts, recording the number of copies.
2. Group texts into candidate *neighbourhoods* with an LSH forest. Similar texts share one, barring rare false negatives.
3. Split any neighbourhood larger than one block with an exact prefix filter on the rarest shingles.
4. Compute exact overlaps within each neighbourhood, one pair of blocks (a *tile*) at a time.

No step emits all similar pairs. A task returns each text's link count and one edge that preserves connectivity, so a
group of thousands of near duplicates yields only thousands of rows and is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)
from tillhouse.llm.arrays import (
    map_slices,
    merge_labels,
    split_by_size,
    offsets_to_row_indices,
    run_offsets,
    unpack_string_array,
)
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_documents,
    select_keyed_texts,
    get_qualified_columns,
    join_findings,
)
from tillhouse.llm.forest import LSHForest
from tillhouse.llm.prefixes import group_by_prefix_filter
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import broadcast_if_small, lookup, materialize_for_join
from tillhouse.operators.unions import union_all

# A task holds at most one block of trie leaves, or two blocks of a neighbourhood's texts, in memory.
BLOCK_LEAVES = 4096
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 2**20
_COLUMNS_AT_ONCE = 1024


def near_duplicate_classes(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return each document's ``class_id`` and ``n_links``, the number of other rows that are similar to it.

    A class is a connected component of the similarity graph, identified by its smallest ``doc_id``. A text shorter
    than one shingle is treated as a single shingle. A text that is null or has no words matches nothing and forms a
    singleton class. Each input row produces one output row, even if its id is null or duplicated; duplicate rows link
    to each other. Texts are never truncated, extra columns are ignored regardless of name, and empty input produces
    empty output.
    """
    return _assign_classes(documents, forest).select("doc_id", "class_id", "n_links")


def keep_one_per_class(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep the row with the smallest id in each class, unchanged. Null ids sort last and ties are broken by text hash.

    Among rows with the same id and text, keep the one whose JSON representation sorts first.
    """

    def find_duplicate_keys() -> DataFrame:
        key_counts = (
            _assign_classes(documents, forest)
            .groupBy(*DOCUMENT_KEY, "is_first")
            .count()
        )
        return key_counts.filter("NOT is_first OR count > 1").drop("count")

    duplicate_keys = materialize_and_clean_up(
        documents.sparkSession, find_duplicate_keys
    )
    unique_rows = join_documents(documents, duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_rows
    row = F.struct(*get_qualified_columns(documents).values())
    candidates = join_documents(documents, tied_keys, "left_semi").groupBy(
        "doc_id", F.xxhash64("text")
    )
    return unique_rows.union(
        candidates.agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*")
    )


def _assign_classes(documents: DataFrame, forest: LSHForest) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY``, ``class_id``, ``n_links`` and whether its key ``is_first`` in the class."""
    spark = documents.sparkSession
    keyed = select_keyed_texts(documents)
    rows = materialize(_with_signatures(keyed, forest))
    deduplicated = rows.groupBy("digest").agg(
        F.min("document").alias("document"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("n_shingles", "signature")),
    )
    texts = materialize(
        deduplicated.withColumn("text_id", F.monotonically_increasing_id())
    )
    neighbourhoods = materialize_and_clean_up(
        spark,
        lambda: _split_large_neighbourhoods(
            keyed, texts, _find_neighbourhoods(texts, forest), forest
        ),
    )
    verified = materialize(_verified(keyed, texts, neighbourhoods, forest))

    components = connected_components(
        verified.filter("text_id <> root").selectExpr("text_id AS a", "root AS b")
    )
    by_text = union_all(
        [components.withColumnRenamed("node", "text_id"), verified.drop("root")]
    ).groupBy("text_id")
    link_stats = materialize_for_join(
        by_text.agg(
            F.max("component").alias("component"), F.sum("links").alias("links")
        )
    )

    # Most texts have no exact or near duplicates, so only join those that do back to the input rows.
    duplicates = lookup(texts, link_stats, ["text_id"]).filter(
        "n_shingles > 0 AND (copies > 1 OR links > 0)"
    )
    representatives = (
        duplicates.filter("links > 0")
        .groupBy("component")
        .agg(F.min("document").alias("first"))
    )
    assignments = lookup(
        duplicates, materialize_for_join(representatives), ["component"]
    ).selectExpr(
        "digest",
        "coalesce(first, document) AS first",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    singleton_defaults = {
        "first": F.coalesce("first", "document"),
        "n_links": F.coalesce("n_links", F.lit(0)),
    }
    return (
        lookup(rows, materialize_for_join(assignments), ["digest"])
        .withColumns(singleton_defaults)
        .selectExpr(
            "document.doc_id",
            "document.text_key",
            "first.doc_id AS class_id",
            "n_links",
            "document = first AS is_first",
        )
    )


def _with_signatures(keyed: DataFrame, forest: LSHForest) -> DataFrame:
    """Compute each row's sort key ``document``, the ``digest`` shared by its exact duplicates and its LSH signature."""

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        shingles, offsets = forest.shingles(batch["text"])
        signatures = np.zeros((batch.num_rows, forest.trees * forest.depth), np.uint8)
        signatures[np.diff(offsets) > 0] = forest.signatures(
            shingles, np.unique(offsets)
        )
        computed = {
            "n_shingles": np.diff(offsets),
            "signature": [row.tobytes() for row in signatures],
        }
        return {name: batch[name] for name in (*DOCUMENT_KEY, "digest")} | computed

    schema = "doc_id BIGINT, text_key BIGINT, digest BINARY, n_shingles BIGINT, signature BINARY"
    with_signatures = map_slices(
        keyed.withColumn("digest", F.unhex(F.md5("text"))), compute_signatures, schema
    )
    document = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY)
    digest = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(
        F.to_json(document).cast("binary")
    )
    return with_signatures.select(
        document.alias("document"), digest.alias("digest"), "n_shingles", "signature"
    )


def _find_neighbourhoods(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the ``neighbourhood`` of each ``text_id`` that has at least one candidate match in the LSH forest."""

    def label_prefix(length: int) -> Column:
        return F.substring("signature", F.col("tree") * forest.depth + 1, F.lit(length))

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            ids = batch["text_id"].to_numpy()
            labels, signatures = (
                unpack_string_array(batch[name])[0].reshape(len(ids), -1)
                for name in ("label", "signature")
            )
            groups = forest.connect(batch["tile"].to_numpy(), labels, signatures)
            min_ids = ids.copy()
            np.minimum.at(min_ids, groups, ids)
            yield pa.record_batch({"a": ids, "b": min_ids[groups]}).filter(
                ids != min_ids[groups]
            )

    # Split the tries at the shortest prefix. Most subtrees have a single leaf, whose signature need not be shuffled.
    exploded = texts.filter("n_shingles > 0").withColumn(
        "tree", F.explode(F.lit(list(range(forest.trees))))
    )
    leaves = exploded.select(
        "text_id",
        "tree",
        F.xxhash64("tree", label_prefix(forest.shortest_prefix)).alias("subtree"),
    )
    subtrees = leaves.groupBy("subtree").agg(
        F.expr("count(*) AS count"), F.expr("min(text_id) AS first")
    )
    collisions = materialize(
        lookup(
            leaves,
            materialize_for_join(subtrees.filter("count > 1")),
            ["subtree"],
            "inner",
        )
    )
    searchable_leaves = broadcast_if_small(
        collisions.filter(F.col("count") <= BLOCK_LEAVES)
    )
    with_signatures = lookup(
        texts.select("text_id", "signature"), searchable_leaves, ["text_id"], "inner"
    )
    tries = with_signatures.select(
        F.col("subtree").alias("tile"),
        label_prefix(forest.depth).alias("label"),
        "text_id",
        "signature",
    )
    edges = (
        tries.repartition("tile")
        .sortWithinPartitions("tile", "label")
        .mapInArrow(find_edges, "a BIGINT, b BIGINT")
    )
    # Treat all leaves of an oversized subtree as candidates; comparing their shingles removes false positives later.
    edges = edges.union(
        collisions.filter(f"count > {BLOCK_LEAVES} AND text_id <> first").select(
            "text_id", "first"
        )
    )
    return materialize(
        connected_components(edges.distinct()).toDF("text_id", "neighbourhood")
    )


def _split_large_neighbourhoods(
    keyed: DataFrame, texts: DataFrame, neighbourhoods: DataFrame, forest: LSHForest
) -> DataFrame:
    oversized = materialize_for_join(
        neighbourhoods.groupBy("neighbourhood")
        .count()
        .filter(F.col("count") > BLOCK_TEXTS)
    )
    if oversized.isEmpty():
        return neighbourhoods
    members = lookup(
        texts,
        lookup(neighbourhoods, oversized, ["neighbourhood"], "left_semi"),
        ["text_id"],
        "left_semi",
    )
    member_texts, metrics = materialize_with_metrics(
        _with_texts(keyed, members, "n_shingles"), shingles=F.sum("n_shingles")
    )
    small_neighbourhoods = lookup(
        neighbourhoods, oversized, ["neighbourhood"], "left_anti"
    )
    return small_neighbourhoods.union(
        group_by_prefix_filter(member_texts, forest, metrics["shingles"])
    )


def _with_texts(keyed: DataFrame, members: DataFrame, *columns: str) -> DataFrame:
    member_keys = members.select(
        "document.doc_id", "document.text_key", "text_id", *columns
    )
    return (
        join_findings(keyed, member_keys, "inner")
        .drop(*DOCUMENT_KEY)
        .dropDuplicates(["text_id"])
    )


def _verified(
    keyed: DataFrame, texts: DataFrame, neighbourhoods: DataFrame, forest: LSHForest
) -> DataFrame:
    """Verify candidates with exact Jaccard similarity, returning one row per matched text and tile.

    ``links`` counts the similar rows with a different text, and ``root`` is the smallest connected ``text_id``.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("text_id")
        ids = tile["text_id"].to_numpy()
        blocks = tile["block"].to_numpy()
        overlaps = _shingle_overlap_matrix(
            *forest.shingles(tile["text"].combine_chunks())
        )
        sizes = overlaps.diagonal()
        copies = tile["copies"].to_numpy()
        links = np.zeros(len(ids), np.int64)
        groups = np.arange(len(ids))
        join_sides = ids if tile["is_within_block"][0].as_py() else blocks
        for chunk in split_by_size(np.full(len(ids), len(ids)), 2**18):
            is_match = (
                overlaps[chunk] / (sizes[chunk, None] + sizes - overlaps[chunk])
                >= forest.threshold
            )
            is_match &= join_sides[chunk, None] != join_sides
            links[chunk], (left, right) = is_match @ copies, np.nonzero(is_match)
            groups = merge_labels(groups, left + chunk.start, right)
        return pa.table({"text_id": ids, "links": links, "root": ids[groups]}).filter(
            links > 0
        )

    members = lookup(texts, broadcast_if_small(neighbourhoods), ["text_id"], "inner")
    size_in_blocks = F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    members = lookup(
        members,
        materialize_for_join(
            members.groupBy("neighbourhood").agg(size_in_blocks.alias("load"))
        ),
        ["neighbourhood"],
    )
    member_texts = _with_texts(keyed, members, "copies", "neighbourhood", "load")
    tiles = _replicate_to_tiles(member_texts, "neighbourhood", F.col("load")).groupBy(
        "tile"
    )
    return tiles.applyInArrow(verify_tile, "text_id BIGINT, links BIGINT, root BIGINT")


def _replicate_to_tiles(
    texts: DataFrame, group_col: str, size_in_blocks: Column
) -> DataFrame:
    """Hash each group into ``ceil(size_in_blocks)`` blocks and replicate each row to every ``tile`` with its block."""
    n_blocks = F.ceil(size_in_blocks)
    bucketed = texts.withColumn("block", F.pmod(F.xxhash64("text_id"), n_blocks))
    replicated = bucketed.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    tile = F.xxhash64(
        group_col, F.least("block", "partner"), F.greatest("block", "partner")
    )
    return replicated.withColumns(
        {"tile": tile, "is_within_block": F.expr("block = partner")}
    ).drop("partner")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``tile`` so that no tile spans two batches."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        last_tile_start = run_offsets(batch["tile"].to_numpy())[-2]
        remainder = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from remainder


def _shingle_overlap_matrix(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts. The diagonal holds each text's own distinct count."""
    n_texts = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = offsets_to_row_indices(offsets)[order]
    is_distinct = np.concatenate(
        [
            [True],
            (shingles[1:] != shingles[:-1]) | (text_indices[1:] != text_indices[:-1]),
        ]
    )
    text_indices = text_indices[is_distinct]
    doc_freqs = np.diff(run_offsets(shingles[is_distinct]))
    sizes = np.bincount(text_indices, minlength=n_texts)
    overlaps = np.zeros((n_texts, n_texts), np.int32)

    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    cursor = 0
    for start in range(0, len(doc_freqs), _COLUMNS_AT_ONCE):
        chunk = doc_freqs[start : start + _COLUMNS_AT_ONCE]
        incidence = np.zeros((n_texts, len(chunk)), np.float32)
        incidence[
            text_indices[cursor : (cursor := cursor + chunk.sum())],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
    np.fill_diagonal(overlaps, sizes)
    return overlaps
