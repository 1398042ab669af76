"""Build a Merkle manifest of a corpus: one root that commits to every row, and an inclusion proof (witness) per row.

The rows of each language form a tree, and the roots of those trees (*subroots*) are the leaves of the top-level tree.
Each tree is split into aligned blocks, each a complete subtree, and a task appends the leaves of a block to a
``MerkleFrontier``. The block roots are combined in the same way in the next tier, until a single root remains.

Witnesses are much larger than leaves, so the bottom-up pass stores only digests. The top-down pass joins each block to
the witness of its own root and propagates it to the block's leaves. Leaf witnesses are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.execution import materialize
from tillhouse.llm.frontier import MerkleFrontier, Witness
from tillhouse.llm.positions import with_positions
from tillhouse.llm.workers import prepare_workers
from tillhouse.operators.joins import lookup, materialize_for_join
from tillhouse.operators.unions import union_all

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A node is identified by its tree, the number of nodes in its tier, and its position in that tier.
_NODE_KEY = ["tree", "size", "position"]
_PROOF_COLUMNS = ["witness", "subroot", "root"]


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: ``arity`` children per parent and ``block_levels`` levels per block.

    ``block_levels`` does not affect any digest.
    """

    arity: int = 8
    block_levels: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A run has at least two nodes, and a block at least one level."
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def grow(self, digests: Iterable[str], tier_size: int) -> tuple[str, list[Witness]]:
        """Return the root and witnesses of one block in a tier of ``tier_size`` nodes."""
        frontier = MerkleFrontier(
            self.arity,
            sum(self.arity**level < tier_size for level in range(self.block_levels)),
        )
        witnesses = [frontier.append(digest) for digest in digests]
        return frontier.root(), witnesses


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(encoded, F.lit("-")) for encoded in length_prefixed)), 256
    )


def folded_root(leaf: Column | str, witness: Column | str = "witness") -> Column:
    """Recompute the root from a leaf and its witness. It matches the manifest root only for the committed leaf."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def build_manifest(
    documents: DataFrame, shape: TreeShape = TreeShape(), **extra_columns: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``leaf``, ``extra_columns``, ``witness``, ``subroot`` and ``root``.

    A leaf hashes ``LEAF_FIELDS`` in full, regardless of text length; other columns are ignored, whatever their names.
    Leaves are sorted by id, nulls first, with ties broken by digest; duplicate rows each get a leaf. Languages are
    sorted in byte order, nulls first. A trailing group of siblings is hashed even if it has only one node, but the root
    of a single-leaf tree is the leaf itself, with an empty witness. Null and empty texts produce different leaves, and
    an empty input returns no rows.
    """
    prepare_workers(documents.sparkSession)
    row = F.struct(
        "doc_id", *(value.alias(name) for name, value in extra_columns.items())
    )
    leaves = documents.select(F.col("lang").cast("string"), leaf_digest(), row).toDF(
        "tree", "digest", "row"
    )
    tiers = _build_tiers(
        with_positions(materialize(leaves), "tree", ["row.doc_id", "digest"]), shape
    )

    subroots = _select_roots(tiers).selectExpr(
        "0 AS tree", "digest", "struct(tree AS lang) AS row"
    )
    top_tiers = _build_tiers(with_positions(subroots, "tree", ["row.lang"]), shape)
    empty_witness = F.array().cast("ARRAY<STRUCT<left: STRING, right: STRING>>")
    root_proof = _select_roots(top_tiers).withColumns(
        {"witness": empty_witness, "subroot": F.col("digest"), "root": F.col("digest")}
    )
    subroot_proofs = _attach_proofs(top_tiers, root_proof, shape).selectExpr(
        "row.lang AS tree", "witness", "digest AS subroot", "root"
    )
    return _attach_proofs(tiers, materialize(subroot_proofs), shape).selectExpr(
        "row.doc_id",
        "tree AS lang",
        "digest AS leaf",
        *(f"row.{name}" for name in extra_columns),
        *_PROOF_COLUMNS,
    )


def audit_corpus(manifest: DataFrame, corpus: DataFrame, root: str) -> DataFrame:
    """Verify a copy of the corpus against a stored manifest, trusting only ``root``.

    Returns each ``doc_id`` whose rows differ from the verified manifest rows, with a ``finding`` of 'missing', 'added'
    or 'altered'. Null ids are treated as a single id.
    """
    expected = manifest.filter(folded_root("leaf") == root).selectExpr(
        "doc_id", "leaf", "-1 AS surplus"
    )
    actual = corpus.select("doc_id", leaf_digest(), F.lit(1))
    mismatches = (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus <> 0")
    )
    finding = "CASE WHEN max(surplus) < 0 THEN 'missing' WHEN min(surplus) > 0 THEN 'added' ELSE 'altered' END"
    return mismatches.groupBy("doc_id").agg(F.expr(finding).alias("finding"))


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Materialize the blocks of each tier, bottom-up. Each block lists its ``members`` and is a node in the next tier."""

    def append_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [root for _, root, _ in _build_subtrees(batch, shape)]
            yield batch.append_column("digest", pa.array(roots, pa.string()))

    block = F.expr(f"position DIV {shape.block_size} AS block")
    members = F.sort_array(F.collect_list(F.struct("position", "digest", "row")))
    blocks = (
        nodes.groupBy("tree", "size", block)
        .agg(members.alias("members"))
        .selectExpr(
            "tree",
            f"(size - 1) DIV {shape.block_size} + 1 AS size",
            "block AS position",
            "size AS among",
            "members",
        )
    )
    tier = materialize(
        blocks.mapInArrow(
            append_roots, StructType(blocks.schema.fields[:]).add("digest", "string")
        )
    )
    next_tier_nodes = tier.filter("size > 1").selectExpr(
        *_NODE_KEY, "digest", "struct(position) AS row"
    )
    return (
        [tier]
        if next_tier_nodes.isEmpty()
        else [tier, *_build_tiers(next_tier_nodes, shape)]
    )


def _select_roots(tiers: Sequence[DataFrame]) -> DataFrame:
    return union_all(tier.filter("size = 1").select("tree", "digest") for tier in tiers)


def _attach_proofs(
    tiers: Sequence[DataFrame], root_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return the members of the lowest tier with their full proofs, given the proof of each tree's root."""

    def propagate_witnesses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (members, _, witnesses) in enumerate(
                _build_subtrees(batch, shape)
            ):
                block_witness = batch["witness"][index].as_py()
                full_witnesses = pa.array(
                    [witness + block_witness for witness in witnesses],
                    batch["witness"].type,
                )
                member_rows = batch.drop_columns(["members", "witness"]).take(
                    np.full(len(members), index)
                )
                yield member_rows.append_column(
                    "witness", full_witnesses
                ).append_column("member", members)

    block_proofs = root_proofs.selectExpr(
        "tree", "1L AS size", "0L AS position", *_PROOF_COLUMNS
    )
    if len(tiers) > 1:
        block_proofs = block_proofs.union(
            _attach_proofs(tiers[1:], root_proofs, shape).select(*block_proofs.columns)
        )
    common_columns = ["tree", "among", "subroot", "root", "witness"]
    blocks = lookup(tiers[0], materialize_for_join(block_proofs), _NODE_KEY).select(
        *common_columns, "members"
    )
    member_proofs = blocks.mapInArrow(
        propagate_witnesses,
        blocks.selectExpr(*common_columns, "get(members, 0) AS member").schema,
    )
    return member_proofs.selectExpr(
        "tree", "among AS size", "member.*", *_PROOF_COLUMNS
    )


def _build_subtrees(
    blocks: pa.RecordBatch, shape: TreeShape
) -> Iterator[tuple[pa.StructArray, str, list[Witness]]]:
    """Yield each block's members, its root, and the members' witnesses up to that root."""
    for members, tier_size in zip(blocks["members"], blocks["among"].to_pylist()):
        yield members.values, *shape.grow(
            members.values.field("digest").to_pylist(), tier_size
        )
