from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, edge_case_rows, generate_text
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import frame
from tillhouse.llm import queries
from tillhouse.llm.frontier import MerkleFrontier
from tillhouse.llm.manifest import (
    LEAF_FIELDS,
    TreeShape,
    audit_corpus,
    build_manifest,
    folded_root,
)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(leaves, arity):
    """Build a Merkle tree in memory, level by level, and return its root and each leaf's proof path."""
    nodes, paths, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index, group_start = (
                leaf_index // leaves_per_node,
                leaf_index // leaves_per_node // arity * arity,
            )
            path.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + arity]),
                )
            )
        nodes, leaves_per_node = [
            digest(*nodes[group_start : group_start + arity])
            for group_start in range(0, len(nodes), arity)
        ], leaves_per_node * arity
    return nodes[0], paths


def brute_force_manifest(rows, arity=8):
    """Yield each row with its leaf hash, proof path, subroot and root."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_of(r),
        ),
    )
    groups = [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[2])]
    trees = [build_reference_tree([*map(leaf_of, group)], arity) for group in groups]
    root, upper_paths = build_reference_tree([subroot for subroot, _ in trees], arity)
    for group, (subroot, paths), upper_path in zip(groups, trees, upper_paths):
        yield from (
            (row, leaf_of(row), path + upper_path, subroot, root)
            for row, path in zip(group, paths)
        )


def table(spark, rows):
    df = frame(
        spark,
        "doc_id bigint, source string, lang string, n_chars bigint, text string",
        rows,
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, "tree", "leaf", "position")
        ),
    )


def varied_rows():
    sizes = {
        None: 3,
        "": 1,
        "Z": 8,
        "a": 9,
        "é": 64,
        "￮": 65,
        "\N{GRINNING FACE}": 73,
        "b": 2,
        "c": 600,
    }
    rows = [
        (7 * n - 50, f"s{n % 3}", lang, n, generate_text(n, 3))
        for lang, size in sizes.items()
        for n in range(size)
    ]
    return rows + [
        (doc_id, None, "odd", None, text)
        for doc_id, text in edge_case_rows(long_words=400_000)
    ]


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(8, 1), TreeShape(3, 2)])
def test_witnesses_match_reference_tree_regardless_of_partitioning(
    spark, many_partitions, shape
):
    rows = varied_rows()
    actual = (
        build_manifest(table(spark, rows), shape)
        .withColumn("folded", folded_root("leaf"))
        .collect()
    )
    assert_same_rows(
        [
            (row.doc_id, row.leaf, [*map(tuple, row.witness)], row.subroot, row.root)
            for row in actual
        ],
        [(row[0], *proof) for row, *proof in brute_force_manifest(rows, shape.arity)],
    )
    assert {row.folded for row in actual} == {actual[0].root}


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    row = (1, None, None, None, None)
    assert collect_rows(build_manifest(table(spark, [row]))) == [
        (1, None, leaf_of(row), [], leaf_of(row), leaf_of(row))
    ]
    assert build_manifest(table(spark, [])).count() == 0


def test_appending_sibling_updates_earlier_witnesses():
    frontier = MerkleFrontier(arity=2, height=2)
    witness = frontier.append("a")
    assert witness == [{"left": "", "right": ""}]
    frontier.append("b")
    frontier.append("c")
    assert witness == [{"left": "", "right": "b"}, {"left": "", "right": ""}]
    frontier.append("d")
    assert witness[1] == {
        "left": "",
        "right": digest("cd"),
    } and frontier.root() == digest(digest("ab"), digest("cd"))
    with pytest.raises(ValueError, match="complete"):
        frontier.append("e")


def test_audit_reports_missing_added_and_altered_rows(spark):
    rows = [(n, "s", "ka", 5, generate_text(n, 4)) for n in range(20)]
    manifest_df = build_manifest(table(spark, rows))
    root = next(brute_force_manifest(rows))[-1]
    # The tampered copy and the manifest entry forged to match it are synthetic test data.
    altered_row = (1, "s", "ka", 5, "altered")
    tampered_df = table(
        spark, [altered_row, *rows[2:], rows[7], (99, "s", "ka", 5, "new")]
    )
    assert collect_rows(audit_corpus(manifest_df, tampered_df, root)) == [
        (0, "missing"),
        (1, "altered"),
        (7, "added"),
        (99, "added"),
    ]
    forged_manifest_df = manifest_df.withColumn(
        "leaf", F.expr(f"if(doc_id = 1, '{leaf_of(altered_row)}', leaf)")
    )
    assert (1, "added") in collect_rows(
        audit_corpus(forged_manifest_df, tampered_df, root)
    )


def test_job_fails_verification_for_exactly_the_altered_documents(spark, medium_dir):
    rows = zip(
        *pq.read_table(f"{medium_dir}/documents.parquet")
        .select(LEAF_FIELDS)
        .to_pydict()
        .values()
    )
    expected = []
    for row, leaf, path, subroot, root in brute_force_manifest(rows):
        node = (
            leaf
            if crc32(str(row[0]).encode()) % 3
            else leaf_of((*row[:4], row[4].encode().lower().decode()))
        )
        for left, right in path:
            node = digest(left, node, right)
        expected.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                digest(*map("".join, path)),
                node,
                node == root,
            )
        )
    assert_same_rows(collect_rows(queries.merkle_manifest(spark, medium_dir)), expected)
    assert {row[-1] for row in expected} == {True, False}
