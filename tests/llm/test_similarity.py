import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, edited, edge_case_rows, generate_text
from tests.support.comparing import assert_same_rows, collect_rows
from tillhouse.llm import queries, similarity
from tillhouse.llm.arrays import merge_labels
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.forest import LSHForest

BASE = generate_text("base", 300)
CHAIN = generate_text("chain", 200)
EDGE = " ".join(f"w{n}" for n in range(14))
TEXTS = [
    *(edited(BASE, range(n, 300, 300 // (1 + n % 6))) for n in range(40)),
    *[BASE, BASE, BASE.upper()],
    *(edited(CHAIN, range(0, 18 * n, 6)) for n in range(6)),
    *[EDGE, " ".join(EDGE.split()[:12]), " ".join(EDGE.split()[3:])],
    *["two words", "Two  words", "words two"],
    *(generate_text(n, 80) for n in range(20)),
]
ROWS = [*enumerate(TEXTS), (None, BASE), *edge_case_rows()]


def brute_force_clusters(rows):
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    adjacency = np.array(
        [
            [
                a is not b and bool(a) and 5 * len(a & b) >= 4 * len(a | b)
                for b in shingle_sets
            ]
            for a in shingle_sets
        ]
    )
    labels = merge_labels(np.arange(len(rows)), *np.nonzero(adjacency))
    for (doc_id, _), label, n_links in zip(rows, labels, adjacency.sum(axis=1)):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, min(member_ids, default=None), n_links


def test_classes_and_links_are_exact_when_groups_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_LEAVES", 9)
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 7)
    assert_same_rows(
        collect_rows(similarity.near_duplicate_classes(documents(spark, ROWS))),
        brute_force_clusters(ROWS),
    )


def test_templated_pages_are_compared_only_when_similar(spark, monkeypatch):
    def verified_spy(
        keyed, texts, neighbourhoods, forest, original=similarity._verified
    ):
        neighbourhood_sizes.extend(
            collect_rows(neighbourhoods.groupBy("neighbourhood").count(), "count")
        )
        return original(keyed, texts, neighbourhoods, forest)

    neighbourhood_sizes = []
    template = " ".join(f"common{n}" for n in range(204))
    pages = [
        f"{template} {' '.join(f'own{page}.{n}' for n in range(36))}"
        for page in range(3000)
    ]
    monkeypatch.setattr(similarity, "_verified", verified_spy)
    result_df = similarity.near_duplicate_classes(
        documents(spark, enumerate([*pages, *(f"{x} end" for x in pages[:50])]))
    )
    assert collect_rows(result_df.filter("n_links > 0")) == [
        (offset + n, n, 1) for offset in (0, 3000) for n in range(50)
    ]
    assert neighbourhood_sizes == [(2,)] * 50


def test_job_matches_brute_force(spark, small_dir):
    rows = collect_rows(read_corpus(spark, small_dir), "doc_id", "text")
    assert_same_rows(
        collect_rows(queries.near_duplicates(spark, small_dir)),
        brute_force_clusters(rows),
    )


def test_keeps_one_unmodified_row_per_class(spark):
    rows = [
        (5, BASE),
        (3, edited(BASE, {7})),
        (None, BASE),
        (8, CHAIN, "b"),
        (8, CHAIN, "a"),
        (1, None),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = similarity.keep_one_per_class(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "lang") == [
        (1, None),
        (2, None),
        (3, None),
        (8, "a"),
    ]


def test_trie_search_matches_all_pairs_comparison():
    forest = LSHForest()
    rng = np.random.default_rng(5)
    signatures = rng.integers(0, 256, (12, 256), np.uint8)[rng.integers(0, 12, 400)]
    signatures[rng.random(signatures.shape) < rng.random((400, 1)) * 0.5] = 0
    subtrees = rng.integers(0, 3, 400)
    labels = rng.integers(0, 2, (400, forest.depth), np.uint8)
    labels[:, : forest.shortest_prefix] = 0
    order = np.lexsort([*labels.T[::-1], subtrees])
    subtrees, labels = subtrees[order], labels[order]

    is_similar = (signatures[:, None] == signatures).sum(
        axis=2
    ) >= forest.least_agreement
    expected = merge_labels(
        np.arange(400), *np.nonzero(is_similar & (subtrees[:, None] == subtrees))
    )
    assert forest.connect(subtrees, labels, signatures).tolist() == expected.tolist()


def test_all_pairs_at_threshold_are_candidates():
    forest = LSHForest()
    texts = [
        " ".join(f"{pair}.{n}" for n in range(num_words))
        for pair in range(3000)
        for num_words in (54, 44)
    ]
    signatures = forest.signatures(*forest.shingles(pa.array(texts)))
    hash_matches = (signatures[::2] == signatures[1::2]).reshape(
        -1, forest.trees, forest.depth
    )
    assert hash_matches[:, :, : forest.shortest_prefix].all(axis=2).any(axis=1).all()
    assert hash_matches.sum(axis=(1, 2)).min() >= forest.least_agreement


def test_prefix_length_decreases_with_higher_recall_or_lower_threshold():
    assert (
        LSHForest(recall=0.9).shortest_prefix
        > LSHForest().shortest_prefix
        > LSHForest(threshold=0.6).shortest_prefix
    )
    with pytest.raises(ValueError, match="more trees"):
        LSHForest(threshold=0.1)
