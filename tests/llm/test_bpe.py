import os
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents, edge_case_rows
from tests.support.comparing import assert_same_rows, final_plan, collect_rows
from tillhouse.llm import bpe, queries
from tillhouse.llm.corpus import read_corpus

TEXTS = [
    "It's  THE\tcat's 2024th\r\n\r\n hat!!  ",
    "é ́x ΟΔΟΣ İstanbul ß 日本語　の 文\u0085\x1c​\N{GRINNING FACE}\0",
    "a<|endoftext|>b <|startoftext|>  <|ENDOFTEXT|> 'll ''s",
    "z" * 3000,
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rows = [*enumerate(TEXTS), *edge_case_rows()]
    tokenizer = load_reference_tokenizer(name)
    vocabulary = bpe.Vocabulary.from_file(name)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    result = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert_same_rows(
        collect_rows(result),
        [
            (*row, tokenizer.decode(row[1], skip_special_tokens=False))
            for row in encoded
        ],
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_emoji_ids = (
        load_reference_tokenizer("byte_bpe_50k.json")
        .encode("\N{GRINNING FACE}")
        .ids[:1]
    )
    rows = [(1, [64, -1, None, 10**6, 65]), (2, None), (3, partial_emoji_ids)]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    decoded = bpe.decode(encoded, bpe.Vocabulary.from_file("byte_bpe_50k.json"))
    assert collect_rows(decoded, "doc_id", "decoded") == [(1, "ab"), (2, ""), (3, "�")]


def test_encode_handles_corpus_with_no_words(spark):
    encoded = bpe.encode(
        documents(spark, [(1, None), (2, "")]),
        bpe.Vocabulary.from_file(queries.TOKENIZER),
    )
    assert collect_rows(encoded) == [(1, []), (2, [])]


def test_job_computes_digests_for_all_documents_in_single_scan(spark, small_dir):
    def compute_expected_row(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in digest_inputs),
        )

    tokenizer = load_reference_tokenizer(queries.TOKENIZER)
    result = queries.bpe_round_trip(spark, small_dir)
    plan = final_plan(result)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    expected = [
        compute_expected_row(*row)
        for row in collect_rows(read_corpus(spark, small_dir), "doc_id", "text")
    ]
    assert_same_rows(result.collect(), expected)
