"""Unit tests for the array helpers. These do not need Spark."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import merge_labels
from tillhouse.llm.packing import pack, unpack
from tillhouse.llm.words import WORD_AND_PUNCTUATION_CLASSES, split_words

TEXTS = st.lists(st.text("aAb é\n.\0", max_size=40), max_size=6)
FAST_SETTINGS = settings(deadline=None, database=None, max_examples=60)


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(hashes.tolist()))
        == len(set(values))
    )


@FAST_SETTINGS
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().lower().split() for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert_one_to_one(words.hashes, sum(expected, []))


@FAST_SETTINGS
@given(TEXTS)
def test_punctuation_can_be_split_into_separate_tokens(texts):
    words = split_words(
        pa.array(texts, pa.string()), WORD_AND_PUNCTUATION_CLASSES, lower=False
    )
    assert_one_to_one(
        words.hashes,
        [word for text in texts for word in re.findall(r"\w+|[.\0]+", text)],
    )


@FAST_SETTINGS
@given(TEXTS)
def test_shingles_do_not_cross_text_boundaries(texts):
    hashes, _ = split_words(pa.array(texts, pa.string())).shingles(3)
    tokenized = [text.encode().lower().split() for text in texts]
    assert_one_to_one(
        hashes,
        [
            tuple(words[i : i + 3])
            for words in tokenized
            if words
            for i in range(max(len(words) - 2, 1))
        ],
    )


def test_long_word_hashes_depend_on_every_byte_and_on_chunk_order():
    words = [
        "a" * 5000,
        "a" * 4999 + "b",
        "x" * 8 + "y" * 8 + "z" * 8,
        "x" * 8 + "z" * 8 + "y" * 8,
    ]
    assert len(set(split_words(pa.array(words)).hashes)) == 4


def test_pack_unpack_round_trip():
    columns = [
        pa.array([-1, 2**62]),
        pa.array(["x", "", "é"])[1:],
        pa.array([[1.5], []]),
        pa.array([], pa.string()),
    ]
    assert unpack(pack(*columns)) == columns


def test_merge_labels_connects_chains_regardless_of_edge_order():
    edge_sources = np.random.default_rng(1).permutation(np.delete(np.arange(99), 49))
    assert (
        merge_labels(np.arange(100), edge_sources, edge_sources + 1).tolist()
        == [0] * 50 + [50] * 50
    )
