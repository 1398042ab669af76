"""Byte-pair encoding (BPE) using a sharded table of distinct words, and decoding using a token lookup table.

Words repeat heavily in a corpus, and BPE merges never cross word boundaries. Texts are therefore split in Spark, each
distinct word is encoded once in the shard that owns it, and its token ids are joined back to every occurrence.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_list_array,
    unpack_list_array,
    map_slices,
    counts_to_offsets,
    ranges,
    slice_batches,
)
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.sharding import JoinedBatch, join_positions

# Match each word with its leading whitespace, which byte-level vocabularies also encode.
_WORD_PATTERN = r"(?U)\s*+\S++|\s++"
_ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded BINARY"


@dataclass(frozen=True)
class Vocabulary:
    """A word-delimited or byte-level BPE tokenizer definition in the JSON format of the ``tokenizers`` library."""

    definition: str

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load ``name`` from ``folder`` (default: ``$TOKENIZER_DIR``). The file is only needed on the driver."""
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        if "merges" not in config["model"] or (config["decoder"] or {}).get(
            "type"
        ) not in (None, "ByteLevel"):
            raise ValueError(
                f"{name} is no BPE vocabulary that can be applied word by word."
            )
        return cls(json.dumps(config | {"truncation": None, "padding": None}))


class PieceTable:
    """Lookup table from token id to bytes. It is bounded by the vocabulary size, so it can be broadcast."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokens = [
            tokenizer.id_to_token(token_id)
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        is_byte_level = tokenizer.decoder is not None
        self._separator = b"" if is_byte_level else b" "
        self._pieces = pa.array(
            [_token_to_bytes(t) if t and is_byte_level else t for t in tokens],
            pa.binary(),
        )

    def join(self, id_lists: pa.Array) -> pa.Array:
        """Look up the bytes for each token id locally and concatenate them per list, preserving order."""
        ids, offsets = unpack_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        pieces = self._pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._pieces)))
        )
        if pieces.null_count:
            pieces, offsets = (
                pieces.drop_null(),
                counts_to_offsets(np.asarray(pieces.is_valid()))[offsets],
            )
        return pc.binary_join(to_list_array(pieces, offsets), self._separator)


class WordTable:
    """One shard of the word-to-token-ids table. Words are encoded and cached on first lookup."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.words: dict[str, int] = {}
        self._ids = array("i")
        self._offsets = array("q", [0])

    def values_of(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        for word in filterfalse(self.words.__contains__, distinct_words):
            self.words[word] = len(self.words)
            self._ids.extend(self._tokenizer.encode(word, add_special_tokens=False).ids)
            self._offsets.append(len(self._ids))
        word_indices = np.fromiter(
            map(self.words.get, distinct_words), np.int64, len(distinct_words)
        )[dict_encoded.indices.to_numpy()]
        offsets = np.frombuffer(self._offsets, np.int64)
        counts = offsets[word_indices + 1] - offsets[word_indices]
        return to_list_array(
            np.frombuffer(self._ids, np.int32)[ranges(offsets[word_indices], counts)],
            counts_to_offsets(counts),
        )


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document and return ``doc_id`` and token ``ids``, matching the ``tokenizers`` library.

    No special tokens, truncation or padding are applied. Each input row produces one output row, even if its id is
    null or duplicated. Null or empty text produces an empty list, and an empty table produces no rows.
    Texts of any length are encoded in full, and extra columns are ignored regardless of their names.
    """
    return _encode_documents(
        documents_df, vocabulary, lambda columns: columns, _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, including special tokens, and return ``doc_id``, ``ids`` and the ``decoded`` text.

    Null and unknown ids are skipped. A null list decodes to an empty string.
    """
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    decoder = _build_decoder(encoded_df.sparkSession, vocabulary)
    decoded_df = map_slices(
        ids_df,
        lambda batch: decoder(dict(zip(batch.column_names, batch.columns))),
        _DECODED_SCHEMA,
        "ids",
    )
    return _cast_decoded_to_string(decoded_df)


def round_trip(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` followed by ``decode``, decoding in the same Python worker that assembles the token ids."""
    return _cast_decoded_to_string(
        _encode_documents(
            documents_df,
            vocabulary,
            _build_decoder(documents_df.sparkSession, vocabulary),
            _DECODED_SCHEMA,
        )
    )


def compute_digests(decoded_df: DataFrame) -> DataFrame:
    """Summarize ``decode`` output with ``n_tokens`` and SHA-256 digests of the ids and text for cheap comparison."""
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _encode_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    postprocess: Callable[[dict], dict],
    schema: str,
) -> DataFrame:
    vocabulary_broadcast = documents_df.sparkSession.sparkContext.broadcast(vocabulary)
    words_df = select_texts(documents_df).select(
        "doc_id", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("keys")
    )

    def assemble_token_ids(joined: JoinedBatch) -> dict:
        ids, word_offsets = unpack_list_array(
            joined.values.cast(pa.list_(pa.int32())).take(joined.slots)
        )
        return postprocess(
            {
                "doc_id": joined.rows["doc_id"],
                "ids": to_list_array(ids, word_offsets[joined.offsets]),
            }
        )

    return join_positions(
        words_df,
        split=lambda batches: slice_batches(batches, "keys"),
        new_shard=lambda: WordTable(vocabulary_broadcast.value),
        finish=assemble_token_ids,
        schema=schema,
        n_keys=words_df.select(F.explode("keys").alias("word"))
        .agg(F.approx_count_distinct("word"))
        .first()[0],
    )


def _build_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[dict], dict]:
    pieces_broadcast = spark.sparkContext.broadcast(PieceTable(vocabulary))
    return lambda columns: columns | {
        "decoded": pieces_broadcast.value.join(columns["ids"])
    }


def _cast_decoded_to_string(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [byte for byte in range(33, 256) if chr(byte).isprintable()]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
}


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
