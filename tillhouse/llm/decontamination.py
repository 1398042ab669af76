"""Detect benchmark passages in a corpus with a prefix-filtered set similarity join, using only DataFrame functions.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that contains all but
``m`` of them must contain at least one of any ``m + 1``. Shingles are therefore sorted by corpus frequency, rarest
first, and only that prefix of each window is joined (Chaudhuri, Ganti and Kaushik, 2006). Length and position filters
prune the candidates, and the rest are verified against the actual words.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_documents,
    select_keyed_texts,
    sanitize_text,
    join_findings,
)
from tillhouse.llm.spans import merge_spans, total_length
from tillhouse.operators.joins import lookup

# Runs of ASCII letters, digits and non-ASCII characters. Java tests an enumerated class in one lookup, unlike ranges.
_WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Maximum number of 64-bit words in the benchmark's Bloom filter, which bounds its broadcast size.
MAX_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class MatchConfig:
    """Settings that define an occurrence of a benchmark window in a document.

    A window is ``window_words`` consecutive words of an item; a shorter, non-empty item forms a single window. It
    matches a document span of the same length that has at least a ``containment`` fraction of its shingles
    (``shingle_words`` words each) at the same offsets. 1 requires an exact match; lower values allow substituted words.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word, and containment must be above 0 and at most 1."
            )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``n_words``, contaminated word ``spans``, their total length ``n_hit`` and ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text``. Matching is case-insensitive for A to Z. Each input row produces
    one output row, even if its ID is null or duplicated. Null and empty texts have no words in either table. Duplicate
    items count once; an item with a null ID still flags words but is not listed. An empty benchmark flags nothing.
    Texts are never truncated, extra columns are ignored regardless of name, and empty input gives an empty result.
    """
    word_counts, occurrences = _search(documents, benchmark, config)
    findings = occurrences.groupBy(*DOCUMENT_KEY).agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return join_findings(word_counts, findings).select(
        "doc_id",
        F.col("n_words").cast("long"),
        total_length(F.col("spans")).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark window, unchanged. Rows without words are always kept."""
    contaminated_keys = (
        find_occurrences(documents, benchmark, config).select(*DOCUMENT_KEY).distinct()
    )
    return join_documents(documents, materialize(contaminated_keys), "left_anti")


def find_occurrences(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the document key, ``item_id``, and ``start`` and ``end`` word offsets of each window occurrence."""
    return _search(documents, benchmark, config)[1]


def _search(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``n_words`` and the occurrences. Only documents with a candidate are tokenized twice."""
    texts = select_keyed_texts(documents)
    windows = materialize(_build_windows(benchmark, config))
    # There are at most shingle_words distinct widths; all but the largest come from very short items.
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [config.shingle_words]
    window_shingles = _explode_shingles(windows.drop("item_id").distinct(), max(widths))
    window_shingles = materialize(
        window_shingles.filter("position < n_shingles").drop("words")
    )

    tokenized = texts.select(*DOCUMENT_KEY, _words(F.col("text")).alias("words"))
    is_head = f"coalesce(position, 0) = 0 AND width = {widths[0]} AS is_head"
    doc_shingles = _explode_shingles(
        tokenized.withColumn("width", F.explode(F.lit(widths))), max(widths)
    )
    doc_shingles = doc_shingles.selectExpr(
        *DOCUMENT_KEY, "size(words) AS n_words", "position", "shingle", is_head
    )
    filtered = materialize(
        _flag_candidate_shingles(doc_shingles, window_shingles).filter(
            "is_wanted OR is_head"
        )
    )
    postings = filtered.filter("is_wanted")

    in_bounds = (
        "size <= n_words AND position >= offset AND position - offset + size <= n_words"
    )
    matches = lookup(
        postings,
        _select_prefix_shingles(window_shingles, postings),
        ["shingle"],
        "inner",
        where=in_bounds,
    )
    candidate = F.struct(
        (F.col("position") - F.col("offset")).alias("start"), "size", "window_key"
    )
    candidates = matches.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(candidate).alias("candidates")
    )
    return filtered.filter("is_head").select(*DOCUMENT_KEY, "n_words"), _verified(
        texts, candidates, windows
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(_WORD), 0
    )


def _build_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's distinct windows, with their shingle ``width``, shingle count and matches ``needed``."""
    items = benchmark.select(
        "item_id", _words(sanitize_text(F.col("text"))).alias("words")
    ).filter("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - config.window_words + 1, F.lit(1))
    )
    windows = items.select("*", F.explode(starts).alias("first"))
    return (
        windows.select(
            "item_id",
            F.slice("words", F.col("first"), config.window_words).alias("words"),
        )
        .distinct()
        .withColumns({"window_key": F.xxhash64("words"), "size": F.size("words")})
        .withColumn("width", F.least("size", F.lit(config.shingle_words)))
        .withColumn("n_shingles", F.expr("size - width + 1"))
        .withColumn(
            "needed", F.ceil(F.round(F.col("n_shingles") * config.containment, 9))
        )
    )


def _explode_shingles(rows: DataFrame, max_width: int) -> DataFrame:
    """Explode ``words`` to one row per ``position``, with a ``shingle`` hash of up to ``width`` words from there."""
    # A non-outer explode would add a filter on the array size, causing every text to be tokenized twice.
    exploded = rows.select("*", F.posexplode_outer("words").alias("position", "word"))
    next_words = [
        F.when(F.col("width") > i, F.get("words", F.col("position") + i))
        for i in range(1, max_width)
    ]
    return exploded.withColumn("shingle", F.xxhash64("word", *next_words)).drop("word")


def _flag_candidate_shingles(
    doc_shingles: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Add ``is_wanted`` from a Bloom filter of benchmark shingles, so most other shingles are never shuffled."""
    slot = F.pmod("shingle", F.lit(MAX_FILTER_WORDS)).alias("slot")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in (32, 40, 48, 56)
    )
    bloom_filter = window_shingles.groupBy(slot).agg(
        F.expr(f"bit_or({bitmask_sql}) AS bits")
    )
    probed = doc_shingles.select("*", slot).join(
        F.broadcast(bloom_filter), "slot", "left"
    )
    return probed.selectExpr(
        *doc_shingles.columns, f"(({bitmask_sql}) & ~bits) = 0 AS is_wanted"
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Select each window's ``m + 1`` rarest shingles, where ``m`` is the number an occurrence may be missing."""
    with_frequency = lookup(
        window_shingles,
        postings.groupBy("shingle").agg(F.count("*").alias("frequency")),
        ["shingle"],
    )
    by_rarity = Window.partitionBy("window_key").orderBy(
        F.col("frequency").asc_nulls_first(), "shingle", "position"
    )
    ranked = with_frequency.withColumn("rank", F.row_number().over(by_rarity))
    prefixes = ranked.filter("rank <= n_shingles - needed + 1 AND frequency > 0")
    return prefixes.select(
        "shingle", "window_key", "size", F.col("position").alias("offset")
    )


def _verified(texts: DataFrame, candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Slice each candidate span from its document and keep those that share enough shingles with their window."""
    candidate_docs = join_findings(texts, candidates, "inner").withColumn(
        "words", _words(F.col("text"))
    )
    exploded = candidate_docs.select(*DOCUMENT_KEY, "words", F.inline("candidates"))
    spans = exploded.select(
        *DOCUMENT_KEY,
        "start",
        "window_key",
        F.expr("slice(words, start + 1, size) AS stretch"),
    )
    n_shared_sql = "size(filter(sequence(1, n_shingles), i -> slice(stretch, i, width) = slice(words, i, width)))"
    occurrences = lookup(
        spans,
        windows,
        ["window_key"],
        "inner",
        where=f"stretch = words OR {n_shared_sql} >= needed",
    )
    return occurrences.select(
        *DOCUMENT_KEY, "item_id", "start", F.expr("start + size AS end")
    )
