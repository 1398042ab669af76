"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb

from tests.support.tables import frame

DOCUMENTS = "doc_id bigint, text string, lang string"
SYLLABLES_BY_LANG = {
    "ka": "ka ki ku ra ri ta to mo na shi".split(),
    "lu": "lu lé bel ver oin eau que mon ais".split(),
    "zh": "жа ро ви ста ны ко ле про".split(),
}
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "text_key",
    "words",
    "keys",
    "spans",
    "score",
    "row",
    "count",
    "digest",
    "_doc_id",
    "a.b",
)


def generate_text(seed, num_words, lang="ka"):
    """Generate text in a synthetic language in which short words are frequent."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(num_words)
    )


def edited(text, positions, prefix="xx"):
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def edge_case_rows(first_id=9000, long_words=30_000):
    """Return rows covering null, empty and very long texts, a duplicate row, an id with two texts, and null ids."""
    texts = [
        None,
        "",
        " \n\t",
        generate_text("long", long_words),
        generate_text("twice", 60),
        generate_text("one", 60),
    ]
    rows = [(first_id + offset, text) for offset, text in enumerate(texts)]
    return [
        *rows,
        rows[4],
        (rows[5][0], generate_text("other", 60)),
        (None, generate_text("nameless", 60)),
        (None, None),
    ]


def documents(spark, rows):
    """Create a three-partition DataFrame from ``(doc_id, text[, lang])`` rows and add ``CONFLICTING_COLUMNS``."""
    df = frame(spark, DOCUMENTS, rows).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def run_corpus_sql(data_dir, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
        )
    result = connection.sql(sql)
    return result.columns, result.fetchall()
