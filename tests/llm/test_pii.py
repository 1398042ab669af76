"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic test data."""

import random
import re
from ipaddress import ip_address

import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import frame
from tillhouse.llm import queries
from tillhouse.llm.entities import (
    NAME_TO_POOL,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from tillhouse.llm.pii import assign_surrogates, derive_key_from_corpus, pseudonymize
from tillhouse.llm.surrogates import draw

KEY = b"made up for the tests"
TEXTS = [
    "\N{GRINNING FACE} Zoé.Ray42@mail.example.com | +1 (202) 555-0143 | 192.0.2.17 | 4111 1111 1111 1111 | 900-12-3456",
    "zoé.ray42@MAIL.example.com | 202.555.0143 | 192.000.002.017 | 4111111111111111 | +44 20 7946 0958",
    "Maria Quillfeather met Dr. Thornwick. Later QUILLFEATHER wrote, and Maria left with Peter Thornwick.",
    "Анна Перова и Иван Перов",
]
TEXTS_WITHOUT_PII = [
    "Version 1.2.3 of 2024-01-05 costs 1,299.00; see @home.",
    "Order 1234567890123 or 300.1.2.3, said Maria.",
]


@pytest.fixture(scope="module")
def rewritten(spark):
    rows = [
        *enumerate(TEXTS + TEXTS_WITHOUT_PII),
        (1, TEXTS[1]),
        (None, TEXTS[1]),
        *edge_case_rows(),
    ]
    return collect_rows(pseudonymize(documents(spark, rows), KEY))


@pytest.fixture(scope="module")
def texts(rewritten):
    return {doc_id: text for doc_id, text, *_ in rewritten}


def test_replaces_values_and_preserves_formats(texts):
    def to_format_mask(text):
        return re.sub(
            "[0-9]",
            "9",
            "".join("A" if c.isupper() else "a" if c.islower() else c for c in text),
        )

    assert to_format_mask(texts[0]) == to_format_mask(TEXTS[0])
    before = find_mentions(TEXTS[0])
    after = find_mentions(texts[0])
    assert [mention.kind for mention in after] == [
        "email",
        "phone",
        "ip",
        "card",
        "national_id",
    ]
    assert not {mention.value for mention in before} & {
        mention.value for mention in after
    }
    assert luhn_remainder(after[3].value) == 0


def test_entity_gets_same_surrogate_regardless_of_formatting(texts):
    first, second = (
        [mention.value for mention in find_mentions(texts[doc_id])] for doc_id in (0, 1)
    )
    assert first[:4] == second[:4] and re.search(
        r"\+44 (?!20 7946)\d\d \d{4} \d{4}$", texts[1]
    )


def test_names_preserve_gender_script_and_coreference(texts):
    latin = re.fullmatch(
        r"(\w+) (\w+) met Dr. (\w+). Later (\w+) wrote, and \1 left with (\w+) \3.",
        texts[2],
    )
    assert (NAME_TO_POOL[latin[1]], NAME_TO_POOL[latin[5]]) == (
        ("latin", "female"),
        ("latin", "male"),
    )
    assert latin[2].upper() == latin[4] and not set(latin.groups()) & set(
        re.findall(r"\w{6,}", TEXTS[2])
    )
    cyrillic = re.fullmatch(r"(\w+) ([А-Я][а-я]{2})ова и (\w+) \2ов", texts[3])
    assert (NAME_TO_POOL[cyrillic[1]], NAME_TO_POOL[cyrillic[3]]) == (
        ("cyrillic", "female"),
        ("cyrillic", "male"),
    )
    assert (latin[1], cyrillic[1], cyrillic[2]) != ("Maria", "Анна", "Пер")


def test_rows_without_pii_are_unchanged_and_duplicates_are_consistent(rewritten, texts):
    unchanged_rows = [
        *enumerate(TEXTS_WITHOUT_PII, len(TEXTS)),
        *((doc_id, text or "") for doc_id, text in edge_case_rows()),
    ]
    assert_same_rows([row[:2] for row in rewritten if not row[2]], unchanged_rows)
    assert [doc_id for doc_id, text, *_ in rewritten if text == texts[1]] == [
        None,
        1,
        1,
    ]


def gender_of(surrogate):
    name = surrogate.capitalize()
    return (
        NAME_TO_POOL[name][1]
        if name in NAME_TO_POOL
        else "female" if name.endswith(("a", "ette")) else "male"
    )


def test_detects_names_from_context_and_corpus_evidence(spark):
    cases = {
        "Mrs. Jennifer Williams": (r"Mrs\. (\w+) \w+", "female"),
        "Mr. Robert Johnson": (r"Mr\. (\w+) \w+", "male"),
        "Yesterday Robert Johnson met Jennifer Williams": (
            r"Yesterday \w+ \w+ met (\w+) \w+",
            "female",
        ),
        "John F. Kennedy": (r"(\w+) F\. \w+", "male"),
        "JOHN SMITH": (r"([^a-z ]+) [A-Z]+", "male"),
        "ROBERT JOHNSON": (r"([^a-z ]+) [A-Z]+", "male"),
        "Smith, John": (r"\w+, (\w+)", "male"),
        "Ingrid O'Neill said that she would": (
            r"(\w+) \w'\w+ said that she would",
            "female",
        ),
        "Luca Ferri said that he would": (r"(\w+) \w+ said that he would", "male"),
    }
    negative_cases = [
        "New York is new to us, and new to them",
        "THE END",
        "Later, Maria left.",
        "Thanks, John",
        "thanks all",
    ]
    negative_cases += [
        "see the Quill Register",
        "under Apache License terms",
        "Quillby New and others",
    ]
    actual = dict(
        collect_rows(
            pseudonymize(documents(spark, enumerate([*cases, *negative_cases])), KEY),
            "doc_id",
            "text",
        )
    )
    given_names = [
        re.fullmatch(pattern, actual[doc_id])[1]
        for doc_id, (pattern, _) in enumerate(cases.values())
    ]
    assert [*map(gender_of, given_names)] == [gender for _, gender in cases.values()]
    assert (given_names[0], given_names[1].upper(), given_names[3]) == (
        given_names[2],
        given_names[5],
        given_names[6],
    )
    for doc_id, text in enumerate(cases):
        assert set(re.findall(r"[A-Z]\w{3,}", text)) & set(
            re.findall(r"\w+", actual[doc_id])
        ) <= {"Yesterday"}
    assert [*actual.values()][len(cases) :] == negative_cases


def test_ipv6_card_and_iban_surrogates_are_valid(spark):
    values = ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8A2E:0370:7334"]
    values += ["3782 822463 10005", "GB82 WEST 1234 5698 7654 32"]
    ((text, kinds),) = collect_rows(
        pseudonymize(documents(spark, [(1, " | ".join(values))]), KEY), "text", "kinds"
    )
    compressed_ip, expanded_ip, card, iban = surrogates = text.split(" | ")
    assert kinds == ["ip", "ip", "card", "iban"] and [*map(len, surrogates)] == [
        *map(len, values)
    ]
    assert ip_address(compressed_ip) == ip_address(expanded_ip) and not set(
        surrogates
    ) & set(values)
    assert (
        luhn_remainder(card.replace(" ", "")),
        iban_remainder(iban.replace(" ", "")),
    ) == (0, 1)


def test_only_injected_entities_are_replaced_and_mapping_is_one_to_one(spark):
    rng = random.Random(8)
    names = [
        word.capitalize() + "x"
        for word in set(generate_text("names", 400, "lu").split())
    ]
    entities = [f"{names.pop()} {names.pop()}" for _ in range(60)] + [
        f"900-12-{n:04d}" for n in range(60)
    ]
    entities += [f"user{n}@example.com" for n in range(60)] + [
        f"192.0.2.{n}" for n in range(60)
    ]
    texts = [
        " ".join(
            f"{generate_text(rng.random(), 6)} {rng.choice(entities)}" for _ in range(8)
        )
        for _ in range(200)
    ]
    actual = collect_rows(
        pseudonymize(documents(spark, enumerate(texts)), KEY), "doc_id", "text"
    )

    mapping = {
        pair
        for doc_id, text in actual
        for pair in zip(texts[doc_id].split(), text.split(), strict=True)
    }
    replacements = {old: new for old, new in mapping if old != new}
    injected = set(" ".join(entities).split())
    assert replacements.keys() == injected & {
        old for old, _ in mapping
    } and not injected & set(replacements.values())
    assert (
        len(mapping)
        == len({old for old, _ in mapping})
        == len({new for _, new in mapping})
    )


def test_job_replaces_every_email(spark, medium_dir):
    def extract_emails(texts):
        return set(
            re.findall(
                r"\b[\w.]+@\w+(?:\.\w+)+",
                " ".join(text for text in texts if "@" in (text or "")),
            )
        )

    before = extract_emails(
        pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist()
    )
    after = extract_emails(
        text
        for (text,) in collect_rows(queries.pii_surrogates(spark, medium_dir), "text")
    )
    assert len(before) == len(after) > 0 and not before & after


def test_preserves_format_until_value_space_is_exhausted_then_raises(spark):
    def generate_surrogates(count):
        entities_df = frame(
            spark,
            "kind string, value string",
            [("phone", f"{n:02d}") for n in range(count)] * 2,
        )
        return [
            surrogate
            for (surrogate,) in collect_rows(
                assign_surrogates(entities_df, KEY), "surrogate"
            )
        ]

    assert generate_surrogates(50) == [str(n) for n in range(50, 100)]
    with pytest.raises(ValueError, match="no free value"):
        generate_surrogates(51)


def test_surrogates_depend_on_key_and_derived_key_depends_on_corpus(spark):
    surrogates = [draw(key, "phone", "2025550143", 0) for key in (KEY, KEY, b"another")]
    assert surrogates[0] == surrogates[1] != surrogates[2]
    keys = [
        derive_key_from_corpus(documents(spark, enumerate(texts)))
        for texts in ("ab", "ba", "ac")
    ]
    assert keys[0] == keys[1] != keys[2]


def test_handles_batch_of_false_positives_after_batch_with_replacements(
    spark, configure
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
            "spark.sql.shuffle.partitions": "1",
        }
    )
    false_positive = "They crossed the Zorbath Quellmoor at dawn."
    assert find_mentions(false_positive)
    rows = [
        (n, false_positive if n % 2 else f"Write to box{n}@example.com")
        for n in range(20)
    ]
    actual = collect_rows(
        pseudonymize(documents(spark, rows), KEY), "doc_id", "n_replaced"
    )
    assert_same_rows(actual, [(n, 1 - n % 2) for n in range(20)])
