"""Tests for secret detection and masking. All credentials, accounts and hosts in this file are fake."""

import random
import re
from hashlib import sha256
from itertools import combinations

import pytest

from tests.llm.support import CONFLICTING_COLUMNS, documents, edge_case_rows
from tests.support.comparing import assert_same_rows, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.credentials import find_secrets, mask_secrets

ACCESS = "AKIA" + "MADEUP0123456789"
KEY = "madeUP/key+" + "x" * 29
BASELINE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
LINKED_CREDENTIAL_CASES = {
    f"{ACCESS} {KEY}": [("access", ACCESS), ("key", KEY)],
    f"checksum {KEY}": [],
    f"{ACCESS}{' ' * 200}{KEY}": [("access", ACCESS), ("key", KEY)],
    f"{ACCESS}{' ' * 201}{KEY}": [("access", ACCESS)],
    f"{ACCESS}\n\n{KEY}": [("access", ACCESS)],
    "password: tiger": [],
    "user=scott at https://db.example.com": [],
    "\N{GRINNING FACE} user=scott\npassword: tiger\nhost=db.example.com:5432": [
        ("login", "scott"),
        ("assign", "tiger"),
        ("host", "db.example.com:5432"),
    ],
    "[one]\nuser=scott\n[two]\npassword=tiger": [],
    "postgres://scott:tiger@db.example.com/sales": [
        ("url", "db.example.com"),
        ("url_password", "tiger"),
    ],
    f"ftp://{'u' * 300}:{'P' * 1000}@example.com": [
        ("url", "example.com"),
        ("url_password", "P" * 1000),
    ],
    "login=scott password=t!ger": [("login", "scott"), ("whole_value", "t!ger")],
}


def baseline_findings(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            BASELINE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (
        sum(pattern_index == target_index for _, pattern_index, _ in spans)
        for target_index in range(3)
    )
    return (
        doc_id,
        *counts,
        sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_job_reports_all_strong_matches_with_code_point_offsets(spark, tmp_path):
    rng = random.Random(3)
    parts = [
        "Token",
        "api_KEY",
        "ſecret",
        "secret",
        "=",
        ": ",
        "'",
        " ",
        "\n\n",
        "é\N{GRINNING FACE}",
        "AKIA",
        "0" * 7,
    ]
    parts += ["abcdef012", "ABCDEFG", "user="]
    rows = [(doc_id, "".join(rng.choices(parts, k=80))) for doc_id in range(150)]
    rows += [
        rows[0],
        (None, rows[1][1]),
        (500, f"token={'a1' * 10} " * 2000),
        *edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_rows(queries.secret_scan(spark, str(tmp_path)))
    assert_same_rows(
        [row[:-1] for row in actual], [baseline_findings(*row) for row in rows]
    )
    assert all(spans.count(":") >= 2 * sum(counts) for _, *counts, _, spans in actual)


@pytest.fixture(scope="module")
def findings(spark):
    return dict(
        collect_rows(find_secrets(documents(spark, enumerate(LINKED_CREDENTIAL_CASES))))
    )


@pytest.mark.parametrize(("doc_id", "text"), list(enumerate(LINKED_CREDENTIAL_CASES)))
def test_weak_matches_are_reported_only_when_linked(findings, doc_id, text):
    assert [
        (finding["kind"], text[finding["value_start"] : finding["end"]])
        for finding in findings[doc_id]
    ] == LINKED_CREDENTIAL_CASES[text]


def test_secret_links_to_identifier_and_endpoint(findings):
    login, secret, host = findings[7]
    assert (secret["identifier_start"], secret["endpoint_start"]) == (
        login["start"],
        host["start"],
    )
    assert login["secret_start"] == host["secret_start"] == secret["start"]


def test_linking_matches_pairwise_brute_force(spark):
    rng = random.Random(4)
    role_by_part = {
        "user=scott": "identifier",
        "password=tiger": "secret",
        "host=example.com": "endpoint",
    }
    separators = [" ", " ", "\n", "\n\n", " " * 90, " " * 200, " " * 201]
    texts = [
        "".join(rng.choice([*role_by_part]) + rng.choice(separators) for _ in range(12))
        for _ in range(100)
    ]
    expected = set()
    for doc_id, text in enumerate(texts):
        for left, right in combinations(re.finditer("|".join(role_by_part), text), 2):
            roles = {role_by_part[left[0]], role_by_part[right[0]]}
            gap = text[left.end() : right.start()]
            if roles > {"secret"} and len(gap) <= 200 and "\n\n" not in gap:
                expected |= {(doc_id, left.start()), (doc_id, right.start())}
    actual = collect_rows(find_secrets(documents(spark, enumerate(texts))))
    assert {
        (doc_id, finding["start"])
        for doc_id, findings in actual
        for finding in findings
    } == expected


def test_masks_password_up_to_closing_quote_or_whitespace(spark):
    expected_by_input = {
        'password = "abcdefghijkl!Secr3t#tail" next': 'password = "[SECRET]" next',
        "secret: 'a b\\'c!d e f g h i'; next": "secret: '[SECRET]'; next",
        "f(token=ab!cdefghij#klm), next": "f(token=[SECRET]), next",
        '{"token":"abcdefghijklmn","next":1}': '{"token":"[SECRET]","next":1}',
        "token=" * 100_000: "token=[SECRET]",
        'token="' + "a\\\\" * 100_000: 'token="[SECRET]',
    }
    assert collect_rows(
        mask_secrets(documents(spark, enumerate(expected_by_input))), "doc_id", "text"
    ) == [*enumerate(expected_by_input.values())]


def test_masking_changes_only_secret_values_and_n_chars(spark):
    rows = [
        (1, f"﻿é token = '{'0f' * 10}'﻿ and {ACCESS}"),
        (2, "password: tiger"),
        (3, None),
    ]
    docs = documents(spark, rows).selectExpr("*", "7L AS n_chars")
    masked_df = mask_secrets(docs)
    expected = "﻿é token = '[SECRET]'﻿ and [SECRET]"
    assert masked_df.dtypes == docs.dtypes and set(CONFLICTING_COLUMNS) < set(
        masked_df.columns
    )
    assert collect_rows(masked_df, "doc_id", "text", "n_chars") == [
        (1, expected, len(expected)),
        (*rows[1], 7),
        (*rows[2], 7),
    ]
