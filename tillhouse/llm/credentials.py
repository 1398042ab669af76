"""Detect secrets in a corpus and link the parts of multipart credentials, using only DataFrame functions.

A username, host or short password is weak evidence on its own, but together they can grant access to an account. Each
part is located and assigned a role, and an interval join finds nearby complementary parts in the same scope (a
paragraph or config file section). Strong matches are always reported, weak ones only if linked to a complementary part.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_documents,
    select_keyed_texts,
    get_qualified_columns,
    sanitize_text,
    join_findings,
)
from tillhouse.llm.spans import merge_spans, splice
from tillhouse.operators.joins import lookup

ROLES = ("identifier", "secret", "endpoint")
MAX_GAP = 200
MASK = "[SECRET]"


@dataclass(frozen=True)
class CredentialPattern:
    """A rule for one kind of credential part: the leftmost non-overlapping matches of ``label`` followed by ``value``.

    Values of at least ``strong_from`` characters are strong and reported on their own. Other values of at least
    ``weak_from`` characters are weak. Values that match ``unless`` are skipped, as another rule handles them.
    """

    kind: str
    role: str
    value: str
    label: str = ""
    strong_from: int | None = None
    weak_from: int = 1
    unless: str | None = None

    @property
    def pattern(self) -> str:
        return f"{self.label}({self.value})"


def _assignment_pattern(names: str) -> str:
    return rf"""(?i:{names})["']? *[:=] *["']?"""


_LOGIN_NAMES = r"user(?:_?name)?|login|uid|(?:client|app|account|key)_?(?:id|sid|name)"
_HOST_NAMES = "host(?:name)?|server|endpoint"
_SECRET_LABEL = _assignment_pattern("password|passwd|secret|token|api_?key")
_PLAIN_VALUE = "[A-Za-z0-9+/_.=-]+"
# Quoted values end at the closing quote or end of line. Unquoted values end at whitespace, minus closing punctuation.
_WHOLE_VALUE = "|".join(
    [
        *(rf"(?<={quote})(?:[^{quote}\\\r\n]++|\\.?)++" for quote in "\"'"),
        r"""(?<!["'])[^\s"']\S*(?<![,;)\]}"'])""",
    ]
)
_URL_USER = r"[^\s:/@]++"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign", "secret", _PLAIN_VALUE, _SECRET_LABEL, strong_from=12, weak_from=4
    ),
    CredentialPattern("access", "identifier", "AKIA[A-Z0-9]{14,}", strong_from=18),
    CredentialPattern("hex", "secret", "[0123456789abcdef]{16,}", strong_from=16),
    CredentialPattern(
        "whole_value",
        "secret",
        _WHOLE_VALUE,
        _SECRET_LABEL,
        12,
        weak_from=4,
        unless=rf"^{_PLAIN_VALUE}\z",
    ),
    # 40 mixed-case Base64 characters, the format of a secret access key.
    CredentialPattern(
        "key",
        "secret",
        "(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))(?![^a-z]{40}|[^A-Z]{40}).{40}",
    ),
    CredentialPattern("url_password", "secret", r"[^\s/@]++(?=@)", f"://{_URL_USER}:"),
    CredentialPattern(
        "login",
        "identifier",
        "[A-Za-z0-9_.@-]+",
        "(?<![A-Za-z])" + _assignment_pattern(_LOGIN_NAMES),
        weak_from=2,
    ),
    CredentialPattern(
        "host",
        "endpoint",
        "[A-Za-z0-9.-]++(?!://)(?::[0-9]+)?",
        "(?<![A-Za-z])" + _assignment_pattern(_HOST_NAMES),
    ),
    CredentialPattern(
        "url",
        "endpoint",
        "[A-Za-z0-9.-]+(?::[0-9]+)?",
        rf"[a-z]{{2,12}}://(?:{_URL_USER}(?::[^\s/@]*+)?@)?",
    ),
)
# A blank line, section header or document separator starts a new scope.
_SCOPE_BREAK = CredentialPattern(
    "break", "scope", r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}\]\r?\n|---)"
)


def find_secrets(documents: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return each document's ``doc_id`` and ``findings``, sorted by start and then by ``CREDENTIAL_PATTERNS`` order.

    A finding has a ``kind`` and ``role``; ``start``, ``value_start`` and ``end`` offsets in code points; a ``strong``
    flag; and, for each other role, the start of the nearest linked part within ``max_gap`` characters in the same
    scope, if any. Each input row produces one output row, even if its ID is null or duplicated. Null and empty texts
    have no findings, and texts are never truncated. Extra columns are ignored regardless of their names, and empty
    input gives an empty result.
    """
    texts = select_keyed_texts(documents)
    finding = F.struct(
        "start",
        "kind_no",
        "kind",
        "role",
        "value_start",
        "end",
        "strong",
        *map(_link_column_name, ROLES),
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda x: x.dropFields("kind_no")
    )
    findings = (
        _find_reportable_matches(texts, max_gap)
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_findings.alias("findings"))
    )
    joined = join_findings(texts.drop("text"), findings)
    return joined.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def mask_secrets(
    documents: DataFrame, max_gap: int = MAX_GAP, mask: str = MASK
) -> DataFrame:
    """Replace the value of every finding with ``mask`` and recompute ``n_chars`` if that column is present.

    Overlapping or adjacent values share one mask. Rows without findings, including null texts, are returned unchanged.
    """
    value_spans = F.collect_list(F.struct(F.col("value_start").alias("start"), "end"))
    matches = _find_reportable_matches(select_keyed_texts(documents), max_gap)
    findings = materialize(
        matches.groupBy(*DOCUMENT_KEY).agg(merge_spans(value_spans).alias("spans"))
    )

    columns = get_qualified_columns(documents)
    has_findings = findings["spans"].isNotNull()
    masked = splice(
        sanitize_text(columns["text"]), findings["spans"], lambda _: F.lit(mask)
    )
    for name, new_value in {"text": masked, "n_chars": F.length(masked)}.items():
        if name in columns:
            columns[name] = (
                F.when(has_findings, new_value).otherwise(columns[name]).alias(name)
            )
    return join_documents(documents, findings, "left").select(*columns.values())


def _find_reportable_matches(texts: DataFrame, max_gap: int) -> DataFrame:
    """Return all strong matches, plus the weak matches that are linked to a complementary part.

    The interval join buckets text offsets into bins as wide as the gap. Matches of one kind never overlap, so each bin
    holds only a few, no matter how many the document contains.
    """
    parts = materialize(_parts(texts))
    bin_width = max(max_gap, 16)

    def explode_bins(padding: int) -> DataFrame:
        first, last = (
            F.floor(bound / bin_width)
            for bound in (F.col("start") - padding, F.col("end") + padding)
        )
        return parts.withColumn("cell", F.explode(F.sequence(first, last)))

    join_keys = [*DOCUMENT_KEY, "scope", "cell"]
    others = explode_bins(0).selectExpr(
        *join_keys, "role AS other_role", "start AS other_start", "end AS other_end"
    )
    gap_sql = "greatest(other_start - end, start - other_end, 0)"
    link_condition = f"role <> other_role AND 'secret' IN (role, other_role) AND {gap_sql} <= {max_gap}"
    pairs = lookup(explode_bins(max_gap), others, join_keys, where=link_condition)

    def nearest_start(role: str) -> Column:
        sort_key = F.when(
            F.col("other_role") == role,
            F.shiftleft(F.expr(gap_sql), 31) + F.col("other_start"),
        )
        return F.min_by("other_start", sort_key).alias(_link_column_name(role))

    linked = pairs.groupBy(*parts.columns).agg(*map(nearest_start, ROLES))
    return linked.filter(
        F.col("strong") | F.coalesce(*map(_link_column_name, ROLES)).isNotNull()
    )


def _parts(texts: DataFrame) -> DataFrame:
    """Extract candidate credential parts with their offsets and scope, skipping documents that cannot have findings."""
    text = F.col("text")
    # Except for unlabeled strong matches, a finding requires a secret and a label on it or on its complementary part.
    bare_rules = [
        rule for rule in CREDENTIAL_PATTERNS if rule.strong_from and not rule.label
    ]
    secret_rules = [
        rule
        for rule in CREDENTIAL_PATTERNS
        if rule.role == "secret" and rule not in bare_rules
    ]
    has_bare, has_secret = (
        reduce(or_, (text.rlike(rule.pattern) for rule in rules))
        for rules in (bare_rules, secret_rules)
    )
    candidate_docs = texts.filter(
        has_bare | (text.contains(":") | text.contains("=")) & has_secret
    )
    all_matches = F.concat(
        *(
            _extract_matches(rule, kind_no)
            for kind_no, rule in enumerate([*CREDENTIAL_PATTERNS, _SCOPE_BREAK])
        )
    )
    matches = candidate_docs.select(*DOCUMENT_KEY, F.inline(all_matches)).distinct()

    kind_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("match_no")
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("skipped") + F.col("length")).over(kind_window)
    )
    with_offsets = with_offsets.withColumns(
        {"start": F.expr("end - length"), "value_start": F.expr("end - value_length")}
    )
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    with_scope = with_offsets.withColumn(
        "scope", F.count_if(F.col("role") == _SCOPE_BREAK.role).over(document_window)
    )
    candidates = with_scope.filter(F.col("is_candidate") & F.col("role").isin(*ROLES))
    return candidates.select(
        *DOCUMENT_KEY,
        "scope",
        "kind_no",
        "kind",
        "role",
        "start",
        "value_start",
        "end",
        "strong",
    )


def _extract_matches(rule: CredentialPattern, kind_no: int) -> Column:
    """Extract the matches of one rule, each with the number of characters ``skipped`` since the previous match."""
    matches = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("match"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 1).alias("value"),
        F.split("text", rule.pattern).alias("before"),
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        value_length = F.length(match["value"])
        is_excluded = match["value"].rlike(rule.unless) if rule.unless else F.lit(False)
        return F.struct(
            F.lit(kind_no).alias("kind_no"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            index.alias("match_no"),
            F.length(match["before"]).alias("skipped"),
            F.length(match["match"]).alias("length"),
            value_length.alias("value_length"),
            ((value_length >= rule.weak_from) & ~is_excluded).alias("is_candidate"),
            (
                value_length >= rule.strong_from if rule.strong_from else F.lit(False)
            ).alias("strong"),
        )

    return F.transform(
        F.filter(matches, lambda x: x["match"].isNotNull()), build_match_struct
    )


def _link_column_name(role: str) -> str:
    return f"{role}_start"
