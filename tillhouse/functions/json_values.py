"""Lossless, strictly typed JSON parsing. Values are represented as raw JSON text.

Spark's built-in parsers coerce ``42`` to ``"42"``, round long numbers, and reject a whole document if one value is too
long, too deeply nested or has duplicate keys. They are used here only to validate syntax and decode individual strings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_integer
from tillhouse.operators.columns import bind_once

UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_JSON_OPTIONS,
}

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack for any value length.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_VALID_STRING = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
_MAX_REGEX_DEPTH = 8
_NESTED = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|{inner})*+[\]}}]',
    range(_MAX_REGEX_DEPTH),
    "(?!)",
)
_SCALAR = rf'{_STRING}|[^\s,:"\[\]{{}}]++'
# A child nested deeper than _MAX_REGEX_DEPTH matches as an empty string.
_NEXT_CHILD = rf"\G(?:\A\s*+[\[{{]|\s*+[,:])\s*+(?![\]}}])({_SCALAR}|{_NESTED}|)"
_NUMBER = r"\A(-?)([0-9]++)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?\z"


def split_json_array(body: Column | str) -> Column:
    """Split a JSON array into the raw text of its elements, or return null unless it is exactly one valid array."""
    # Spark ignores trailing content after a value. To detect it, embed the body as both an object member and an array
    # element (no trailing content is valid in both), then check that the parser reaches a sentinel: the body's hash.
    sentinel = F.xxhash64(body)
    skeleton = F.regexp_replace(body, _NEXT_VALID_STRING, '$1""')
    wrapped = F.format_string(
        '[{"member":%1$s,"element":[%1$s]},{"seal":%2$d}]', skeleton, sentinel
    )
    parsed_sentinel = F.get(
        F.from_json(wrapped, "array<struct<seal:bigint>>", _STRICT_JSON_OPTIONS), 1
    )["seal"]
    return F.when(
        F.rlike(body, F.lit(r"\A\s*+\[")) & (parsed_sentinel == sentinel),
        _split_children(body),
    )


def is_object(value: Column | str) -> Column:
    return F.startswith(value, F.lit("{"))


def members(value: Column | str) -> Column:
    """Parse an object into a struct of ``names`` and ``values`` for ``member``, in reverse order; null otherwise."""

    def to_members_struct(children: Column) -> Column:
        names = F.transform(
            F.filter(children, lambda _, index: index % 2 == 1), json_string
        )
        return F.struct(
            names.alias("names"),
            F.filter(children, lambda _, index: index % 2 == 0).alias("values"),
        )

    return F.when(
        is_object(value),
        bind_once(F.reverse(_split_children(value)), to_members_struct),
    )


def member(object_members: Column, *names: str) -> Column:
    """Return the value of the first of ``names`` present, even if it is JSON null. Duplicate keys use the last value."""
    indices = (
        F.array_position(object_members["names"], name).cast("int") - 1
        for name in names
    )
    return F.coalesce(*(F.get(object_members["values"], index) for index in indices))


def json_string(value: Column | str) -> Column:
    """Decode a JSON string. Return null for any other JSON type."""
    decoded = F.get(
        F.from_json(
            F.concat(F.lit("["), value, F.lit("]")),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        ),
        0,
    )
    unquoted = F.when(F.contains(value, F.lit("\\")), decoded).otherwise(
        F.btrim(value, F.lit('"'))
    )
    return F.when(F.startswith(value, F.lit('"')), unquoted)


def json_integer(value: Column | str) -> Column:
    """Parse an integral JSON number or an integer string. Return null for other values or on 64-bit overflow."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(value, _NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")

    def expand_to_bigint(number: Column) -> Column:
        significant = number["significant"]
        n_digits = number["places"]
        padded = F.concat(
            sign,
            F.rpad(
                significant, F.least(n_digits, F.lit(19)).try_cast("int"), F.lit("0")
            ),
        )
        is_integer = n_digits.between(F.length(significant), 19)
        return (
            F.when(significant == "", "0").when(is_integer, padded).try_cast("bigint")
        )

    n_integer_digits = F.length(digits) - F.length(fraction) + power
    exact = bind_once(
        F.struct(
            F.rtrim(digits, F.lit("0")).alias("significant"),
            n_integer_digits.alias("places"),
        ),
        expand_to_bigint,
    )
    return F.coalesce(
        as_integer(F.coalesce(json_string(value), value)),
        F.when(F.rlike(value, F.lit(_NUMBER)), exact),
    )


def minify_json(value: Column | str) -> Column:
    """Remove whitespace between JSON tokens, leaving the tokens unchanged."""
    return F.regexp_replace(value, rf"({_STRING})|\s++", "$1")


def _split_children(container: Column | str) -> Column:
    """Split a well-formed array into its elements, or an object into alternating keys and values."""
    regex_matches = F.regexp_extract_all(container, F.lit(_NEXT_CHILD))
    return bind_once(
        regex_matches,
        lambda matches: F.when(
            F.array_contains(matches, ""), _split_deep_children(container)
        ).otherwise(matches),
    )


def _split_deep_children(container: Column | str) -> Column:
    """Fallback for ``_split_children`` that handles arbitrary nesting by tracking bracket depth."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        position = state["place"] + 1
        is_boundary = (depth == 0) | ((depth == 1) & token.isin(",", ":"))
        boundaries = F.when(
            is_boundary, F.array_append(state["cuts"], position)
        ).otherwise(state["cuts"])
        return F.struct(
            depth.alias("depth"), position.alias("place"), boundaries.alias("cuts")
        )

    def split_tokens(tokens: Column) -> Column:
        def join_between(left: Column, right: Column) -> Column:
            return F.array_join(F.slice(tokens, left + 1, right - left - 1), "")

        def extract_children(state: Column) -> Column:
            boundaries = state["cuts"]
            count = F.size(state["cuts"]) - 1
            return F.zip_with(
                F.slice(boundaries, 1, count),
                F.slice(boundaries, 2, count),
                join_between,
            )

        return F.aggregate(
            tokens,
            F.expr("struct(0 AS depth, 0 AS place, array(1) AS cuts)"),
            scan_token,
            extract_children,
        )

    return bind_once(
        F.regexp_extract_all(container, F.lit(rf"{_SCALAR}|\S"), 0), split_tokens
    )
