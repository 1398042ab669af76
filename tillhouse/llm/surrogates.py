"""Generate keyed, format-preserving surrogates for entities and format them to match each mention."""

from __future__ import annotations

import hmac
import re
import unicodedata
from collections.abc import Sequence
from functools import cache
from hashlib import shake_256
from itertools import chain, count, repeat
from math import gcd, prod
from string import ascii_uppercase, digits

from tillhouse.llm.entities import GIVEN_NAMES, iban_remainder, luhn_remainder

# Vowels and consonants for each script, used to keep synthetic names pronounceable.
_LETTERS_BY_SCRIPT = {
    "latin": ("aeiou", "bcdfghjklmnpqrstvwxyz"),
    "cyrillic": ("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    "greek": ("αεηιουω", "βγδζθκλμνξπρστφχψ"),
}
# Suffixes for synthetic given names, by script and gender.
_NAME_ENDINGS = {
    ("latin", "female"): "ina ella issa ette ia",
    ("latin", "male"): "bert mund ardo ius ald",
    ("cyrillic", "female"): "ина ия елла",
    ("cyrillic", "male"): "ислав имир ий",
    ("greek", "female"): "ίνα ία ούλα",
    ("greek", "male"): "ιος άκης ας",
}
_ATTEMPTS_PER_LENGTH = 64


def draw(
    key: bytes, kind: str, value: str, attempt: int, gender: str | None = None
) -> str:
    """Generate a surrogate of the same type and format, which cannot be predicted or reversed without ``key``.

    Successive attempts follow a keyed permutation of all values in the format, so they eventually reach any unused one.
    Names and emails have no fixed length, so they instead grow by one letter after too many collisions at one length.
    """
    if kind == "given_name":
        return _draw_given_name(key, value, gender, attempt)
    if kind == "ip":
        separator, base, limit = (":", 16, 2**16) if ":" in value else (".", 10, 255)
        parts = [
            range(base ** (len(part) - 1), min(base ** len(part), limit))
            for part in value.split(separator)
        ]
        # Preserve zero groups, because IPv6 notation may omit a run of them.
        parts = [
            [0] if (base, old) == (16, "0") else part
            for part, old in zip(parts, value.split(separator))
        ]
        return separator.join(
            format(part, "x" if base == 16 else "d")
            for part in _nth(key, value, parts, attempt)
        )
    if kind == "card":
        body = value[0] + "".join(
            _nth(key, value, [digits] * (len(value) - 2), attempt)
        )
        return next(
            body + digit
            for digit in digits
            if luhn_remainder(body + digit) == luhn_remainder(value)
        )
    if kind == "iban":
        body = "".join(
            _nth(
                key,
                value,
                [digits if old in digits else ascii_uppercase for old in value[4:]],
                attempt,
            )
        )
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{body}'):02d}{body}"
    if kind == "email":
        name, _, tld = value.rpartition(".")
        return f"{_word(key, value, [*map(_substitution_alphabet, name)], _LETTERS_BY_SCRIPT['latin'], attempt)}.{tld}"
    if kind == "surname":
        letter_groups = _LETTERS_BY_SCRIPT[_detect_script(value)]
        pattern = [
            (
                letter_groups[1 - i % 2]
                if _substitution_alphabet(old) in letter_groups
                else _substitution_alphabet(old)
            )
            for i, old in enumerate(value)
        ]
        return _word(key, value, pattern, letter_groups, attempt)
    return "".join(_nth(key, value, [*map(_substitution_alphabet, value)], attempt))


def match_format(mention: str, kind: str, surrogate: str) -> str:
    """Format ``surrogate`` to match ``mention``: its punctuation for numbers, or its capitalisation for words."""
    if kind == "ip" and ":" in mention:
        groups = (group for group in surrogate.split(":") if group != "0")
        formatted = re.sub(
            r"\b0*[^0:][^:]*", lambda match: next(groups).zfill(len(match[0])), mention
        )
        return formatted.upper() if mention.isupper() else formatted
    if kind == "ip":
        return surrogate
    if kind in ("email", "given_name", "surname"):
        case_template = chain(mention, repeat(mention[-1]))
        return "".join(
            new.upper() if old.isupper() else new
            for new, old in zip(surrogate, case_template)
        )
    surrogate_chars = iter(surrogate)
    return "".join(next(surrogate_chars) if old.isalnum() else old for old in mention)


def _draw_given_name(key: bytes, name: str, gender: str, attempt: int) -> str:
    """Pick another known name of the same script and gender in keyed cyclic order, falling back to synthetic names."""
    script = _detect_script(name)
    pool = {name, *GIVEN_NAMES[script, gender].lower().split()}
    cycle = sorted(
        pool, key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256")
    )
    if attempt < len(cycle) - 1:
        return cycle[cycle.index(name) - 1 - attempt]
    vowels, consonants = _LETTERS_BY_SCRIPT[script]
    pattern = [consonants, vowels, consonants, _NAME_ENDINGS[script, gender].split()]
    return _word(key, name, pattern, _LETTERS_BY_SCRIPT[script], attempt)


def _word(
    key: bytes,
    value: str,
    pattern: list[Sequence[str]],
    letter_groups: Sequence[str],
    attempt: int,
) -> str:
    while attempt >= (
        max_attempts := min(prod(map(len, pattern)), _ATTEMPTS_PER_LENGTH)
    ):
        attempt = attempt - max_attempts
        pattern = [letter_groups[pattern[0] == letter_groups[0]], *pattern]
    return "".join(_nth(key, value, pattern, attempt))


def _nth(key: bytes, value: str, pattern: Sequence[Sequence], attempt: int) -> list:
    """Pick one option per position of ``pattern``: the combination ``attempt`` keyed strides from a keyed start."""
    size = prod(map(len, pattern))

    def derive_int(label: str) -> int:
        stream = shake_256(hmac.digest(key, f"{label}|{value}".encode(), "sha256"))
        return int.from_bytes(stream.digest(size.bit_length() // 8 + 16), "big")

    stride = next(
        stride
        for stride in count(derive_int("stride") % size)
        if gcd(stride, size) == 1
    )
    index = (derive_int("start") + attempt * stride) % size
    selected = []
    for options in pattern:
        index, option_index = divmod(index, len(options))
        selected.append(options[option_index])
    return selected


def _detect_script(word: str) -> str:
    script = unicodedata.name(word[0], "").partition(" ")[0].lower()
    return script if script in _LETTERS_BY_SCRIPT else "latin"


@cache
def _substitution_alphabet(character: str) -> str:
    """Return the allowed replacements: digits for a digit, similar same-script letters for a letter, else itself."""
    for group in (digits, *chain(*_LETTERS_BY_SCRIPT.values())):
        if character in group:
            return group
    if not character.isalnum():
        return character

    def classify(letter: str) -> tuple:
        case_round_trips = letter.upper().lower() == letter
        return (
            unicodedata.category(letter),
            unicodedata.name(letter, "").partition(" ")[0],
            case_round_trips,
        )

    page_start = ord(character) // 128 * 128
    target_class = (*classify(character)[:2], True)
    return (
        "".join(
            c
            for c in map(chr, range(page_start, page_start + 128))
            if classify(c) == target_class
        )
        or character
    )
