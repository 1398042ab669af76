"""Detect PII mentions in a text, each with a normalized value that identifies the entity."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from ipaddress import IPv6Address
from typing import NamedTuple

import regex

# Common given names, pooled by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Carmen Claire Elena Emma Julia Laura Lucía Maria Marie Mary Sarah Sofia Sophie",
    (
        "latin",
        "male",
    ): "Carlos Daniel David Hans James Jean John José Juan Lukas Michael Paul Peter Pierre Thomas",
    ("cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    ("cyrillic", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος",
}
NAME_TO_POOL = {
    name: pool for pool, names in GIVEN_NAMES.items() for name in names.split()
}
# Gender scores of titles and pronouns: 1 for female, -1 for male, 0 for neutral.
TITLES = {
    **dict.fromkeys("Mrs Ms Miss Lady Frau Madame Mme Mlle Señora Sra Doña".split(), 1),
    **dict.fromkeys("Mr Sir Lord Herr Monsieur Señor Sr".split(), -1),
    **dict.fromkeys("Dr Prof".split(), 0),
}
PRONOUNS = dict.fromkeys("she her elle ella она".split(), 1) | dict.fromkeys(
    "he him his il él он".split(), -1
)
# Suffixes that classify a given name as female when there is no other evidence.
FEMALE_SUFFIXES = "a ie ine elle ette een lyn beth а я α η".split()
# Words that often start a sentence before a name. They are never treated as names, even in a small corpus.
SENTENCE_STARTERS = "A After And As At But By Dear For From Hello Hi If In Later On The Then To Today When With Yesterday".split()
# Words that mark a capitalised sequence as the name of an organisation, place or other non-person entity.
NON_PERSON_WORDS = "Avenue Bank Commons Company Corporation Foundation Inc Licence License Ltd Road Street University".split()
# Gendered suffixes of Russian and Greek surnames. They are excluded from the mention, so relatives share a stem.
GENDERED_SUFFIXES = "ова ева ина ская ов ев ин ский ος ου ης η ας α".split()

_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
# Matches every text that contains a mention, and is simple enough for a linear-time regex engine to prefilter batches.
MENTION_PREFILTER = rf"[0-9@]|(?:\p{{Lu}}[^ ]*[^ .!?]|{_TITLE}) \p{{Lu}}"
_TITLE_WEIGHT = 10

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NUMERIC_PATTERNS = (
    rf"(?<![0-9]\.)(?P<ip>(?:{_OCTET}\.){{3}}{_OCTET})(?!\.[0-9])",
    r"(?P<card>[0-9]{13,19}|[0-9]{4}[ -](?:[0-9]{6}[ -][0-9]{4,5}|(?:[0-9]{4}[ -]){2}[0-9]{1,7}))",
    r"(?P<national_id>[0-9]{3}-[0-9]{2}-[0-9]{4})",
    # The country code is not PII, and excluding it lets different formats of a number normalize to the same value.
    r"(?:\+1[ .-]?)?(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})",
    r"\+(?:[0-9]{1,3}[ .-]|1|[0-9]{2})(?P<phone>(?:\([0-9]{1,4}\) ?)?[0-9](?:[ -]?[0-9]){6,10})(?!\.[0-9])",
)
_EMAIL = r"(?<![\w.+-])[.+-]*+(?P<email>[\w.+-]++@[\w-]++(?:\.[\w-]+)+)"
_IBAN = r"(?P<iban>[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?))"
_IPV6 = r"(?<!:)(?P<ip>(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?!:\w|\.[0-9])"
_STRUCTURED_ENTITY = regex.compile(
    rf"{_EMAIL}|(?<!\w)(?:{_IBAN}|{_IPV6}|(?=[0-9(+])(?:{'|'.join(_NUMERIC_PATTERNS)}))(?!\w)"
)
_CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:['’-]?\p{Lu}\p{Ll}+)*\b"
_WORD = rf"(?!(?:{_TITLE}|{'|'.join(SENTENCE_STARTERS)}),? )(?P<name>{_CAPITALISED})"
_SHOUTED = r"(?P<name>\p{Lu}{2,}\b)"
_INITIALS = r"(?:\p{Lu}\. ?){0,3}"
_NAME_SEQUENCE = regex.compile(
    rf"\b(?=\p{{Lu}})(?:(?P<title>{_TITLE}) {_INITIALS})?"
    rf"(?:{_WORD}(?: {_INITIALS}{_WORD})*+|{_SHOUTED}(?: {_INITIALS}{_SHOUTED})*+)"
)
_SURNAME_FIRST = regex.compile(
    rf"\b(?=\p{{Lu}})(?:{_WORD}|{_SHOUTED}), (?={_WORD}(?! \p{{Lu}}\p{{L}}))"
)
_AFTER_ARTICLE = regex.compile(r"(?<=\b[Tt]he (?:\p{Lu}{2,} )?)")
_PRONOUN = regex.compile(rf"\P{{Lu}}{{0,100}}?\b((?i:{'|'.join(PRONOUNS)}))\b")
_NAME_LIKE = regex.compile(r"\b\p{Lu}\p{L}+(?:['’-]\p{Lu}\p{L}+)*\b")
_STEM = regex.compile(rf"(.{{3,}}?)(?i:{'|'.join(GENDERED_SUFFIXES)})")


class Mention(NamedTuple):
    """A span of PII. Mentions with the same ``kind`` and ``value`` refer to the same entity, regardless of formatting.

    A name detected by pattern alone is valid only if the corpus classifies ``if_given`` as a given name and does not
    classify ``unless_ordinary`` as a common word. ``vouches`` marks a surname as evidence that the preceding word is
    a given name. ``femininity`` is the gender score of a given name, based on nearby titles and pronouns.
    """

    start: int
    end: int
    kind: str
    value: str
    if_given: str | None = None
    unless_ordinary: str | None = None
    vouches: bool = False
    femininity: int = 0


def find_mentions(text: str) -> list[Mention]:
    """Return the mentions sorted by position. Only alternative interpretations of a candidate name can overlap."""
    mentions, min_start = [], 0
    for mention in sorted(
        [*_find_structured_mentions(text), *_find_name_mentions(text)],
        key=lambda m: (m.start, -m.end),
    ):
        if mention.start >= min_start:
            mentions.append(mention)
            min_start = (
                mention.start
                if mention.kind in ("given_name", "surname")
                else mention.end
            )
    return mentions


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 if the last digit is a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for match in _STRUCTURED_ENTITY.finditer(text):
        kind, raw_value = next(
            (kind, raw_value)
            for kind, raw_value in match.groupdict().items()
            if raw_value
        )
        if value := _normalize_value(kind, raw_value):
            yield Mention(*match.span(kind), kind, value)


def _normalize_value(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a matched value, or None if it fails validation."""
    if kind == "email":
        return raw_value.lower()
    if kind == "ip" and ":" in raw_value:
        with suppress(ValueError):
            groups = IPv6Address(raw_value).exploded.split(":")
            return (
                ":".join(f"{int(group, 16):x}" for group in groups)
                if regex.match(r"\w*[0-9]", raw_value)
                else None
            )
        return None
    if kind == "ip":
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    value = "".join(filter(str.isalnum, raw_value))
    # Accept any 16-digit card number, since it may be mistyped; other lengths must pass the Luhn check.
    if kind == "card" and len(value) != 16 and luhn_remainder(value):
        return None
    return None if kind == "iban" and iban_remainder(value) != 1 else value


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield the words that match a name pattern, then all other occurrences of those words in the text."""
    conditions_by_name, seen = {}, set()
    for mention in (*_runs(text), *_find_surname_first_mentions(text)):
        conditions_by_name.setdefault((mention.kind, mention.value), set()).add(
            (mention.if_given, mention.unless_ordinary)
        )
        seen.add(
            (mention.start, mention.kind, mention.if_given, mention.unless_ordinary)
        )
        yield mention
    for match in _NAME_LIKE.finditer(text) if conditions_by_name else ():
        for kind in ("given_name", "surname"):
            mention = _name(match[0], match.start(), kind)
            for conditions in conditions_by_name.get((kind, mention.value), ()):
                if (mention.start, kind, *conditions) not in seen:
                    yield Mention(*mention[:4], *conditions)


def _runs(text: str) -> Iterator[Mention]:
    """Yield adjacent words as candidate given name and surname, from sequences of up to four capitalised words.

    Names preceded by a title are accepted unconditionally.
    """
    for match in _NAME_SEQUENCE.finditer(text):
        words, starts, title = (
            match.captures("name"),
            match.starts("name"),
            match["title"],
        )
        if (
            len(words) > 4
            or len(set(words)) < len(words)
            or (not title and any(word in NON_PERSON_WORDS for word in words))
        ):
            continue
        if title and len(words) == 1:
            yield _name(
                words[0],
                starts[0],
                "given_name" if words[0].capitalize() in NAME_TO_POOL else "surname",
            )
        for i, word in enumerate(words[:-1]):
            pronoun = _PRONOUN.match(text, match.end())
            gender_score = _TITLE_WEIGHT * TITLES[title.rstrip(".")] if title else 0
            gender_score += PRONOUNS.get(pronoun[1].lower(), 0) if pronoun else 0
            condition = (
                None if title or word.capitalize() in NAME_TO_POOL else word.lower()
            )
            is_name_evidence = not word.isupper() and not _AFTER_ARTICLE.match(
                text, match.start()
            )
            yield _name(word, starts[i], "given_name", condition)._replace(
                femininity=gender_score
            )
            yield _name(words[i + 1], starts[i + 1], "surname", condition)._replace(
                vouches=is_name_evidence
            )


def _find_surname_first_mentions(text: str) -> Iterator[Mention]:
    for match in _SURNAME_FIRST.finditer(text):
        (surname, given_name), starts = match.captures("name"), match.starts("name")
        conditions = None if given_name in NAME_TO_POOL else given_name.lower(), _name(
            surname, 0, "surname"
        ).value
        yield _name(surname, starts[0], "surname", *conditions)
        yield _name(given_name, starts[1], "given_name", *conditions)


def _name(word: str, start: int, kind: str, *conditions: str | None) -> Mention:
    if kind == "surname" and (stem := _STEM.fullmatch(word)):
        word = stem[1]
    return Mention(start, start + len(word), kind, word.lower(), *conditions)
