"""Trimming, case folding and placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column | str) -> Column:
    """Remove white space of any kind from both ends; ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: Column | str) -> Column:
    """Trimmed and in upper case: the form in which names are stored and compared."""
    return F.upper(F.trim(text))


def fill_empty(text: Column, placeholder: str) -> Column:
    """``placeholder`` where the text is null or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(placeholder))
