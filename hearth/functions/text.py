"""String cleaning expressions.

All of them are NULL-preserving and built from Spark's own string functions (no Python UDFs).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" once lower-cased and stripped of leading/trailing spaces.
NULL_TOKENS = ("", "null", "none", "na", "n/a")

# Java regex whitespace class: VT is included, a no-break space is not.
_WHITESPACE = (" ", "\t", "\n", "\x0b", "\f", "\r")
_WS_RUN = r"\s+"
# What text with anything to collapse holds: a single space already is what it would become.
_TO_COLLAPSE = ("  ", *_WHITESPACE[1:])
# A lower-case line-break tag: <br>, <br/>, <br />, <br   >.
_BR_TAG = r"<br\s*/?>"
# Whole-number text: optional sign and decimal digits.
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Plain decimal number text, as accepted for areas ("900", "900.5", "-3", ".5").
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _holds(col: Column, signs: Sequence[str]) -> Column:
    return reduce(or_, [F.contains(col, F.lit(sign)) for sign in signs])


def _replace(col: Column, pattern: str, replacement: str, signs: Sequence[str]) -> Column:
    """``regexp_replace`` of text that holds one of ``signs``, without which ``pattern`` has nothing to replace.

    Most values have nothing to replace, and looking for a few bytes costs much less than running a pattern.
    """
    return F.when(_holds(col, signs), F.regexp_replace(col, pattern, replacement)).otherwise(col)


def is_null_token(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Whether the lower-cased, space-trimmed value is one of ``tokens``.

    Text with more bytes than any token can have is not lower-cased.
    """
    trimmed = F.trim(col)
    return (F.octet_length(trimmed) <= 4 * max(map(len, tokens))) & F.lower(trimmed).isin(*tokens)


def null_tokens(col: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the lower-cased, space-trimmed value is one of ``tokens``; else the value unchanged."""
    c = _c(col)
    return F.when(is_null_token(c, tokens), F.lit(None)).otherwise(c)


def clean_text(col: Column | str) -> Column:
    """Null tokens first, then every whitespace run becomes one space, then trim.

    The token test runs before whitespace is collapsed, so a lone tab becomes '' and
    'null' followed by a newline stays the word 'null'.
    """
    c = _c(col)
    return (F.when(is_null_token(c), F.lit(None))
            .when(_holds(c, _TO_COLLAPSE), F.trim(F.regexp_replace(c, _WS_RUN, " ")))
            .otherwise(F.trim(c)))


def clean_url(col: Column | str) -> Column:
    """Delete every whitespace character (applied after ``clean_text``)."""
    return _replace(_c(col), _WS_RUN, "", _WHITESPACE)


def clean_address(col: Column | str) -> Column:
    """Delete whitespace directly before a comma: 'Ring Road , West' -> 'Ring Road, West'."""
    return _replace(_c(col), r"\s+,", ",", [space + "," for space in _WHITESPACE])


def clean_description(col: Column | str) -> Column:
    """Lower-case <br> tags become a space, then whitespace runs collapse; no trim afterwards."""
    return _replace(_replace(_c(col), _BR_TAG, " ", ("<br",)), _WS_RUN, " ", _TO_COLLAPSE)


def title_case(col: Column | str) -> Column:
    """First character of each space-separated word upper-cased, the rest lower-cased."""
    return F.initcap(F.lower(_c(col)))


def to_long(col: Column | str) -> Column:
    """Whole-number text to a 64-bit integer; anything else (decimals, words, overflow) is NULL."""
    c = _c(col)
    return F.when(c.rlike(_WHOLE_NUMBER), c.try_cast("long"))


def to_double(col: Column | str) -> Column:
    """Plain decimal text to a double; thousands separators, units and words give NULL."""
    c = _c(col)
    return F.when(F.trim(c).rlike(_PLAIN_NUMBER), F.trim(c).try_cast("double"))


def has_text(col: Column | str) -> Column:
    """True when not NULL and not blank after trimming spaces; never NULL."""
    return F.coalesce(F.length(F.trim(_c(col))) > 0, F.lit(False))


def fill_blank(col: Column | str, label: str) -> Column:
    """The trimmed value, or ``label`` when NULL or blank."""
    return F.coalesce(F.nullif(F.trim(_c(col)), F.lit("")), F.lit(label))
