"""Parsing of raw export text into typed values.

Raw exports carry numbers, codes and dates as text with padding and junk
tokens. These helpers are plain Column expressions, so they run inside
whole-stage code generation and never leave the JVM.

Rules, applied after trimming outer spaces and tabs:

* a number is a decimal or exponent numeral; anything else (empty, ``NaN``,
  ``--``, ``n/a``, ``<LOD``, other text) is NULL;
* a code is a number with an integral value that fits an ``int`` (``30.0`` is 30);
* a date is ``YYYY-MM-DD HH:MM`` or ``YYYY-MM-DD HH:MM:SS`` with a space or
  ``T`` between the parts and a valid calendar time; it parses to a naive
  ``timestamp_ntz``, so the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent numeral, optionally signed: 5, -1, 0.008, .5, 1e3, 2.5E-4.
# The patterns end in \z, not $: in Java regular expressions $ also matches
# before a final line break, which would let "5\n" through. Outer blanks are part
# of the patterns, because casts skip them and trimming takes longer than matching.
NUMERAL_PATTERN = r"^[ \t]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"
# Date and time with a space or T separator and optional seconds.
DATETIME_PATTERN = r"^[ \t]*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?[ \t]*\z"

# Whole numbers that surely fit an int: nearly all codes, read without going through a double.
PLAIN_CODE_PATTERN = r"^[ \t]*[+-]?[0-9]{1,9}[ \t]*\z"

_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` alone keeps tabs)."""
    return F.btrim(_col(c), F.lit(" \t"))


def parse_number(c: Column | str) -> Column:
    """Text to double; junk tokens, NaN and empty text become NULL."""
    s = _col(c)
    return F.when(s.rlike(NUMERAL_PATTERN), s.try_cast("double"))


def parse_code(c: Column | str) -> Column:
    """Text to an integer code; ``' 209 '`` is 209, ``'30.0'`` is 30, ``'2O9'`` is NULL.

    Only plain columns are used: Spark generates no code for a step that
    contains a lambda, which doubles the time of reading a log.
    """
    s = _col(c)
    number = s.try_cast("double")
    whole = s.rlike(NUMERAL_PATTERN) & (number == F.floor(number)) & (F.abs(number) <= F.lit(_INT_MAX))
    return F.when(s.rlike(PLAIN_CODE_PATTERN), s.try_cast("int")).when(whole, number.cast("int"))


def parse_timestamp(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``; other layouts and impossible dates become NULL."""
    s = _col(c)
    return F.when(s.rlike(DATETIME_PATTERN), s.try_cast("timestamp_ntz"))
