"""Column expressions for the line-oriented text formats.

Edge-list text holds whitespace-separated tokens taken pairwise as
``src dst``; rank-state text holds ``vertex rank n1 n2 ...``.  In both, a
separator is any run of space, tab, CR, LF or form feed; every other
character (including other Unicode spaces) belongs to a token, so ids keep
their exact text.  Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, CR, LF, FF.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A finite decimal number as rank text: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def tokens(line: Column) -> Column:
    """Split a line into its tokens (an empty array for a blank line)."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), F.lit(0))


def token_pairs(toks: Column) -> Column:
    """Pair up an even-length token array as ``array<struct<pair_no, src, dst>>``.

    Callers must only apply it to arrays with a positive, even length;
    ``sequence`` would otherwise count downwards.
    """
    return F.transform(
        F.sequence(F.lit(0), (F.size(toks) / 2 - 1).cast("int")),
        lambda i: F.struct(
            (i + 1).alias("pair_no"),
            F.element_at(toks, i * 2 + 1).alias("src"),
            F.element_at(toks, i * 2 + 2).alias("dst"),
        ),
    )


def decimal_or_null(text: Column) -> Column:
    """The finite double a decimal token denotes, else null.

    NaN, Infinity, hexadecimal floats, type suffixes and values that
    overflow a double are all rejected.
    """
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def format_rank(rank: Column) -> Column:
    """Decimal text for a rank that reads back as exactly the same double.

    Casting a double to string yields the shortest representation that
    round-trips (e.g. ``0.33125407``, ``3.5E-4``).
    """
    return rank.cast("string")
