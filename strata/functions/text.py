"""Column functions for reading published text as typed values.

Every function returns a Spark Column built from built-in expressions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space for numeric fields: ASCII white space and control characters.
_OUTER_WS = r"^[\s\p{Cc}]+|[\s\p{Cc}]+$"
# Outer white space for identifiers: the above plus the no-break space U+00A0.
_OUTER_WS_NBSP = r"^[\s\p{Cc}\x{00A0}]+|[\s\p{Cc}\x{00A0}]+$"
# An integer: optional sign and ASCII digits only.
_INT_TEXT = r"^[+-]?[0-9]+$"
# A decimal number with optional sign, fraction and exponent, or NaN / Infinity.
_DOUBLE_TEXT = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def _outer_char_is(code: Column, nbsp: bool) -> Column:
    """True when a code point is outer white space: ASCII white space or a control character."""
    odd = (code <= 32) | code.between(127, 159)
    return odd | (code == 160) if nbsp else odd


def _strip(c: Column, pattern: str, nbsp: bool) -> Column:
    # Fast path: published text is padded with spaces, which trim removes without
    # a regular expression; the pattern runs only when another outer character remains.
    s = F.trim(c)
    first = F.ascii(s)
    last = F.ascii(F.substring(s, -1, 1))
    needs_pattern = (s != "") & (_outer_char_is(first, nbsp) | _outer_char_is(last, nbsp))
    return F.when(needs_pattern, F.regexp_replace(s, pattern, "")).otherwise(s)


def strip_outer_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs and control characters."""
    return _strip(_col(c), _OUTER_WS, nbsp=False)


def normal_series_code(c: str | Column) -> Column:
    """Normal form of a series code: all outer white space removed, upper case."""
    return F.upper(_strip(_col(c), _OUTER_WS_NBSP, nbsp=True))


def parse_int(c: str | Column) -> Column:
    """Read a 32-bit integer of optional sign and digits; anything else is NULL."""
    s = strip_outer_whitespace(c)
    return F.when(s.rlike(_INT_TEXT), s.try_cast("int"))


def parse_double(c: str | Column) -> Column:
    """Read a decimal number (or NaN / Infinity) as a double; anything else is NULL.

    Spark's own cast also accepts suffixes such as ``1.5d`` and words such as
    ``inf``; the pattern check keeps only plain decimal notation.
    """
    s = strip_outer_whitespace(c)
    unsigned = F.regexp_replace(s, r"^\+", "")
    return F.when(s.rlike(_DOUBLE_TEXT), unsigned.try_cast("double"))


def digits_only(c: str | Column) -> Column:
    """True when the text, without outer white space, is one or more ASCII digits."""
    return strip_outer_whitespace(c).rlike(r"^[0-9]+$")


def decode_latin1(c: str | Column) -> Column:
    """Decode bytes as ISO-8859-1: every byte maps to the code point of the same value."""
    return F.decode(_col(c), "ISO-8859-1")


def latin1_as_utf8(c: str | Column) -> Column:
    """Re-encode Latin-1 bytes as UTF-8 bytes."""
    return F.encode(decode_latin1(c), "UTF-8")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def _plain_literal(part: Column) -> Column:
    """A JSON string literal with each character in its shortest spelling; anything else as it is."""
    spelled = F.to_json(F.from_json(F.concat(F.lit("["), part, F.lit("]")), "array<string>"))
    return F.when(part.startswith('"') & part.contains("\\"), F.coalesce(spelled.substr(F.lit(2), F.length(spelled) - 2), part)).otherwise(part)


def canonical_json(c: str | Column) -> Column:
    """JSON text without white space between tokens, and with characters of strings escaped only where they must be.

    Key order and number spelling are not touched, so two texts are equal exactly
    when they differ only in layout or escapes (half a surrogate pair counts as a question mark).
    The patterns are possessive: they take runs in a loop, so long literals need no stack.
    """
    compact = F.regexp_replace(_col(c), r'("(?:[^"\\]++|\\.)*+")|[ \t\n\r]++', "$1")
    parts = F.regexp_extract_all(compact, F.lit(r'("(?:[^"\\]++|\\.)*+"|[^"]++)'), F.lit(1))
    return F.when(_col(c).contains("\\"), F.array_join(F.transform(parts, _plain_literal), "")).otherwise(compact)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.when(den != 0, num / den)


def pct_change(value: Column, prior: Column) -> Column:
    """100 * (value - prior) / prior, NULL when prior is 0."""
    return safe_ratio(F.lit(100.0) * (value - prior), prior)


def is_finite(c: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# Exact sums of published decimals: values are read as doubles, but their
# sums feed rankings and ties, so they are added as decimals (exact, in any
# order) and rounded to a double once.
EXACT_SUM_TYPE = "decimal(38,12)"
FINE_SUM_TYPE = "decimal(38,30)"


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column that does not depend on the order rows are added in.

    Finite values are added as decimals, and what lies beyond their last digit is
    added apart at a finer scale; NaN, or both infinities, give NaN;
    one infinity gives that infinity. If a value does not fit the decimal
    type, or the decimal sum overflows, the plain double sum is returned.
    """
    v = _col(c)
    inf = F.lit(float("inf"))
    finite = is_finite(v)
    dec = F.when(finite, v.try_cast(EXACT_SUM_TYPE))
    dec_sum = F.try_sum(dec)
    rest = v - dec.cast("double")
    rest_sum = F.coalesce(F.try_sum(F.when(finite & (rest != 0), rest.try_cast(FINE_SUM_TYPE))).cast("double"), F.lit(0.0))
    n_nan = F.count_if(F.isnan(v))
    n_pos = F.count_if(v == inf)
    n_neg = F.count_if(v == -inf)
    all_fit = F.count(dec) == F.count_if(finite)
    return (
        F.when((n_nan > 0) | ((n_pos > 0) & (n_neg > 0)), F.lit(float("nan")))
        .when(n_pos > 0, inf)
        .when(n_neg > 0, -inf)
        .when(all_fit & dec_sum.isNotNull(), dec_sum.cast("double") + rest_sum)
        .otherwise(F.sum(v))
    )
