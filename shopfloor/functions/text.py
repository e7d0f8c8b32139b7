"""Column expressions for typed text: missing values, numbers, white space.

Everything here is a built-in Spark expression (regular expressions, casts and
conditionals), so it runs inside whole-stage code generation with no Python on
the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text read as a missing value: the default missing-value tokens of the pandas
# CSV reader the stock sheet was first loaded with. Compared exactly, untrimmed.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# ASCII white space as Python's ``str.split()`` knows it: space, tab, newline,
# vertical tab, form feed, carriage return.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"

# White space that Python's ``str.strip()`` removes: Unicode white space plus
# the information separators U+001C to U+001F.
UNICODE_SPACE = (r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
                 r"\u2028\u2029\u202F\u205F\u3000]")

# An ASCII decimal number: optional sign, digits with an optional fraction or a
# leading point, optional exponent. No underscores, no other digit scripts.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def is_missing(c) -> Column:
    """True when the value is null or one of the missing-value tokens."""
    c = _lit(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def blank_to_null(c) -> Column:
    """The value, or null when it is missing."""
    c = _lit(c)
    return F.when(~is_missing(c), c)


def strip_spaces(c) -> Column:
    """Remove leading and trailing white space the way Python's strip() does."""
    pattern = f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+\\z"
    return F.regexp_replace(_lit(c), pattern, "")


def remove_spaces(c) -> Column:
    """Remove every white-space character, inner ones included."""
    return F.regexp_replace(_lit(c), UNICODE_SPACE, "")


def whole_number(c) -> Column:
    """Parse a stock or price field to a whole number, truncated toward zero.

    Leading and trailing spaces and tabs are ignored. The rest must be an ASCII
    decimal number (sign, fraction and exponent allowed) whose truncated value
    fits a signed 64-bit integer; anything else gives null.

    Digits are taken as written and an exponent moves the decimal point in the
    text, so the result is exact for any length.
    """
    c = _lit(c)
    trimmed = F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
    plain = trimmed.rlike(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z")
    scientific = trimmed.rlike(rf"^{DECIMAL_NUMBER}\z")
    sign = F.regexp_extract(trimmed, r"^([+-]?)", 1)
    digits = F.regexp_extract(trimmed, r"^[+-]?([0-9]*)", 1)
    integer_text = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    from_plain = integer_text.try_cast("bigint")
    fraction = F.regexp_extract(trimmed, r"^[+-]?[0-9]*\.([0-9]*)", 1)
    exponent = F.regexp_extract(trimmed, r"[eE]([+-]?[0-9]+)\z", 1)
    shift = F.coalesce(exponent.try_cast("int"), F.when(exponent.startswith("-"), -1_000_000).otherwise(1_000_000))
    point = F.char_length(digits).cast("long") + shift
    significant = F.regexp_replace(F.concat(digits, fraction), "^0+", "")
    point = point - F.char_length(F.concat(digits, fraction)) + F.char_length(significant)
    # More than 25 zeros behind a digit are beyond 64 bits, however many follow.
    length = F.least(point, F.char_length(significant).cast("long") + 25).cast("int")
    moved = F.when((significant == "") | (point <= 0), F.lit("0")).otherwise(
        F.substring(F.rpad(significant, length, "0"), F.lit(1), length))
    from_scientific = F.concat(sign, moved).try_cast("bigint")
    return (F.when(plain, from_plain)
            .when(scientific, from_scientific)
            .otherwise(F.lit(None).cast("bigint")))


def parse_quantity(c) -> Column:
    """Parse a typed quantity: ASCII digits with an optional sign, optionally
    surrounded by ASCII white space, within signed 64 bits; else null."""
    c = _lit(c)
    body = F.regexp_extract(c, rf"^{ASCII_SPACE}*([+-]?[0-9]+){ASCII_SPACE}*\z", 1)
    return F.when(body != "", body.try_cast("bigint"))


def parse_cash(c) -> Column:
    """Parse typed cash as a double: an ASCII decimal number, optionally
    surrounded by ASCII white space. ``nan``, ``inf``, underscores, other digit
    scripts, empty text and null give null."""
    c = _lit(c)
    body = F.regexp_extract(c, rf"^{ASCII_SPACE}*({DECIMAL_NUMBER}){ASCII_SPACE}*\z", 1)
    return F.when(body != "", body.try_cast("double"))


def pad_right(c, width: int) -> Column:
    """Pad with spaces on the right to ``width`` code points; never cut."""
    c = _lit(c)
    return F.concat(c, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.char_length(c))))


def upper_first(c) -> Column:
    """Upper-case the first character and keep the rest unchanged."""
    c = _lit(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))
