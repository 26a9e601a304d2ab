"""Column rules for cleansing raw text feeds.

Every rule is a ``Column -> Column`` function built from Spark's built-in
expressions, so a whole cleansing step compiles into one code-generated
projection.  Rules never raise on bad input: a value that does not satisfy a
rule becomes NULL (the caller decides whether NULL rejects the row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation patterns of the retail curation rules.
# Email: local part of letters, digits and _ . + -; one '@'; a domain label,
# a dot, then the rest of the domain.
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+\z"
# Phone: optional country code of 1-3 digits, a 3-digit area code (optionally
# in parentheses), then 3 and 4 digits, with optional space, dot or dash
# separators.
PHONE_PATTERN = r"^(\+?\d{1,3}[\s.-]?)?(\(\d{3}\)|\d{3})[\s.-]?\d{3}[\s.-]?\d{4}\z"
# Product ids: 'P' followed by digits.
PRODUCT_ID_PATTERN = r"^P\d+\z"
# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

ISO_DATE = "yyyy-MM-dd"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends (tabs and other whitespace stay)."""
    return F.trim(col_(c))


def trim_whitespace(c: str | Column) -> Column:
    """Remove any whitespace (including Unicode spaces) at both ends."""
    return F.regexp_replace(col_(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def keep_if_matches(c: str | Column, pattern: str) -> Column:
    """The value when it matches ``pattern``, else NULL."""
    c = col_(c)
    return F.when(c.rlike(pattern), c)


def ascii_digits(c: str | Column) -> Column:
    """The value, unchanged, when it is one or more ASCII digits, else NULL."""
    return keep_if_matches(c, r"^[0-9]+\z")


INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def parse_integer(c: str | Column, type_: str = "bigint") -> Column:
    """The integer the text spells (surrounding whitespace allowed), else NULL.

    Fractions, exponents and out-of-range values give NULL.
    """
    c = col_(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast(type_))


def parse_number(c: str | Column) -> Column:
    """The number the text spells as a double, else NULL (no NaN/Infinity)."""
    c = col_(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def clamp_negative(c: str | Column) -> Column:
    """Negative numbers become 0; NULL stays NULL."""
    c = col_(c)
    return F.when(c < 0, F.lit(0).cast("int")).otherwise(c)


def clamp_negative_double(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def iso_date_slashes(c: str | Column) -> Column:
    """Every '/' becomes '-', then the whole text must be a real yyyy-MM-dd
    date; anything else gives NULL."""
    return F.try_to_date(F.translate(col_(c), "/", "-"), ISO_DATE)


def first_matching_date(c: str | Column, formats: Sequence[str]) -> Column:
    """Parse with the first format of ``formats`` that reads the whole text as
    a real date; NULL when none does."""
    c = col_(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def strict_boolean(c: str | Column) -> Column:
    """'true' / 'false' in any case; anything else gives NULL."""
    low = F.lower(col_(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


TRUE_TOKENS = ("true", "yes", "y", "1")
FALSE_TOKENS = ("false", "no", "n", "0")


def lenient_boolean(c: str | Column) -> Column:
    """true/yes/y/1 and false/no/n/0 in any case; anything else gives NULL."""
    low = F.lower(col_(c))
    return F.when(low.isin(*TRUE_TOKENS), F.lit(True)).when(low.isin(*FALSE_TOKENS), F.lit(False))


def decimal_text(c: str | Column) -> Column:
    """Read text as a high-precision decimal (surrounding whitespace allowed)."""
    return col_(c).try_cast("decimal(38,18)")


def round_to_decimal(value: Column, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` places; NULL when it does not fit."""
    return F.round(value, scale).try_cast(f"decimal({precision},{scale})")


def money_strip_dollar(
    c: str | Column,
    precision: int = 10,
    scale: int = 2,
    allow_negative: bool = False,
) -> Column:
    """Remove every '$' and read the rest as a decimal rounded half up.

    Unreadable values (thousands separators, decimal commas, words), values
    beyond ``decimal(precision, scale)`` and, unless allowed, negative values
    give NULL.
    """
    value = decimal_text(F.regexp_replace(col_(c), r"\$", ""))
    rounded = round_to_decimal(value, precision, scale)
    if allow_negative:
        return rounded
    return F.when(value >= 0, rounded)


NULL_TOKENS = ("null", "n/a", "")


def null_tokens(c: str | Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """'NULL', 'N/A' and empty text (any case) become NULL."""
    c = col_(c)
    return F.when(~F.lower(c).isin(*[t.lower() for t in tokens]), c)


def remove_control_chars(c: str | Column) -> Column:
    return F.regexp_replace(col_(c), r"\p{Cc}", "")


def collapse_whitespace(c: str | Column) -> Column:
    return F.regexp_replace(col_(c), r"[\s\p{Z}]+", " ")


def parse_money_lenient(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Read amounts written with currency marks, thousands separators or a
    decimal comma.

    Trim; drop a leading '$' or 'USD' and following spaces; a ',' with no '.'
    is the decimal point, with a '.' present commas are thousands separators.
    What remains must be an optional '-' and digits with at most one '.'.
    Negative values are kept; the result is rounded half up.
    """
    text = null_tokens(trim_whitespace(c))
    text = F.regexp_replace(text, r"^(\$|USD)\s*", "")
    has_comma = text.contains(",")
    has_dot = text.contains(".")
    text = (
        F.when(has_comma & ~has_dot, F.translate(text, ",", "."))
        .when(has_comma & has_dot, F.regexp_replace(text, ",", ""))
        .otherwise(text)
    )
    valid = text.rlike(r"^-?[0-9]*\.?[0-9]*$") & text.rlike(r"[0-9]")
    return F.when(valid, round_to_decimal(decimal_text(text), precision, scale))


def nearest_vocabulary_entry(
    c: str | Column, vocabulary: Sequence[str], max_edits: int
) -> tuple[Column, Column]:
    """(entry, distance) of the vocabulary entry nearest to the trimmed,
    lower-cased value by edit distance; ties go to the earlier entry.  The
    entry is NULL when the distance exceeds ``max_edits``.

    The vocabulary is a short fixed list, so every distance is computed in a
    single projection, with no join.
    """
    key = F.lower(trim_whitespace(c))
    candidates = F.array(
        *[
            F.struct(
                F.levenshtein(key, F.lit(entry.lower())).alias("d"),
                F.lit(i).alias("i"),
                F.lit(entry).alias("entry"),
            )
            for i, entry in enumerate(vocabulary)
        ]
    )
    best = F.array_min(candidates)
    entry = F.when(best["d"] <= max_edits, best["entry"])
    return entry, best["d"]
