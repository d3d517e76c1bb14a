"""Cleaning and lenient typing of text exported from case-report forms.

Form exports carry dates and numbers as text with every kind of entry
error.  These expressions type them without ever failing a job: an
unreadable value becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# A text date: a 4-digit year, month and day of 1-2 digits each, separated by
# '-' (a '/' is read as '-'), followed by the end of the text or a space.
TEXT_DATE_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2})(?: |$)"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """'' becomes NULL; any other text, including ' ', is kept as is."""
    c = _col(c)
    return F.nullif(c, F.lit(""))


def nan_to_null(c) -> Column:
    """NaN becomes NULL, other doubles are kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def blank_to_null_all(df: DataFrame) -> DataFrame:
    """Apply blank cleaning to every string column and NaN cleaning to every
    floating column, keeping column order and names."""
    cleaned = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            cleaned[field.name] = blank_to_null(F.col(f"`{field.name}`"))
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            cleaned[field.name] = nan_to_null(F.col(f"`{field.name}`"))
    return df.withColumns(cleaned) if cleaned else df


def is_blank(c) -> Column:
    """True when the text is NULL or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def parse_text_date(c) -> Column:
    """Lenient text-to-date.

    '2024/1/5' and '2024-01-05 10:00' give 2024-01-05; '2024', '2024-02-30',
    'UNK' and '' give NULL.  The calendar check comes from the strict
    ``yyyy-M-d`` pattern of ``try_to_date``.
    """
    text = F.regexp_replace(_col(c), "/", "-")
    prefix = F.regexp_extract(text, TEXT_DATE_PREFIX, 1)
    return F.try_to_date(F.nullif(prefix, F.lit("")), "yyyy-M-d")


def parse_number(c) -> Column:
    """Text to double: trimmed text that is a decimal number, else NULL.

    'NA', 'n/a', 'ten', 'NaN', '' and ' ' all give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_NUMBER), text.cast("double"))


def to_int32(x) -> Column:
    """Double to int, truncated toward zero; NULL outside the 32-bit range."""
    x = _col(x)
    return F.when((x > F.lit(INT32_MIN - 1)) & (x < F.lit(INT32_MAX + 1)), x.cast("int"))


def parse_int32(c) -> Column:
    """Text to int through a decimal number: '1.9' gives 1, '3e10' NULL."""
    return to_int32(parse_number(c))


def site_of(subject_id) -> Column:
    """Site code of a subject ID: the text before the first '-'."""
    return F.substring_index(_col(subject_id), "-", 1)
