"""Column expressions for spreadsheet cells: trimming, null tokens, numbers and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" in the asset workbooks, compared lower-cased.
NULL_TOKENS = ["", "nan", "none", "nat", "n/a", "-", "null"]

# Timestamp layouts of the threat reports, tried in this order: ISO with T,
# ISO with a space, and day-first with slashes.
REPORT_TIME_PATTERNS = ["yyyy-M-d'T'H:m:s", "yyyy-M-d H:m:s", "d/M/yyyy H:m:s"]

# Date layouts of the asset workbooks: ISO dates with or without a time, and
# day-first dates with slashes.
SHEET_DATE_PATTERNS = ["yyyy-M-d", "yyyy-M-d H:m:s", "yyyy-M-d'T'H:m:s", "d/M/yyyy",
                       "d/M/yyyy H:m:s"]


def strip_text(c: Column) -> Column:
    """Trim leading and trailing whitespace of every kind, tabs and newlines included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_cell(c: Column) -> Column:
    """A trimmed cell, or NULL when it is blank or a null token (any case)."""
    s = strip_text(c)
    return F.when(s.isNull() | F.lower(s).isin(NULL_TOKENS), F.lit(None)).otherwise(s)


def whole_number(c: Column) -> Column:
    """A cell holding a whole number, as int; anything else (``1,234`` included) is NULL."""
    s = strip_text(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s).try_cast("int")


def _first_parse(text: Column, patterns: list[str], parse) -> Column:
    return F.coalesce(*[parse(text, F.lit(p)) for p in patterns])


def report_timestamp(c: Column) -> Column:
    """A threat-report time in one of its three layouts, else NULL."""
    s = strip_text(c)
    return F.when(s.rlike(r"^[0-9]"), _first_parse(s, REPORT_TIME_PATTERNS, F.try_to_timestamp))


def sheet_date(c: Column) -> Column:
    """A workbook date: ISO with or without time, or day-first; other text is NULL."""
    s = strip_text(c)
    parsed = _first_parse(s, SHEET_DATE_PATTERNS, F.try_to_timestamp)
    return F.when(s.rlike(r"^[0-9]"), F.to_date(parsed))


def sheet_year(c: Column) -> Column:
    """A production year: the first four characters when they make 2000-2030."""
    year = F.substring(strip_text(c), 1, 4)
    y = F.when(year.rlike(r"^[0-9]{4}$"), year).try_cast("int")
    return F.when(y.between(2000, 2030), y)
