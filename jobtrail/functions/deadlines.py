"""Closing-date rules: typing free-text deadlines, and the dashboard's status labels.

``add_due_date`` reads the shapes the board uses, day first.  ``add_due_status`` is the
dashboard's stricter labelling: it keeps only years in a plausible range and treats
numeric dates as day-month-year without a fallback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.text import bind, strip

#: Month names in full, in calendar order.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

#: Three-letter month abbreviations, in calendar order.
MONTH_ABBREVIATIONS = [m[:3] for m in MONTHS]

_MONTH_WORD = "(?:" + "|".join(MONTHS + MONTH_ABBREVIATIONS) + ")"

OPEN_UNTIL_FILLED = "Open Until Filled"
INVALID = "Invalid"
EXPIRED = "Expired"
ACTIVE = "Active"

DEFAULT_YEARS = (2025, 2030)


#: Spark date patterns tried in turn on a normalised text; day-first numeric forms come
#: before the month-first fallback, which only succeeds when the middle number exceeds 12.
DATE_FORMATS = [
    "yyyy-M-d",
    "d MMMM yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d/M/yyyy",
    "d-M-yyyy",
    "d,M,yyyy",
    "M/d/yyyy",
    "M-d-yyyy",
    "M,d,yyyy",
]


def normalize_due_text(text: Column) -> Column:
    """Lower case, without ordinals, ``of``, times and leading non-month words."""
    s = F.lower(strip(text))
    s = F.regexp_replace(s, r"(?<=\d)(?:st|nd|rd|th)\b", "")
    s = F.regexp_replace(s, r"\bat\s+\d{1,2}:\d{2}\s*(?:am|pm)\b", " ")
    s = F.regexp_replace(s, r"(?<=\d)\s+of\s+(?=[a-z])", " ")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    s = strip(s)
    s = F.regexp_replace(s, r"^(?:(?!" + _MONTH_WORD + r"\b)[a-z]+\b,?\s*)+", "")
    s = F.regexp_replace(s, r"^([a-z]+ \d{1,2}) ?, ?(\d{4})$", "$1, $2")
    return strip(s)


def _parse_normalized(s: Column) -> Column:
    """First format that reads the whole text.

    The text is bound once (see :func:`bind`), so that when Catalyst pushes a
    filter on the date below the projection that built the text, the regular-expression
    chain behind it is inlined once instead of once per format.
    """
    return bind(s, lambda t: F.coalesce(*[F.try_to_date(t, f) for f in DATE_FORMATS]))


def add_due_date(df: DataFrame, text: str = "due_text", out: str = "due_date") -> DataFrame:
    """Add the day-first DATE of a closing-date text; NULL when it cannot be read.

    The normalised text is its own projection, so the twelve format attempts read it
    once instead of re-deriving it each (which also keeps generated code small).
    """
    tmp = f"_{out}_norm"
    return df.withColumn(tmp, normalize_due_text(F.col(text))).withColumn(
        out, _parse_normalized(F.col(tmp))
    ).drop(tmp)


def is_expired(due_date: Column, as_of: str) -> Column:
    """Due strictly before ``as_of``; an unknown date is never expired."""
    return F.coalesce(due_date < F.lit(as_of).cast("date"), F.lit(False))


def add_due_status(df: DataFrame, as_of: str, text: str = "due_text", out: str = "status",
                   years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Add Open Until Filled, Invalid, Expired or Active, as the dashboard labels deadlines.

    Each step is its own projection so that no regular-expression chain is copied into
    the steps that read it.  Filter on the result only after an aggregate or a join
    key, since a filter pushed below these projections inlines them again.

    Numeric day/month/year text is read day first only; other text by the forms of
    :func:`add_due_date`, retried with a space between digits and letters.  Dates
    outside ``years`` are Invalid; a date on ``as_of`` is still Active.
    """
    lo, hi = years
    c = {k: f"_{out}_{k}" for k in ("clean", "open", "num", "dfirst", "n1", "n2", "d1", "d2", "date")}
    numeric = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$"
    trimmed = F.lower(strip(F.col(text)))
    cleaned = F.regexp_replace(trimmed, r"^is\s+", "")
    cleaned = F.regexp_replace(cleaned, r"(\d+)(?:st|nd|rd|th)\b", "$1")
    cleaned = F.regexp_replace(cleaned, r"\\", "/")
    staged = df.withColumn(c["clean"], cleaned).withColumn(
        c["open"], F.col(text).isNull() | (trimmed == "") | (trimmed == "n/a")
    )
    s = F.col(c["clean"])
    spaced = F.regexp_replace(F.regexp_replace(s, r"(\d)([a-z])", "$1 $2"), r"([a-z])(\d)", "$1 $2")
    staged = (
        staged.withColumn(c["num"], s.rlike(numeric))
        .withColumn(c["dfirst"], F.try_to_date(F.regexp_replace(s, "-", "/"), "d/M/yyyy"))
        .withColumn(c["n1"], normalize_due_text(s))
        .withColumn(c["n2"], F.when(spaced != s, normalize_due_text(spaced)))
    )
    staged = staged.withColumn(c["d1"], _parse_normalized(F.col(c["n1"]))).withColumn(
        c["d2"], _parse_normalized(F.col(c["n2"]))
    )

    def in_range(d: Column) -> Column:
        return F.when(F.year(d).between(lo, hi), d)

    staged = staged.withColumn(c["date"], F.when(F.col(c["num"]), in_range(F.col(c["dfirst"]))).otherwise(
        F.coalesce(in_range(F.col(c["d1"])), in_range(F.col(c["d2"])))
    ))
    date = F.col(c["date"])
    status = (
        F.when(F.col(c["open"]), F.lit(OPEN_UNTIL_FILLED))
        .when(~s.rlike(r"\d{4}"), F.lit(INVALID))
        .when(date.isNull(), F.lit(INVALID))
        .when(date < F.lit(as_of).cast("date"), F.lit(EXPIRED))
        .otherwise(F.lit(ACTIVE))
    )
    return staged.withColumn(out, status).drop(*c.values())
