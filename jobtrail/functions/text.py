"""Column expressions for text cleanup shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode-aware trim: Spark's ``trim`` removes only spaces, not tabs or no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def same_words(c: Column) -> Column:
    """Text without its case, outer spaces and repeated white space, to compare names by."""
    return F.lower(F.regexp_replace(strip(c), r"(?U)\s+", " "))


def is_blank(c: Column) -> Column:
    """True for NULL or text made only of white space."""
    return c.isNull() | (strip(c) == "")


def null_if_missing(c: Column) -> Column:
    """NULL for empty, blank or ``N/A`` (any case, after trimming) values; others unchanged."""
    s = F.lower(strip(c))
    return F.when(c.isNull() | (s == "") | (s == "n/a"), F.lit(None).cast("string")).otherwise(c)


def upper_first(c: Column) -> Column:
    """Upper-case the first character only; the rest keeps its case (unlike ``initcap``)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def before_first(c: Column, sep: str) -> Column:
    """The part of ``c`` before the first occurrence of the literal ``sep`` (all of it if absent)."""
    return F.substring_index(c, sep, 1)


def html_escape(c: Column) -> Column:
    """Escape ``& < > " '`` for HTML, ampersand first."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def bind(value: Column, body) -> Column:
    """``body`` applied to ``value`` evaluated once.

    Spark evaluates lambda bodies without common-subexpression elimination, so an outer
    expression used inside ``transform`` or ``aggregate`` runs again for every element.
    Passing it in as a lambda variable computes it once per row.
    """
    return F.transform(F.array(value), body)[0]
