"""Loading the stored postings table: validate, null the sentinels, type the dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.text import null_if_missing, strip
from jobtrail.sources.tables import POSTING_TEXT_COLUMNS

#: Text columns whose sentinel values (empty, blank, N/A) become NULL.
SENTINEL_COLUMNS = ["title", "location", "incentives", "due_text", "url"]

POSTING_COLUMNS = ["seq"] + POSTING_TEXT_COLUMNS


class MissingColumnsError(ValueError):
    """The postings table lacks required columns; raised before any row is read."""


def require_columns(df: DataFrame, required: list[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"postings table lacks required columns: {missing}")


def conform_postings(df: DataFrame, strict: bool = True) -> DataFrame:
    """The eight posting columns in fixed order; extras dropped.

    ``strict`` (the default) rejects a table missing one of them; otherwise missing
    columns are added as NULL text, as the board's writer did.
    """
    if strict:
        require_columns(df, POSTING_COLUMNS)
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in POSTING_COLUMNS]
    return df.select(*cols)


def iso_date(c) -> F.Column:
    """``yyyy-MM-dd`` after trimming; any other text, sentinel or impossible date is NULL."""
    return F.try_to_date(strip(c), "yyyy-MM-dd")


def type_postings(df: DataFrame) -> DataFrame:
    """Sentinels to NULL in the text columns, and DATE typing of the two date columns."""
    return df.select(
        F.col("seq").cast("bigint").alias("seq"),
        *[null_if_missing(F.col(c)).alias(c) for c in SENTINEL_COLUMNS[:4]],
        null_if_missing(F.col("url")).alias("url"),
        iso_date(F.col("scraped_date")).alias("scraped_date"),
        iso_date(F.col("last_seen")).alias("last_seen"),
    )


def load_posting_history(raw: DataFrame) -> DataFrame:
    """The stored postings, validated and typed; one row per input row, repeats kept."""
    return type_postings(conform_postings(raw, strict=True))


def rows_without_url(typed: DataFrame) -> DataFrame:
    """Quarantine rows for postings whose url is missing (reason ``no_url``)."""
    return typed.where(F.col("url").isNull()).select(
        F.lit("no_url").alias("reason"),
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("bigint").alias("run_id"),
        F.col("seq").cast("string").alias("detail"),
    )
