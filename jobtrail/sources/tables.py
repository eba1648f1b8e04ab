"""Readers for the stored tables and the file formats the board's tools exchange.

Tables are Parquet folders or files named after the table inside one base folder.
Postings also arrive as CSV (the board's own store) or JSON records (the dashboard
export, see :mod:`jobtrail.sources.json_records`); both are read as text and conformed by
:mod:`jobtrail.sources.history`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The seven text columns of the stored postings table, in their file order.
POSTING_TEXT_COLUMNS = ["title", "location", "incentives", "due_text", "url", "scraped_date", "last_seen"]

#: Column names of the board's CSV store, in the same order as POSTING_TEXT_COLUMNS.
CSV_HEADER = ["Job Title", "Location", "Incentives", "Due Date", "URL", "Scraped Date", "Last Seen"]

LOCALITY_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("suburb", T.StringType()),
        T.StructField("median_price", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The board's CSV store as text columns renamed to ours, plus ``seq`` in file order.

    Quoted fields may span lines, so each file is read whole.  ``seq`` is 1, 2, ... by
    file name, then by position within the file; each file is numbered in its own task
    and shifted by the row counts of the files before it.
    """
    from pyspark.sql import functions as F

    from jobtrail.operators.ranking import number_in_order

    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    renamed = raw
    for src, dst in zip(CSV_HEADER, POSTING_TEXT_COLUMNS):
        if src in raw.columns:
            renamed = renamed.withColumnRenamed(src, dst)
    located = renamed.withColumn("_file", F.input_file_name()).withColumn("_pos", F.monotonically_increasing_id())
    numbered = number_in_order(located, ["_file", "_pos"], F.col("_file"), name="_seq")
    return numbered.withColumn("seq", F.col("_seq").cast("bigint")).drop("_file", "_pos", "_seq")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stored crawl pages (``page_id, run_id, kind, url, page_no, fetched_at, html``)."""
    return spark.read.parquet(path)


def read_locality_prices(spark: SparkSession, path: str) -> DataFrame:
    """The locality dimension from Parquet, or from a JSON array of records."""
    if path.endswith(".json"):
        return spark.read.schema(LOCALITY_PRICES_SCHEMA).option("multiLine", True).json(path)
    return spark.read.parquet(path)


def write_postings_csv(df: DataFrame, path: str) -> str:
    """Write postings as the board's CSV store: its seven headed columns in fixed order.

    Missing columns are written empty and extra ones dropped.  Fields are quoted where
    needed and written untrimmed, so commas, quotes, line breaks and edge spaces survive a
    round trip with
    :func:`read_postings_csv`; empty text reads back as NULL, which the posting loader
    treats alike.  The target must not exist yet; nothing is overwritten.
    """
    from pyspark.sql import functions as F

    cols = [
        (F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(h)
        for c, h in zip(POSTING_TEXT_COLUMNS, CSV_HEADER)
    ]
    (
        df.select(*cols).write.mode("errorifexists")
        .option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
