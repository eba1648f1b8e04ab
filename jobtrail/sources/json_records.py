"""Postings kept as JSON records: one array to a file, or one record to a line.

The dashboard's file is one array, exports have one record to a line.  Both are read as text and
decoded record by record, so that every character comes back as it was and anything that is no
complete record stops the job: a damaged file never reads as a shorter history.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.operators.ranking import number_in_order
from jobtrail.sources.history import load_posting_history
from jobtrail.sources.snapshots import exists
from jobtrail.sources.tables import CSV_HEADER, POSTING_TEXT_COLUMNS

#: Rows that a task hands on at a time.
BATCH_ROWS = 5_000
PLACE = "file string, start bigint, line bigint, record bigint"
SCHEMA = ", ".join([PLACE, *(f"{c} string" for c in POSTING_TEXT_COLUMNS), "lat double, lon double"])
#: Blank characters around records, with the mark that some editors put first.
BLANK = " \t\r\n\ufeff"


class DamagedRecordsError(ValueError):
    """A file of records holds something that is no complete JSON record."""


def records_in(text: str, where: str) -> Iterator[dict]:
    """The records of a text that holds an array of them, or records one after the other."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=lambda name: None)
    end = len(text.rstrip(BLANK))
    at = end - len(text[:end].lstrip(BLANK))
    array = text.startswith("[", at)
    at += array
    expected = "record or end"
    while True:
        while at < end and text[at] in BLANK:
            at += 1
        if array and expected != "record" and text.startswith("]", at):
            at, array, expected = at + 1, False, "end"
        elif at == end and not array:
            return
        elif array and expected == "comma or end" and text.startswith(",", at):
            at, expected = at + 1, "record"
        elif text.startswith("{", at) and expected in ("record", "record or end"):
            try:
                found, at = decoder.raw_decode(text, at)
            except json.JSONDecodeError as error:
                raise DamagedRecordsError(f"{where}: {error}") from None
            yield found
            expected = "comma or end" if array else "record or end"
        else:
            raise DamagedRecordsError(f"{where}: {expected} expected at character {at}")


def _text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _number(value: object) -> float | None:
    try:
        return float(value)  # numbers are decoded as text
    except (TypeError, ValueError):
        return None


def _decode(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def handed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for batch in batches:
        for file, start, line, text in zip(*(c.to_pylist() for c in batch.columns)):
            for number, record in enumerate(records_in(text, f"{file}, from byte {start}")):
                fields = [_text(record.get(key, record.get(column))) for key, column in zip(CSV_HEADER, POSTING_TEXT_COLUMNS)]
                held.append((file, start, line, number, *fields, _number(record.get("lat")), _number(record.get("lon"))))
                if len(held) >= BATCH_ROWS:
                    yield handed_on()
                    held = []
    if held:
        yield handed_on()


def read_postings_json(spark: SparkSession, path: str) -> DataFrame:
    """Posting records as text columns with ``lat`` and ``lon``, and ``seq`` from 0 in file order.

    Keys are the board's headings or our column names; a key that a record lacks gives NULL and any
    other is ignored.  ``path`` is a file or a folder of files in order of their names.  Files of one
    record to a line are split among tasks; an array is read by one task.  A path that doesn't
    exist gives an empty table, as on a first run.  A damaged or empty file is an error.
    """
    columns = ["seq", *POSTING_TEXT_COLUMNS, "lat", "lon"]
    if not exists(spark, path):
        return spark.createDataFrame([], f"seq bigint, {SCHEMA.removeprefix(PLACE + ', ')}")
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    first = F.left(F.ltrim("value", F.lit(BLANK)), F.lit(1)).alias("first")
    opening = spark.read.text(path).select(*place, first).where("start = 0 and first <> ''").first()
    if opening is None:
        raise DamagedRecordsError(f"{path} holds no records")
    texts = spark.read.text(path, wholetext=opening["first"] == "[")
    located = texts.select(*place, F.monotonically_increasing_id().alias("line"), "value")
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    schema = pa.schema([(name, pa.string()) if kind == "string" else (name, pa.int64() if kind == "bigint" else pa.float64())
                        for name, kind in (c.split() for c in SCHEMA.split(", "))])
    rows = located.mapInArrow(lambda batches: _decode(batches, schema), SCHEMA)
    numbered = number_in_order(rows, names[:4], F.struct("file", "start"), name="_n")
    return numbered.withColumn("seq", F.col("_n") - 1).select(columns)


def restore_history(spark: SparkSession, path: str) -> DataFrame:
    """The posting history that JSON records hold, cleaned and typed; one row for each record."""
    return load_posting_history(read_postings_json(spark, path))
