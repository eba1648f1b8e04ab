"""What the operators share: Arrow passes over documents, and links to components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.session import state_dir

#: Text bytes that one step of a pass holds at a time (single longer texts are taken alone).
STEP_BYTES = 8 << 20

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of a documents table; whatever other columns there are stay behind."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of ``"name type, name type"``, the form that Spark's passes take."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in columns.split(","))])


def steps(batches: Iterator[pa.RecordBatch], column: str = "text",
          most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose ``column`` holds about ``most`` bytes at most."""
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def row_batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of rows whose strings hold about ``most`` characters at most."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(value) for value in row if isinstance(value, str))
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def arrow_pass(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch], pa.Schema], Iterator[pa.RecordBatch]],
               columns: str) -> DataFrame:
    """``df.mapInArrow`` where ``work`` also gets the Arrow schema that it has to return."""
    schema = arrow_schema(columns)
    return df.mapInArrow(lambda batches: work(batches, schema), columns)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(state_dir(spark))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a compressed table in the session's shared folder."""
    spark = df.sparkSession
    path = f"{state_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
