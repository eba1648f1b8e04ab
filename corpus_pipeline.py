"""From raw documents to training sequences: language, copies, near copies, benchmark leaks, packing.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame that is written as Parquet and
read again for the next one.  All stages but the last return the documents that stay, with
their columns unchanged.  Decisions hold for a row's id and text together, so rows without a
``doc_id`` are judged by their text, and rows that share an id each by their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import checkpointed
from jobtrail.llm.decontamination import benchmark_leaks
from jobtrail.llm.exact_copies import WHITE_SPACE, exact_copies
from jobtrail.llm.languages import in_known_language, learn_languages
from jobtrail.llm.near_copies import near_copies
from jobtrail.llm.packing import packed_documents
from jobtrail.session import state_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as keep it apart from the documents' own columns."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of id and text that is never null, and the name of its column."""
    key = free_name(docs, "_row")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def by_row_key(keyed: DataFrame, key: str) -> DataFrame:
    """The texts with their row keys as ids, for operators that report by ``doc_id``."""
    return keyed.select(F.col(key).alias("doc_id"), "text")


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the corpus itself marks; texts without letters go."""
    return in_known_language(docs, learn_languages(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text; rows that repeat both id and text become one row."""
    text, owner = free_name(docs, "_body"), free_name(docs, "_id")
    dropped = exact_copies(docs).where(~F.col("kept")).select(
        F.col("doc_id").alias(owner), F.col("text_sha256").alias(text)).distinct()
    body = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE.decode(), "")
    keyed = docs.withColumn(text, F.sha2(body, 256))
    same = keyed["doc_id"].eqNullSafe(dropped[owner]) & (keyed[text] == dropped[text])
    return keyed.join(dropped, same, "left_anti").dropDuplicates(["doc_id", text]).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; one without id only if no other has one."""
    keyed, key = with_row_keys(docs)
    groups = near_copies(by_row_key(keyed, key)).select(F.col("doc_id").alias(key), "component_id").distinct()
    members = checkpointed(groups.join(keyed.select(key, "doc_id").distinct(), key))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    stay = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    return keyed.join(members.join(stay, key, "left_anti").select(key), key, "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed, key = with_row_keys(docs)
    leaks = benchmark_leaks(by_row_key(keyed, key), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of all documents that are left, in sequences of at most 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Every stage over all documents; the stages' tables stay in the session's shared folder."""
    folder = f"{state_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
