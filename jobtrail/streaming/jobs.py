"""Structured Streaming jobs over crawl sightings.

Every job reads ``listing_sightings`` as a file stream; progress lives in a checkpoint,
so a restart resumes where it stopped.  Everything a stream remembers between batches is
Spark's own streaming state (URLs already emitted, sighting ids and sessions behind a
watermark), so each micro-batch costs its own size.  The history merge, the alert outbox and
the daily counts write one snapshot per batch id in ``foreachBatch``.  A batch reads only what
earlier batch ids left, and an id that has a complete snapshot is never written again, so a
batch replayed after a stop at any point gives the same tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail import DEFAULT_ORIGIN
from jobtrail.operators import alerts as A
from jobtrail.operators import history as H
from jobtrail.operators.sightings import clean_sightings
from jobtrail.sources import snapshots
from jobtrail.sources.buckets import bucketed, read_manifest
from jobtrail.sources.history import load_posting_history
from jobtrail.sources.tables import read_table, table_path

NEW_POSTING_COLUMNS = ["url", "sighting_id", "run_id", "seen_at", "title", "location"]


def sighting_stream(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """``listing_sightings`` of a tables folder as a file stream (schema from the stored table)."""
    schema = read_table(spark, tables, "listing_sightings").schema
    path = table_path(tables, "listing_sightings")
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if snapshots.is_dir(spark, path):
        return reader.parquet(path)
    # a single-file table: watch its folder for that file name
    return reader.option("pathGlobFilter", "listing_sightings.parquet").parquet(tables)


def stream_root(spark: SparkSession, state: str | None, name: str, tables: str) -> str:
    """Folder of one stream's checkpoint and tables: stable for the same input folder, so
    running again resumes from the checkpoint instead of starting over."""
    from jobtrail.session import state_dir

    key = hashlib.sha1(tables.rstrip("/").encode()).hexdigest()[:12]
    return f"{state_dir(spark, state)}/streams/{name}-{key}"


def run_batches(stream: DataFrame, root: str, fn: Callable[[DataFrame, int], None], once: bool = True,
                mode: str = "append") -> None:
    """Run ``fn(batch, batch_id)`` over the stream until the available input is consumed."""
    q = stream.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", f"{root}/checkpoint")
    q = q.trigger(availableNow=True) if once else q.trigger(processingTime="1 minute")
    handle = q.start()
    if once:
        handle.awaitTermination()


def _latest_tagged(spark: SparkSession, root: str, name: str, before: int | None = None) -> str | None:
    """Folder of the newest complete snapshot, or of the newest one that a batch id below ``before`` wrote."""
    found = snapshots.tagged_snapshots(spark, root, name)
    tags = [t for t in found if before is None or t < _tag(before)]
    return found[max(tags)] if tags else None


def _tag(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An append-only table that a stream writes; empty while no batch has run."""
    return spark.read.schema(schema).parquet(path) if snapshots.is_dir(spark, path) else spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------------------
# New postings


NEW_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("sighting_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("seen_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)


EMITTED_STATE = T.StructType([T.StructField("emitted", T.BooleanType())])


def _earliest_once(key, chunks, state):
    """Per URL: its earliest sighting in this batch, unless an earlier batch emitted it.

    The group's rows arrive in Arrow-sized chunks and only the running minimum is kept,
    so a URL sighted many times in one batch is never held whole.
    """
    best = None
    for chunk in chunks:
        if state.exists or chunk.empty:
            continue
        top = chunk.sort_values(["seen_at", "sighting_id"], kind="stable").head(1)
        if best is None or (top["seen_at"].iloc[0], top["sighting_id"].iloc[0]) < (
                best["seen_at"].iloc[0], best["sighting_id"].iloc[0]):
            best = top
    if best is not None and not state.exists:
        state.update((True,))
        yield best[[f.name for f in NEW_SCHEMA.fields]]


def _earliest_of_each(chunks):
    """The earliest sighting of each URL in every chunk of rows.

    Only a batch's earliest one can matter, so the pinned posting reaches the join as one row for a chunk.
    """
    for chunk in chunks:
        yield chunk.sort_values(["seen_at", "sighting_id"], kind="stable").drop_duplicates("url")


def new_posting_stream(spark: SparkSession, tables: str, origin: str = DEFAULT_ORIGIN,
                       max_files: int | None = None) -> DataFrame:
    """Streaming rows of posting URLs first sighted now and not stored, each URL once.

    Stored URLs are removed by a stream-static anti join before any shuffle, so the
    pinned posting never reaches the keyed state.  Which URLs were already emitted is
    keyed streaming state (one boolean per URL, partitioned by URL and kept in the
    checkpoint), so a micro-batch costs its own size, not the size of all earlier output.
    Exact copies need no removal: the earliest sighting is the same with or without them.
    """
    stored = load_posting_history(read_table(spark, tables, "posting_history")).select("url") \
        .where(F.col("url").isNotNull())
    clean = clean_sightings(sighting_stream(spark, tables, max_files), origin, dedup=False)
    earliest = clean.select(*NEW_POSTING_COLUMNS).mapInPandas(_earliest_of_each, NEW_SCHEMA)
    fresh = earliest.join(stored, "url", "left_anti")
    return fresh.groupBy("url").applyInPandasWithState(
        _earliest_once, NEW_SCHEMA, EMITTED_STATE, "append", "NoTimeout"
    )


def stream_new_postings(spark: SparkSession, tables: str, state: str | None = None,
                        origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Each posting URL once, at its earliest sighting, when it is not already stored.

    Emitted rows go to an append-only Parquet table whose commit log and the query's
    checkpoint advance together, so a restart resumes without emitting a URL again.
    """
    root = stream_root(spark, state, "new_postings", tables)
    out = f"{root}/emitted"
    q = (
        new_posting_stream(spark, tables, origin).writeStream.format("parquet")
        .option("path", out).option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return _read_sink(spark, out, NEW_SCHEMA)


# ---------------------------------------------------------------------------------------
# Alerts


OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_items", T.LongType()),
        T.StructField("urls", T.ArrayType(T.StringType())),
    ]
)


def stream_alerts(spark: SparkSession, tables: str, state: str | None = None,
                  origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Alert items delivered as new postings stream in: each match once per subscriber.

    Per batch the newly emitted postings are matched to the subscriptions (incentives
    judged on the title alone) and one digest row per subscriber is written to the
    outbox under the batch's tag; a replayed batch finds its tag complete and writes
    nothing.  The result lists the delivered (subscriber, url) pairs.
    """
    root = stream_root(spark, state, "alerts", tables)
    subs = read_table(spark, tables, "alert_subscriptions")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        if _tag(batch_id) in snapshots.tagged_snapshots(spark, root, "outbox"):
            return
        batch.persist()  # the matching reads it several times
        posts = batch.select("url", F.lit(None).cast("bigint").alias("seq"), "title", "location",
                           F.lit(None).cast("string").alias("incentives"))
        wanted = A.with_criteria(subs)
        lists = A.match_criteria(posts, wanted).groupBy("criteria").agg(
            F.count(F.lit(1)).alias("n_items"), F.array_sort(F.collect_list("url")).alias("urls"))
        digests = A.hand_out(lists, wanted.select("subscriber_id", "criteria").distinct()).select(
            "subscriber_id", F.lit(batch_id).cast("bigint").alias("batch_id"), "n_items", "urls")
        snapshots.write_snapshot(digests, root, "outbox", "batch", tag=_tag(batch_id), long_rows=True)
        batch.unpersist()

    run_batches(new_posting_stream(spark, tables, origin), root, deliver)
    written = snapshots.tagged_snapshots(spark, root, "outbox").values()
    out = spark.read.schema(OUTBOX_SCHEMA).parquet(*written) if written else spark.createDataFrame([], OUTBOX_SCHEMA)
    return out.select("subscriber_id", F.explode("urls").alias("url"), "batch_id")


# ---------------------------------------------------------------------------------------
# History merge


def stream_upsert(spark: SparkSession, tables: str, state: str | None = None, as_of: str | None = None,
                  origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """The posting history merged batch by batch with the sightings of completed runs.

    Each batch's ``as_of`` is the UTC day of its latest sighting, of completed runs or not, and
    never earlier than the previous batch's (or the fixed ``as_of`` when given).  The history lies in
    buckets by URL: a batch reads and writes those of its own URLs, and then the manifest of its
    batch id.  A replayed batch id finds its manifest and changes nothing.
    """
    root = stream_root(spark, state, "upsert", tables)
    runs = read_table(spark, tables, "crawl_runs")
    done = runs.where(F.col("finished_at").isNotNull()).select("run_id")
    stored = load_posting_history(read_table(spark, tables, "posting_history"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(batch_id)
        if tag in snapshots.tagged_snapshots(spark, root, "history"):
            return
        prev = _latest_tagged(spark, root, "history", before=batch_id)
        prev_as_of = _latest_tagged(spark, root, "as_of", before=batch_id)
        prev_day = None if prev_as_of is None else spark.read.parquet(prev_as_of).first()[0]
        clean = clean_sightings(batch, origin, dedup=False).join(done, "run_id", "left_semi")
        day = as_of
        if day is None:
            batch_day = batch.agg(F.max(F.to_date("seen_at"))).first()[0]
            days = [d for d in (batch_day, prev_day) if d is not None]
            day = str(max(days)) if days else None
        meta = spark.createDataFrame([(day,)], "as_of string").select(F.to_date("as_of").alias("as_of"))
        snapshots.write_snapshot(meta, root, "as_of", "batch", tag=tag)
        if prev is None:
            merged = stored if day is None else H.upsert_postings(stored, clean, day)
            bucketed(merged, root, "history", tag)
            return
        history = read_manifest(spark, prev, stored.schema)
        changed = set() if day is None else history.touched(clean.select("url"))
        part = history.rows(changed)
        merged = part if day is None else H.upsert_postings(part, clean, day, last_seq=history.last_seq())
        history.replace(merged, changed, root, "history", tag)

    run_batches(sighting_stream(spark, tables), root, merge)
    last = _latest_tagged(spark, root, "history")
    return stored if last is None else read_manifest(spark, last, stored.schema).rows()


# ---------------------------------------------------------------------------------------
# Staleness sessions


SESSION_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("session_start", T.DateType()),
        T.StructField("session_end", T.DateType()),
        T.StructField("n_sightings", T.LongType()),
    ]
)


def _as_sessions(sessions: DataFrame) -> DataFrame:
    """``url``, ``session_window`` and ``count`` in the columns of ``SESSION_SCHEMA``."""
    return sessions.select(
        "url", F.to_date("session_window.start").alias("session_start"),
        F.to_date("session_window.end").alias("session_end"), F.col("count").alias("n_sightings"),
    )


def _open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions that may still grow, read from the state of a stopped session stream."""
    if not snapshots.is_dir(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], SESSION_SCHEMA)
    operators = spark.read.format("state-metadata").load(checkpoint)
    number = operators.where(F.col("operatorName").startswith("sessionWindow")).select("operatorId").first()[0]
    state = spark.read.format("statestore").option("operatorId", number).load(checkpoint)
    return _as_sessions(state.select("value.*"))


def stream_staleness(spark: SparkSession, tables: str, days: int = 60, state: str | None = None,
                     origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Sighting sessions per URL on day-truncated time, gap ``days + 1``.

    A session goes to an append-only table once it can no longer grow; until then it is
    streaming state.  Copies of a sighting count once, also when they arrive in a later batch.
    Rows up to ``days + 1`` days behind the latest day are never dropped: Spark drops rows at the
    watermark itself, hence one day more in its delay.  The result is every finished session and
    those still open.
    """
    root = stream_root(spark, state, f"staleness-{days}", tables)
    gap = days + 1
    seen = clean_sightings(sighting_stream(spark, tables), origin, dedup=False).select(
        "url", "sighting_id", F.date_trunc("day", "seen_at").alias("day")
    )
    sessions = (
        seen.withWatermark("day", f"{gap + 1} days").dropDuplicates(["sighting_id", "day"])
        .groupBy("url", F.session_window("day", f"{gap} days")).count()
    )
    _as_sessions(sessions).writeStream.format("parquet").option("path", f"{root}/finished") \
        .option("checkpointLocation", f"{root}/checkpoint").outputMode("append") \
        .trigger(availableNow=True).start().awaitTermination()
    finished = _read_sink(spark, f"{root}/finished", SESSION_SCHEMA)
    return finished.unionByName(_open_sessions(spark, f"{root}/checkpoint"))


# ---------------------------------------------------------------------------------------
# Distinct postings per day


DAY_COUNT_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("n_listed", T.LongType())])


def stream_daily_listed(spark: SparkSession, tables: str, lateness_days: int = 11, state: str | None = None,
                        origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Running count of distinct URLs per UTC day, updated per trigger.

    Repeated rows and late re-deliveries of a URL on a day it was already seen add nothing:
    (url, day) pairs are deduplicated behind a watermark, which also bounds that state.  Rows up
    to ``lateness_days`` behind the latest day count.  Each trigger writes the whole result, one
    row per day, as the snapshot of its batch id.
    """
    root = stream_root(spark, state, "daily_listed", tables)
    pairs = clean_sightings(sighting_stream(spark, tables), origin, dedup=False).select(
        "url", F.date_trunc("day", "seen_at").alias("day")
    )
    counts = pairs.withWatermark("day", f"{lateness_days + 1} days").dropDuplicates(["url", "day"]) \
        .groupBy("day").agg(F.count(F.lit(1)).alias("n_listed"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = batch.select(F.to_date("day").alias("day"), "n_listed")
        snapshots.write_snapshot(result, root, "counts", "batch", tag=_tag(batch_id))

    run_batches(counts, root, publish, mode="complete")
    last = _latest_tagged(spark, root, "counts")
    return spark.createDataFrame([], DAY_COUNT_SCHEMA) if last is None else spark.read.parquet(last)
