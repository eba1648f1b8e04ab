"""From stored pages to tables: listings, pager totals, crawl coverage, page text,
closing-date candidates and choice, and incentive snippets.

Pages are parsed once each in an Arrow-batched ``mapInArrow`` pass (the only Python on
executors); all rules after that are Spark expressions: regular expressions, array
functions and small per-page aggregates.  Pages are independent, so the pass needs no
shuffle and scales with the number of input splits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail import DEFAULT_ORIGIN
from jobtrail.functions import html_pages as H
from jobtrail.functions.text import bind, strip
from jobtrail.operators.sightings import JUNK_TITLES, absolute_url

LISTING_TYPE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

RESULT_PASS_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("parse_failed", T.BooleanType()),
        T.StructField("listings", T.ArrayType(LISTING_TYPE)),
        T.StructField("pager_text", T.StringType()),
        T.StructField("data_pages", T.ArrayType(T.IntegerType())),
    ]
)

DETAIL_PASS_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("parse_failed", T.BooleanType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("italic_text", T.StringType()),
        T.StructField("page_text", T.StringType()),
    ]
)

LARGEST_INT = 2**31 - 1
PAGE_BLOCK = 10_000
#: Bytes of HTML that the page pass holds as Python objects at a time (a longer page is taken alone).
PASS_BYTES = 1 << 20

#: The board's eleven closing-date shapes, in pattern order (matched ignoring case).
DATE_PATTERNS = [
    r"\d{2}/\d{2}/\d{4}",
    r"\d{2}-\d{2}-\d{4}",
    r"(?:[A-Za-z]+,\s*)?\d{1,2}(?:st|nd|rd|th)?\s*(?:of\s+)?[A-Za-z]+\s+\d{4}",
    r"\d{1,2}(?:st|nd|rd|th)?\s+of\s+[A-Za-z]+\s+\d{4}",
    r"(?:[A-Za-z]+)?\s*\d{1,2}\s+[A-Za-z]+\s+(?:at\s+\d{1,2}:\d{2}\s*(?:am|pm)\s*)?\d{4}",
    r"\d{1,2}\s+[A-Za-z]+\s+\d{4}",
    r"[A-Za-z]{3}\s+\d{1,2}(?:st|nd|rd|th)?,\s*\d{4}",
    r"[A-Za-z]+\s+\d{1,2},\s*\d{4}",
    r"\d{2},\d{2},\d{4}",
    r"[A-Za-z]+\s+\d{1,2}(?:st|nd|rd|th),\s*\d{4}",
    r"\d{1,2}-[A-Za-z]{3}-\d{4}",
]

#: Words near which a date is read as the closing date.
DUE_KEYWORDS = ["closing", "application", "applications", "close", "due", "deadline"]
ANCHOR = "requisition id"
CONTEXT_RADIUS = 100

#: Words that start a benefit mention.
BENEFIT_KEYWORDS = [
    "incentive", "bonus", "relocation", "salary packaging", "allowance", "retention",
    "recruitment", "annual", "payment", "benefit",
]

#: Phrases that mark a mention as boilerplate rather than an offer.
BOILERPLATE = [
    "@health", "about us", "requisition id", "requirements:", "current authority", "collaborate with",
    "take-home pay", "salary package a range", "tingha mps", "health service", "work alongside",
]

#: Name of the incentive scheme whose "up to" amounts are collected.
DEFAULT_SCHEME = "rural workforce incentive scheme"


# ---------------------------------------------------------------------------------------
# The page pass


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of pages with about ``PASS_BYTES`` of HTML at most."""
    for b in batches:
        start = size = 0
        for i, html in enumerate(b.column("html")):
            more = len(html.as_buffer()) if html.is_valid else 0
            if i > start and size + more > PASS_BYTES:
                yield b.slice(start, i - start)
                start, size = i, 0
            size += more
        if start < b.num_rows:
            yield b.slice(start)


def _result_batches(batches: Iterator[pa.RecordBatch], container_class: str) -> Iterator[pa.RecordBatch]:
    for b in _pieces(batches):
        cols = b.to_pydict()
        out = {k: [] for k in ("page_id", "run_id", "page_no", "parse_failed", "listings", "pager_text", "data_pages")}
        for pid, rid, pno, html in zip(cols["page_id"], cols["run_id"], cols["page_no"], cols["html"]):
            fields, failed = None, html is None
            if not failed:
                try:
                    fields = H.result_page_fields(html, container_class)
                except Exception:
                    failed = True
            out["page_id"].append(pid)
            out["run_id"].append(rid)
            out["page_no"].append(pno)
            out["parse_failed"].append(failed)
            out["listings"].append(fields["listings"] if fields else None)
            out["pager_text"].append(fields["pager_text"] if fields else None)
            out["data_pages"].append(fields["data_pages"] if fields else None)
        yield pa.RecordBatch.from_pydict(out, schema=_RESULT_ARROW)


def _detail_batches(batches: Iterator[pa.RecordBatch], description_class: str) -> Iterator[pa.RecordBatch]:
    names = ("page_id", "run_id", "url", "fetched_at", "parse_failed", "raw_text", "description", "italic_text",
             "page_text")
    for b in _pieces(batches):
        cols = b.to_pydict()
        out = {k: [] for k in names}
        for pid, rid, url, ts, html in zip(cols["page_id"], cols["run_id"], cols["url"], cols["fetched_at"],
                                           cols["html"]):
            fields, failed = None, html is None
            if not failed:
                try:
                    fields = H.detail_page_fields(html, description_class)
                except Exception:
                    failed = True
            raw = fields["raw_text"] if fields else None
            out["page_id"].append(pid)
            out["run_id"].append(rid)
            out["url"].append(url)
            out["fetched_at"].append(ts)
            out["parse_failed"].append(failed)
            out["raw_text"].append(raw)
            out["description"].append(fields["description"] if fields else None)
            out["italic_text"].append(fields["italic_text"] if fields else None)
            out["page_text"].append(H.normalize_page_text(raw))
        yield pa.RecordBatch.from_pydict(out, schema=_DETAIL_ARROW)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema, timestamp_utc=True, prefers_large_types=False)


_RESULT_ARROW = _arrow_schema(RESULT_PASS_SCHEMA)
_DETAIL_ARROW = _arrow_schema(DETAIL_PASS_SCHEMA)

# The page pass travels with each task, so Python workers need not have this package
# on their path (a cluster deployment still ships it with --py-files for the driver).
cloudpickle.register_pickle_by_value(H)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def result_pages(pages: DataFrame, container_class: str = "job_list_row") -> DataFrame:
    """One row per stored result page with its listing containers and pager fields."""
    src = pages.where(F.col("kind") == "result").select(
        F.col("page_id").cast("bigint"), F.col("run_id").cast("bigint"), F.col("page_no").cast("int"), "html"
    )
    return src.mapInArrow(lambda it: _result_batches(it, container_class), RESULT_PASS_SCHEMA)


def detail_pages(pages: DataFrame, description_class: str = "job_description") -> DataFrame:
    """One row per stored detail page with its whole-page, description, italic and normalised text."""
    src = pages.where(F.col("kind") == "detail").select(
        F.col("page_id").cast("bigint"), F.col("run_id").cast("bigint"), "url", "fetched_at", "html"
    )
    return src.mapInArrow(lambda it: _detail_batches(it, description_class), DETAIL_PASS_SCHEMA)


# ---------------------------------------------------------------------------------------
# Result pages


def extract_listings(result: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """One row per listing container in page order; junk titles dropped, positions kept."""
    rows = result.where(~F.col("parse_failed")).select(
        "page_id", "run_id", "page_no", F.explode("listings").alias("l")
    )
    return rows.where(~F.coalesce(F.lower(F.col("l.title")).isin(*JUNK_TITLES), F.lit(True))).select(
        "page_id", "run_id", "page_no", F.col("l.pos").alias("pos"), F.col("l.listing_id").alias("listing_id"),
        F.col("l.title").alias("title"), absolute_url(F.col("l.href"), origin).alias("url"),
        F.col("l.location").alias("location"),
    )


def declared_total(pager_text: Column, data_pages: Column) -> Column:
    """Pager number truncated toward zero (1 when not a number), else the largest page link, else 1.

    Numbers beyond the INT range give its largest or smallest value.
    """
    t = strip(pager_text)
    number = t.rlike(r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$")
    pages = F.least(F.lit(LARGEST_INT), F.greatest(F.lit(-LARGEST_INT), t.try_cast("double")))
    from_pager = F.when(number, pages.cast("int")).otherwise(F.lit(1))
    from_links = F.coalesce(F.array_max(data_pages), F.lit(1))
    return F.when(pager_text.isNotNull(), from_pager).otherwise(from_links)


def page_counts(result: DataFrame) -> DataFrame:
    return result.where(~F.col("parse_failed")).select(
        "page_id", "run_id", "page_no",
        declared_total(F.col("pager_text"), F.col("data_pages")).alias("total_pages"),
    )


def crawl_coverage(result: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with stored result pages: every expected page, stored-ok, empty or missing.

    Each stored page is judged within its row (declared total, listings kept after the
    junk-title rule), so the page pass is read once; the rest is grouping by run.
    """
    kept = F.filter("listings", lambda l: ~F.coalesce(F.lower(l["title"]).isin(*JUNK_TITLES), F.lit(True)))
    judged = result.select(
        "run_id", "page_no",
        F.when(~F.col("parse_failed"), declared_total(F.col("pager_text"), F.col("data_pages"))).alias("_total"),
        (~F.col("parse_failed") & (F.coalesce(F.size(kept), F.lit(0)) > 0)).alias("_ok"),
    )
    per_page = judged.groupBy("run_id", "page_no").agg(F.bool_or("_ok").alias("_ok"))
    expected = (
        judged.groupBy("run_id").agg(F.max("_total").alias("_t"))
        .join(runs.select("run_id", "declared_pages"), "run_id", "left")
        .select("run_id", F.coalesce("_t", "declared_pages", F.lit(1)).cast("int").alias("expected"))
    )
    # a run may declare any number of pages, so its rows are made in blocks
    last = F.greatest("expected", F.lit(1)).cast("bigint")
    blocks = expected.select("run_id", "expected", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((last - 1) / PAGE_BLOCK))).alias("_block"))
    low = F.col("_block") * PAGE_BLOCK
    grid = blocks.select(
        "run_id", "expected", F.explode(F.sequence(low + 1, F.least(low + PAGE_BLOCK, last))).alias("page_no")
    ).where(F.col("page_no") <= F.col("expected"))
    status = F.when(F.col("_ok").isNull(), "missing").when(F.col("_ok"), "ok").otherwise("empty")
    rows = grid.join(per_page, ["run_id", "page_no"], "left").withColumn("status", status)
    complete = rows.groupBy("run_id").agg(F.bool_and(F.col("status") == "ok").alias("run_complete"))
    return rows.join(complete, "run_id").select(
        "run_id", F.col("page_no").cast("int"), "expected", "status", "run_complete"
    )


# ---------------------------------------------------------------------------------------
# Closing dates


def date_patterns(compat: bool = False) -> list[str]:
    """The eleven shapes; the default puts a word boundary before the three-letter month
    of shape 7 so that it cannot clip a longer month name."""
    pats = list(DATE_PATTERNS)
    if not compat:
        pats[6] = r"\b" + pats[6]
    return pats


def _matches_with_offsets(text: Column, pattern: str, pattern_no: int) -> Column:
    """Array of (pattern_no, k, start, text) for every match, ``start`` 0-based.

    ``split`` returns the text between matches, so running lengths of gaps and matches
    give every offset without a second regular-expression engine.  Matches, gaps and
    their lengths are each bound once, so the page is scanned twice per pattern however
    many matches it has.
    """
    p = "(?i)" + pattern
    found = F.regexp_extract_all(text, F.lit(p), 0)
    gaps = F.split(text, p, -1)

    def offsets(fg: Column) -> Column:
        f, g = fg["found"], fg["gaps"]

        def located(lens: Column) -> Column:
            def start(k):
                before = F.aggregate(F.slice(lens, 1, k), F.lit(0), lambda a, x: a + x)
                return F.when(k == 0, F.lit(0)).otherwise(before) + F.length(g[k])

            return F.transform(
                f,
                lambda m, k: F.struct(F.lit(pattern_no).alias("pattern_no"), k.alias("k"),
                                      start(k).alias("start"), m.alias("text")),
            )

        return bind(F.transform(f, lambda m, k: F.length(g[k]) + F.length(m)), located)

    return bind(F.struct(found.alias("found"), gaps.alias("gaps")), offsets)


def date_candidates(details: DataFrame, compat: bool = False, radius: int = CONTEXT_RADIUS) -> DataFrame:
    """Every match of every date shape in each normalised page, with offset and context."""
    t = F.col("page_text")
    rows = details.where(t.isNotNull()).select("page_id", "url", "page_text", F.inline(_candidate_array(t, compat)))
    lo = F.greatest(F.col("start") - radius, F.lit(0))
    hi = F.least(F.length("page_text"), F.col("start") + F.length("text") + radius)
    return rows.select(
        "page_id", "url", "pattern_no", "k", "start", "text",
        F.substring("page_text", lo + 1, hi - lo).alias("context"),
    )


def _candidate_array(text: Column, compat: bool) -> Column:
    return F.concat(*[_matches_with_offsets(text, p, i + 1) for i, p in enumerate(date_patterns(compat))])


def due_choice(text: Column, compat: bool = False, keywords: Sequence[str] = DUE_KEYWORDS,
               radius: int = CONTEXT_RADIUS, candidates: Column | None = None) -> Column:
    """Struct (text, context, pattern_no) of the chosen closing date of one page, or NULL.

    Candidates after the anchor compete on their distance to the nearest deadline
    keyword in their context; ties go to the lower pattern number, then the earlier
    match; without any keyword the first eligible candidate in pattern order wins.  The
    default tests a candidate's own offset against the anchor; ``compat`` tests the first
    occurrence of its text.  Everything stays inside the row: no explode, no shuffle.
    ``candidates`` is the page's candidate array when the caller has already built it.
    """
    anchor = F.instr(text, F.lit(ANCHOR)) - 1
    n = F.length(text)

    def ranked(c):
        lo = F.greatest(c["start"] - radius, F.lit(0))
        hi = F.least(n, c["start"] + F.length(c["text"]) + radius)

        def scored(ctx: Column) -> Column:
            at = F.instr(ctx, c["text"]) - 1
            dist = F.least(*[F.when(F.instr(ctx, F.lit(kw)) > 0, F.abs(F.instr(ctx, F.lit(kw)) - 1 - at))
                             for kw in keywords])
            pos = (F.instr(text, c["text"]) - 1) if compat else c["start"]
            ok = (anchor < 0) | (pos >= anchor)
            return F.struct(
                (~ok).alias("_ineligible"), dist.isNull().alias("_no_kw"), F.coalesce(dist, F.lit(0)).alias("_d"),
                c["pattern_no"].alias("pattern_no"), c["k"].alias("k"), c["text"].alias("text"),
                ctx.alias("context"),
            )

        return bind(F.substring(text, lo + 1, hi - lo), scored)

    if candidates is None:
        candidates = _candidate_array(text, compat)

    def chosen(best: Column) -> Column:
        return F.when(best.isNotNull() & ~best["_ineligible"],
                      F.struct(best["text"].alias("text"), best["context"].alias("context"),
                               best["pattern_no"].alias("pattern_no")))

    return bind(F.array_min(F.transform(candidates, ranked)), chosen)


def select_due_date(details: DataFrame, compat: bool = False, keywords: Sequence[str] = DUE_KEYWORDS) -> DataFrame:
    """Per page: chosen closing-date text, its context and pattern number (see :func:`due_choice`)."""
    c = due_choice(F.col("page_text"), compat, keywords)
    return details.select("page_id", "url", c["text"].alias("due_text"), c["context"].alias("due_context"),
                          c["pattern_no"].alias("pattern_no"))


# ---------------------------------------------------------------------------------------
# Incentives


def _scheme_words(scheme: str) -> str:
    """The scheme's name as a pattern: its words as they are, with any white space between them."""
    return r"\s*".join(map(_quote, scheme.lower().split()))


def _scheme_pattern(scheme: str, compat: bool) -> str:
    words = _scheme_words(scheme)
    if compat:
        return r"(?is).*?up to\s*(?:the value of\s*)?\$[\d,]+.*?" + words
    # start at the last "up to" before the scheme name, so one match never spans two offers
    return r"(?is)up to\s*(?:the value of\s*)?\$[\d,]+(?:(?!up to).)*?" + words


def _offer_pattern(compat: bool) -> str:
    """What ends a benefit mention: an amount, a percentage or an 'up to'."""
    amount = r"\$[\d,]+(?:\.\d+)?|\d+%"
    up_to = r"up to\s*(?:the value of\s*)?[^.]*?" if compat else r"up to(?:\s*(?:the value of\s*)?(?:" + amount + "))?"
    return f"(?:{amount}|{up_to})"


def _benefit_matches(text: Column, compat: bool) -> Column:
    """Spans from a benefit keyword to the nearest offer.

    The text is cut behind its last offer first: no keyword after it can match, and each would
    search the rest of the text in vain.
    """
    offer = _offer_pattern(compat)
    searched = F.regexp_extract(text, "(?is)^.*" + offer, 0)
    return F.regexp_extract_all(searched, F.lit("(?is)(?:" + "|".join(BENEFIT_KEYWORDS) + r")\s*.*?" + offer), 0)


def _tidy(arr: Column) -> Column:
    return F.transform(arr, lambda m: F.regexp_replace(strip(m), r"(?U)\s+", " "))


def incentive_mentions(details: DataFrame, scheme: str = DEFAULT_SCHEME, compat: bool = False) -> DataFrame:
    """Per detail page: the gate, scheme matches (and italic retries) and benefit matches.

    Incentive text is the lower-cased description, or the normalised page without one.
    """
    desc = F.coalesce(F.lower(F.col("description")), F.col("page_text"))
    italic = F.coalesce(F.lower(F.col("italic_text")), F.lit(""))
    base = details.withColumn("_desc", desc).withColumn("_ital", italic)
    gate = F.col("_desc").contains("incentive") | F.col("_ital").contains("incentive")
    sp = _scheme_pattern(scheme, compat)
    empty = F.array().cast("array<string>")
    scheme_hits = F.when(F.col("_gate"), F.regexp_extract_all(F.col("_desc"), F.lit(sp), 0)).otherwise(empty)
    return (
        base.withColumn("_gate", gate)
        .withColumn("scheme_matches", scheme_hits)
        .withColumn(
            "italic_matches",
            F.when(F.col("_gate") & (F.size("scheme_matches") == 0) & (F.col("_ital") != ""),
                   F.regexp_extract_all(F.col("_ital"), F.lit(sp), 0)).otherwise(empty),
        )
        .withColumn(
            "benefit_matches",
            F.when(F.col("_gate"), _benefit_matches(F.col("_desc"), compat)).otherwise(empty),
        )
        .withColumnRenamed("_gate", "has_keyword")
        .drop("_desc", "_ital")
    )


def summarize_incentives(mentions: DataFrame, blocklist: Sequence[str] = BOILERPLATE) -> DataFrame:
    """Scheme and benefit matches without boilerplate, tidied, deduplicated, sorted and joined."""
    block = "(?i)" + "|".join(_quote(b) for b in blocklist)
    kept = F.filter(F.concat("scheme_matches", "benefit_matches"), lambda m: ~m.rlike(block))
    snippets = F.array_sort(F.array_distinct(_tidy(kept)))
    return mentions.withColumn("snippets", snippets).withColumn(
        "incentives", F.when(F.size("snippets") > 0, F.array_join("snippets", "; "))
    )


def _quote(s: str) -> str:
    import re

    return re.escape(s)


def unmatched_mentions(summary: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Keyword sentences of pages that passed the gate but kept no snippet (for rule review).

    ``summary`` is the output of :func:`summarize_incentives` (it keeps the page text).
    """
    words = _scheme_words(scheme)
    p = "(?is)(?:" + "|".join(BENEFIT_KEYWORDS + [words]) + r")\s*.*?(?=\.\s|$)"
    desc = F.coalesce(F.lower(F.col("description")), F.col("page_text"))
    gated = summary.where(F.col("has_keyword") & (F.size("snippets") == 0))
    return gated.select("page_id", "url", F.explode(_tidy(F.regexp_extract_all(desc, F.lit(p), 0))).alias("sentence"))


def page_extraction(details: DataFrame, scheme: str = DEFAULT_SCHEME, compat: bool = False,
                    candidates: str | None = None) -> DataFrame:
    """Per detail page: chosen closing text and joined incentives, with the inputs kept.

    All columns are added within each row, so the page pass is read once and no shuffle
    is needed.  ``candidates`` names a column already holding the candidate array.
    """
    c = due_choice(F.col("page_text"), compat, candidates=None if candidates is None else F.col(candidates))
    chosen = details.withColumn("_due", c).withColumn("due_text", F.col("_due.text")).withColumn(
        "due_context", F.col("_due.context")).withColumn("pattern_no", F.col("_due.pattern_no")).drop("_due")
    return summarize_incentives(incentive_mentions(chosen, scheme, compat))


def extraction_audit(details: DataFrame, scheme: str = DEFAULT_SCHEME, compat: bool = False,
                     excerpt: int = 200) -> DataFrame:
    """A nested audit record per detail page: candidates, choice, snippets, lengths, excerpts."""
    t = F.col("page_text")
    n = F.length(t)

    def with_context(c):
        lo = F.greatest(c["start"] - CONTEXT_RADIUS, F.lit(0))
        hi = F.least(n, c["start"] + F.length(c["text"]) + CONTEXT_RADIUS)
        return F.struct(c["pattern_no"].alias("pattern_no"), c["k"].alias("k"), c["start"].alias("start"),
                        c["text"].alias("text"), F.substring(t, lo + 1, hi - lo).alias("context"))

    found = details.withColumn("_candidates", _candidate_array(t, compat))
    ext = page_extraction(found, scheme, compat, candidates="_candidates").withColumn(
        "candidates", F.coalesce(F.transform("_candidates", with_context), F.array().cast(
            "array<struct<pattern_no:int,k:int,start:int,text:string,context:string>>"))
    )
    return ext.select(
        "page_id", "url", "candidates",
        F.struct(F.col("due_text").alias("text"), F.col("due_context").alias("context"),
                 F.col("pattern_no").alias("pattern_no")).alias("chosen"),
        F.struct("has_keyword", "scheme_matches", "italic_matches", "benefit_matches", "snippets",
                 "incentives").alias("incentive"),
        F.struct(F.length("raw_text").alias("raw_text"), F.length("page_text").alias("page_text"),
                 F.length("description").alias("description"),
                 F.length("italic_text").alias("italic_text")).alias("lengths"),
        F.struct(F.substring("description", 1, excerpt).alias("description"),
                 F.substring("italic_text", 1, excerpt).alias("italic_text")).alias("excerpts"),
        "parse_failed",
    )
