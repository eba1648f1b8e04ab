"""Page extraction: round trips through rendered pages, date choice and incentive cases."""

import html

import pyarrow as pa
from pyspark.sql import functions as F

from jobtrail.functions import html_pages as Hp
from jobtrail.operators import extract as X

# Postings made up for the test, including awkward values.
POSTINGS = [
    (1, "Registered Nurse", "Dubbo", "/jobs/1"),
    (2, "Midwife &amp; Educator", "Orange, West | Parkes", "https://jobs.board.example/jobs/2"),
    (3, "Filter Results", "x", "/jobs/3"),
    (4, "  Nurse Manager  ", None, "/jobs/4"),
    (5, "N/A", "Tamworth", "/jobs/5"),
    (6, "Clinical Nurse <b>Specialist</b>", "Broken Hill", ""),
]


def result_page(rows, total):
    parts = ['<html><head><script>var t="<div class=\\"job_list_row\\">";</script></head><body>',
             '<!-- <div class="job_list_row" id="fake">x</div> -->']
    for k, title, loc, href in rows:
        loc_html = "" if loc is None else f'<p class="jlr_cat_loc"><span class="location">{loc}</span></p>'
        parts.append(
            f'<div class="job_list_row" id="job_{k}"><div class="jlr_title"><p>'
            f'<a class="job_link" href="{href}">{title}</a></p></div>{loc_html}</div>'
        )
    parts.append(f'<div id="jPaginateNumPages">{total}</div></body></html>')
    return "".join(parts)


def pages_frame(spark, items):
    return spark.createDataFrame(
        items, "page_id long, run_id long, kind string, url string, page_no int, fetched_at timestamp, html string"
    )


def test_listings_round_trip(spark):
    page = result_page(POSTINGS, "3.0")
    df = pages_frame(spark, [(1, 9, "result", "u", 1, None, page), (2, 9, "result", "u", 2, None, None)])
    got = X.extract_listings(X.result_pages(df)).orderBy("pos").collect()
    assert [r.pos for r in got] == [1, 2, 4, 6]
    assert got[0].url == "https://jobs.board.example/jobs/1" and got[0].location == "Dubbo"
    assert got[1].title == "Midwife & Educator" and got[1].url == "https://jobs.board.example/jobs/2"
    assert got[2].title == "Nurse Manager" and got[2].location is None
    assert got[3].title == "Clinical Nurse Specialist" and got[3].url is None
    assert all(r.listing_id.startswith("job_") for r in got)


def test_unclosed_containers_keep_their_own_fields():
    page = ('<div class="job_list_row" id="a"><div class="jlr_title"><p><a class="job_link" href="/1">One</a></p>'
            '</div><p class="jlr_cat_loc"><span class="location">Here</span></p>'
            '<div class="job_list_row" id="b"><div class="jlr_title"><p><a class="job_link" href="/2">Two</a>')
    fields = Hp.result_page_fields(page)
    assert [(x["listing_id"], x["title"], x["location"]) for x in fields["listings"]] == [
        ("a", "One", "Here"), ("b", "Two", None)]


def test_page_totals(spark):
    cases = [
        ('<div id="jPaginateNumPages"> 7.0 </div>', 7),
        ('<div id="jPaginateNumPages">n/a</div><div class="pagination"><a data-page="9"></a></div>', 1),
        ('<div class="pagination"><a data-page="2"></a><a data-page="12"></a><a data-page="x"></a></div>'
         '<div class="pagination"><a data-page="40"></a></div>', 12),
        ("<p>no pager</p>", 1),
    ]
    df = pages_frame(spark, [(i, 1, "result", "u", 1, None, h) for i, (h, _) in enumerate(cases)])
    got = {r.page_id: r.total_pages for r in X.page_counts(X.result_pages(df)).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_detail_text_and_normalisation(spark):
    page = ('<html><head><style>p{}</style><script>var d="closing 01/01/2020"</script></head><body>'
            '<h1>Nurse &amp; Co</h1><!-- hidden --><div class="job_description"><p>Join us.</p>'
            '<div><em>Incentive $5,000</em> and <i>more</i></div></div><p>Closing date: ＊５ July 2025</p></body></html>')
    df = pages_frame(spark, [(1, 1, "detail", "u", None, None, page), (2, 1, "detail", "v", None, None, None)])
    d = {r.page_id: r for r in X.detail_pages(df).collect()}
    assert d[1].raw_text == "Nurse & CoJoin us.Incentive $5,000 and moreClosing date: ＊５ July 2025"
    assert d[1].description == "Join us.Incentive $5,000 and more"
    assert d[1].italic_text == "Incentive $5,000 more"
    assert d[1].page_text == "nurse cojoin us.incentive 5,000 and moreclosing date: 5 july 2025"
    assert d[2].parse_failed and d[2].raw_text is None


DUE_CHOICE = [
    ("posted 01/01/2025 requisition id: r. closing date: 05/07/2025", "05/07/2025", "05/07/2025"),
    ("applications close 5 july 2025", "close 5 july 2025", "close 5 july 2025"),
    ("closing date: 5 july 2025", " 5 july 2025", " 5 july 2025"),
    ("start 01-08-2025. review 05/07/2025", "05/07/2025", "05/07/2025"),
    ("start july 5, 2025", "july 5, 2025", "uly 5, 2025"),
    ("05/07/2025 requisition id: r. closing 05/07/2025", "05/07/2025", None),
    ("no date here", None, None),
]


def test_due_date_choice(spark):
    df = spark.createDataFrame([(i, "u", t) for i, (t, _, _) in enumerate(DUE_CHOICE)],
                               "page_id long, url string, page_text string")
    for compat, col in ((False, 1), (True, 2)):
        got = {r.page_id: r.due_text for r in X.select_due_date(df, compat).collect()}
        for i, case in enumerate(DUE_CHOICE):
            assert got.get(i) == case[col], (compat, case)


def test_candidate_offsets_match_python(spark):
    import re

    text = "a 05/07/2025 b 06/07/2025 and 5 july 2025, then jul 5, 2025"
    df = spark.createDataFrame([(1, "u", text)], "page_id long, url string, page_text string")
    got = sorted((r.pattern_no, r.start, r.text) for r in X.date_candidates(df).collect())
    want = sorted((i + 1, m.start(), m.group(0)) for i, p in enumerate(X.date_patterns())
                  for m in re.finditer(p, text, re.I))
    assert got == want


INCENTIVE_CASES = [
    ("relocation grant $2,000", None, None),
    ("incentive payment $5,000. bonus of 10%", "bonus of 10%; incentive payment $5,000",
     "bonus of 10%; incentive payment $5,000"),
    ("incentive $500. incentive $500.", "incentive $500", "incentive $500"),
    ("incentive of up to $20,000", "incentive of up to $20,000", "incentive of up to"),
    ("incentive from the health service of $900", None, None),
    ("incentives may apply. ask us", None, None),
]


def test_incentive_snippets(spark):
    df = spark.createDataFrame(
        [(i, "u", None, d, None, None, False) for i, (d, _, _) in enumerate(INCENTIVE_CASES)],
        "page_id long, url string, fetched_at timestamp, description string, italic_text string, "
        "page_text string, parse_failed boolean",
    )
    for compat, col in ((False, 1), (True, 2)):
        s = X.summarize_incentives(X.incentive_mentions(df, compat=compat))
        got = {r.page_id: r.incentives for r in s.collect()}
        for i, case in enumerate(INCENTIVE_CASES):
            assert got[i] == case[col], (compat, case)
    s = X.summarize_incentives(X.incentive_mentions(df))
    unmatched = {r.page_id: r.sentence for r in X.unmatched_mentions(s).collect()}
    assert unmatched == {4: "incentive from the health service of $900", 5: "incentives may apply"}


def test_scheme_mentions(spark):
    desc = "about us. up to $20,000 under the rural workforce incentive scheme."
    df = spark.createDataFrame([(1, "u", None, desc, "", None, False)],
                               "page_id long, url string, fetched_at timestamp, description string, "
                               "italic_text string, page_text string, parse_failed boolean")
    default = X.summarize_incentives(X.incentive_mentions(df)).first()
    compat = X.summarize_incentives(X.incentive_mentions(df, compat=True)).first()
    assert default.scheme_matches == ["up to $20,000 under the rural workforce incentive scheme"]
    assert default.incentives == "up to $20,000 under the rural workforce incentive scheme"
    # the older pattern starts at the beginning, so the boilerplate before it drops the match
    assert compat.incentives is None


def test_coverage_marks_missing_and_empty(spark):
    full = result_page(POSTINGS[:2], "3")
    empty = result_page([], "3")
    df = pages_frame(spark, [(1, 7, "result", "u", 1, None, full), (2, 7, "result", "u", 2, None, empty),
                             (3, 8, "result", "u", 1, None, None)])
    runs = spark.createDataFrame([(7, 5), (8, 2)], "run_id long, declared_pages int")
    got = {(r.run_id, r.page_no): (r.status, r.expected, r.run_complete)
           for r in X.crawl_coverage(X.result_pages(df), runs).collect()}
    assert got == {(7, 1): ("ok", 3, False), (7, 2): ("empty", 3, False), (7, 3): ("missing", 3, False),
                   (8, 1): ("empty", 2, False), (8, 2): ("missing", 2, False)}
    assert html.unescape("&amp;") == "&"


def test_rows_that_were_never_closed_keep_their_own_fields():
    row = ('<div class="job_list_row" id="job_{0}"><div class="jlr_title"><p><a class="job_link" href="/{0}">T{0}</a></p>'
           '<p class="jlr_cat_loc"><span class="location">L{0}</span>')
    page = "".join(row.format(i) for i in range(50)) + '<div class="job_list_row" id="last">'
    got = Hp.result_page_fields(page)["listings"]
    assert [(r["pos"], r["title"], r["href"], r["location"]) for r in got] == [
        *((i + 1, f"T{i}", f"/{i}", f"L{i}") for i in range(50)), (51, None, None, None)]


def test_benefits_after_the_last_amount_are_no_mentions(spark):
    # made up for the test: many keywords, amounts only near the start
    text = "incentive payment $5,000.50 and bonus of 10% then " + "annual allowance and relocation benefit " * 2000
    page = spark.createDataFrame([(text, None, text)], "description string, italic_text string, page_text string")
    assert X.incentive_mentions(page).first().benefit_matches == ["incentive payment $5,000.50", "bonus of 10%"]


def test_scheme_names_are_no_patterns(spark):
    text = "incentive of up to $900 under the c++ (rural) scheme. up to $800 under the ccc rural scheme"
    page = spark.createDataFrame([(text, None, text)], "description string, italic_text string, page_text string")
    got = X.incentive_mentions(page, "C++ (Rural) Scheme").first().scheme_matches
    assert got == ["up to $900 under the c++ (rural) scheme"]


def test_page_pass_holds_few_pages_at_a_time(monkeypatch):
    monkeypatch.setattr(X, "PASS_BYTES", 300)
    html = [None, "<p>a</p>" * 10, "<p>b</p>" * 100, "", *["<p>c</p>" * 12] * 7, None]
    n = len(html)
    pages = pa.RecordBatch.from_pydict({
        "page_id": pa.array(range(n), pa.int64()), "run_id": pa.array([1] * n, pa.int64()), "url": ["u"] * n,
        "fetched_at": pa.array([None] * n, pa.timestamp("us", "UTC")), "html": pa.array(html, pa.string())})
    done = list(X._detail_batches(iter([pages, pages.slice(0, 0)]), "job_description"))
    assert [i for b in done for i in b.column("page_id").to_pylist()] == list(range(n))
    assert max(b.num_rows for b in done) == 4
