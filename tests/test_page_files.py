"""Pages imported from saved files: encodings, damaged and missing files, and what the page jobs make of them."""

import datetime as dt
import os

from conftest import rows
from jobtrail.plans.extract_jobs import extract_listings_job
from jobtrail.sources.page_files import import_page_files

INDEX = "page_id long, run_id long, kind string, url string, page_no int, fetched_at timestamp, file string, html string"
TEXT = "<meta charset='latin-1'>\r\n café \U0001f600 é\n\n"

# files made up for the test, some damaged on purpose: name, bytes, text (None: none to be read)
FILES = [
    ("plain.html", TEXT.encode(), TEXT),
    ("marked.html", b"\xef\xbb\xbf" + TEXT.encode(), TEXT),
    ("little.html", b"\xff\xfe" + TEXT.encode("utf-16-le"), TEXT),
    ("big end.html", b"\xfe\xff" + TEXT.encode("utf-16-be"), TEXT),
    ("run 1/50%25+1.html", b"\xef\xbb\xbf\xef\xbb\xbftwo marks", "\ufefftwo marks"),
    ("empty.html", b"", ""),
    ("only-mark.html", b"\xff\xfe", ""),
    ("latin.html", "café".encode("latin-1"), None),
    ("half.html", b"\xff\xfea", None),
    ("lone.html", b"\xff\xfe\x00\xd8a\x00", None),
]


def test_files_are_read_as_they_are(spark, scratch):
    folder = f"{scratch}/files"
    os.makedirs(f"{folder}/run 1")
    for name, content, _ in [*FILES, ("stray.html", b"x", None)]:
        with open(f"{folder}/{name}", "wb") as out:
            out.write(content)
    at = dt.datetime(2025, 6, 1)
    named = [*[(name, text) for name, _, text in FILES], ("gone.html", None), (None, None), ("plain.html", TEXT)]
    index = [(i, 1, "detail", f"u{i}", None, at, name, "not this") for i, (name, _) in enumerate(named)]
    pages = import_page_files(spark.createDataFrame(index, INDEX), folder, f"{scratch}/tables")
    assert pages.columns == ["page_id", "run_id", "kind", "url", "page_no", "fetched_at", "html"]
    assert {r.page_id: r.html for r in pages.collect()} == {i: text for i, (_, text) in enumerate(named)}
    assert pages.count() == len(named)
    rejects = spark.read.parquet(*[f"{scratch}/tables/rejects/{run}" for run in os.listdir(f"{scratch}/tables/rejects")])
    assert {(r.reason, r.key, r.detail.split("files/")[1]) for r in rejects.collect()} == {
        ("damaged_file", "u7", "latin.html"), ("damaged_file", "u8", "half.html"), ("damaged_file", "u9", "lone.html"),
        ("missing_file", "u10", "gone.html"), ("unnamed_file", None, "stray.html")}


def test_files_give_the_same_listings_as_the_table(spark, tiny, scratch):
    stored = spark.read.parquet(f"{tiny}/crawl_pages.parquet")
    os.makedirs(f"{scratch}/files")
    index = []
    for page in stored.collect():
        name = f"{page.page_id}.html"
        with open(f"{scratch}/files/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(page.html)
        index.append((*page[:6], name, None))
    pages = import_page_files(spark.createDataFrame(index, INDEX), f"{scratch}/files", f"{scratch}/tables")
    assert sorted(rows(pages)) == sorted(rows(stored))
    want = rows(extract_listings_job(spark, tiny))
    assert want and sorted(rows(extract_listings_job(spark, f"{scratch}/tables")), key=str) == sorted(want, key=str)
