"""Readers and writers of the exchanged formats: exact round trips on rows built here."""

import json
import os

import pytest

from jobtrail.sources.history import load_posting_history
from jobtrail.sources.json_records import read_postings_json, records_in, restore_history
from jobtrail.sources.tables import (
    CSV_HEADER,
    POSTING_TEXT_COLUMNS,
    read_locality_prices,
    read_postings_csv,
    write_postings_csv,
)

# postings made up for the test: separators, quotes and line breaks inside fields, NULLs,
# empty text and non-ASCII letters
ODD_POSTINGS = [
    ("Nurse, RN", "Dubbo", None, "30/06/2025", "https://x.example/1", "2025-06-01", "2025-06-10"),
    ('He said "hi"\nline two', "", "Up to $10,000", None, "https://x.example/2", "2025-06-01", None),
    ("Café manager", "Orange | Parkes", "", " ", None, None, None),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in POSTING_TEXT_COLUMNS))


def test_csv_round_trip(spark, scratch):
    out = write_postings_csv(_frame(spark, ODD_POSTINGS), f"{scratch}/postings")
    with open(next(os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".csv"))) as fh:
        assert fh.readline().rstrip("\n").split(",") == CSV_HEADER
    back = read_postings_csv(spark, out)
    got = sorted((tuple(r) for r in back.select(*POSTING_TEXT_COLUMNS).collect()), key=str)
    # empty text reads back as NULL; the posting loader treats both as missing anyway
    want = sorted((tuple(None if v == "" else v for v in r) for r in ODD_POSTINGS), key=str)
    assert got == want
    assert back.select("seq").distinct().count() == len(ODD_POSTINGS)


def test_csv_writer_never_overwrites(spark, scratch):
    df = _frame(spark, ODD_POSTINGS[:1])
    write_postings_csv(df, f"{scratch}/once")
    try:
        write_postings_csv(df, f"{scratch}/once")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "path_already_exists" in str(exc).lower()
    else:
        raise AssertionError("second write to the same folder must fail")


def test_csv_reads_through_the_loader(spark, scratch):
    out = write_postings_csv(_frame(spark, ODD_POSTINGS), f"{scratch}/loaded")
    typed = load_posting_history(read_postings_csv(spark, out))
    by_url = {r.url: r for r in typed.collect()}
    assert by_url["https://x.example/2"].location is None
    assert str(by_url["https://x.example/1"].last_seen) == "2025-06-10"


def test_json_records_and_missing_path(spark, scratch):
    path = f"{scratch}/records.json"
    with open(path, "w") as fh:
        for r in ODD_POSTINGS:
            fh.write(json.dumps(dict(zip(POSTING_TEXT_COLUMNS, r)) | {"lat": -32.2, "lon": 148.6}) + "\n")
    got = read_postings_json(spark, path)
    assert sorted((tuple(r[c] for c in POSTING_TEXT_COLUMNS) for r in got.collect()), key=str) == \
        sorted(ODD_POSTINGS, key=str)
    assert read_postings_json(spark, f"{scratch}/absent.json").count() == 0


def test_locality_prices_from_json_array(spark, scratch):
    path = f"{scratch}/prices.json"
    rows = [{"suburb": "Dubbo", "median_price": 420000, "lat": -32.24, "lon": 148.6},
            {"suburb": "Orange", "median_price": None, "lat": -33.28, "lon": 149.1}]
    with open(path, "w") as fh:
        json.dump(rows, fh)
    got = {r.suburb: r.median_price for r in read_locality_prices(spark, path).collect()}
    assert got == {"Dubbo": 420000, "Orange": None}


def test_csv_seq_follows_file_name_then_position(spark, scratch):
    rows = [(f"title {i}", "Dubbo", None, None, f"https://x.example/{i}", None, None) for i in range(7)]
    out = write_postings_csv(_frame(spark, rows).repartition(3), f"{scratch}/parts")
    files = sorted(f for f in os.listdir(out) if f.endswith(".csv"))
    in_order = []
    for f in files:
        with open(os.path.join(out, f)) as fh:
            in_order += [line.split(",")[4] for line in fh.read().splitlines()[1:]]
    got = [r.url for r in read_postings_csv(spark, out).orderBy("seq").collect()]
    assert got == in_order
    assert [r.seq for r in read_postings_csv(spark, out).orderBy("seq").collect()] == list(range(1, 8))


#: Text made up for the test that has to come back as it was.
ODD_TEXTS = ['say "hi" \\ \\n /', "two\nlines\r\n\ttabbed", "  outer spaces  ", "},{ ][ \u2028 \x85 \x00 \x7f", "漢字 😀 é e\u0301", "]"]


def _records():
    rows = [dict(zip(CSV_HEADER, (t, "Dubbo", None, "n/a", f"https://x.example/{i}", "2025-06-01", " 2025-06-10 ")))
            for i, t in enumerate(ODD_TEXTS)]
    return rows + [{"URL": "https://x.example/0", "lat": -32.25, "lon": None, "other": [1, {"a": 2}]}, {"Job Title": 12.50}, {}]


@pytest.mark.parametrize("layout", ["lines", "array", "indented", "folder"])
def test_json_records_come_back_unchanged(spark, scratch, layout):
    records, path = _records(), f"{scratch}/jobs.json"
    if layout == "folder":
        os.mkdir(path)
        for part in (0, 1, 2):
            with open(f"{path}/part-{part}.json", "w") as file:
                file.writelines(json.dumps(r, ensure_ascii=False) + "\n" for r in records[3 * part:3 * part + 3])
    else:
        with open(path, "w", newline="") as file:
            file.write({"lines": "\ufeff" + "\n".join(map(json.dumps, records)), "array": json.dumps(records, ensure_ascii=False),
                        "indented": " \n" + json.dumps(records, indent=2) + "\n"}[layout])
    got = restore_history(spark, path).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(len(records)))
    assert [r.title for r in got] == [*ODD_TEXTS, None, "12.5", None]
    assert [r.url for r in got] == [r.get("URL") for r in records]
    assert got[0].due_text is None and str(got[0].last_seen) == "2025-06-10" and got[8].location is None
    assert [r.lat for r in read_postings_json(spark, path).orderBy("seq").collect()][6] == -32.25


def test_small_splits_keep_the_order_of_lines(spark, scratch):
    with open(f"{scratch}/jobs.json", "w") as file:
        file.writelines(json.dumps({"URL": str(i), "Job Title": "x" * (i % 90)}) + "\n" for i in range(3000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_postings_json(spark, f"{scratch}/jobs.json").select("seq", "url").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 3000 and all(str(r.seq) == r.url for r in got)


@pytest.mark.parametrize("text", [
    "", " \n", '{"URL": "a"}\n{"URL": "b', '{"URL": "a"} {"URL": ', '[{"URL": "a"}, {"URL": "b"}', '[{"URL": "a"} {"URL": "b"}]',
    '[{"URL": "a"},]', '[{"URL": "a"}] x', '{"URL": "a"}\n"b"', '{"URL": "a"}\nnull', "[1]", '{"URL": "a\tb"}', "x", "[,]",
])
def test_damaged_files_are_errors(spark, scratch, text):
    with open(f"{scratch}/jobs.json", "w") as file:
        file.write(text)
    with pytest.raises(Exception, match="DamagedRecords|holds no records"):
        restore_history(spark, f"{scratch}/jobs.json").collect()


def test_records_that_share_a_line_are_all_read():
    assert list(records_in('{"a": 1}{"a": "2"}', "x")) == [{"a": "1"}, {"a": "2"}]
    assert list(records_in("[]", "x")) == list(records_in(" ", "x")) == []
