"""Raw archives: line listing, typed parsing with quarantine, monthly loads and manifests."""

import datetime
import io
import re
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, spark_rows
from tidewire.plans import ingest
from tidewire.sources.archives import archive_lines
from tidewire.sources.manifest import fetch_files, read_manifest, select_files
from tidewire.sources.months import read_months


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in entries:
            z.writestr(name, text)
    return buf.getvalue()


def _archives(spark, files):
    rows = [(path, datetime.datetime(2019, 1, 5), len(content), bytearray(content)) for path, content in files]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def _brute_lines(rows):
    out = []
    for path, content in rows:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for info in z.infolist():
                text = z.read(info).decode("utf-8")
                parts = text.split("\n")
                if parts and parts[-1] == "":
                    parts.pop()
                for i, line in enumerate(parts, start=1):
                    out.append((path, info.filename, i, line))
    return sorted(out, key=repr)


def test_archive_lines_match_direct_unzip(spark, sf001):
    df = ingest.archive_lines(spark, sf001)
    rows = [(r["path"], bytes(r["content"])) for r in spark.read.parquet(f"{sf001}/feed_archives.parquet").collect()]
    assert_same_rows(spark_rows(df), _brute_lines(rows))


def test_archive_lines_edge_cases(spark):
    files = [
        ("a/20190101000000.mentions.CSV.zip", _zip([("x.CSV", "one\ttwo\n\nthree\r\n\tlast"), ("empty.md5", "")])),
        ("a/20190101001500.export.CSV.zip", _zip([("y.CSV", 'q"uote\nrepeat\nrepeat\n'), ("z.CSV", "é\n")])),
    ]
    df = archive_lines(_archives(spark, files))
    assert_same_rows(spark_rows(df), _brute_lines(files))
    assert df.where(F.col("entry") == "empty.md5").count() == 0


# Made-up mention lines for the test: good, a bad id, a cut line, a stray quote, an empty tone.
ENG = "\n".join(
    [
        "1\t20180105120000\t20180106183000\t1\tsrc.test\thttps://src.test/a\t1\t2\t3\t4\t1\t90\t100\t-1.5",
        "x2\t20180105120000\t20180106183000\t1\tsrc.test\thttps://src.test/b\t1\t2\t3\t4\t0\t90\t100\t1.5",
        "3\t20180105120000\t20180106183000\t1\tsrc.test",
        '4\t20180105120000\t20180106183000\t1\tsrc.test\thttps://src.test/c\t1\t2\t3\t4\t0\t90\t100\t2.0"',
        "5\t20180105120000\t20180106183000\t1\tsrc.test\thttps://src.test/d\t1\t2\t3\t4\t0\t90\t100\t",
        "6\t20180105120000\t20180106183000\t1\t\thttps://src.test/e\t1\t2\t3\t4\t0\t90\t100\t0.5",
        "",
    ]
)
TRANSLATED = "\n".join(
    [
        "7\t20180105120000\t20180106183000\t1\tsrc.test\thttps://src.test/f\t1\t-1\t3\t4\t0\t90\t100\t-0.5\tsrclc:fra;eng:x\t",
        "8\t20180105120000\tbad\t1\tsrc.test\thttps://src.test/g\t1\t2\t3\t4\t0\t90\t100\t1\tsrclc:spa;eng:x\textra",
        "9\t20180105120000\t20180106183000\tz\tsrc.test\thttps://src.test/h\tq\t2\t3\t4\t1\t90\t100\t\tspa",
        "",
    ]
)


def test_mention_parsing_and_quarantine(spark, store):
    files = [
        ("feeds/20180106183000.mentions.CSV.zip", _zip([("20180106183000.mentions.CSV", ENG), ("x.md5", "")])),
        (
            "feeds/20180106183000.translation.mentions.CSV.zip",
            _zip([("20180106183000.translation.mentions.CSV", TRANSLATED)]),
        ),
    ]
    accepted, rejected = ingest.ingest(_archives(spark, files), "mentions", store)
    got = {r["GlobalEventID"]: r for r in accepted.collect()}
    assert sorted(got) == [1, 4, 5, 6, 7, 9]
    assert got[1]["MentionDocTone"] == -1.5 and got[1]["InRawText"] is True and got[1]["feed"] == "eng"
    assert got[1]["EventTimeDate"] == datetime.date(2018, 1, 5) and got[1]["MentionTimeDate"] == datetime.date(2018, 1, 6)
    assert got[4]["MentionDocTone"] is None and got[5]["MentionDocTone"] is None
    assert got[6]["MentionSourceName"] == ""
    assert got[1]["MentionDocTranslationInfo"] is None and got[1]["Extras"] is None
    assert got[7]["MentionDocTranslationInfo"] == "srclc:fra;eng:x" and got[7]["Extras"] is None
    assert got[7]["Actor1CharOffset"] == -1 and got[7]["feed"] == "translation"
    assert got[9]["MentionType"] is None and got[9]["SentenceID"] is None and got[9]["MentionDocTone"] is None
    assert got[9]["MentionDocTranslationInfo"] == "spa"
    assert all(r["batch_month"] == 201801 for r in got.values())
    bad = sorted((r["entry"], r["line_number"]) for r in rejected.collect())
    assert bad == [
        ("20180106183000.mentions.CSV", 2),
        ("20180106183000.mentions.CSV", 3),
        ("20180106183000.translation.mentions.CSV", 2),
    ]


def test_event_parsing(spark, store):
    fields = ["10", "20180105", "201801", "2018", "2018.0137"] + ["A1", "ACTOR ONE", "", "", "", "", "", "", "", ""]
    fields += [""] * 10 + ["1", "010", "01", "01", "1", "-2.5", "3", "2", "3", "-1.25"]
    fields += ["1", "Place", "FR", "", "", "", "", "F1"] * 2 + ["4", "Other", "AU", "", "", "48.1", "11.5", "F2"]
    fields += ["20180105183000", "https://src.test/e"]
    assert len(fields) == 61
    good = "\t".join(fields)
    no_url = "\t".join(fields[:-1] + [""])
    bad = "\t".join(["y"] + fields[1:])
    files = [("feeds/20180105183000.export.CSV.zip", _zip([("e.CSV", "\n".join([good, no_url, bad]) + "\n")]))]
    accepted, rejected = ingest.ingest(_archives(spark, files), "events", store)
    rows = accepted.orderBy("SOURCEURL").collect()
    assert len(rows) == 2 and rejected.count() == 1
    r = rows[1]
    assert r["EventCode"] == "010" and r["IsRootEvent"] is True and r["GoldsteinScale"] == -2.5
    assert r["Actor2Code"] == "" and r["Actor1Name"] == "ACTOR ONE"
    assert r["ActionGeo_Lat"] == 48.1 and r["Actor1Geo_Lat"] is None
    assert r["DATEADDED"] == datetime.date(2018, 1, 5)
    assert rows[0]["SOURCEURL"] is None
    assert r["feed"] == "eng" and r["batch_month"] == 201801


def test_ingest_rerun_keeps_one_copy(spark, sf001, store):
    first = ingest.ingest_mention_archives(spark, sf001, store=store).count()
    second = ingest.ingest_mention_archives(spark, sf001, store=store).count()
    stored = read_months(spark, f"{store}/feeds/news_mentions", ingest.ingest_mention_archives(spark, sf001, store=store).schema)
    assert first == second == stored.count() > 0
    assert set(stored.columns) >= {"feed", "batch_month", "GlobalEventID"}


def mention_archive(stamp, lines):
    """An English mention archive of made-up lines."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr(f"{stamp}.mentions.CSV", b"".join(line + b"\n" for line in lines))
    return f"{stamp}.mentions.CSV.zip", packed.getvalue()


def mention_line(event, flag=b"1", host=b"a.example"):
    fields = [b"%d" % event, b"20190101000000", b"20190102000000", b"1", host, b"url", b"1", b"-1", b"-1", b"5", flag, b"50", b"900", b"1.5"]
    return b"\t".join(fields)


def test_refreshed_months_add_up(spark, sf001, store, tmp_path):
    from tidewire.plans import news

    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("news_events", "news_mentions"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    months = {201901: [910001, 910002], 201902: [920001]}
    files = [mention_archive(f"{month}01000000", [mention_line(e) for e in events]) for month, events in months.items()]
    _archives(spark, files).write.parquet(f"{tables}/feed_archives.parquet")
    found = lambda: {r["GlobalEventID"] for r in news.news_tables(spark, str(tables), store)[0].where("batch_month > 201812").collect()}

    first = {r["name"]: r["rows"] for r in ingest.monthly_refresh(spark, str(tables), 201901, store).collect()}
    assert set(first) == set(news.QUESTION_NAMES)
    assert found() == {910001, 910002}
    second = ingest.monthly_refresh(spark, str(tables), 201902, store).collect()
    assert found() == {910001, 910002, 920001}
    assert ingest.monthly_refresh(spark, str(tables), 201902, store).collect() == second


def test_a_reload_replaces_what_it_covers(spark, store):
    good, bad = mention_line(1), b"x1\tcut short"
    ingest.ingest(_archives(spark, [mention_archive("20190101000000", [good, bad])]), "mentions", store)
    ingest.ingest(_archives(spark, [mention_archive("20190201000000", [good])]), "mentions", store)
    rows = lambda kind: sorted(r["batch_month"] for r in read_months(spark, f"{store}/{kind}/news_mentions", "batch_month int").collect())
    assert (rows("feeds"), rows("quarantine")) == ([201901, 201902], [201901])
    ingest.ingest(_archives(spark, [mention_archive("20190101000000", [good, good])]), "mentions", store)
    assert (rows("feeds"), rows("quarantine")) == ([201901, 201901, 201902], [])
    ingest.ingest(_archives(spark, [mention_archive("20190101000000", [])]), "mentions", store)
    assert rows("feeds") == [201902]


def brute_bundles(sf_dir):
    """What stands in the feeds after the bundles: rows, distinct ids, rejected lines and whether there was a bundle."""
    accepted, rejected, covered = {}, Counter(), set()
    for path, content in duck(sf_dir).sql("SELECT path, content FROM monthly_bundles").fetchall():
        name = path.rsplit("/", 1)[-1]
        feed = "translation" if ".translation." in name else "eng"
        table = "news_mentions" if ".mentions." in name else "news_events"
        key = (table, feed, int(name[:6]))
        covered.add(key)
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            lines = [line for n in z.namelist() if not n.endswith(".md5") for line in z.read(n).decode().split("\n")[:-1]]
        for line in lines:
            fields = line.rstrip("\t").split("\t")
            fields += [None] * (61 - len(fields))
            dates = all(f and re.fullmatch(r"\d{14}", f) for f in fields[1:3])
            if table == "news_events":
                good = all(f and re.fullmatch(r"-?\d+", f) for f in fields[:4])
            elif feed == "translation":
                good = bool(fields[0] and re.fullmatch(r"\d+", fields[0])) and dates
            else:
                numbers = [fields[i] for i in (0, 3, 6, 7, 8, 9, 11, 12)]
                good = dates and all(f and re.fullmatch(r"-?\d+", f) for f in numbers) and None not in (fields[4], fields[5], fields[10])
            if good:
                accepted.setdefault(key, []).append(int(fields[0]))
            else:
                rejected[key] += 1
    for table, column in (("news_events", "EventId"), ("news_mentions", "GlobalEventID")):
        for feed, month, event in duck(sf_dir).sql(f"SELECT feed, batch_month, {column} FROM {table}").fetchall():
            if (table, feed, month) not in covered:
                accepted.setdefault((table, feed, month), []).append(event)
    keys = covered | set(accepted)
    return sorted((*k, len(accepted.get(k, [])), len(set(accepted.get(k, []))), rejected[k], k in covered) for k in keys)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_bundles_replace_their_months(spark, request, folder, store):
    tables = request.getfixturevalue(folder)
    expected = brute_bundles(tables)
    for _ in range(2):  # loading the same bundles again changes nothing
        assert sorted(map(tuple, ingest.reload_monthly_bundles(spark, tables, store).collect())) == expected


def test_damaged_archives_and_odd_lines(spark, store):
    name, content = mention_archive("20190101000000", [mention_line(1)])
    odd = [mention_line(2, host=b"\xff.example"), mention_line(3, flag=b""), mention_line(4) + b"\r", mention_line(5)[:-4]]
    files = [("20190102000000.mentions.CSV.zip", content[: len(content) // 2]), (name, content), mention_archive("20190103000000", odd)]
    accepted, rejected = ingest.ingest(_archives(spark, files), "mentions", store)
    kept = {r["GlobalEventID"]: r for r in accepted.collect()}
    assert set(kept) == {1, 2, 3, 4, 5}
    assert kept[3]["InRawText"] is False and kept[5]["MentionDocTone"] is None
    reported = [r["line"] for r in rejected.collect()]
    assert len(reported) == 2
    assert any(line.startswith("damaged archive: ") for line in reported) and any("\ufffd" in line for line in reported)


def test_month_without_rows(spark, sf001, store):
    from tidewire.plans import news

    assert news.load_month_to_store(spark, sf001, 199901, store).collect() == []


def test_lookups_read_the_published_result(spark, sf001, store):
    from tidewire.plans import news

    news.q3_top_actors(spark, sf001, store=store)
    later = news.q3_top_actors(spark, sf001, store=store)
    assert not [f for f in later.inputFiles() if "news_mentions" in f]
    news.events_for_actor_indexed(spark, sf001, "POLICE", store=store).count()
    layout = news.read_published(spark, f"{store}/layouts/actor_index").inputFiles()
    news.events_for_actor_indexed(spark, sf001, "COMPANY", store=store).count()
    assert news.read_published(spark, f"{store}/layouts/actor_index").inputFiles() == layout
    before = news.q1_daily_series(spark, sf001, store=store).inputFiles()
    news.load_month_to_store(spark, sf001, 201806, store)
    assert news.q1_daily_series(spark, sf001, store=store).inputFiles() != before


def test_manifest_selection(spark, tmp_path):
    text = "\n".join(
        [
            "100 abc https://feeds.example/a/20190101000000.export.CSV.zip",
            "200 def https://feeds.example/a/20190101000000.mentions.CSV.zip",
            "300 ghi https://feeds.example/a/20190101000000.translation.export.CSV.zip",
            "300 ghi https://feeds.example/a/20190101000000.translation.export.CSV.zip",
        ]
    )
    (tmp_path / "manifest.txt").write_text(text + "\n")
    df = select_files(read_manifest(spark, str(tmp_path / "manifest.txt")))
    rows = sorted(map(tuple, df.collect()))
    assert [r[0] for r in rows] == [100, 300, 300]
    assert rows[0][3] == "20190101000000.export.CSV.zip"
    assert dict(df.dtypes)["size"] == "bigint"


def test_fetch_files_copies_and_reports(spark, tmp_path):
    src = tmp_path / "remote"
    src.mkdir()
    (src / "one.zip").write_bytes(b"abc")
    (src / "two.zip").write_bytes(b"hello")
    manifest = spark.createDataFrame(
        [(3, "h", f"file://{src}/one.zip"), (5, "h", f"file://{src}/two.zip"), (1, "h", f"file://{src}/missing.zip")],
        "size bigint, hash string, url string",
    )
    dest = tmp_path / "dest"
    status = {r["file_name"]: r for r in fetch_files(manifest, f"file://{dest}", parallelism=2).collect()}
    assert status["one.zip"]["status"] == "ok" and status["one.zip"]["bytes"] == 3
    assert status["missing.zip"]["status"] == "error"
    assert (dest / "two.zip").read_bytes() == b"hello"
    assert sorted(p.name for p in dest.iterdir() if not p.name.startswith(".")) == ["one.zip", "two.zip"]


def test_archive_lines_from_files(spark, tmp_path):
    from tidewire.sources.archives import archive_lines_from_files

    files = [
        ("20190101000000.mentions.CSV.zip", _zip([("a.CSV", "x\ty\nz\n"), ("a.md5", "")])),
        ("20190101001500.export.CSV.zip", _zip([("b.CSV", "1\n\n2")])),
    ]
    for name, content in files:
        (tmp_path / name).write_bytes(content)
    df = archive_lines_from_files(spark, f"file://{tmp_path}/*.zip", partitions=3)
    got = sorted((r["path"].rsplit("/", 1)[-1], r["entry"], r["line_number"], r["line"]) for r in df.collect())
    assert got == _brute_lines(files)


def test_ingest_archive_files_equals_listing_ingest(spark, sf001, tmp_path, store):
    listing = spark.read.parquet(f"{sf001}/feed_archives.parquet")
    for r in listing.collect():
        (tmp_path / r["path"].rsplit("/", 1)[-1]).write_bytes(bytes(r["content"]))
    from_files = ingest.ingest_archive_files(spark, f"file://{tmp_path}/*.zip", "mentions", f"{store}/files")
    from_rows = ingest.ingest_mention_archives(spark, sf001, store=f"{store}/rows")
    assert spark_rows(from_files) == spark_rows(from_rows)
