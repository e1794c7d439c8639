"""Extended JSON people lines and birthday cleaning, against Python's json module."""

import datetime
import json

import pyarrow.parquet as pq
import pytest

from conftest import spark_rows
from tidewire.operators.people import clean_birthdays, load_people
from tidewire.plans import catalogue

EPOCH = datetime.datetime(1970, 1, 1)


def _expected(lines):
    people, rejected = {}, []
    for line in lines:
        try:
            doc = json.loads(line)
        except ValueError:
            rejected.append(line)
            continue
        oid = doc.get("_id", {}).get("$oid") if isinstance(doc, dict) and isinstance(doc.get("_id"), dict) else None
        if not isinstance(oid, str):
            rejected.append(line)
            continue
        b = doc.get("birthday", "<missing>")
        kind, when, text = "other", None, None
        if b == "<missing>":
            kind = "missing"
        elif b is None:
            kind = "null"
        elif isinstance(b, str):
            kind, text = "string", b
        elif isinstance(b, dict) and "$date" in b:
            d = b["$date"]
            if isinstance(d, str):
                kind = "date"
                when = datetime.datetime.fromisoformat(d.replace("Z", "+00:00")).astimezone(datetime.timezone.utc).replace(tzinfo=None)
            elif isinstance(d, dict) and "$numberLong" in d:
                kind = "date"
                when = EPOCH + datetime.timedelta(milliseconds=int(d["$numberLong"]))
        tags = doc.get("tags")
        row = (oid, doc.get("name"), tuple(tags) if isinstance(tags, list) else None, kind, when, text)
        if oid not in people or line < people[oid][0]:
            people[oid] = (line, row)
    return sorted((r for _, r in people.values()), key=repr), rejected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_people(spark, request, folder, store):
    data_dir = request.getfixturevalue(folder)
    lines = [r["line"] for r in pq.read_table(f"{data_dir}/people_json.parquet").to_pylist()]
    expected, rejected = _expected(lines)
    got = spark_rows(catalogue.load_people_json(spark, data_dir, store))
    assert got == [tuple(None if v is None else v.isoformat() if isinstance(v, datetime.datetime) else v for v in r) for r in expected]
    strings = spark_rows(catalogue.string_birthdays(spark, data_dir))
    assert strings == sorted(((r[0], r[5]) for r in expected if r[3] == "string"), key=repr)
    _, bad = load_people(spark.read.parquet(f"{data_dir}/people_json.parquet"))
    assert bad.count() == len(rejected)


def test_birthday_formats(spark):
    rows = [
        ("a", "string", None, "1961-03-04"),
        ("b", "string", None, "March 4, 1961"),
        ("c", "string", None, "MARCH 4, 1961"),
        ("d", "string", None, "4 Mar 1961"),
        ("e", "string", None, "03/04/1961"),
        ("f", "string", None, "02/30/1961"),
        ("g", "string", None, "3/4/61"),
        ("h", "string", None, "unknown"),
        ("i", "date", datetime.datetime(1970, 1, 2), None),
        ("j", "null", None, None),
        ("k", "missing", None, None),
        ("l", "string", None, " 1961-03-04"),
    ]
    people = spark.createDataFrame(rows, "_id string, birthday_kind string, birthday_date timestamp_ntz, birthday_text string")
    got = {r["_id"]: (r["birthday"], r["status"]) for r in clean_birthdays(people).collect()}
    day = datetime.datetime(1961, 3, 4)
    assert got["a"] == got["b"] == got["c"] == got["d"] == got["e"] == (day, "parsed")
    assert got["f"] == (None, "failed") and got["g"] == (None, "failed") and got["h"] == (None, "failed")
    assert got["i"] == (datetime.datetime(1970, 1, 2), "date")
    assert got["j"] == (None, "null") and got["k"] == (None, "missing")
    assert got["l"] == (None, "failed")


def test_clean_birthdays_job(spark, odd, store):
    df = catalogue.clean_birthdays(spark, odd, store)
    statuses = {r["status"] for r in df.collect()}
    assert statuses <= {"date", "parsed", "failed", "null", "missing"}
    assert df.where("status = 'parsed' AND birthday IS NULL").count() == 0
    assert df.where("status IN ('null', 'missing') AND birthday IS NOT NULL").count() == 0


def test_sign_ups_after_a_stopped_run(spark, sf001, tmp_path):
    from tidewire.plans import catalogue

    store = str(tmp_path / "store")
    # A run that stopped after writing its table and before making it current.
    spark.read.parquet(f"{sf001}/site_users.parquet").limit(3).write.parquet(f"{store}/users/table/v=stopped")
    accepted = catalogue.register_users(spark, sf001, store=store).where("accepted").count()
    assert accepted > 0
    assert catalogue.register_users(spark, sf001, store=store).where("accepted").count() == accepted
