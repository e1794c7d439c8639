"""Tables stored by feed and load month, and batch by batch."""

from pathlib import Path

from tidewire.sources.months import append_batch, in_months, read_batches, read_months, store_months, stored_months

SCHEMA = "x int, feed string, batch_month int"


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def found(spark, root, schema=SCHEMA):
    return sorted(r["x"] for r in read_months(spark, root, schema).collect())


def test_a_load_replaces_its_months_only(spark, tmp_path):
    root = str(tmp_path / "feeds")
    assert found(spark, root) == []
    first = rows(spark, (1, "eng", 201801), (2, "eng", 201802), (3, "translation", 201802))
    for _ in range(2):
        store_months(first, root)
        assert found(spark, root) == [1, 2, 3]
    store_months(rows(spark, (20, "eng", 201802)), root)
    assert found(spark, root) == [1, 3, 20]
    store_months(rows(spark), root, covers=[("eng", 201802), ("eng", 201803)])
    assert found(spark, root) == [1, 3]
    assert stored_months(spark, root) == {("eng", 201801), ("eng", 201802), ("eng", 201803), ("translation", 201802)}


def test_only_the_chosen_months_are_read(spark, tmp_path):
    root = str(tmp_path / "feeds")
    store_months(rows(spark, (1, "eng", 201801), (2, "eng", 201802), (3, "translation", 201802)), root)
    picked = read_months(spark, root, SCHEMA).where(in_months([("eng", 201802)]))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert [r["x"] for r in picked.collect()] == [2]
    assert "PartitionFilters: [" in plan and "batch_month" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_loads_of_a_stream_stand_beside_each_other_until_the_month_is_loaded(spark, tmp_path):
    root = str(tmp_path / "feeds")
    store_months(rows(spark, (1, "eng", 201801)), root)
    store_months(rows(spark, (2, "eng", 201801)), root, load="stream-0")
    store_months(rows(spark, (3, "eng", 201801)), root, load="stream-1")
    store_months(rows(spark, (30, "eng", 201801)), root, load="stream-1")
    assert found(spark, root) == [1, 2, 30]
    store_months(rows(spark), root, [("eng", 201801)], load="stream-1")
    assert found(spark, root) == [1, 2]
    store_months(rows(spark, (5, "eng", 201801)), root)
    assert found(spark, root) == [5]


def test_new_columns_are_null_in_earlier_loads(spark, tmp_path):
    root = str(tmp_path / "feeds")
    store_months(rows(spark, (1, "eng", 201801)), root)
    store_months(rows(spark, (2, "eng", 201802)).selectExpr("'a' AS archive", "*"), root)
    both = read_months(spark, root, "archive string, x int, load string").collect()
    assert sorted((r["x"], r["archive"], r["load"]) for r in both) == [(1, None, "month"), (2, "a", "month")]


def test_batches_add_up_and_a_rerun_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "batches")
    assert read_batches(spark, root, "id bigint").count() == 0
    for batch, n in ((0, 2), (1, 3), (1, 3)):
        append_batch(spark.range(n), root, batch)
    assert sorted(map(tuple, read_batches(spark, root, "id bigint, batch int").collect())) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 1)]


def test_earlier_loads_stay_on_disk_and_unfinished_ones_do_not_count(spark, tmp_path):
    root = str(tmp_path / "feeds")
    files = lambda: set(Path(root).rglob("*.parquet"))
    store_months(rows(spark, (1, "eng", 201801)), root)
    first, earlier = files(), read_months(spark, root, SCHEMA)
    store_months(rows(spark, (2, "eng", 201801)), root)
    store_months(rows(spark), root, covers=[("eng", 201801)], load="stream-0")
    assert first < files() and found(spark, root) == [2]
    assert [r["x"] for r in earlier.collect()] == [1]
    store_months(read_months(spark, root, SCHEMA).selectExpr("x + 1 AS x", "feed", "batch_month"), root)
    assert found(spark, root) == [3]
    # A job that stops before its end leaves no marker.
    newest = max(Path(root).glob("write=*"))
    (newest / "_SUCCESS").rename(newest / "_stopped")
    assert found(spark, root) == [2]
