"""Stored tables: publishing results and clustered layouts.

Tables are folders of Parquet files (any Spark file format can be chosen
with ``fmt``).  Writes that replace data go to a fresh folder and are then
made current by adding a small commit file naming that folder; the newest
commit wins.  A reader never sees a half-written table, a rerun after a stop
simply writes again, and nothing stored is ever rewritten or deleted.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.session import new_run_id

_POINTER = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def new_stamp() -> str:
    """A name that sorts by creation time and is unique."""
    return f"{time.time_ns():020d}-{new_run_id()}"


def _commit(spark: SparkSession, folder: str, text: str, name: str | None = None) -> None:
    """Adds a new commit file holding ``text`` to ``folder``; nothing is overwritten or deleted.

    The file gets its name once it is complete, so a job that stops while
    writing it has committed nothing.
    """
    fs, _, jvm = _fs(spark, folder)
    name = name or new_stamp()
    draft, final = (jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}") for n in (f".{name}-{new_run_id()}", name))
    out = fs.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, final):
        raise OSError(f"could not commit {folder}/{name}")


def _commit_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the commit files in ``folder``, oldest first (hidden checksum files left out)."""
    fs, target, _ = _fs(spark, folder)
    if not fs.exists(target):
        return []
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(target)
        if st.isFile() and not st.getPath().getName().startswith(".")
    )


def _read_text(spark: SparkSession, path: str) -> str:
    fs, target, jvm = _fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(target), "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def _latest(spark: SparkSession, folder: str) -> str | None:
    """The text of the newest commit file in ``folder``, or None when there is none."""
    names = _commit_names(spark, folder)
    return _read_text(spark, f"{folder}/{names[-1]}") if names else None


def is_published(spark: SparkSession, target: str) -> bool:
    """Whether ``target`` has a version to read; a write that stopped before its commit doesn't count."""
    return _latest(spark, f"{target}/{_POINTER}") is not None


def content_tag(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when files of ``paths`` are added, removed or replaced.

    It holds each path's total size, number of files and time of change, which
    the file system answers at once however many files there are.
    """
    parts = []
    for path in paths:
        fs, target, _ = _fs(spark, path)
        if fs.exists(target):
            summary = fs.getContentSummary(target)
            parts.append(f"{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(target).getModificationTime()}")
        else:
            parts.append("none")
    return ",".join(parts)


def publish_table(
    df: DataFrame, target: str, fmt: str = "parquet", tag: str | None = None, options: dict[str, str] | None = None
) -> str:
    """Replaces the result table ``target`` with ``df`` and returns the folder holding it.

    The rows go to ``<target>/v=<run id>``, then a commit file in
    ``<target>/_commits`` names that folder (and ``tag``, a short note such as
    the stream batch that produced it).  Readers resolve the newest commit
    with :func:`read_published`.  Older versions are left in place for
    readers still using them.  ``options`` go to the writer (for example
    CSV header and quoting).
    """
    spark = df.sparkSession
    version = f"v={new_run_id()}"
    df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(f"{target}/{version}")
    _commit(spark, f"{target}/{_POINTER}", version if tag is None else f"{version}\n{tag}")
    return f"{target}/{version}"


def publish_tables(
    tables: dict[str, DataFrame], fmt: str = "parquet", parallelism: int = 8, tag: str | None = None
) -> dict[str, str]:
    """Publishes several independent tables at once (``target -> DataFrame``); returns ``target -> folder``.

    The writes are submitted from a small thread pool, so Spark runs their
    jobs side by side and short stages of one overlap with those of others.
    """
    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tables))) as pool:
        futures = {target: pool.submit(publish_table, df, target, fmt, tag) for target, df in tables.items()}
        return {target: f.result() for target, f in futures.items()}


def published_tag(spark: SparkSession, target: str) -> str | None:
    """The tag of the current version of a published table (None when untagged or unpublished)."""
    text = _latest(spark, f"{target}/{_POINTER}")
    if text is None or "\n" not in text:
        return None
    return text.split("\n", 1)[1]


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a table written by :func:`publish_table`."""
    text = _latest(spark, f"{target}/{_POINTER}")
    if text is None:
        raise FileNotFoundError(f"no published table at {target}")
    return spark.read.format(fmt).load(f"{target}/{text.splitlines()[0]}")


def write_clustered(
    df: DataFrame,
    target: str,
    hash_by: str,
    sort_by: list[str],
    files: int,
    bloom_columns: list[str] | None = None,
    tag: str | None = None,
) -> str:
    """Stores ``df`` in ``files`` files, each key of ``hash_by`` in exactly one file, rows sorted by ``sort_by``.

    Parquet keeps min/max statistics per row group for the sort columns and,
    for ``bloom_columns``, Bloom filters, so an equality lookup on those
    columns can skip files and row groups without reading them.  Like
    :func:`publish_table`, each call writes a new version and moves the
    pointer; :func:`read_published` reads it.
    """
    spark = df.sparkSession
    version = f"v={new_run_id()}"
    writer = (
        df.repartition(files, F.col(hash_by))
        .sortWithinPartitions(*sort_by)
        .write.mode("errorifexists")
    )
    for c in bloom_columns or []:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(f"{target}/{version}")
    _commit(spark, f"{target}/{_POINTER}", version if tag is None else f"{version}\n{tag}")
    return f"{target}/{version}"


def write_bucketed(df: DataFrame, target: str, key: str, buckets: int, tag: str | None = None) -> DataFrame:
    """Stores ``df`` spread over ``buckets`` buckets by ``key``, so that joins and groupings by it leave the rows in place.

    Each bucket is one file.  Like :func:`publish_table`, each call writes a new
    version; :func:`read_bucketed` reads the current one.  Returns the table.
    """
    run = new_run_id()
    version = f"{key}={buckets}/v={run}"
    # Dealt out as buckets are, each task writes one file.
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", f"{target}/{version}")
    writer.saveAsTable(f"bucketed_{run}")
    _commit(df.sparkSession, f"{target}/{_POINTER}", version if tag is None else f"{version}\n{tag}")
    return df.sparkSession.table(f"bucketed_{run}")


def read_bucketed(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a table written by :func:`write_bucketed`, in this or an earlier session."""
    version = _latest(spark, f"{target}/{_POINTER}").splitlines()[0]
    (key, buckets), name = version.split("/")[0].split("="), f"bucketed_{version.rsplit('=', 1)[1]}"
    if not spark.catalog.tableExists(name):
        columns = spark.read.parquet(f"{target}/{version}")._jdf.schema().toDDL()
        clause = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {clause} LOCATION '{target}/{version}'")
    return spark.table(name)


# New files that a micro-batch takes at most: each has the cost of a whole job, whatever it holds.
FILES_PER_BATCH = 100


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The source watches folders; a single file is given as a one-name glob
    of its folder, so it is read as one new file.
    """
    fs, target, _ = _fs(spark, path)
    if fs.exists(target) and fs.getFileStatus(target).isFile():
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/{{{name}}}"
    return path
