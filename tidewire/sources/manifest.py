"""File manifests and the distributed copy of the files they list.

A manifest is a space-separated text file without header, one line per file:
``<size> <hash> <url>``.  Copying runs on the executors: the URL list is
spread over ``parallelism`` tasks and each task copies its files, writing
each one under a temporary name and renaming it when complete, so a retried
task never leaves a partial file under the final name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewire.functions.news import base_name
from tidewire.sources.tables import publish_table

MANIFEST_SCHEMA = StructType(
    [
        StructField("size", LongType()),
        StructField("hash", StringType()),
        StructField("url", StringType()),
    ]
)

FETCH_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("file_name", StringType()),
        StructField("status", StringType()),
        StructField("bytes", LongType()),
        StructField("error", StringType()),
    ]
)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Reads a manifest as typed ``size, hash, url`` rows (repeated lines kept)."""
    return spark.read.csv(path, sep=" ", header=False, schema=MANIFEST_SCHEMA, mode="PERMISSIVE")


def select_files(manifest: DataFrame, text: str = "export.CSV") -> DataFrame:
    """Manifest rows whose URL contains ``text`` (case-sensitive), with ``file_name``, the URL's base name."""
    return manifest.where(F.col("url").contains(text)).withColumn("file_name", base_name("url"))


def _fetcher(dest: str, timeout: float):
    """Builds the per-partition copy function (a closure, shipped to executors by value)."""
    import urllib.request
    import uuid

    import pyarrow as pa
    import pyarrow.fs as pafs

    def fetch(batches):
        fs, root = pafs.FileSystem.from_uri(dest)
        fs.create_dir(root, recursive=True)
        for batch in batches:
            urls = batch.column(batch.schema.get_field_index("url")).to_pylist()
            out = {"url": [], "file_name": [], "status": [], "bytes": [], "error": []}
            for url in urls:
                name = url.rsplit("/", 1)[-1] if url else None
                status, size, error = "ok", None, None
                try:
                    if not name:
                        raise ValueError("no file name in URL")
                    tmp = f"{root}/.{name}.{uuid.uuid4().hex}.part"
                    size = 0
                    with urllib.request.urlopen(url, timeout=timeout) as src, fs.open_output_stream(tmp) as dst:
                        while True:
                            chunk = src.read(1 << 20)
                            if not chunk:
                                break
                            dst.write(chunk)
                            size += len(chunk)
                    fs.move(tmp, f"{root}/{name}")
                except Exception as exc:  # one status row per URL, whatever went wrong
                    status, error = "error", f"{type(exc).__name__}: {exc}"
                out["url"].append(url)
                out["file_name"].append(name)
                out["status"].append(status)
                out["bytes"].append(size)
                out["error"].append(error)
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [("url", pa.string()), ("file_name", pa.string()), ("status", pa.string()), ("bytes", pa.int64()), ("error", pa.string())]
                ),
            )

    return fetch


def fetch_files(manifest: DataFrame, dest: str, parallelism: int = 100, timeout: float = 5.0) -> DataFrame:
    """Copies every listed URL into ``dest`` under its base name; one status row per URL.

    ``dest`` is a URI any executor can write (``file://``, ``hdfs://``,
    ``s3://`` as supported by the installed PyArrow).  Lazy: the copy runs
    when the returned DataFrame is computed.
    """
    urls = manifest.select("url").repartition(parallelism)
    return urls.mapInArrow(_fetcher(dest, timeout), FETCH_SCHEMA)


def copy_listed_files(manifest: DataFrame, dest: str, status: str, parallelism: int = 100, timeout: float = 5.0) -> DataFrame:
    """Copies every listed URL into ``dest``, once, and returns the status rows stored at ``status``."""
    return manifest.sparkSession.read.parquet(publish_table(fetch_files(manifest, dest, parallelism, timeout), status))
