"""Where jobs keep what they write, and how small sides are broadcast.

Every job that stores data (published results, snapshots, streaming progress,
quarantined lines) writes below one *shared folder*: the folder the cluster
names in ``spark.checkpoint.dir`` (or the one given to
``SparkContext.setCheckpointDir``).  It must be visible to every executor, so
a machine-local temporary folder is never chosen here.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Only a local-mode session without one gets a fresh scratch folder on its
    own machine; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the shared folder.
        scratch = tempfile.mkdtemp(prefix="tidewire-")
        spark.sparkContext.setCheckpointDir(scratch)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach"
    )


def store_root(spark: SparkSession, data_dir: str) -> str:
    """The store used for jobs over the input tables in ``data_dir``.

    Each input folder gets its own store, so results, snapshots and stream
    progress computed from one set of tables never mix with another's.
    """
    path = data_dir.rstrip("/")
    # A URI means the same everywhere; a plain path depends on the working folder.
    place = path if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path) else os.path.abspath(path)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    label = os.path.basename(path) or "data"
    return f"{shared_dir(spark)}/tidewire/{label}-{digest}"


def new_run_id() -> str:
    """A unique id for one run of a job, used to name the folders it creates."""
    return uuid.uuid4().hex


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checked_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Marks ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Lookup tables (event codes, country codes, outlines) are small by nature,
    but their size is checked rather than assumed: a larger table is returned
    unmarked, and the join falls back to a shuffle join chosen by Spark.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
