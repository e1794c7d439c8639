"""Command line: run one job over a folder of input tables.

    python -m tidewire <job> <folder> [--store FOLDER] [--show N]
    spark-submit --py-files tidewire.zip -m tidewire publish_all_questions s3a://bucket/news

Jobs are the functions of ``tidewire.plans.news``, ``tidewire.plans.ingest``,
``tidewire.plans.catalogue`` and ``tidewire.streaming`` that take a session
and a folder.  The job's result is printed (``--show`` rows) with its row count.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidewire.plans import catalogue, ingest, news
from tidewire.streaming import archives as stream_archives
from tidewire.streaming import comments as stream_comments
from tidewire.streaming import mentions as stream_mentions

MODULES = [news, ingest, catalogue, stream_mentions, stream_archives, stream_comments]


def jobs() -> dict[str, object]:
    """Every public job: takes ``spark`` and ``data_dir`` (other parameters optional) and returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            optional = all(
                p.default is not inspect.Parameter.empty for p in sig.parameters.values() if p.name not in ("spark", "data_dir")
            )
            if params[:2] == ["spark", "data_dir"] and optional and sig.return_annotation in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tidewire", description="Run one job over a folder of input tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--store", help="folder for stored outputs (default: under spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewire-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {"store": args.store} if args.store and "store" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.folder, **kwargs)
    result.show(args.show, truncate=False)
    print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
