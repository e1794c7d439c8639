"""Raw ZIP archives of the news feeds, read on the executors.

Spark's text reader does not open ZIP files, so archives are listed as binary
files (``spark.read.format("binaryFile")``, one row per file holding its
bytes) and unpacked by ``mapInArrow``: each task streams the entries of the
archives in its partition line by line and emits bounded Arrow batches.  An
archive is never split; parallelism comes from many archives at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

LINE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("entry", StringType(), False),
        StructField("line_number", IntegerType(), False),
        StructField("line", StringType(), False),
    ]
)

# Lines per emitted Arrow batch.
BATCH_LINES = 8192

# How the line (number 0) begins that stands for what can't be read of a damaged archive.
DAMAGED = "damaged archive: "


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Lists archive files matching ``pattern`` as ``binaryFile`` rows (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").load(pattern)


def _unpacker(batch_lines: int, open_paths: bool = False):
    """Builds the per-partition unpacking function.

    With ``open_paths`` the input rows carry only ``path`` and each archive is
    opened from storage on the executor (seekable, so a ZIP of any size is
    streamed entry by entry); otherwise the rows carry the archive bytes in
    ``content``.  It is a closure so that it is shipped to executors by
    value: the executors need pyarrow but not this package.
    """
    import io
    import zipfile
    import zlib

    import pyarrow as pa

    damaged = DAMAGED
    schema = pa.schema(
        [
            pa.field("path", pa.string(), False),
            pa.field("entry", pa.string(), False),
            pa.field("line_number", pa.int32(), False),
            pa.field("line", pa.string(), False),
        ]
    )

    def entry_lines(archive, info):
        # Lines split at "\n" only, decoded as UTF-8, break removed, nothing else trimmed.
        with archive.open(info) as raw:
            text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n")
            for line in text:
                yield line[:-1] if line.endswith("\n") else line

    def archive_rows(raw_file):
        # What can be read before the damage is kept; the rest is one row that says what is wrong.
        entry = ""
        try:
            with zipfile.ZipFile(raw_file) as archive:
                for info in archive.infolist():
                    entry = info.filename
                    if not info.is_dir():
                        for number, line in enumerate(entry_lines(archive, info), start=1):
                            yield entry, number, line
        except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as damage:
            yield entry, 0, f"{damaged}{type(damage).__name__}: {damage}"

    def unpack(batches):
        paths, entries, numbers, lines = [], [], [], []

        def flush():
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array(paths, pa.string()),
                    pa.array(entries, pa.string()),
                    pa.array(numbers, pa.int32()),
                    pa.array(lines, pa.string()),
                ],
                schema=schema,
            )
            paths.clear()
            entries.clear()
            numbers.clear()
            lines.clear()
            return out

        def source(batch, i):
            if open_paths:
                import pyarrow.fs as pafs

                fs, inner = pafs.FileSystem.from_uri(path_col[i].as_py())
                return fs.open_input_file(inner)
            content = content_col[i]
            return pa.BufferReader(content.as_buffer()) if content.is_valid else None

        for batch in batches:
            path_col = batch.column(batch.schema.get_field_index("path"))
            content_col = None if open_paths else batch.column(batch.schema.get_field_index("content"))
            for i in range(batch.num_rows):
                raw_file = source(batch, i)
                if raw_file is None:
                    continue
                path = path_col[i].as_py()
                with raw_file:
                    for entry, number, line in archive_rows(raw_file):
                        paths.append(path)
                        entries.append(entry)
                        numbers.append(number)
                        lines.append(line)
                        if len(lines) >= batch_lines:
                            yield flush()
        if lines:
            yield flush()

    return unpack


def archive_lines(archives: DataFrame) -> DataFrame:
    """Every line of every entry of every archive: path, entry, line_number (from 1), line.

    ``archives`` has ``path`` and ``content`` columns, as ``binaryFile`` gives.
    Lines end at ``\\n`` only; a final line break adds no line; an empty entry
    gives no rows; text is kept exactly (tabs, quotes, spaces), but for bytes that
    are not UTF-8, which become U+FFFD.  A damaged archive gives the lines before
    the damage and one line with number 0 that begins with ``DAMAGED``.
    """
    return archives.select("path", "content").mapInArrow(_unpacker(BATCH_LINES), LINE_SCHEMA)


def archive_lines_from_files(spark: SparkSession, pattern: str, partitions: int | None = None) -> DataFrame:
    """Every line of every archive matching ``pattern``, reading each archive on an executor.

    Only the file listing (paths and sizes) is read on the way in; the paths
    are spread over ``partitions`` tasks (default: the session's shuffle
    partition count) and each task opens its archives from storage and
    streams them entry by entry.  No archive's bytes ever sit in a row, so
    archives larger than a row can hold are read too.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    listing = spark.read.format("binaryFile").load(pattern).select("path", "length")
    spread = listing.repartition(n, "path").select("path")
    return spread.mapInArrow(_unpacker(BATCH_LINES, open_paths=True), LINE_SCHEMA)
