"""Plain-text line datasets: reading, landing and replicating.

A line dataset is a folder of text files, one record per line, as export
jobs write them and batch jobs read them.  Reading uses an explicit
one-column schema.  Hadoop's line reader accepts ``\\n``, ``\\r`` and
``\\r\\n`` endings and drops a UTF-8 byte-order mark at the very start of a
file, which is what an export file's first header line needs.

The same rule would silently eat a mark that starts a *data* line if that line
happened to open a written file.  So the writers give the first line of each
file one extra mark when it already starts with one: the reader removes exactly
that mark and the line reads back unchanged.  A task begins a file with its
first line, and another after every ``lines_per_file`` lines where that is set.
These lines are found with ``monotonically_increasing_id``, whose lower 33 bits
number the rows within their partition; no sort or shuffle is needed.
"""

from __future__ import annotations

import os
import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.operators.replicate import replicate

LINE_SCHEMA = StructType([StructField("line", StringType())])
BYTE_ORDER_MARK = "\ufeff"


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A file or folder of text files as one ``line`` row per line."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(LINE_SCHEMA).text(paths).select("line")


def _normalized(path: str) -> tuple[str, str, str]:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        local = parsed.path if parsed.scheme else path
        return ("file", "", os.path.normpath(os.path.abspath(local)))
    return (parsed.scheme, parsed.netloc, posixpath.normpath(parsed.path or "/"))


def is_same_or_inside(path: str, folder: str) -> bool:
    """True when ``path`` equals ``folder`` or lies somewhere below it."""
    p_scheme, p_host, p_path = _normalized(path)
    f_scheme, f_host, f_path = _normalized(folder)
    if (p_scheme, p_host) != (f_scheme, f_host):
        return False
    return p_path == f_path or p_path.startswith(f_path.rstrip("/") + "/")


def _qualified(path: str) -> str:
    """``path`` with the scheme and host that the session's filesystem gives it."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return path
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def refuse_overlap(dest: str, sources: list[str] | str | None) -> None:
    """Raise ``ValueError`` when ``dest`` is a source, lies inside one or contains one.

    Replacing such a folder would delete the data being read.
    """
    for source in [sources] if isinstance(sources, str) else (sources or []):
        ours, theirs = _qualified(dest), _qualified(source)
        if is_same_or_inside(ours, theirs) or is_same_or_inside(theirs, ours):
            raise ValueError(f"destination {dest!r} is the source, inside it or around it: {source!r}")


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


# Mask of the row number within a partition in monotonically_increasing_id.
_ROW_IN_PARTITION = (1 << 33) - 1


def write_lines(
    lines: DataFrame,
    dest: str,
    mode: str = "overwrite",
    line_col: str = "line",
    options: dict[str, str] | None = None,
    lines_per_file: int = 0,
) -> None:
    """Write one text line per row of ``line_col`` to the folder ``dest``, with further writer ``options``.

    Each task writes exactly one file, or one for every ``lines_per_file`` lines
    (``maxRecordsPerFile`` is pinned to that, whatever the session says); a
    marked first line gets the extra mark described above.
    """
    line = F.col(line_col)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION))
    first_in_file = (row % lines_per_file if lines_per_file else row) == F.lit(0)
    protected = F.when(
        first_in_file & line.startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), line)
    ).otherwise(line)
    writer = lines.select(protected.alias("line")).write.mode(mode)
    writer.options(maxRecordsPerFile=lines_per_file, **(options or {})).text(dest)


def land_lines(
    lines: DataFrame, dest: str, sources: list[str] | str | None = None, line_col: str = "line"
) -> None:
    """Land raw lines as text files in ``dest``, replacing its earlier contents.

    Every row becomes one line, unchanged: empty, header, U+FEFF-prefixed and
    repeated lines included.  Landing twice leaves one copy.  A destination
    that equals, contains or lies inside one of ``sources`` is refused before
    anything is written.
    """
    refuse_overlap(dest, sources)
    write_lines(lines, dest, mode="overwrite", line_col=line_col)


def ingest_lines(spark: SparkSession, src: str, dest: str) -> None:
    """Land the text files at ``src`` in the dataset folder ``dest``, replacing it."""
    land_lines(scan_lines(spark, src), dest, sources=[src])


# Some 75 MB of invoice lines: a compressed file is always read by a single task.
REPLICATED_LINES_PER_FILE = 1_000_000


def replicate_lines(
    lines: DataFrame,
    dest: str,
    factor: int = 10,
    sources: list[str] | str | None = None,
    line_col: str = "line",
    lines_per_file: int = REPLICATED_LINES_PER_FILE,
) -> None:
    """Write every line ``factor`` times as separate lines to ``dest``.

    No two lines fuse and none is split, so every count over the result is
    exactly ``factor`` times the count over the input.  Replaces the earlier
    contents of ``dest``; a destination that overlaps a source is refused.

    The copies of a line follow each other, so the text files are written with
    gzip and take little more room than the lines once.
    """
    refuse_overlap(dest, sources)
    copies = replicate(lines.select(line_col), factor)
    write_lines(copies, dest, line_col=line_col, options={"compression": "gzip"}, lines_per_file=lines_per_file)
