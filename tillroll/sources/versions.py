"""Results that are replaced while others read them.

Replacing a folder leaves a moment in which it is gone or half written.  A
result that is kept current is therefore written twice: first as a *version* in
the neighbouring folder ``_<name>-versions``, then to its own folder, where any
program finds plain files.  ``current_folder`` names the one to read: the newest
complete version, or the folder itself when an ordinary job wrote it last.  So a
reader of this library always finds a complete result, also after a crash.

There are ``KEPT_VERSIONS`` places for versions and the oldest is written over,
however many runs take part.  A copy made from a version carries no ``_SUCCESS``
mark, which tells it from the result of an ordinary job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.text_lines import path_exists

KEPT_VERSIONS = 10
SUCCESS = "_SUCCESS"

# Writer option for the copy in the result's own folder.
UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def versions_folder(path: str) -> str:
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{name}-versions"


def _complete_versions(spark: SparkSession, path: str) -> dict[str, int]:
    """Folders of complete versions and the times at which they were finished."""
    found = {}
    for place in range(KEPT_VERSIONS):
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{versions_folder(path)}/{place}/{SUCCESS}")
        files = mark.getFileSystem(spark._jsc.hadoopConfiguration())
        for status in files.globStatus(mark) or []:
            found[f"{versions_folder(path)}/{place}"] = status.getModificationTime()
    return found


def next_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version: the place after the newest one."""
    versions = _complete_versions(spark, path)
    newest = int(max(versions, key=versions.get).rpartition("/")[2]) if versions else -1
    return f"{versions_folder(path)}/{(newest + 1) % KEPT_VERSIONS}"


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the current result of ``path``."""
    if path_exists(spark, f"{path.rstrip('/')}/{SUCCESS}"):
        return path
    versions = _complete_versions(spark, path)
    return max(versions, key=versions.get) if versions else path


def replace_table(frame: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``; ``read_result_table`` finds it complete at any time."""
    spark = frame.sparkSession
    version = next_version(spark, path)
    frame.write.mode("overwrite").parquet(version)
    spark.read.schema(frame.schema).parquet(version).write.mode("overwrite").options(**UNMARKED).parquet(path)


def read_result_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table that ``replace_table`` keeps current."""
    return spark.read.parquet(current_folder(spark, path))
