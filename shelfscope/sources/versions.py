"""Tables that are replaced whole: one folder per version, and a marker that is written last.

A versioned table at ``path`` keeps each version in ``path/_versions/<name>``.  The
current one is the greatest name among the empty marker files in ``path/_current``.
A new version is written to its own folder first, and creating its marker switches
all readers over in one step.  A run that stops anywhere before that leaves the old
version as it was, and no reader ever sees rows of two versions.

Spark leaves out folders whose names start with an underscore, so a plain table
that lies at ``path`` stays readable until its first new version is complete.

Older versions are kept.  :func:`superseded_versions` lists them for whoever
manages the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_names(spark: SparkSession, path: str) -> list[str]:
    """The complete versions of the table at ``path``, oldest first; none for a plain table."""
    hadoop_path, fs = _file_system(spark, path)
    markers = hadoop_path(f"{path}/_current")
    return sorted(f.getPath().getName() for f in fs.listStatus(markers)) if fs.exists(markers) else []


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the table at ``path``: its current version, or ``path`` itself for a plain table."""
    names = version_names(spark, path)
    return f"{path}/_versions/{names[-1]}" if names else path


def new_version(spark: SparkSession, path: str) -> str:
    """A name for the version after the current one."""
    names = version_names(spark, path)
    number = int(names[-1].partition("-")[0]) + 1 if names else 1
    return f"{number:010d}-{uuid.uuid4().hex}"


def switch_to(spark: SparkSession, path: str, name: str) -> None:
    """Make the version ``name``, which must be complete, the current one."""
    hadoop_path, fs = _file_system(spark, path)
    if not fs.createNewFile(hadoop_path(f"{path}/_current/{name}")):
        raise FileExistsError(f"version {name} of {path} is already current or superseded")


def superseded_versions(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders of all but the last ``keep`` complete versions; nothing reads them any more once running jobs end."""
    if keep < 1:
        raise ValueError("the current version can't be given up")
    return [f"{path}/_versions/{name}" for name in version_names(spark, path)[:-keep]]
