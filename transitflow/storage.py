"""Files under names that Spark's own writers can't give, opened inside tasks through Arrow.

The functions here are sent to Spark's Python workers by value, so that
executors need Arrow but no copy of this package.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Schemes of Hadoop's connectors that Arrow knows under another name.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for ``uri``, and the path in it.

    Plain paths and ``file:`` are local; HDFS and the object stores of the usual
    clouds work under the schemes that Spark uses.  Credentials come from the
    environment of the workers.
    """
    scheme, mark, rest = uri.partition("://")
    if not mark:
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    try:
        return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}://{rest}")
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
        raise ValueError(f"single files can't be stored at {uri}: Arrow has no file system for {scheme}://") from error


def qualified(spark: SparkSession, root: str) -> str:
    """``root`` with the file system that Spark's settings give a path without one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
