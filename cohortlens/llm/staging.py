"""Intermediate tables in the cluster's shared folder.

A staged table is written once and read by every later step, so a lost
executor costs a re-read and not a recomputation of the whole job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cohortlens.session import checkpoint_dir


#: Has Spark drop a query's shuffle files as soon as its result is written.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, without keeping the shuffle files it took."""
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, "false")
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` in a folder of its own and read it back."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A staged table for the steps inside the ``with`` block; its folder is removed after them."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    write(df, path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
