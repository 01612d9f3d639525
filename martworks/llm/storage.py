"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.session import run_location


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint folder and read it back.

    What follows no longer depends on the work before it: a lost executor costs
    the running stage, not the whole job, and a result used twice is computed
    once.  The folder is new for every call and stays until the checkpoint
    folder is emptied.
    """
    path = run_location(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished work now.

    It deletes them once the driver's memory has been collected, which on a large
    heap may take hours, while later steps need the disks.  The last job is held
    until another has run, hence the small one here.
    """
    spark.range(1).count()
    spark.sparkContext._jvm.System.gc()
