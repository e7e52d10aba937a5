"""Where jobs put what they write when the caller gives no folder.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage every executor can reach.  Each run takes a fresh sub-folder,
so a job never writes into the output of another run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """``spark.trendscope.output`` or else the session's checkpoint folder; fail if neither is set."""
    root = spark.conf.get("spark.trendscope.output", None) or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the work root for one run of ``name``."""
    return f"{work_root(spark)}/trendscope/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any storage that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the work root and read back.

    This computes ``df`` once and cuts its lineage: later steps read the shared files,
    so a lost executor costs only the tasks that it was running.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_side_by_side(actions, max_threads: int = 8) -> list:
    """Run independent Spark actions from a few driver threads and return their results.

    Spark schedules the jobs of different threads at the same time, so small writes
    (one per output table) share the executors instead of queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=min(max_threads, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
