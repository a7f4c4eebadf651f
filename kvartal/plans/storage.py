"""Run folders and lineage cuts under the session's shared checkpoint folder.

Intermediate tables that a job reads more than once are written once as
Parquet under `spark.checkpoint.dir` and read back: the plan is computed a
single time, and a lost executor costs a re-read of the files, not a
recomputation of the whole lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that write")
    return f"{root.rstrip('/')}/kvartal/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh folder under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
