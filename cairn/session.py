"""Session helpers: where jobs keep intermediate state."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and saved job state.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or one set later with
    ``SparkContext.setCheckpointDir``). Every executor must be able to reach it, so there is no
    machine-local fallback.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return folder.rstrip("/")


def state_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cairn/{job}/{uuid.uuid4().hex}"


def delivered_table(rows, job: str):
    """Write a job's rows as a table under its state folder, and read them back from there."""
    path = f"{state_folder(rows.sparkSession, job)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def finished_step(spark: SparkSession, folder: str) -> tuple[bool, str]:
    """Whether one step of a job is finished, and the folder that holds it or where a new try may write it.

    Each try has a folder of its own. Only a try whose job committed (it left ``_SUCCESS``) counts; what a
    stopped job left behind is passed over and stays.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    number = 0
    while True:
        path = f"{folder}/try-{number}"
        files = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(hadoop.Path(f"{path}/_SUCCESS")):
            return True, path
        if not files.exists(hadoop.Path(path)):
            return False, path
        number += 1


def saved_step(spark: SparkSession, folder: str):
    """The finished table of one step of a job, or None, and the folder where a new try may write it."""
    finished, path = finished_step(spark, folder)
    return (spark.read.parquet(path) if finished else None), path


def newest_version(spark: SparkSession, folder: str):
    """The newest complete version of a table that is saved anew each time, or None, and the next version's folder.

    Readers keep the version they opened while the next one is written, and move on once that is complete.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []
    numbers = sorted(int(name.removeprefix("version-")) for name in names if name.startswith("version-"))
    complete = [n for n in numbers if files.exists(hadoop.Path(f"{folder}/version-{n}/_SUCCESS"))]
    table = spark.read.parquet(f"{folder}/version-{complete[-1]}") if complete else None
    return table, f"{folder}/version-{numbers[-1] + 1 if numbers else 0}"


def keep_settings(spark: SparkSession, folder: str, **settings) -> None:
    """Save a job's settings with its state; refuse state that was saved with other settings."""
    text = json.dumps(settings, sort_keys=True)
    saved, path = saved_step(spark, folder)
    if saved is None:
        spark.createDataFrame([(text,)], "settings string").write.parquet(path)
    elif saved.first()[0] != text:
        raise ValueError(f"{folder} was saved with the settings {saved.first()[0]}, not {text}")


def table_path(folder: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str):
    """Read the parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))
