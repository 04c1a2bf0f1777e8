"""Reading the HR tables and locating shared working folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from workforce.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from ``tables_dir/<name>.parquet`` with its fixed schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    names = names or tuple(SCHEMAS)
    return {n: read_table(spark, tables_dir, n) for n in names}


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root


def shared_dir(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder under the shared checkpoint root for written tables and stream progress.

    With ``unique=True`` a fresh sub-folder is returned, so a run never touches
    files it did not make.
    """
    path = os.path.join(checkpoint_root(spark), "workforce", *parts)
    if unique:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Like a reliable checkpoint it ends the lineage and survives lost executors, but compressed.
    """
    path = shared_dir(df.sparkSession, what, unique=True)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_reader(spark: SparkSession, name: str, path: str, max_files_per_trigger: int = 100):
    """A file stream of table ``name`` at ``path``: a folder of Parquet files, or one file in a shared folder.

    A single file is streamed through its folder with a file-name filter, so
    new files of other tables in that folder are never picked up.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_folder(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its own file system; one that doesn't exist yet counts as a folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not fs.exists(hadoop_path) or bool(fs.getFileStatus(hadoop_path).isDirectory())


def file_versions(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of change of the file, or of each file in the folder, at ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hadoop_path)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object stores), via Hadoop's API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
