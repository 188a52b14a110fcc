"""Parquet files read as a stream, and a folder for each stream run.

A file stream treats every Parquet file that lands in a folder as new
input; ``maxFilesPerTrigger`` bounds how many files one micro-batch takes.
Progress (which files were read, and any operator state) is kept under a
checkpoint location in the shared ``spark.checkpoint.dir``, so a stopped or
failed job restarts where it left off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.session import checkpoint_dir


def stream_files(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of a data folder: the file ``<name>.parquet``, or the files in a folder of that name."""
    # as a pattern, the path may lead to either; a plain path to a stream must be a folder
    return stream_files(spark, f"{data_dir.rstrip('/')}/{{{name}}}.parquet", schema, max_files_per_trigger=max_files_per_trigger)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stream job, under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tablewash-streams/{job}-{uuid.uuid4().hex}"
