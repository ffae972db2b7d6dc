"""Files that outlive executors: intermediate tables and binary files in the shared folder.

Intermediate tables are written as Parquet under ``spark.checkpoint.dir`` and read back.
That cuts lineage, lets a job use a result several times without computing it again, and
gives the planner the table's real size, so that it picks a broadcast only where one fits.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ratingscope.session import new_run_dir


def store(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it, for binary files in the shared folder."""
    scheme, colon, rest = uri.partition(":")
    if colon and rest.startswith("/") and not rest.startswith("//"):  # Hadoop writes file:/a for file:///a
        uri = f"{scheme}://{rest}"
    return fs.FileSystem.from_uri(uri)


def publish(folder: str, name: str, parts: list[bytes]) -> str:
    """Write a file so that it appears whole or not at all; a retried task replaces it."""
    store_fs, root = open_store(folder)
    store_fs.create_dir(root, recursive=True)
    unfinished = f"{root}/_{name}.{uuid.uuid4().hex}"
    with store_fs.open_output_stream(unfinished) as out:
        for part in parts:
            out.write(part)
    store_fs.move(unfinished, f"{root}/{name}")
    return f"{folder}/{name}"
