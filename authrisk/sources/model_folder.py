"""Read and write models stored as one binary file each, named `<model_id>.isof`."""

import re
import uuid
from collections.abc import Iterable
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from authrisk.forest.catalog import fits_broadcast_limit
from authrisk.sources.folder import AppendOnlyFolder

SUFFIX = ".isof"


def _file_name(model_id: str) -> str:
    """Percent-encode the file name, including any leading dot or underscore, which would make Spark skip the file."""
    return re.sub(
        r"^[._]",
        lambda match: f"%{ord(match[0]):02X}",
        quote(model_id + SUFFIX, safe=""),
    )


def read_model_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return `model_id` and `file_bytes` for each file. Empty, unreadable or since-deleted files have null bytes."""
    names = AppendOnlyFolder(spark, path).file_names()
    listing = {
        "name": names,
        "model_id": [unquote(name).removesuffix(SUFFIX) for name in names],
    }
    listing_df = spark.createDataFrame(
        pa.table(listing, pa.schema(dict.fromkeys(listing, pa.string())))
    )
    contents_df = spark.read.load(
        path, "binaryFile", ignoreMissingFiles=True, ignoreCorruptFiles=True
    )
    contents_df = contents_df.select(
        substring_index("path", "/", -1).alias("name"),
        col("content").alias("file_bytes"),
    )
    return listing_df.join(contents_df, "name", "left").drop("name")


def read_model(spark: SparkSession, path: str, model_id: str) -> DataFrame:
    """Read a single model saved by `write_model`, with the same schema as `read_model_folder`."""
    file_df = spark.read.format("binaryFile").load(f"{path}/{_file_name(model_id)}")
    return file_df.select(
        lit(model_id).alias("model_id"), col("content").alias("file_bytes")
    )


def write_model(spark: SparkSession, path: str, model_id: str, content: bytes) -> None:
    """Write a model idempotently. Raise `FileExistsError` if its file already exists with different content."""
    folder = AppendOnlyFolder(spark, path)
    name = _file_name(model_id)
    if not (folder.exists(name) and folder.read(name) == content):
        folder.add(name, content)


def write_model_folder(files: DataFrame, path: str) -> None:
    """Write every model in `files`, as `write_model` does. Null content produces an empty file.

    Spark has no binary file sink. Small inputs are collected and written on the driver. Large archives are written on
    the executors, which must be able to access the folder through PyArrow.
    """
    folder = AppendOnlyFolder(files.sparkSession, path)
    folder.make()
    files = files.selectExpr("model_id", "coalesce(file_bytes, X'') AS file_bytes")
    if fits_broadcast_limit(files):
        for model_id, content in files.collect():
            write_model(folder.spark, path, model_id, bytes(content))
    else:
        files.foreachPartition(
            partial(_write_in_task, re.sub("^s3a:", "s3:", folder.uri()))
        )


def _write_in_task(uri: str, files: Iterable[Row]) -> None:
    """Write one partition of models. Each file is written atomically, so a retried task skips those already written."""
    filesystem, folder = FileSystem.from_uri(uri)
    for model_id, content in files:
        target_path = f"{folder}/{_file_name(model_id)}"
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        if filesystem.get_file_info(target_path).is_file:
            with filesystem.open_input_file(target_path) as existing_file:
                if existing_file.readall() != content:
                    raise FileExistsError(target_path)
        else:
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(content)
            filesystem.move(temp_path, target_path)
