"""Schema validation: check that every file of a table contains every declared column.

Spark reads a missing column as nulls unless the column has a default value. Each column therefore gets a *sentinel*
default: a random extreme value of its type, generated once per process. A row containing a sentinel comes from a file
missing that column. The check runs on executors against any file system, and Parquet statistics prune complete files.
The vectorised reader does not support defaults for binary columns, so it raises its own error on such a file. Booleans
have no spare value for a sentinel, so true rows are counted under both defaults; a mismatch means the column is missing.
"""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from authrisk.sources.folder import AppendOnlyFolder

_DEFAULT_METADATA_KEY = "EXISTS_DEFAULT"

_SENTINEL_NONCE = secrets.randbelow(2**30)
_MISSING_COLUMN_SENTINELS = {
    "bigint": f"{_SENTINEL_NONCE - 2**63 + 1}L",
    "int": f"{_SENTINEL_NONCE - 2**31 + 1}",
    "double": f"-1.{_SENTINEL_NONCE}e300D",
    "float": f"-1.{_SENTINEL_NONCE}e38F",
    "string": f"'~{secrets.token_hex(8)}'",
    "binary": f"X'FFFF{secrets.token_hex(8)}'",
    "timestamp": f"TIMESTAMP '{9000 + _SENTINEL_NONCE % 999}-01-01 00:00:00.{_SENTINEL_NONCE % 10**6:06d}Z'",
}


def require_columns(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_filter: Column | str = "true",
) -> None:
    """Raise `ValueError` if a Parquet file under `path` matching `file_filter` is missing a column of `schema`."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if parent and (folder := AppendOnlyFolder(spark, parent)).is_file(name):
        # Validate a single-file table from its footer to avoid a Spark job.
        file_columns, _ = folder.parquet_footer(name)
        if missing_columns := [
            column for column in schema.names if column not in file_columns
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
        return
    sentinel_schema = _with_sentinel_defaults(schema)
    invalid_df = (
        spark.read.schema(sentinel_schema)
        .parquet(path)
        .where(file_filter)
        .where(_has_sentinel(*sentinel_schema))
    )
    errors_df = invalid_df.select(
        _missing_columns_message(sentinel_schema).alias("text")
    )
    for flag_field in (
        field for field in schema if field.name not in sentinel_schema.names
    ):
        errors_df = errors_df.union(
            _find_files_missing_flag(spark, path, flag_field, file_filter)
        )
    if first_error := errors_df.orderBy("text").first():
        raise ValueError(first_error.text)


def read_validated_stream(
    reader: DataStreamReader, path: str, schema: StructType, *optional: StructField
) -> DataFrame:
    """Stream the Parquet files under `path`, failing on the first one that is missing a column of `schema`.

    The `optional` columns are appended to the schema and read as null when missing from a file.
    """
    sentinel_schema = _with_sentinel_defaults(schema)
    raise_if_missing = when(
        _has_sentinel(*sentinel_schema),
        raise_error(_missing_columns_message(sentinel_schema)),
    ).otherwise(False)
    df = (
        reader.schema(StructType([*sentinel_schema, *optional]))
        .parquet(path)
        .where(~raise_if_missing)
    )
    return df.select(
        *(col(name).alias(name, metadata={"checked": True}) for name in df.columns)
    )


def _with_sentinel_defaults(schema: StructType) -> StructType:
    field_types = ((field, field.dataType.simpleString()) for field in schema)
    return StructType(
        [
            _with_default(field, _MISSING_COLUMN_SENTINELS[dtype])
            for field, dtype in field_types
            if dtype != "boolean"
        ]
    )


def _with_default(field: StructField, default: str) -> StructField:
    return StructField(
        field.name, field.dataType, True, {_DEFAULT_METADATA_KEY: default}
    )


def _find_files_missing_flag(
    spark: SparkSession, path: str, flag_field: StructField, file_filter: Column | str
) -> DataFrame:
    def count_true_per_file(default: str) -> DataFrame:
        df = spark.read.schema(
            StructType([_with_default(flag_field, default)])
        ).parquet(path)
        return (
            df.where(file_filter)
            .where(flag_field.name)
            .groupBy("_metadata.file_path")
            .count()
        )

    mismatched_df = count_true_per_file("true").subtract(count_true_per_file("false"))
    return mismatched_df.select(
        concat("file_path", lit(f" lacks the columns {flag_field.name}"))
    )


def _has_sentinel(*fields: StructField) -> Column:
    return expr(
        " OR ".join(
            f"{field.name} = {field.metadata[_DEFAULT_METADATA_KEY]}"
            for field in fields
        )
    )


def _missing_columns_message(sentinel_schema: StructType) -> Column:
    missing_columns = concat_ws(
        ", ", *(when(_has_sentinel(field), field.name) for field in sentinel_schema)
    )
    return concat("_metadata.file_path", lit(" lacks the columns "), missing_columns)
