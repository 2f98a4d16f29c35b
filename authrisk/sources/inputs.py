"""Read a job's input tables with their declared schemas."""

import uuid
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField

from authrisk.forest.schedule import ModelSchedule
from authrisk.forest.scoring import FixedModel, Forests
from authrisk.operators.conform import EVENT_VALIDATOR, LOGIN_VALIDATOR
from authrisk.runtime import empty_table, is_small
from authrisk.schemas import EXPORT_REQUESTS, HEARTBEAT, TABLES
from authrisk.sources.columns import require_columns, read_validated_stream
from authrisk.sources.folder import AppendOnlyFolder
from authrisk.sources.model_folder import read_model_folder

# Include size and modification time so that an overwritten file is treated as new.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


@dataclass(frozen=True)
class Inputs:
    """Input locations and readers for a job.

    Attributes:
        folder: Contains a Parquet file or folder `<table>.parquet` for each required table in `authrisk.schemas`.
        models: A folder of model files that overrides the `model_files` table.
        landing: For streams: contains a folder `<table>/` for each log, where Parquet files arrive in `seq` order.
        requests: For exports: a Parquet table of the users to export, with `user_id` and optionally `request_seq`.
        batch_bytes: For streams: approximate micro-batch size per log when processing a backlog, oldest file first.
            A batch boundary can then fall between any two files, so files must be written in `seq` order. Rows that
            violate this are quarantined as `out_of_order`. By default a batch reads all available files.
        service: For rescoring: the store of the job or stream that quarantined rows as `out_of_order`.
    """

    spark: SparkSession
    folder: str
    models: str | None = None
    landing: str | None = None
    requests: str | None = None
    batch_bytes: int | None = None
    service: str | None = None

    def read(self, table: str) -> DataFrame:
        """Read a table, checking every file for missing columns, which Spark would otherwise read as nulls."""
        if table == "model_files" and self.models is not None:
            return read_model_folder(self.spark, self.models)
        return self._read_files(table)

    def read_optional(self, table: str) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist yet, as in a new deployment."""
        return (
            self.read(table)
            if self.has(table)
            else empty_table(self.spark, TABLES[table])
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists in the input folder."""
        return AppendOnlyFolder(self.spark, self.folder).exists(f"{table}.parquet")

    def read_new(
        self, table: str, processed_files_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the schema-validated rows and the `file_id` of each file not in `processed_files_df`.

        No other file is opened. Collecting the new IDs is safe, as Spark already lists all file paths on the driver.
        """
        files_df = (
            self.spark.read.format("binaryFile")
            .load(self._path(table))
            .selectExpr(f"{_FILE_ID} AS file_id")
        )
        if processed_files_df is None:
            return self.read(table), files_df
        new_ids = ", ".join(
            f"{file_id}L"
            for (file_id,) in files_df.join(
                processed_files_df, "file_id", "left_anti"
            ).collect()
        )
        is_new = expr(f"{_FILE_ID} IN ({new_ids})" if new_ids else "false")
        return self._read_files(table, is_new).where(is_new), files_df.where(is_new)

    def export_requests(self) -> DataFrame | None:
        """Read the export requests, or return None if `requests` is not set."""
        if self.requests is None:
            return None
        require_columns(self.spark, self.requests, EXPORT_REQUESTS[:1])
        return self.spark.read.schema(EXPORT_REQUESTS).parquet(self.requests)

    def stream(self, table: str) -> DataFrame:
        """Stream a log from its landing folder, excluding heartbeats. A file with a missing column fails the query."""
        return self.arrivals(table).where(~col(HEARTBEAT)).drop(HEARTBEAT)

    def arrivals(self, table: str) -> DataFrame:
        """Like `stream`, but include the log shipper's heartbeats, flagged by the `heartbeat` column."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        heartbeat_field = StructField(HEARTBEAT, BooleanType())
        df = read_validated_stream(
            reader, self._landing_folder(table), TABLES[table], heartbeat_field
        )
        return df.fillna(False, [HEARTBEAT])

    def has_landed(self, table: str, beyond: int | None) -> bool:
        """Return whether a log's landing folder has a `seq` above `beyond`. Parquet statistics prune older files."""
        reader = self.spark.read.schema("seq long").option("recursiveFileLookup", True)
        landed_df = reader.option("ignoreMissingFiles", True).parquet(
            self._landing_folder(table)
        )
        return not (
            landed_df if beyond is None else landed_df.where(col("seq") > beyond)
        ).isEmpty()

    def send_heartbeat(self, table: str, seq: int) -> None:
        """Write a heartbeat marking the log as complete up to `seq`, so that streams do not wait for it."""
        schema = to_arrow_schema(TABLES[table]).append(pa.field(HEARTBEAT, pa.bool_()))
        pq.write_table(
            pa.Table.from_pylist([{"seq": seq, HEARTBEAT: True}], schema),
            buffer := pa.BufferOutputStream(),
        )
        name = f"heartbeat-{uuid.uuid4().hex}.parquet"
        AppendOnlyFolder(self.spark, self._landing_folder(table)).add(
            name, buffer.getvalue().to_pybytes()
        )

    @cached_property
    def logins(self) -> DataFrame:
        """The logins that pass validation."""
        return LOGIN_VALIDATOR.accepted(self.read("logins"))

    @cached_property
    def events(self) -> DataFrame:
        """The session events that pass validation."""
        return EVENT_VALIDATOR.accepted(self.read("session_events"))

    @cached_property
    def schedule(self) -> ModelSchedule:
        """The schedule of active models, derived from the load requests."""
        loads_df = self.read("model_loads")
        return ModelSchedule(self.forests(named_in=loads_df), loads_df)

    def forests(self, named_in: DataFrame | None = None) -> Forests:
        """Load the valid models. A large archive is first filtered to the `model_id` values in `named_in`."""
        files_df = self.read("model_files")
        return Forests(
            files_df
            if named_in is None or is_small(files_df)
            else files_df.join(named_in, "model_id", "left_semi")
        )

    def model(self, model_id: str) -> FixedModel:
        """Load a fixed model for all logins, falling back to no model if it is unknown or invalid."""
        return Forests(
            self.read("model_files").where(col("model_id") == model_id)
        ).fixed(model_id)

    def _landing_folder(self, table: str) -> str:
        if self.landing is None:
            raise ValueError("a stream needs a landing folder")
        return AppendOnlyFolder(self.spark, self.landing).make(table)

    def _read_files(
        self, table: str, validation_filter: Column | str = "true"
    ) -> DataFrame:
        require_columns(self.spark, self._path(table), TABLES[table], validation_filter)
        return self.spark.read.schema(TABLES[table]).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
