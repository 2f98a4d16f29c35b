"""Jobs and queries must reject files with missing columns, which Spark would fill with nulls, causing row loss."""

import pyarrow.parquet as pq
import pytest

from authrisk.queries.index import discover_queries
from authrisk.schemas import TABLES
from authrisk.sources.inputs import Inputs
from tests.made_up import write_input_table

# Skip binary columns: Spark's reader raises its own error when one is missing.
LAST_COLUMNS = {
    name: [field.name for field in schema if field.dataType.typeName() != "binary"][-1]
    for name, schema in TABLES.items()
}


def write_mixed_schema_files(output_dir, source_dir, table, dropped_columns=()):
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    (output_dir / f"{table}.parquet").mkdir(parents=True)
    pq.write_table(
        rows[: len(rows) // 2], output_dir / f"{table}.parquet/first.parquet"
    )
    pq.write_table(
        rows[len(rows) // 2 :].drop_columns(list(dropped_columns)),
        output_dir / f"{table}.parquet/second.parquet",
    )
    return len(rows)


@pytest.mark.parametrize(
    "table, dropped", [*LAST_COLUMNS.items(), ("login_labels", "is_attack")]
)
def test_read_returns_all_rows_or_raises_on_missing_column(
    spark, awkward_dir, tmp_path, table, dropped
):
    row_count = write_mixed_schema_files(tmp_path / "sound", awkward_dir, table)
    assert Inputs(spark, f"{tmp_path}/sound").read(table).count() == row_count
    write_mixed_schema_files(tmp_path / "faulty", awkward_dir, table, [dropped])
    with pytest.raises(ValueError, match=f"second.parquet lacks the columns {dropped}"):
        Inputs(spark, f"{tmp_path}/faulty").read(table)


def test_read_raises_on_missing_binary_column(spark, awkward_dir, tmp_path):
    write_mixed_schema_files(
        tmp_path, awkward_dir, "profile_restores", ["profile_bytes"]
    )
    with pytest.raises(Exception, match="second.parquet"):
        Inputs(spark, str(tmp_path)).read("profile_restores")


@pytest.mark.parametrize(
    "query, table, dropped",
    [
        ("novelty_flags", "logins", "geo_hash"),
        ("risk_velocity", "session_events", "user_id"),
        ("signing_key_audit", "signed_records", "key_id"),
        ("forest_score", "model_loads", "model_id"),
    ],
)
def test_read_only_query_raises_on_missing_column(
    spark, awkward, awkward_dir, tmp_path, query, table, dropped
):
    write_mixed_schema_files(tmp_path, awkward_dir, table, [dropped])
    for other_table in TABLES.keys() - {table}:
        write_input_table(
            tmp_path / f"{other_table}.parquet", other_table, awkward[other_table]
        )
    with pytest.raises(ValueError, match=f"lacks the columns {dropped}"):
        discover_queries()[query](spark, str(tmp_path))
