"""End-to-end tests for the built-in queries and corpus pipeline on empty, malformed and synthetic inputs."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from authrisk.llm import queries
from authrisk.llm.__main__ import main
from authrisk.runtime import materialize_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    replace_words,
    frame,
    generate_text,
)


def row_counts(spark, input_dir, query_fns):
    with ThreadPoolExecutor(6) as pool:
        return set(
            pool.map(
                lambda query: materialize_to_parquet(
                    query(spark, str(input_dir))
                ).count(),
                query_fns,
            )
        )


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for table in ("documents", "pages", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert row_counts(spark, tmp_path, [corpus_pipeline.run, *queries.QUERIES]) == {0}


def test_queries_tolerate_invalid_utf8(spark, tmp_path):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    texts = pa.array([b"cut \xc3 and \xff\xfe bytes in a text", b"a sound text"]).view(
        pa.string()
    )
    columns = dict.fromkeys(["doc_id", "item_id", "page_id"], [1, 2]) | dict.fromkeys(
        ["text", "html"], texts
    )
    for table in ("documents", "pages", "benchmark"):
        metadata_columns = dict.fromkeys(["lang", "source", "url"], ["x", "y"])
        pq.write_table(
            pa.table(columns | metadata_columns), tmp_path / f"{table}.parquet"
        )
    assert row_counts(spark, tmp_path, queries.QUERIES) == {2}


def test_query_runs_from_command_line(spark, sample_dir, tmp_path):
    main(
        [
            "exact_duplicate_groups",
            "--input",
            sample_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert "keep_id" in pq.read_table(tmp_path / "result").column_names


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    item = generate_text("item", 30)
    lines = generate_text("lines", 40, line_words=10)
    long_line = generate_text("one line", 200)
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    texts_by_id = {
        1: lines,
        2: lines,
        3: f"{lines}\n{generate_text('own', 50)}",
        4: long_line,
        5: replace_words(long_line, [100]),
        6: f"{generate_text('leak', 100)} {item}",
    }
    rows = [(doc_id, text, "xx", "web") for doc_id, text in texts_by_id.items()]
    rows += [
        (doc_id, text, "en" if text == "first" else None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs_df = frame(spark, rows, ("doc_id", "text", "lang", "source")).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    removed_ids_by_stage = [
        [9001, 9002, 9003, 9004, 9006],
        [2, 9009],
        [5, 9007, 2**63 - 1],
        [6],
    ]

    expected_dtypes = docs_df.dtypes
    remaining_ids = [row[0] for row in rows]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df = materialize_to_parquet(stage(spark, docs_df, str(tmp_path)))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_equal_unordered(docs_df.select("doc_id"), zip(remaining_ids))
    assert {row.lang for row in docs_df.where("text <> 'first'").collect()} == {"xx"}
    assert docs_df.where("doc_id = 3").select("text", "n_chars").first() == (
        generate_text("own", 50),
        len(generate_text("own", 50)),
    )

    mixed_df = corpus_pipeline.mix(spark, docs_df, str(tmp_path)).where(
        "source = 'web'"
    )
    assert_equal_unordered(
        mixed_df.select("doc_id", "epoch"),
        [(doc_id, epoch) for doc_id in (1, 3, 4) for epoch in range(3)],
    )
