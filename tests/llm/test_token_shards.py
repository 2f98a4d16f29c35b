"""Test token shards against full-text tokenization, and data skipping via ORC stripes, indexes and Bloom filters."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.orc as orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from authrisk.llm import tokenizing
from authrisk.llm.queries import tokenized_documents
from authrisk.llm.token_shards import (
    ShardLayout,
    fetch_documents,
    read_manifest,
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from authrisk.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    frame,
    generate_text,
    read_sample_rows,
)
from tests.running import configured

WORD_LEVEL, BYTE_LEVEL = (
    f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    for name in ("word_bpe_49k", "byte_bpe_50k")
)
TEXT_FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    "s",
    "12",
    "~",
    "~~",
    ".",
    "e",
    "\u0301",
    "Σ",
    "İ",
    "東",
    "😀",
    "<|endoftext|>",
    "\0",
]
WHITESPACE_CHARS = [" ", "\t", "\n", "\v", "\f", "\r", "\x1c", "\x85", "\xa0", "\u2003"]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def expected_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def count_scanned_rows(df):
    """Execute `df` and return the number of rows output by its shard scans."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "doc_id" in scan.toString()
    )


@pytest.fixture(scope="module")
def word_level():
    return Tokenizer.from_file(WORD_LEVEL), Encoder(Path(WORD_LEVEL).read_text())


@pytest.fixture(scope="module")
def one_file(spark, tmp_path_factory):
    """A single shard of 12,000 documents with even IDs and a few thousand rows per stripe."""
    corpus_dir = tmp_path_factory.mktemp("tokens") / "corpus"
    docs_df = frame(spark, [(2 * i, generate_text(i, 20)) for i in range(12_000)])
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1g"}
    ):
        write_token_shards(
            docs_df, str(corpus_dir), WORD_LEVEL, 1, ShardLayout(stripe_bytes=2**18)
        )
    return corpus_dir


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS + WHITESPACE_CHARS)).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(word_level, texts):
    tokenizer, encoder = word_level
    assert encoder.by_word
    assert encoder.encode(pa.array(["", *texts])[1:], 1).to_pylist() == [
        expected_token_ids(tokenizer, text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(word_level, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_WORDS", 10)
    tokenizer, encoder = word_level
    for text in (generate_text(seed, 600) for seed in range(3)):
        assert encoder.encode(pa.array([text]), 1).to_pylist() == [
            expected_token_ids(tokenizer, text)
        ]
        assert len(encoder._words) <= 600


def test_special_tokens_can_be_encoded_as_plain_text():
    texts = pa.array(["a <|endoftext|> b"])
    tokenizer_json = Path(WORD_LEVEL).read_text()
    assert 49407 in Encoder(tokenizer_json).encode(texts, 1)[0].as_py()
    assert (
        49407
        not in Encoder(tokenizer_json, specials_as_text=True)
        .encode(texts, 1)[0]
        .as_py()
    )


@pytest.mark.parametrize(
    "tokenizer_file", [WORD_LEVEL, BYTE_LEVEL], ids=["words", "bytes"]
)
def test_token_ids_round_trip_in_document_order(spark, tmp_path, tokenizer_file):
    rows = [
        *EDGE_CASE_ROWS,
        *((i * 7919 % 1000, generate_text(i, i % 40 + 1, 6)) for i in range(300)),
    ]
    with configured(spark, NO_COALESCE_CONF):
        write_token_shards(frame(spark, rows), str(tmp_path), tokenizer_file, 1)
    actual = sorted(
        read_token_shards(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [(doc_id, expected_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert sorted(repr((row.doc_id, row.ids)) for row in actual) == sorted(
        map(repr, expected)
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert all(row.n_tokens == len(row.ids) for row in actual)

    # An independent ORC reader gets the same token stream by reading the files in filename order.
    files = sorted(tmp_path.glob("shards/*.orc"))
    assert len(files) == read_manifest(spark, str(tmp_path)).count() > 1
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == [row.ids for row in actual]


def test_reads_arbitrary_token_ranges(spark, tmp_path):
    rows = [(i, generate_text(i, i % 9 + 1)) for i in range(60)]
    tokenizer = Tokenizer.from_file(WORD_LEVEL)
    with configured(spark, NO_COALESCE_CONF):
        write_token_shards(frame(spark, rows), str(tmp_path), WORD_LEVEL, 1)
    stream = [
        token_id for _, text in rows for token_id in expected_token_ids(tokenizer, text)
    ]
    shard_start = read_manifest(spark, str(tmp_path)).where("shard = 3").first().opening
    for start, end in [
        (0, 10**6),
        (1, 2),
        (7, 500),
        (shard_start, shard_start + 1),
        (5, shard_start),
        (9, 9),
        (10**5, 10**6),
    ]:
        actual = sorted(
            read_token_range(spark, str(tmp_path), start, end).collect(),
            key=lambda row: row.start,
        )
        assert [token_id for row in actual for token_id in row.ids] == stream[start:end]
        assert all(
            row.ids == stream[row.start : row.start + row.n_tokens] != []
            for row in actual
        )


def test_every_stripe_has_run_length_encoded_ids_a_row_index_and_a_bloom_filter(
    spark, one_file
):
    (file,), jvm_orc = one_file.glob("shards/*.orc"), spark._jvm.org.apache.orc
    options = jvm_orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = jvm_orc.OrcFile.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(file)), options
    )
    doc_id_col, token_id_col = (
        reader.getSchema().findSubtype(name).getId() for name in ("doc_id", "ids._elem")
    )
    assert reader.getStripes().size() > 2 and reader.getRowIndexStride() == 1000
    for stripe in reader.getStripes().toArray():
        footer = reader.rows().readStripeFooter(stripe)
        streams = {
            (stream.getColumn(), stream.getKind().name())
            for stream in footer.getStreamsList().toArray()
        }
        assert {
            footer.getColumns(column).getKind().name()
            for column in (doc_id_col, token_id_col)
        } == {"DIRECT_V2"}
        assert {(doc_id_col, "ROW_INDEX"), (doc_id_col, "BLOOM_FILTER_UTF8")} <= streams


def test_stripes_of_one_file_are_read_by_separate_tasks(spark, one_file):
    (file,) = one_file.glob("shards/*.orc")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2**15}):
        tasks = (
            read_token_shards(spark, str(one_file))
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(tasks) == orc.ORCFile(file).nstripes
        and sum(task["count"] for task in tasks) == 12_000
    )


def test_lookup_scans_one_row_group_and_none_for_missing_id(spark, one_file):
    present_df, absent_df = (
        fetch_documents(spark, str(one_file), [doc_id]) for doc_id in (9000, 9001)
    )
    assert (
        1 <= count_scanned_rows(present_df) <= 1000
        and count_scanned_rows(absent_df) == 0
    )
    assert present_df.first().ids == expected_token_ids(
        Tokenizer.from_file(WORD_LEVEL), generate_text(4500, 20)
    )
    start = present_df.first().start
    assert (
        1
        <= count_scanned_rows(
            read_token_range(spark, str(one_file), start + 3, start + 500)
        )
        <= 2000
    )


def test_query_matches_reference_on_full_sample(spark, sample_dir):
    tokenizer = Tokenizer.from_file(WORD_LEVEL)
    expected = []
    start = 0
    for doc_id, text in sorted(read_sample_rows(sample_dir, "doc_id", "text")):
        ids = expected_token_ids(tokenizer, text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_equal_unordered(tokenized_documents(spark, sample_dir), expected)
