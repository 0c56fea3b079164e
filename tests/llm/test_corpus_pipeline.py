import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from quayside.llm import queries
from tests.llm.corpus import (
    unpack_token_ids,
    documents,
    replace_words,
    prose,
    encode_text,
)
from tests.support import make_df, collect_sorted_rows

BENCHMARK_ITEM = prose("item", 25)

# Dummy value for testing, not a real credential.
FAKE_TOKEN = hashlib.sha1(b"made up").hexdigest()


def write_corpus(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM), (2, None)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    clean = [
        (n, prose(n, 120, lang), lang) for n, lang in enumerate(["north", "south"] * 6)
    ]
    clean.append((20, prose("long", 20_000), None))
    unidentifiable = [(30, None, "north"), (31, "", None), (32, "12 34 !!", "south")]
    duplicates = [
        (40, clean[0][1], "north"),
        (41, replace_words(clean[1][1], [60]), "south"),
        clean[2],
    ]
    contaminated = (
        50,
        f"{prose(50, 60)} {replace_words(BENCHMARK_ITEM, [12])}",
        "north",
    )
    secret_template = prose(60, 90) + ' token = "{}" end'
    data_dir = write_corpus(
        spark,
        tmp_path,
        [
            *clean,
            *unidentifiable,
            *duplicates,
            contaminated,
            (60, secret_template.format(FAKE_TOKEN), "north"),
        ],
    )

    def fail_stage(*_):
        raise OSError("made-up outage")

    output_dir = str(tmp_path / "stages")
    stages = list(corpus_pipeline.STAGES)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], ("decontamination", fail_stage)]
    )
    with pytest.raises(OSError, match="outage"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, fail_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    packed_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, output_dir), "doc_id", "start", "ids"
    )

    expected_docs = [*clean, (60, secret_template.format("<SECRET>"), "north")]
    assert [
        spark.read.parquet(f"{output_dir}/{name}").count() for name, _ in stages[:3]
    ] == [18, 15, 14]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/secret_scan")
    ) == collect_sorted_rows(documents(spark, expected_docs))
    assert unpack_token_ids(b"".join(ids for _, _, ids in packed_rows)) == [
        n for _, text, _ in expected_docs for n in encode_text(text)
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_report_checksums_match_outputs(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [(2, "é b"), (1, None)])
    first_crc, second_crc = (
        zlib.crc32(np.array(encode_text(text), "<u4")) for text in (None, "é b")
    )
    assert collect_sorted_rows(queries.token_file_contents(spark, data_dir)) == [
        (1, 0, 1, first_crc),
        (2, 1, 3, second_crc),
    ]
    assert collect_sorted_rows(
        queries.packed_pieces(spark, data_dir), "doc_id", "ids_crc32"
    ) == [(1, first_crc), (2, second_crc)]
    assert collect_sorted_rows(
        queries.document_shards(spark, data_dir).drop("shard")
    ) == [
        (1, 16, 0, "rows", 0, None),
        (2, 20, zlib.crc32("é b".encode()), "rows", 0, None),
    ]


def test_written_shards_preserve_documents_and_match_report(
    spark, tmp_path, monkeypatch
):
    rows = [
        *((n, prose(n, 30), "north") for n in range(90)),
        (7, "é b", "south"),
        (None, None, None),
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    shards_dir = str(tmp_path / "shards")
    monkeypatch.setattr(queries, "scratch_path", lambda *_: shards_dir)
    report = collect_sorted_rows(
        queries.document_shards(spark, data_dir),
        "shard",
        "slot",
        "doc_id",
        "size",
        "text_crc32",
    )

    docs_df = documents(spark, rows).drop("shard", "slot")
    shards_df = spark.read.parquet(shards_dir)
    assert collect_sorted_rows(
        shards_df.select(docs_df.columns)
    ) == collect_sorted_rows(docs_df)
    contents = [
        (key, (text or "").encode())
        for *key, text in collect_sorted_rows(
            shards_df, "shard", "slot", "doc_id", "text"
        )
    ]
    assert report == [
        (*key, len(content) + 16, zlib.crc32(content)) for key, content in contents
    ]


def test_shard_report_is_empty_for_empty_corpus(spark, tmp_path):
    assert queries.document_shards(spark, write_corpus(spark, tmp_path, [])).isEmpty()
