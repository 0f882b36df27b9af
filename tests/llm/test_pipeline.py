"""End-to-end tests for the corpus pipeline, using documents designed to trigger each stage."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from postlens.errors import InputError
from tests.llm.brute_force import sha256
from tests.llm.samples import apply_random_edits, random_text
from tests.support import rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
        "score": "string",
    }
)


def _write_inputs(input_dir: Path, texts: dict, labels: dict, items: list[str]) -> None:
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": pa.Table.from_pylist(
            [row | {"score": "mine"} for row in records + records[:1]], DOCUMENTS_SCHEMA
        ),
        "labels": pa.table(
            [[*labels], [*labels.values()]],
            schema=pa.schema({"doc_id": "int64", "toxic": "int32"}),
        ),
        "benchmark": pa.table(
            [range(len(items)), items],
            schema=pa.schema({"item_id": "int64", "text": "string"}),
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, input_dir / f"{name}.parquet")


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    # The insults and the password are synthetic test data.
    clean = {doc_id: random_text(doc_id, 60, 300) for doc_id in range(120)} | {
        120: None,
        121: "",
        122: random_text(122, 30_000),
    }
    toxic = {
        doc_id: f"{random_text(doc_id, 60, 300)} you stupid idiot"
        for doc_id in range(200, 240)
    }
    benchmark_item = random_text(1000, 20).replace("w", "q")
    duplicates = {300: clean[1], 301: apply_random_edits(clean[122], 0, 20)}
    contaminated = {400: f"{random_text(400, 60)} {benchmark_item}"}
    to_redact = {
        500: f"{random_text(500, 900)} {benchmark_item}.",
        501: "log in with password=Zq7Rk2Vw9Lm4 please",
    }
    labels = dict.fromkeys(range(100), 0) | dict.fromkeys(range(200, 230), 1)
    _write_inputs(
        tmp_path,
        clean | toxic | duplicates | contaminated | to_redact,
        labels,
        [benchmark_item],
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    expected_by_stage = [
        clean | duplicates | contaminated | to_redact,
        clean | contaminated | to_redact,
        clean | to_redact,
        clean | to_redact,
    ]
    assert [{row.doc_id for row in df.collect()} for df in stage_dfs] == [
        set(texts) for texts in expected_by_stage
    ]
    assert all(df.columns == DOCUMENTS_SCHEMA.names for df in stage_dfs)
    expected_texts = clean | {
        500: f"{random_text(500, 900)} \n.",
        501: "log in with password=[REDACTED] please",
    }
    assert rows(stage_dfs[-1]) == [
        (doc_id, text, None, None, len(text or ""), "mine")
        for doc_id, text in expected_texts.items()
    ]
    digests = [(doc_id, sha256(text or "")) for doc_id, text in expected_texts.items()]
    assert rows(encoded_df.select("doc_id", "decoded_sha256")) == digests


def test_missing_columns_raise_before_first_stage(spark, tmp_path):
    _write_inputs(tmp_path, {}, {}, [])
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["a"]}), tmp_path / "documents.parquet"
    )
    with pytest.raises(InputError, match="lack the columns lang, source, n_chars"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_interrupted_run_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    started_stages = []
    output_dir = str(tmp_path / "out")

    def run_first_stage(spark, docs_df, input_dir):
        started_stages.append("first")
        return docs_df.filter("doc_id > 1")

    def run_second_stage(spark, docs_df, input_dir):
        started_stages.append("second")
        return docs_df.selectExpr(
            "doc_id"
            if started_stages.count("second") > 1
            else "int(raise_error('stopped')) AS doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    _write_inputs(tmp_path, {1: "a", 2: "b"}, {}, [])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    for _ in range(2):
        assert rows(corpus_pipeline.run(spark, str(tmp_path), output_dir)) == [(2,)]
    assert (
        started_stages == ["first", "second", "second"]
        and (tmp_path / "out" / "second-retry-1").exists()
    )
    (tmp_path / "other").mkdir()
    _write_inputs(tmp_path / "other", {}, {}, [])
    with pytest.raises(InputError, match="holds a run on the input"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), output_dir)


def test_empty_input_returns_no_rows(spark, tmp_path):
    _write_inputs(tmp_path, {}, {}, [])
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
