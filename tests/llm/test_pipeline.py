from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stockwright.llm.__main__ import JOBS, main
from stockwright.llm.workspace import workspace
from tests.llm.support import to_multiset

TABLES = ("documents", "labels", "benchmark")


@pytest.fixture(scope="module")
def corpus(samples, tmp_path_factory) -> str:
    """Write the sample corpus plus a test case for each stage (negative IDs) and return its path."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(samples / "sf0.01" / f"{name}.parquet") for name in TABLES
    }
    docs, labels = (
        pq.read_table(samples / "sf0.1" / f"{name}.parquet") for name in TABLES[:2]
    )
    rows = docs.join(labels, "doc_id").sort_by("doc_id").to_pylist()
    clean_texts = [
        r["text"]
        for r in rows[5000:]
        if (r["quality"], r["toxic"]) == (1, 0) and 1500 < r["n_chars"] < 2000
    ]
    benchmark_text = max(tables["benchmark"]["text"].to_pylist(), key=len)
    texts = [
        "BUY!! " * 200,
        None,
        clean_texts[0] + " again",
        clean_texts[0],
        f"{clean_texts[1]} {benchmark_text}",
    ]
    texts.append(
        f"{clean_texts[2]} password=not-a-real-password"
    )  # Fake credential for testing.
    cases = [
        {"doc_id": -n, "text": text, "n_chars": len(text or "")}
        for n, text in enumerate(texts, 1)
    ]
    injected_docs = pa.Table.from_pylist(
        [*cases, cases[-1]], tables["documents"].schema
    )
    tables["documents"] = pa.concat_tables([tables["documents"], injected_docs])
    for name, rows in tables.items():
        pq.write_table(rows, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, corpus, tmp_path):
    docs_df = source_df = spark.read.parquet(f"{corpus}/documents.parquet")
    case_ids_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, corpus).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.schema == source_df.schema
        case_ids_by_stage[name] = sorted(
            -row.doc_id for row in docs_df.filter("doc_id < 0").collect()
        )
    assert list(case_ids_by_stage.values()) == [
        [3, 4, 5, 6, 6],
        [4, 5, 6],
        [4, 6],
        [4, 6],
    ]
    assert docs_df.filter("doc_id = -6").first().text.endswith(" password=[REDACTED]")
    assert docs_df.filter("n_chars != length(text)").count() == 0

    first_pieces_df = corpus_pipeline.run(spark, corpus).filter("piece = 0")
    assert to_multiset(first_pieces_df.select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


def test_pipeline_handles_empty_corpus(spark, samples, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_table(samples / "sf0.001" / f"{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cli_registers_all_jobs_and_writes_output(spark, samples, tmp_path):
    assert len(JOBS) == 10
    main(["document_quality", str(samples / "sf0.001"), str(tmp_path / "scores")])
    keep_flags = pq.read_table(tmp_path / "scores")["keep"].to_pylist()
    assert len(keep_flags) == 200 and 100 < sum(keep_flags) < 200


def test_workspace_deletes_intermediate_files_and_keeps_results(spark):
    with workspace(spark, "test") as ws:
        intermediate_df = ws.step(spark.range(5))
        result_df = ws.result(intermediate_df)
    assert result_df.count() == 5
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
