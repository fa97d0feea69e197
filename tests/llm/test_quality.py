from random import Random

import pytest
from pyspark.sql import functions as F

from stockwright.llm.quality import drop_low_quality, score_quality, with_site_priors
from stockwright.llm.workspace import workspace
from tests.llm.support import (
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
PROBABILITIES_SCHEMA = "host STRING, path STRING, p DOUBLE"


def compute_site_rates(spark, rows) -> dict:
    with workspace(spark, "test") as ws:
        result = with_site_priors(
            table(spark, rows, PROBABILITIES_SCHEMA), F.col("p"), 0.5, ws
        ).collect()
    return {(row.host, row.path, row.p): row.path_rate for row in result}


def test_sparse_site_rates_shrink_toward_host_and_global_means(spark):
    rng, rows = Random(1), []
    for host, rate in enumerate([0.15, 0.85] * 4):
        for path, delta in enumerate([-0.1, 0, 0.1]):
            rows += [
                (f"h{host}", f"p{path}", float(rng.random() < rate + delta))
                for _ in range(400)
            ]
    rows += [
        ("h0", "new", 1.0),
        ("h1", "new", 1.0),
        ("lone", "p0", 1.0),
        ("other", "p0", 0.0),
    ]
    rates = compute_site_rates(spark, [*rows, ("h1", "blank", None)])
    assert rates["h0", "p0", 0] == pytest.approx(0.05, abs=0.03)
    assert rates["h0", "new", 1] == pytest.approx(0.15, abs=0.05)
    assert rates["h1", "new", 1] == pytest.approx(0.85, abs=0.05)
    assert rates["h1", "blank", None] == pytest.approx(0.85, abs=0.05)
    assert rates["lone", "p0", 1] == pytest.approx(rates["other", "p0", 0])
    assert rates["lone", "p0", 1] == pytest.approx(0.5, abs=0.05)


def test_site_rates_ignore_sampling_noise(spark):
    rng = Random(2)
    rows = [(f"h{n % 50}", f"p{n % 3}", float(rng.random() < 0.7)) for n in range(3000)]
    assert all(
        rate == pytest.approx(0.7, abs=0.06)
        for rate in compute_site_rates(spark, rows).values()
    )


def test_ambiguous_text_is_classified_by_site_prior(spark):
    docs, labels = [], []
    for n in range(400):
        is_good, is_ambiguous = n % 2, n % 10 < 2
        text = (
            generate_text(n, 3)
            if is_ambiguous
            else generate_text(n, 80) if is_good else f"BUY{n}!! " * 80
        )
        docs.append(
            (
                n,
                text,
                "en",
                f"https://{'Good' if is_good else 'spam'}.example/s{n % 3}/{n}.html",
            )
        )
        labels.append((n, n // 10 % 2 if is_ambiguous else is_good, 0))
    ambiguous_text = generate_text(999, 3)
    docs += [
        (-1, ambiguous_text, "en", "https://good.example/new/a"),
        (-2, ambiguous_text, "en", "http://spam.example"),
    ]
    scored_df = score_quality(
        table(spark, docs, DOCUMENTS_SCHEMA), table(spark, labels, LABELS_SCHEMA)
    ).filter("doc_id < 0")
    expected = [(-1, "good.example", "new", True), (-2, "spam.example", "", False)]
    assert to_multiset(
        scored_df.select("doc_id", "host", "path", "keep")
    ) == to_multiset(expected)


def test_quality_filter_handles_edge_case_rows(spark):
    good_rows = [(n, generate_text(n, 20 + n), "en", "site") for n in range(60)]
    bad_rows = [(n, f"BUY{n}!! " * 50, "en", "site") for n in range(60, 100)]
    labels = [(n, int(n < 60), None) for n in range(100)] + [
        (1, 0, 0),
        (2, 1, 0),
        (None, 0, 1),
        (999, 0, 1),
    ]
    good_rows += [
        (None, generate_text(200, 50), None, None),
        (200, generate_text(201, 400_000), "en", "::"),
        good_rows[5],
    ]
    bad_rows += [
        (201, None, None, None),
        (202, " \n", "en", "site"),
        (6, "BUY!! " * 50, "en", "site"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, good_rows + bad_rows, DOCUMENTS_SCHEMA)
    )
    filtered_df = drop_low_quality(
        docs_df, with_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(
        filtered_df.select("doc_id", "text", "lang", "source")
    ) == to_multiset(good_rows)


def test_empty_tables(spark):
    empty_labels_df = table(spark, [], LABELS_SCHEMA)
    assert (
        score_quality(table(spark, [], DOCUMENTS_SCHEMA), empty_labels_df).count() == 0
    )
    scored_df = score_quality(
        table(spark, [(1, "text", "en", "site")], DOCUMENTS_SCHEMA), empty_labels_df
    )
    assert to_multiset(
        scored_df.select("quality_score", "toxic_score", "keep")
    ) == to_multiset([(0.5, 0.5, True)])


def test_held_out_accuracy_on_sample_corpus(spark, samples):
    docs_df, labels_df = (
        spark.read.parquet(f"{samples}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 3 != 0")).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    accuracy_exprs = (
        f"avg(int(int({name}_score > 0.5) = {name}))" for name in ("quality", "toxic")
    )
    quality_accuracy, toxicity_accuracy = scored_df.selectExpr(*accuracy_exprs).first()
    assert quality_accuracy > 0.98 and toxicity_accuracy > 0.95
    assert (
        scored_df.filter("quality = 1 AND toxic = 0")
        .selectExpr("avg(int(keep))")
        .first()[0]
        > 0.98
    )
