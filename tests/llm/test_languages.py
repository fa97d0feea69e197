import zlib
from random import Random

import pytest

from stockwright.llm import queries
from stockwright.llm.languages import fit_language_model, identify_languages
from tests.llm.support import (
    to_multiset,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# Synthetic languages labelled with real codes. Related languages share most of their syllables.
SYLLABLES = {
    "da": "sk ed en og hv æg ø",
    "nb": "sk ed en og hv kj ø",
    "sv": "sk ed en och v kj ö",
    "es": "ra do la que ción ñ",
    "pt": "ra do la que ção nh",
    "zz": "ба ду ка ми",
}


def generate_language_text(language: str, seed: int, n_words: int = 30) -> str:
    rng = Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [(1, generate_language_text("da", 0), "da")] * 300 + [
        (2, None, "xx"),
        (3, "123", "yy"),
        (4, "words", None),
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA)), per_language=30
    )


def test_groups_families_and_distinguishes_related_languages(spark, model):
    assert model.families == [["da", "nb", "sv"], ["es", "pt"], ["zz"]]
    assert len(model.machines) == 3 + 3 + 1
    held_out = [
        (n, generate_language_text(language, n), language)
        for language in SYLLABLES
        for n in range(100, 150)
    ]
    predictions = identify_languages(table(spark, held_out, LABELLED_SCHEMA), model)
    assert predictions.filter("lang != lang_pred").count() <= 3


def test_learns_rare_languages_with_over_100_classes(spark):
    # Each synthetic language uses a unique character. The last five have only one training example.
    texts = {f"x{n:03}": f"{chr(0x4E00 + 67 * n) * 3} " for n in range(105)}
    rows = [(n, text * 8, language) for n, (language, text) in enumerate(texts.items())]
    rows += [(n, text * 2, language) for n, text, language in rows[:100]]
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    held_out = table(
        spark,
        [(0, text * 5, language) for language, text in texts.items()],
        LABELLED_SCHEMA,
    )
    assert identify_languages(held_out, model).filter("lang = lang_pred").count() == 105


def test_edge_case_rows(spark, model):
    mostly_swedish = f"{generate_language_text('es', 1, 5000)} {generate_language_text('sv', 1, 200_000)}"
    non_alphabetic_rows = [(1, None), (2, ""), (3, "12 + 3 — ½ 😀")]
    alphabetic_rows = [(4, mostly_swedish), (None, "БАДУ"), (None, "БАДУ")]
    docs = with_conflicting_columns(
        table(spark, non_alphabetic_rows + alphabetic_rows)
    ).selectExpr("*", "'old' AS score")
    result = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "ceil(score)", "`a.b`"
    )
    expected = [(n, "und", 0) for n in (1, 2, 3)] + [
        (4, "sv", 1),
        (None, "zz", 1),
        (None, "zz", 1),
    ]
    assert to_multiset(result) == to_multiset((*row, "mine") for row in expected)
    assert identify_languages(table(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "only one", "en")], ("en", 1))]
)
def test_fits_with_zero_or_one_language(spark, rows, expected):
    result = identify_languages(
        table(spark, [(1, "text")]),
        fit_language_model(table(spark, rows, LABELLED_SCHEMA)),
    )
    assert to_multiset(result.select("lang_pred", "score")) == to_multiset([expected])


def test_job_is_accurate_on_held_out_documents(spark, samples):
    labels = dict(read_sample_rows(samples / "sf0.01", "documents", "doc_id", "lang"))
    result = queries.document_languages(spark, str(samples / "sf0.01")).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in labels
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
