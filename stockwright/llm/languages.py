"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting over linear SVMs trained on hashed byte n-grams. Classifiers
within a family are trained only on its languages, so they specialize in separating closely related
languages. Each classifier is trained in its own task, and prediction requires no shuffle.
"""

from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.arrays import (
    lengths_to_offsets,
    value_counts,
    build_list_array,
    records,
    sigmoid,
)
from stockwright.llm.batches import with_kernel_columns, sanitize_utf8
from stockwright.llm.documents import in_sample
from stockwright.llm.words import texts_to_buffer
from stockwright.operators.frames import create_local_df

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_TEXTS = 100_000
MAX_UNLISTED_FAMILY_SIZE = 12

# ISO 639-1 codes of languages that are easily confused with each other.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-iranian": "bn fa gu hi mr ne pa ur",
    "austronesian": "id jv ms su tl",
}

_BYTE_NGRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 15
_FRAGMENT_WORDS = (2, 6, 20)
_EPOCHS = 8
_SVM_COST = 2.0
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class NgramMatrix(NamedTuple):
    """A sparse matrix in COO format with one L2-normalized row per text."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def extract_ngram_features(texts: pa.Array) -> NgramMatrix:
    """Return the square roots of each text's relative n-gram frequencies.

    Text is lowercased and ASCII non-letters are replaced with spaces before the n-grams are hashed.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = texts_to_buffer(
        pc.binary_join_element_wise(" ", lowercased, "   ", "")
    )
    letters = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8).astype(np.uint32)
    row_keys = np.arange(len(texts)) << _FEATURE_BITS
    row_keys = np.repeat(
        row_keys.astype(np.min_scalar_type(len(texts) << _FEATURE_BITS)),
        np.diff(offsets),
    )
    is_valid_start = np.ones(len(letters), bool)
    is_valid_start[
        (offsets[1:, None] - np.arange(1, max(_BYTE_NGRAM_SIZES))).ravel()
    ] = False
    ngrams, keys = letters, []
    for length in range(2, max(_BYTE_NGRAM_SIZES) + 1):
        ngrams = ngrams << 8 | np.roll(letters, 1 - length)
        if length in _BYTE_NGRAM_SIZES:
            keys.append(
                (row_keys | ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS)[
                    is_valid_start
                ]
            )
    keys, counts = value_counts(np.concatenate(keys))
    rows = (keys >> _FEATURE_BITS).astype(np.int64)
    totals = len(_BYTE_NGRAM_SIZES) * (np.diff(offsets) - max(_BYTE_NGRAM_SIZES) + 1)
    return NgramMatrix(
        rows,
        (keys & (1 << _FEATURE_BITS) - 1).astype(np.int32),
        np.sqrt(counts / totals[rows]),
    )


def fit_svm(
    features: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Fit linear SVM weights by minimizing hinge loss with dual coordinate descent (Hsieh et al., 2008).

    Examples must be L2-normalized. Class weights are balanced, so both classes count equally.
    """
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(labels))
    upper_bounds = (
        _SVM_COST
        * len(labels)
        / 2
        / np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    )
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(labels)):
            margin = labels[i] * (weights[features[i]] @ values[i])
            if step := min(max(duals[i] + 1 - margin, 0), upper_bounds[i]) - duals[i]:
                duals[i] += step
                weights[features[i]] += step * labels[i] * values[i]
    return weights.astype(np.float32)


class LanguageModel(NamedTuple):
    families: list[list[str]]
    machines: dict  # SVM weights keyed by (positive class languages, negative class languages)

    def _vote(
        self, classes: list[tuple], ngrams: NgramMatrix, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most one-vs-one votes for each row, and its confidence.

        Confidence is derived from the class's minimum pairwise margin and also breaks ties.
        """
        votes = np.zeros((len(classes), n_rows))
        min_margins = np.full((len(classes), n_rows), np.inf)
        for positive, negative in combinations(range(len(classes)), 2):
            weights = self.machines[classes[positive], classes[negative]]
            margin = np.bincount(
                ngrams.rows, weights[ngrams.features] * ngrams.values, n_rows
            )
            for class_id, class_margin in ((positive, margin), (negative, -margin)):
                votes[class_id] += class_margin > 0
                min_margins[class_id] = np.minimum(min_margins[class_id], class_margin)
        confidence = sigmoid(3 * min_margins)
        predictions = (2 * votes + confidence).argmax(axis=0)
        return predictions, confidence[predictions, np.arange(n_rows)]

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.families:
            ngrams = extract_ngram_features(texts)
            family_ids, family_score = self._vote(
                list(map(tuple, self.families)), ngrams, len(texts)
            )
            for family_id in np.unique(family_ids):
                members = self.families[family_id]
                row_mask = (family_ids == family_id) & texts.is_valid().to_numpy(False)
                ngram_mask = row_mask[ngrams.rows]
                family_ngrams = NgramMatrix(*(column[ngram_mask] for column in ngrams))
                predictions, confidence = self._vote(
                    [(member,) for member in members], family_ngrams, len(texts)
                )
                language[row_mask] = np.array(members, object)[predictions[row_mask]]
                score[row_mask] = (family_score * confidence)[row_mask]
        return records(lang_pred=pa.array(language, pa.string()), score=score)


def _text_if_has_letters() -> Column:
    return F.when(sanitize_utf8().rlike(r"\p{L}"), sanitize_utf8())


def _build_training_examples(texts: pa.Array) -> pa.StructArray:
    rows, features, values = extract_ngram_features(texts)
    return records(
        features=build_list_array(rows, len(texts), features),
        values=build_list_array(rows, len(texts), values.astype(np.float32)),
    )


def _fit_pairwise_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by(
        [("order", "ascending"), ("sign", "ascending")]
    ).combine_chunks()
    split_offsets = lengths_to_offsets(
        pc.list_value_length(examples["features"]).to_numpy()
    )[1:-1]
    features, values = (
        np.split(pc.list_flatten(examples[name]).to_numpy(), split_offsets)
        for name in ("features", "values")
    )
    weights = fit_svm(features, values, examples["sign"].to_numpy())
    return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})


def _group_by_family(
    languages: list[str], families: Mapping[str, str]
) -> list[list[str]]:
    """Group languages by family. Unlisted ones form small families to limit the number of classifiers."""
    language_to_family = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    unlisted = [
        language for language in languages if language not in language_to_family
    ]
    language_to_family |= {
        language: i // MAX_UNLISTED_FAMILY_SIZE for i, language in enumerate(unlisted)
    }
    languages_by_family = {}
    for language in languages:
        languages_by_family.setdefault(language_to_family[language], []).append(
            language
        )
    return list(languages_by_family.values())


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    per_language: int = SAMPLE_PER_LANGUAGE,
    sample_texts: int = SAMPLE_TEXTS,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no language or no letters.

    Every language is trained on at most ``per_language`` distinct texts, sampled by hash. If the total
    could exceed ``sample_texts``, that budget is split evenly, with at least one text per language.
    Each full text is augmented with three short fragments so the model also handles short inputs. A
    family gets the same sample size as a single language. Other columns are ignored.

    The model takes 128 KiB for each pair of families and each pair of languages within a family.
    """
    spark = labelled_df.sparkSession
    labelled_df = labelled_df.select(
        F.col("lang").cast("string"), _text_if_has_letters().alias("text")
    ).dropna()
    counts = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("n_texts")
    )
    counts = dict(counts.collect())
    per_language = min(per_language, max(sample_texts // max(len(counts), 1), 1))
    groups = _group_by_family(sorted(counts), families)
    class_pairs = list(combinations(map(tuple, groups), 2))
    class_pairs += [
        ((positive,), (negative,))
        for members in groups
        for positive, negative in combinations(members, 2)
    ]

    fractions = [
        (language, 1.2 * per_language / max(n_texts, 1))
        for language, n_texts in counts.items()
    ]
    candidates_df = labelled_df.join(
        F.broadcast(create_local_df(spark, fractions, "lang STRING, share DOUBLE")),
        "lang",
    )
    candidates_df = (
        candidates_df.filter(in_sample(F.col("text"), F.col("share")))
        .select("lang", "text")
        .distinct()
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    )
    sample_df = candidates_df.withColumn("place", sample_rank).filter(
        F.col("place") <= per_language
    )
    start = F.pmod(F.hash("text"), F.size("words")) + 1
    fragments = [
        F.array_join(F.slice("words", start, n_words), " ")
        for n_words in _FRAGMENT_WORDS
    ]
    augmented_df = (
        sample_df.withColumn("words", F.split("text", r"\s+"))
        .select(
            "lang",
            "place",
            F.explode(F.array_distinct(F.array("text", *fragments))).alias("text"),
        )
        .withColumn("order", F.xxhash64("text"))
    )
    schema = "features ARRAY<INT>, values ARRAY<FLOAT>"
    examples = with_kernel_columns(
        augmented_df, [F.col("text")], lambda: _build_training_examples, schema, 1 << 19
    ).drop("text")

    assignments = [
        (language, pair_id, label, -(-per_language // len(class_languages)))
        for pair_id, class_pair in enumerate(class_pairs)
        for class_languages, label in zip(class_pair, (1, -1))
        for language in class_languages
    ]
    assignments = create_local_df(
        spark, assignments, "lang STRING, duel INT, sign INT, quota INT"
    )
    training_df = examples.join(F.broadcast(assignments), "lang").filter(
        "place <= quota"
    )
    classifiers = (
        training_df.groupBy("duel")
        .applyInArrow(_fit_pairwise_classifier, "duel INT, weights BINARY")
        .collect()
    )
    return LanguageModel(
        groups,
        {
            class_pairs[pair_id]: np.frombuffer(weights, np.float32)
            for pair_id, weights in classifiers
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to ``docs``, based only on the full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has
    no languages. Exact ties go to the language that sorts first. Rows are classified independently,
    so duplicate rows, null IDs and an empty table pass through. Existing ``lang_pred`` and ``score``
    columns are overwritten, and all other columns are preserved.
    """
    return with_kernel_columns(
        docs,
        [_text_if_has_letters()],
        lambda: model,
        "lang_pred STRING, score DOUBLE",
        1 << 18,
    )
