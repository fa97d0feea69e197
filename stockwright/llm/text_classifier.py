"""Document-level component of the quality model, which predicts a label from the text alone.

Boosted trees combine style features, such as repetition and character class ratios, with keyword
features. Keywords are word stems associated with the label's minority class.
"""

import string
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import (
    value_counts,
    build_list_array,
    offsets_to_parent_indices,
    records,
    scramble,
    sum_lists,
)
from stockwright.llm.batches import with_kernel_columns
from stockwright.llm.boosting import BoostedTrees, fit_trees
from stockwright.llm.words import ALPHANUMERIC, Words, split_words, texts_to_buffer

MAX_KEYWORDS = 500

_STEM_BYTES = (4, 6, 8)
_STEM_BITS = 40
_MIN_KEYWORD_SIGNIFICANCE = (
    14  # negative log p-value of a stem's association with the label
)
_MIN_KEYWORD_LOG_ODDS = 3
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "|#$%&*<>=^~{}[]_\\",
    "\n",
    " ",
)
_CLASS_OF_BYTE = bytes(
    next(
        (n for n, members in enumerate(_CHARACTER_CLASSES, 1) if chr(byte) in members),
        0,
    )
    for byte in range(256)
)


class Keywords(NamedTuple):
    stems: pa.Array
    weights: np.ndarray


def _hash_stems(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word, with a hash of its prefix at each length in ``_STEM_BYTES``."""
    data, offsets = texts_to_buffer(vocabulary)
    prefixes = sliding_window_view(np.frombuffer(data + bytes(8), np.uint8), 8)[
        offsets[:-1]
    ].view("<u8")
    unused_bits = 64 - 8 * np.minimum(np.diff(offsets)[:, None], _STEM_BYTES)
    return (
        scramble(prefixes << unused_bits.astype(np.uint64)) >> 64 - _STEM_BITS
    ).astype(np.int64)


def _deduplicate_per_text(
    words: Words, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word's ``values`` and return distinct (text index, value) pairs, skipping negatives."""
    has_value = (values >= 0).any(axis=1)[words.codes]
    word_values = values[words.codes[has_value]]
    keys, _ = value_counts(
        (
            offsets_to_parent_indices(words.bounds)[has_value, None] << _STEM_BITS
            | word_values
        )[word_values >= 0]
    )
    return keys >> _STEM_BITS, keys & (1 << _STEM_BITS) - 1


def _extract_style_features(texts: pa.Array, words: Words) -> list[np.ndarray]:
    data, offsets = texts_to_buffer(texts)
    n_texts = len(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    classes = np.repeat(np.arange(n_texts) * n_classes, np.diff(offsets))
    classes += np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
    class_counts = (
        np.bincount(classes, minlength=n_texts * n_classes)
        .reshape(n_texts, n_classes)
        .T
    )

    row = offsets_to_parent_indices(words.bounds)
    n_words = np.diff(words.bounds)
    lengths = words.ends - words.starts
    distinct_words, counts = value_counts(row << 32 | words.codes)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, distinct_words >> 32, counts)
    codes = words.codes.astype(np.uint64)
    bigrams = (
        scramble(codes[:-1] << np.uint64(32) | codes[1:]) >> np.uint64(24)
    ).astype(np.int64)
    distinct_bigrams, bigram_counts = value_counts(
        (row[1:] << 40 | bigrams)[row[1:] == row[:-1]]
    )
    word_stats = [
        sum_lists(lengths, words.bounds),
        sum_lists(lengths <= 3, words.bounds),
        np.bincount(distinct_words >> 32, counts - 1, n_texts),
        np.bincount(distinct_bigrams >> 40, bigram_counts - 1, n_texts),
        top_word_counts - (n_words > 0),
    ]
    return [
        np.log1p(n_words),
        *(class_counts / np.maximum(np.diff(offsets), 1)),
        *(word_stats / np.maximum(n_words, 1)),
    ]


def extract_text_features(
    texts: pa.Array, keyword_lists: list[Keywords]
) -> list[np.ndarray]:
    """Build one feature matrix per keyword list: style features plus total and maximum keyword weight."""
    words = split_words(texts, ALPHANUMERIC)
    style_features = _extract_style_features(texts, words)
    stems = _hash_stems(words.vocabulary)
    matrices = []
    for keywords in keyword_lists:
        stem_to_keyword = (
            pc.index_in(stems.ravel(), keywords.stems).fill_null(-1).to_numpy()
        )
        rows, keyword_ids = _deduplicate_per_text(
            words, stem_to_keyword.reshape(stems.shape)
        )
        weights = keywords.weights[keyword_ids]
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, rows, weights)
        columns = [
            *style_features,
            np.log1p(np.bincount(rows, weights, len(texts))),
            max_weights,
        ]
        matrices.append(np.column_stack(columns).astype(np.float32))
    return matrices


class TextClassifier(NamedTuple):
    cues: Keywords
    trees: BoostedTrees


def _list_stems(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, ALPHANUMERIC)
    rows, stems = _deduplicate_per_text(words, _hash_stems(words.vocabulary))
    return records(stems=build_list_array(rows, len(texts), stems))


def _select_keywords(sample: DataFrame) -> Keywords:
    """Select the stems significantly associated with the minority class, using the Chernoff bound."""
    n_true, n_texts = sample.agg(F.count_if("label"), F.count("*")).first()
    prior = (min(n_true, n_texts - n_true) + 0.5) / (n_texts + 1)
    stems = with_kernel_columns(
        sample, [F.col("text")], lambda: _list_stems, "stems ARRAY<BIGINT>"
    )
    counts = (
        stems.select(F.explode("stems").alias("stem"), "label")
        .groupBy("stem")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("label") == (2 * n_true < n_texts)).alias("hits"),
        )
        .withColumn("share", (F.col("hits") + prior) / (F.col("n") + 1))
    )
    keywords = counts.selectExpr(
        "stem",
        f"ln(share / (1 - share)) - {log(prior / (1 - prior))} AS weight",
        f"n * (share * ln(share / {prior}) + (1 - share) * ln((1 - share) / {1 - prior})) AS significance",
    ).filter(
        f"weight >= {_MIN_KEYWORD_LOG_ODDS} AND significance >= {_MIN_KEYWORD_SIGNIFICANCE}"
    )
    top_keywords = (
        keywords.orderBy(F.desc("significance"), "stem").limit(MAX_KEYWORDS).toArrow()
    )
    return Keywords(
        top_keywords["stem"].combine_chunks(), top_keywords["weight"].to_numpy()
    )


def fit_classifier(sample: DataFrame) -> TextClassifier:
    """Fit a classifier on a materialized, bounded-size sample with ``text`` and a boolean ``label``."""
    keywords = _select_keywords(sample)

    def featurize(texts: pa.Array) -> pa.StructArray:
        [matrix] = extract_text_features(texts, [keywords])
        return records(
            features=pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
        )

    features_df = with_kernel_columns(
        sample, [F.col("text")], lambda: featurize, "features ARRAY<FLOAT>"
    )
    table = (
        features_df.selectExpr("features", "label", "xxhash64(text) AS turn")
        .toArrow()
        .sort_by("turn")
    )
    matrix = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(len(table), -1 if len(table) else 0)
    )
    # Allow only clearly significant splits: scores fitted to noise would overwhelm the site priors.
    params = {"rate": 0.15, "min_gain": 1.5 * log(len(table) + 1), "feature_share": 0.5}
    trees = fit_trees(matrix, table["label"].to_numpy(), n_trees=100, depth=3, **params)
    return TextClassifier(keywords, trees)
