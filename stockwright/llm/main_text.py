"""Main text extraction from web pages using boosted trees over DOM nodes.

Two models estimate each node's probability of being boilerplate, content, or a content wrapper.
Labels are then decoded jointly for the whole page, so each node is consistent with its ancestors.
Training examples are generated on the executors from a bounded sample, and extraction needs no shuffle.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import records
from stockwright.llm.batches import with_kernel_columns, flat_map, sanitize_utf8
from stockwright.llm.boosting import BoostedTrees, fit_trees
from stockwright.llm.documents import in_sample
from stockwright.llm.dom import DomForest
from stockwright.llm.dom_features import (
    BOILERPLATE,
    CONTENT,
    NodeArrays,
    decode,
    extract_node_features,
)
from stockwright.llm.page_layouts import (
    SyntheticLayout,
    label_nodes_by_landmark,
    label_synthetic_nodes,
)
from stockwright.llm.workspace import workspace

SAMPLE_PAGES = 300
NUM_SYNTHETIC_LAYOUTS = 3000
NODES_PER_PAGE = 25


def _build_training_examples(
    n_layouts: int, pages: pa.Array, seeds: pa.Array
) -> pa.StructArray:
    """Return features and labels for non-empty nodes sampled from each page and its synthetic layouts."""
    examples = []

    def add_examples(nodes: NodeArrays, labels: np.ndarray, seed: int) -> None:
        # Bias the sample towards shallow nodes, since deep nodes are numerous and very similar.
        sort_key = np.random.default_rng(seed).random(len(labels)) * (nodes.depth + 1)
        indices = np.lexsort([sort_key, nodes.page])
        indices = indices[np.arange(len(indices)) - nodes.root < NODES_PER_PAGE]
        indices = indices[nodes.below(nodes.own_chars)[indices] > 0]
        matrix = extract_node_features(nodes)[indices]
        features = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
        examples.append(records(features=features, role=labels[indices]))

    for html, seed in zip(pages.to_pylist(), np.abs(seeds.to_numpy() // 2).tolist()):
        nodes = NodeArrays(DomForest([html]))
        if (labels := label_nodes_by_landmark(nodes)) is not None:
            add_examples(nodes, labels, seed)
        lengths = np.minimum(
            nodes.own_chars[nodes.own_chars > nodes.link_chars], 5000
        ).tolist()
        forest = DomForest(
            [SyntheticLayout(lengths, seed + n).page() for n in range(n_layouts)]
        )
        nodes = NodeArrays(forest)
        add_examples(nodes, label_synthetic_nodes(forest, nodes), seed)
    return pa.concat_arrays(examples)


class MainTextExtractor(NamedTuple):
    boilerplate: BoostedTrees
    content: BoostedTrees  # conditional on the node not being boilerplate

    def __call__(self, pages: pa.Array) -> pa.StructArray:
        forest = DomForest(pages.to_pylist())
        nodes = NodeArrays(forest)
        features = extract_node_features(nodes)
        boilerplate_logits = self.boilerplate.log_odds(features)
        content_logits = self.content.log_odds(features)
        costs = [
            np.logaddexp(0, boilerplate_logits) + np.logaddexp(0, x)
            for x in (content_logits, -content_logits)
        ]
        log_probs = -np.column_stack([*costs, np.logaddexp(0, -boilerplate_logits)])
        log_probs[nodes.below(nodes.own_chars) == 0] = 0
        is_content = [*(decode(nodes, log_probs) == CONTENT).tolist(), True]
        texts = (
            "".join([text for node, text in runs if is_content[node]])
            for runs in forest.runs
        )
        return records(
            text=pa.array([" ".join(text.split()) for text in texts], pa.string())
        )


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    layouts: int = NUM_SYNTHETIC_LAYOUTS,
) -> MainTextExtractor:
    """Train on the ``html`` of at most ``sample_pages`` pages and about ``layouts`` synthetic layouts.

    Each page or layout yields at most ``NODES_PER_PAGE`` examples. See ``page_layouts`` for labelling.
    """
    with workspace(pages.sparkSession, "main-text") as work:
        fraction = 2 * sample_pages / max(pages.count(), 1)
        candidates = pages.select(
            sanitize_utf8("html").alias("html"), F.xxhash64("html").alias("seed")
        )
        # Add an empty page so synthetic layouts are generated even if no pages are sampled.
        empty_page = pages.sparkSession.range(1).selectExpr("'' AS html", "id AS seed")
        candidates = (
            candidates.filter(in_sample(F.col("seed"), fraction))
            .union(empty_page)
            .distinct()
        )
        sample = work.step(candidates.orderBy("seed").limit(sample_pages))
        make_examples = partial(_build_training_examples, -(-layouts // sample.count()))
        examples = flat_map(
            sample.repartition(8), make_examples, "features ARRAY<FLOAT>, role BIGINT"
        )
        table = (
            examples.withColumn("order", F.xxhash64("features", "role"))
            .toArrow()
            .sort_by("order")
        )
    features = pc.list_flatten(table["features"]).to_numpy().reshape(len(table), -1)
    labels = table["role"].to_numpy()
    non_boilerplate = labels != BOILERPLATE
    fit = partial(fit_trees, n_trees=50, depth=5, rows_per_tree=8000)
    return MainTextExtractor(
        fit(features, ~non_boilerplate),
        fit(features[non_boilerplate], labels[non_boilerplate] == CONTENT),
    )


def extract_main_text(pages: DataFrame, extractor: MainTextExtractor) -> DataFrame:
    """Add a ``text`` column with the main content of the full ``html``, excluding boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order
    with a single space. Null, empty and boilerplate-only pages produce an empty string. Pages are parsed
    in full regardless of length, depth or malformed markup. Rows are processed independently, so
    duplicate rows, null ids and empty input are supported. An existing ``text`` column is replaced, and
    all other columns are preserved.
    """
    return with_kernel_columns(
        pages,
        [sanitize_utf8("html")],
        lambda: extractor,
        "text STRING",
        slice_bytes=1 << 20,
    )
