"""Score document quality from text and site-level priors using hierarchical empirical Bayes.

A classifier computes each text's evidence, a log likelihood ratio. The predicted probabilities of all
documents are summed per path and per host. Host rates are shrunk toward the global rate and path rates
toward their host's rate, with more shrinkage for smaller groups. The prior weight is estimated from the
between-group variance. A document's prior is the leave-one-out rate of its path.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import records
from stockwright.llm.batches import with_kernel_columns, sanitize_utf8
from stockwright.llm.documents import ROW_KEY, wrap_rows, unwrap_rows, with_row_key
from stockwright.llm.text_classifier import (
    TextClassifier,
    fit_classifier,
    extract_text_features,
)
from stockwright.llm.workspace import Workspace, filter_by_keys, workspace
from stockwright.operators.joins import lookup_join

MAX_LABELLED = 20_000

# The labels to score, each mapped to the value required to keep a document.
DESIRED_LABEL_VALUES = {"quality": True, "toxic": False}

_MAX_PRIOR_WEIGHT = (
    1e15  # Pseudo-count, in documents, used when groups differ only by sampling noise
)
_MIN_RATE = 1e-3


def _with_host_and_path(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct and add its row key, ``host`` and ``path``."""
    source = F.col("source").cast("string")
    url_host = F.lower(F.try_parse_url(source, F.lit("HOST")))
    top_level_dir = F.regexp_extract(
        F.try_parse_url(source, F.lit("PATH")), "^/([^/]*)/", 1
    )
    path = F.when(url_host.isNull(), F.col("lang").cast("string")).otherwise(
        top_level_dir
    )
    host = F.coalesce(url_host, source, F.lit(""))
    site_columns = host.alias("host"), F.coalesce(path, F.lit("")).alias("path")
    return with_row_key(
        wrap_rows(docs, "doc_id", "text", *site_columns), "text", "host", "path"
    )


def _has_words() -> Column:
    return F.coalesce(F.btrim("text", F.lit(" \t\n\v\f\r")) != "", F.lit(False))


def _fit_classifiers(
    texts: DataFrame,
    labels: DataFrame,
    label_names: list[str],
    max_labelled: int,
    work: Workspace,
):
    """Fit one classifier per label on at most ``max_labelled`` labeled documents, sampled by id hash."""
    labels_by_doc = labels.join(texts.select("doc_id"), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    majority_votes = [
        (F.nullif(F.avg(F.col(name).cast("int")), F.lit(0.5)) > 0.5).alias(name)
        for name in label_names
    ]
    sampled_labels = (
        labels_by_doc.agg(*majority_votes)
        .dropna("all", subset=label_names)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    sample = (
        texts.filter(_has_words())
        .select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = sample.groupBy("doc_id", *label_names).agg(
        F.min("text").alias("text"), F.max("text").alias("last")
    )
    sample = sample.filter("text = last").groupBy("text")
    sample = work.step(
        sample.agg(*(F.min_by(name, "doc_id").alias(name) for name in label_names))
    )
    return [
        fit_classifier(sample.select("text", F.col(name).alias("label")).dropna())
        for name in label_names
    ]


def _with_classifier_scores(
    texts: DataFrame, label_names: list[str], classifiers: list[TextClassifier]
) -> DataFrame:
    def score_batch(texts: pa.Array) -> pa.StructArray:
        feature_matrices = extract_text_features(
            texts, [classifier.cues for classifier in classifiers]
        )
        log_ratios = (
            c.trees.log_odds(matrix) - c.trees.base
            for c, matrix in zip(classifiers, feature_matrices)
        )
        return records(
            **{
                f"{name}_evidence": log_ratio
                for name, log_ratio in zip(label_names, log_ratios)
            }
        )

    schema = ", ".join(f"{name}_evidence DOUBLE" for name in label_names)
    return with_kernel_columns(
        texts, [F.col("text")], lambda: score_batch, schema, slice_bytes=1 << 20
    )


def _estimate_prior_weight(
    groups: DataFrame, parent_keys: list[str], within_variance: float
) -> float:
    """Estimate the weight, in documents, of a parent's rate as the prior for its ``groups`` (n, total).

    Uses the method of moments: the within-group variance divided by the between-group variance in
    excess of sampling noise.
    """
    parent_stats = groups.groupBy(*parent_keys).agg(
        F.expr("sum(total * total / n) - pow(sum(total), 2) / sum(n) AS spread"),
        F.expr("count(*) - 1 AS freedom"),
        F.expr("sum(n) - sum(n * n) / sum(n) AS exposure"),
    )
    excess_expr = F.sum("spread") - within_variance * F.sum("freedom")
    excess_sum_squares, exposure = parent_stats.agg(
        excess_expr, F.sum("exposure")
    ).first()
    if not excess_sum_squares or excess_sum_squares < 1e-9:
        return _MAX_PRIOR_WEIGHT
    return min(
        max(within_variance * exposure / excess_sum_squares, 1.0), _MAX_PRIOR_WEIGHT
    )


def with_site_priors(
    df: DataFrame, probability: Column, default_rate: float, work: Workspace
) -> DataFrame:
    """Add ``host_rate`` and ``path_rate``, the leave-one-out posterior means of ``probability``.

    Rows with a null probability do not contribute. If all are null, ``default_rate`` is the global rate.
    """
    df = df.withColumn("chance", probability)
    path_stats = work.step(
        df.dropna(subset="chance")
        .groupBy("host", "path")
        .agg(
            F.expr("double(count(*)) n"),
            F.expr("sum(chance) total"),
            F.expr("var_pop(chance) variance"),
        )
    )
    within_variance = path_stats.agg(
        F.expr("try_divide(sum(n * variance), sum(n - 1))")
    ).first()[0]
    within_variance = (
        default_rate * (1 - default_rate)
        if within_variance is None
        else within_variance
    )
    path_weight = _estimate_prior_weight(path_stats, ["host"], within_variance)

    def downweight(n: Column, value: Column) -> Column:
        """Scale down a path's contribution, since even a large path is only one sample of its host's rate."""
        return value * path_weight / (n + path_weight)

    n, total = F.col("n"), F.col("total")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(downweight(n, n)).alias("n"), F.sum(downweight(n, total)).alias("total")
    )
    host_weight = _estimate_prior_weight(host_stats, [], within_variance)
    global_rate = host_stats.agg(
        F.sum(total / (n + host_weight)) / F.sum(n / (n + host_weight))
    ).first()[0]
    global_rate = default_rate if global_rate is None else global_rate

    joined = lookup_join(df, path_stats.drop("variance"), ["host", "path"])
    joined = lookup_join(
        joined, host_stats.toDF("host", "host_n", "host_total"), ["host"]
    )
    joined = joined.fillna(0, ["n", "total", "host_n", "host_total"])
    other_n = n - F.isnotnull("chance").cast("int")
    other_total = total - F.coalesce("chance", F.lit(0))
    host_n = F.col("host_n") - downweight(n, n) + downweight(other_n, other_n)
    host_total = (
        F.col("host_total") - downweight(n, total) + downweight(other_n, other_total)
    )
    host_rate = (host_total + host_weight * global_rate) / (host_n + host_weight)
    path_rate = (other_total + path_weight * host_rate) / (other_n + path_weight)
    return joined.select(
        *df.drop("chance").columns,
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _score_documents(
    docs: DataFrame,
    labels: DataFrame,
    work: Workspace,
    desired_values: Mapping[str, bool],
    max_labelled: int,
):
    label_names = list(desired_values)
    texts = (
        _with_host_and_path(docs).drop("original").withColumn("text", sanitize_utf8())
    )
    classifiers = _fit_classifiers(texts, labels, label_names, max_labelled, work)
    scored = _with_classifier_scores(
        texts.withColumn("has_words", _has_words()), label_names, classifiers
    ).drop("text")
    scored = work.step(scored)
    keep = F.col("has_words")
    for name, (_, trees) in zip(label_names, classifiers):
        evidence = F.when(F.col("has_words"), F.col(f"{name}_evidence"))
        scored = with_site_priors(
            scored, _sigmoid(evidence + trees.base), trees.base_rate, work
        )
        prior = F.least(F.greatest("path_rate", F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
        score = _sigmoid(evidence + F.log(prior / (1 - prior)))
        rate_renames = {rate: f"{name}_{rate}" for rate in ("host_rate", "path_rate")}
        scored = scored.withColumns(
            {f"{name}_evidence": evidence, f"{name}_score": score}
        )
        scored = work.step(scored.withColumnsRenamed(rate_renames))
        keep &= F.expr(f"{name}_score {'>=' if desired_values[name] else '<='} 0.5")
    return scored.withColumn("keep", keep).drop("has_words")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    desired_values: Mapping[str, bool] = DESIRED_LABEL_VALUES,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text, source, lang), returning doc_id, host, path, scores and ``keep``.

    ``labels`` has doc_id and a 0/1 column for each label in ``desired_values``. For each label, the result
    has the text's ``_evidence``, the ``_host_rate`` and ``_path_rate``, and ``_score``, the posterior
    probability of a 1. A document is kept unless the undesired value of any label is more likely.
    Classifiers are fitted on at most ``max_labelled`` documents; rates are computed over all documents.

    If ``source`` is a URL, host and path are its host and top-level directory. Otherwise ``source`` is
    the host and ``lang`` is the path. A null host or path is treated as an empty string.

    Null or blank texts get null evidence and scores, and are not kept. Texts are never truncated. Every
    row gets a result and contributes to its site's rates, including duplicates and rows with a null id.
    Multiple labels for one id are resolved by majority vote. Null labels, ties and labels of ids with
    several distinct texts are ignored. With no labels, every score is 0.5, which keeps the document.
    Other columns are ignored, and empty input returns no rows.
    """
    with workspace(docs.sparkSession, "quality") as work:
        return work.result(
            _score_documents(docs, labels, work, desired_values, max_labelled).drop(
                *ROW_KEY
            )
        )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    desired_values: Mapping[str, bool] = DESIRED_LABEL_VALUES,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` keeps, preserving all columns."""
    with workspace(docs.sparkSession, "quality") as work:
        scored = _score_documents(docs, labels, work, desired_values, max_labelled)
        rejected_keys = work.result(
            scored.filter("NOT keep").select(*ROW_KEY).distinct()
        )
    return unwrap_rows(
        filter_by_keys(_with_host_and_path(docs), rejected_keys, "left_anti")
    )
