"""Exact detection of values more than k sample standard deviations from their group's mean.

Stock moves in round quantities, so values at exactly k deviations are common, and floating-point
error would classify them arbitrarily. All checks here use integer arithmetic instead: the
``value`` column holds an integer, such as a quantity in hundredths.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.frames import (
    with_columns,
    with_columns_once,
    union_by_name,
    aggregate_by,
)
from stockwright.operators.joins import lookup_join
from stockwright.sinks.scratch import create_scratch_store
from stockwright.sinks.store import Store

# A group with more distinct values than this (a few MB) is never collected into a single task.
MAX_VALUES_PER_TASK = 250_000

_INTEGER_DECIMAL_TYPE = "DECIMAL(38, 0)"
_CLIPPED_SCHEMA = (
    "rounds INT, kept BIGINT, kept_sum DECIMAL(38, 0), least BIGINT, greatest BIGINT"
)


def moment_aggregates(weight_col: str | None = None) -> dict[str, str]:
    """Return the aggregates for :func:`with_outlier_bounds`; ``weight_col`` holds value frequencies."""
    term = "CAST(value AS DECIMAL(18, 0))" + (f" * {weight_col}" if weight_col else "")
    return {
        "n": f"sum({weight_col})" if weight_col else "count(*)",
        "value_sum": f"sum({term})",
        "square_sum": f"sum({term} * value)",
    }


def can_have_outliers(k: Fraction) -> str:
    """Build a predicate for groups large enough to contain an outlier.

    Among n values, no absolute z-score can exceed (n - 1) / sqrt(n).
    """
    return f"n >= {next(n for n in count(2) if Fraction((n - 1) ** 2, n) > k * k)}"


def _is_outlier(offset: str, k: Fraction) -> str:
    """Build the outlier predicate for ``_centre + offset``, arranged to stay exact in 38 digits.

    With d the offset, r the sum of the group's offsets and Q their sum of squares, the value is an
    outlier if (n-1)(nd - r)^2 > k^2 n(nQ - r^2). This rearranges to n^2 A > B, with A and B defined
    below. B always fits, so when n^2 A overflows, the sign of A determines the result.
    """
    p, q = k.numerator**2, k.denominator**2
    a = f"({q} * ((_n - 1) * {offset} - 2 * _r) * {offset} - {p} * _squares)"
    b = f"(({q} - {p + q} * _n) * _r - {2 * q} * _n * {offset}) * _r"
    return f"coalesce(try_multiply(_n * _n, {a}) > {b}, {a} > 0)"


def with_outlier_bounds(group_stats: DataFrame, k: Fraction) -> DataFrame:
    """Add ``mean``, ``std_dev`` and the inclusive non-outlier bounds ``lowest`` and ``highest``.

    ``group_stats`` holds the :func:`moment_aggregates` of groups of two or more values. Each bound
    is estimated in floating point, rounded to the nearest integer and corrected with the exact
    predicate, so checking a row afterwards takes just two integer comparisons.
    """
    centred = group_stats.selectExpr(
        "*",
        f"CAST(n AS {_INTEGER_DECIMAL_TYPE}) AS _n",
        "value_sum DIV n AS _centre",
        "value_sum - _n * _centre AS _r",
        "square_sum - (value_sum + _r) * _centre AS _squares",
        "double(_r) / n AS _fraction",
        "sqrt(greatest(try_divide(double(_squares) - _fraction * _r, n - 1), 0)) AS std_dev",
        f"bigint(rint(_fraction - {float(k)}D * std_dev)) AS _low",
        f"bigint(rint(_fraction + {float(k)}D * std_dev)) AS _high",
    )
    with_bounds = with_columns_once(
        centred,
        lowest=f"_centre + _low + int(_n * _low < _r AND {_is_outlier('_low', k)})",
        highest=f"_centre + _high - int(_n * _high > _r AND {_is_outlier('_high', k)})",
    )
    mean_expr = "double(value_sum) / n AS mean"
    return with_bounds.selectExpr(
        *group_stats.columns, mean_expr, "std_dev", "lowest", "highest"
    )


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    k: Fraction,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Iteratively remove each group's outliers until none remain.

    Returns the keys, the group's ``size``, the number of iterations that removed values (``rounds``),
    and the count (``kept``), ``kept_sum``, ``least`` and ``greatest`` of the remaining values.

    Rows are first counted per value. A group with up to ``max_values`` distinct values then runs
    all its iterations in one task; a larger one uses Spark aggregations while it exceeds that limit.
    """
    if k < 1:
        raise ValueError(
            "Clipping at less than one deviation can remove every value of a group"
        )
    scratch = create_scratch_store(df.sparkSession, "clipping")
    counts = scratch.write(
        "counts", aggregate_by(df, [*keys, "value"], weight="count(*)")
    )
    cardinalities = aggregate_by(counts, keys, width="count(*)")
    large_groups = cardinalities.filter(f"width > {max_values}").drop("width")
    if large_groups.isEmpty():
        return _clip_small_groups(counts, keys, k)
    small_group_counts = lookup_join(counts, large_groups, keys, "left_anti")
    large_group_counts = scratch.write(
        "wide_counts", lookup_join(counts, large_groups, keys, "left_semi")
    )
    return _clip_small_groups(small_group_counts, keys, k).unionByName(
        _clip_large_groups(large_group_counts, keys, k, max_values, scratch)
    )


def _clip_small_groups(
    counts: DataFrame, keys: Sequence[str], k: Fraction
) -> DataFrame:
    p, q = k.numerator**2, k.denominator**2

    # Nested so that it is pickled by value and executors do not need this package installed.
    def clip_histogram(values, weights):
        values, weights = list(map(int, values)), list(map(int, weights))
        n = sum(weights)
        value_sum = sum(v * w for v, w in zip(values, weights))
        square_sum = sum(v * v * w for v, w in zip(values, weights))
        low, high = 0, len(values) - 1
        for iteration in count():
            threshold = p * n * (n * square_sum - value_sum * value_sum)
            prev_low, prev_high = low, high
            while (
                low <= high
                and q * (n - 1) * (n * values[low] - value_sum) ** 2 > threshold
            ):
                low += 1
            while (
                low <= high
                and q * (n - 1) * (n * values[high] - value_sum) ** 2 > threshold
            ):
                high -= 1
            if (low, high) == (prev_low, prev_high):
                return iteration, n, str(value_sum), values[low], values[high]
            for i in (*range(prev_low, low), *range(high + 1, prev_high + 1)):
                n -= weights[i]
                value_sum -= values[i] * weights[i]
                square_sum -= values[i] ** 2 * weights[i]

    histograms = aggregate_by(
        counts,
        keys,
        n="sum(weight)",
        bins="sort_array(collect_list(struct(value, weight)))",
    )
    udf_schema = (
        "rounds INT, kept BIGINT, kept_sum STRING, least BIGINT, greatest BIGINT"
    )
    clip_udf = F.udf(clip_histogram, udf_schema, useArrow=True)
    clipped_col = clip_udf("bins.value", "bins.weight").cast(
        f"STRUCT<{_CLIPPED_SCHEMA}>"
    )
    sum_expr = f"aggregate(bins, CAST(0 AS {_INTEGER_DECIMAL_TYPE}), (so_far, bin) -> so_far + bin.value * bin.weight)"
    min_max_exprs = "bins[0].value, element_at(bins, -1).value"
    unclipped_expr = (
        f"CAST((0, n, {sum_expr}, {min_max_exprs}) AS STRUCT<{_CLIPPED_SCHEMA}>)"
    )
    # Most groups are too small to contain an outlier and can skip the Python UDF.
    results = [
        histograms.filter(can_have_outliers(k)).withColumn("clipped", clipped_col),
        with_columns(
            histograms.filter(f"NOT ({can_have_outliers(k)})"), clipped=unclipped_expr
        ),
    ]
    return union_by_name(results).selectExpr(*keys, "n AS size", "clipped.*")


def _clip_large_groups(
    counts: DataFrame, keys: Sequence[str], k: Fraction, max_values: int, scratch: Store
) -> DataFrame:
    """Clip with one aggregation per iteration until each group converges or fits in one task."""

    def filter_counts_to_bounds(
        groups: DataFrame, low_expr: str, high_expr: str
    ) -> DataFrame:
        bounds = groups.selectExpr(*keys, f"{low_expr} AS low", f"{high_expr} AS high")
        return lookup_join(counts, bounds, keys, "inner").filter(
            "value BETWEEN low AND high"
        )

    range_aggs = {"width": "count(*)", "least": "min(value)", "greatest": "max(value)"}
    needs_iteration = f"NOT settled AND width > {max_values}"
    remaining, states = counts, []
    for iteration in count():
        state = with_columns(
            with_outlier_bounds(
                aggregate_by(
                    remaining, keys, **range_aggs, **moment_aggregates("weight")
                ),
                k,
            ),
            rounds=str(iteration),
            settled="n = 1 OR least >= lowest AND greatest <= highest",
        )
        state, metrics = scratch.write_measured(
            f"pass_{iteration}", state, more=f"bool_or({needs_iteration})"
        )
        states.append(state)
        if not metrics["more"]:
            break
        remaining = filter_counts_to_bounds(
            state.filter(needs_iteration),
            "greatest(least, lowest)",
            "least(greatest, highest)",
        )

    final_states = scratch.write(
        "ended", union_by_name(states).filter(f"NOT ({needs_iteration})")
    )
    converged = with_columns(
        final_states.filter("settled"), kept="n", kept_sum="value_sum"
    )
    small_groups = final_states.filter("NOT settled")
    small_results = _clip_small_groups(
        filter_counts_to_bounds(small_groups, "least", "greatest"), keys, k
    ).join(small_groups.selectExpr(*keys, "rounds AS earlier_rounds"), list(keys))
    clipped = union_by_name(
        [converged, with_columns(small_results, rounds="earlier_rounds + rounds")]
    ).drop("size")
    return clipped.join(
        states[0].selectExpr(*keys, "n AS size"), list(keys)
    ).selectExpr(*keys, "size", "rounds", "kept", "kept_sum", "least", "greatest")
