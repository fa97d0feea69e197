"""Estimate the probability that a delivery misses its promised date.

The model is additive in log-odds: the overall late rate, a vendor effect, and an effect for how
far the promised lead time deviates from that vendor's average. Each effect is a late rate smoothed
towards the overall rate with prior pseudo-counts, so a vendor with little history has a small
effect and an unseen vendor has none. Training takes a few aggregations and is not iterative.
"""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.extracts.purchase_documents import IS_PLAUSIBLE_LEAD_TIME
from stockwright.functions.sql import literal
from stockwright.operators.frames import with_columns, project, aggregate_by
from stockwright.operators.joins import lookup_join
from stockwright.sinks.scratch import checkpoint

VENDOR_PRIOR_RECEIPTS = 7
PROMISE_PRIOR_RECEIPTS = 50

# Bucket the promised lead time relative to the vendor's average, in steps of about 20%. There are
# at most seven buckets, so their effects can be broadcast.
_PROMISE_DEVIATION_BUCKET = (
    "int(greatest(least(round(5 * (log_promise - usual_log_promise)), 3), -3))"
)


def build_labeled_examples(receipts: DataFrame) -> DataFrame:
    """Return one labeled row per received item that has a promised date.

    An item is late if it missed the promised date of any order version. Labels use only plausible
    lead times. Features use all order versions, because filtering on plausibility would leak the
    receipt date.
    """
    items = aggregate_by(
        receipts.filter("item_no != '' AND promised_date IS NOT NULL"),
        ["company", "receipt_no", "item_no"],
        receipt_date=f"max(if({IS_PLAUSIBLE_LEAD_TIME}, receipt_date, NULL))",
        is_late=f"bool_or({IS_PLAUSIBLE_LEAD_TIME} AND NOT on_time)",
        vendor_no="max(nullif(vendor_no, ''))",
        log_promise="log1p(min(promised_days))",
    )
    return items.filter("receipt_date IS NOT NULL")


def _log_odds_expr(probability: str) -> str:
    return f"ln(({probability}) / (1 - ({probability})))"


def _smoothed_effect_expr(base_rate: float, prior_receipts: int) -> str:
    smoothed_rate = (
        f"(sum(late) + {prior_receipts * base_rate}D) / (count(*) + {prior_receipts})"
    )
    return f"{_log_odds_expr(smoothed_rate)} - {_log_odds_expr(f'{base_rate}D')}"


class LatenessModel:
    """Late-delivery model trained on :func:`build_labeled_examples`; its effect tables stay distributed."""

    def __init__(self, training_df: DataFrame):
        # Items on a receipt are delivered together, so each receipt counts as one observation.
        receipts = aggregate_by(
            training_df,
            ["company", "receipt_no", "vendor_no"],
            late="avg(int(is_late))",
            log_promise="avg(log_promise)",
        )
        smoothed_rate = "double(coalesce(sum(late), 0) + 1) / (count(*) + 2)"
        self.base_share = aggregate_by(receipts, [], share=smoothed_rate).first().share
        self.vendors = aggregate_by(
            receipts.filter("vendor_no IS NOT NULL"),
            ["vendor_no"],
            vendor_effect=_smoothed_effect_expr(self.base_share, VENDOR_PRIOR_RECEIPTS),
            usual_log_promise="avg(log_promise)",
        )
        self.promises = aggregate_by(
            lookup_join(receipts, self.vendors, ["vendor_no"], "inner"),
            [f"{_PROMISE_DEVIATION_BUCKET} AS tightness"],
            promise_effect=_smoothed_effect_expr(
                self.base_share, PROMISE_PRIOR_RECEIPTS
            ),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``late_probability``, using only ``vendor_no`` and ``log_promise``."""
        features = with_columns(
            lookup_join(orders, self.vendors, ["vendor_no"]),
            tightness=f"if(log_promise - usual_log_promise IS NULL, NULL, {_PROMISE_DEVIATION_BUCKET})",
        )
        log_odds = f"""{_log_odds_expr(f"{self.base_share}D")}
            + coalesce(vendor_effect, 0) + coalesce(promise_effect, 0)"""
        return project(
            features.join(self.promises.hint("broadcast"), "tightness", "left"),
            f"{', '.join(orders.columns)}, 1 / (1 + exp(-({log_odds}))) AS late_probability",
        )


def backtest(receipts: DataFrame, cutoff: date) -> DataFrame:
    """Train on receipts before ``cutoff`` and return scores and actual labels for the rest."""
    labeled = checkpoint(build_labeled_examples(receipts))
    is_before_cutoff = f"receipt_date < {literal(cutoff)}"
    scored = LatenessModel(labeled.filter(is_before_cutoff)).score(
        labeled.filter(f"NOT {is_before_cutoff}")
    )
    return scored.drop("vendor_no", "log_promise")


def score_open_orders(
    receipts: DataFrame, order_lines: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the late probability of each outstanding order line that has a promised date.

    Lines that are already overdue get a probability of 1.
    """
    training_df = build_labeled_examples(receipts).filter(
        f"receipt_date <= {literal(as_of)}"
    )
    outstanding = project(
        order_lines.filter("outstanding_quantity > 0 AND promised_date IS NOT NULL"),
        """company, po_no, occurrence, version_no, line_no, vendor_no, item_no, promised_date, is_late,
        double(outstanding_quantity * unit_cost) AS outstanding_value,
        log1p(datediff(promised_date, order_date)) AS log_promise""",
    )
    scored = LatenessModel(checkpoint(training_df)).score(outstanding)
    return with_columns(
        scored, late_probability="if(is_late, 1, late_probability)"
    ).drop("log_promise")
