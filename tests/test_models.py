"""Tests that the lateness and demand models beat their baselines on held-out data without leakage."""

from datetime import date

import pytest
from stockwright.operators.frames import with_columns, create_local_df
from stockwright.functions.dates import add_months
from stockwright.planning.forecast import forecast_demand
from stockwright.planning.queries import demand_forecast, demand_outlook
from stockwright.purchasing.lateness import backtest
from stockwright.purchasing.queries import late_receipt_model, open_order_late_risk
from tests.support import (
    create_df,
    make_ledger_entry,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_lateness_model_beats_any_constant_baseline(spark, samples, size):
    scored = late_receipt_model(spark, str(samples / size)).toPandas()
    assert scored.late_probability.between(0, 1).all()
    assert (
        (scored.late_probability - scored.is_late) ** 2
    ).mean() < scored.is_late.var(ddof=0)


def test_lateness_model_learns_vendor_effects_without_label_leakage(spark):
    schema = """company STRING, receipt_no STRING, item_no STRING, vendor_no STRING,
        receipt_date DATE, promised_date DATE, promised_days INT, on_time BOOLEAN"""
    train_date = date(2024, 6, 1)
    cutoff = date(2025, 1, 1)
    history = [
        (
            "MAIN",
            f"{vendor}{n}",
            "A",
            vendor,
            train_date,
            train_date,
            10,
            vendor == "good",
        )
        for vendor in ("good", "bad")
        for n in range(20)
    ]

    def predict_probabilities(train_rows, receipt_date, on_time):
        vendors = ("good", "new", None, "bad")
        test_rows = [
            ("MAIN", f"R{i}", "A", v, receipt_date, cutoff, 10, on_time)
            for i, v in enumerate(vendors)
        ]
        scored_df = backtest(
            with_columns(
                create_local_df(spark, train_rows + test_rows, schema), actual_days="9"
            ),
            cutoff,
        )
        return [
            probability
            for _, probability in collect_sorted_rows(
                scored_df, "receipt_no late_probability"
            )
        ]

    p_good, p_new, p_missing, p_bad = probabilities = predict_probabilities(
        history, cutoff, True
    )
    assert p_good < 0.2 < p_new == p_missing < 0.8 < p_bad
    assert predict_probabilities(history, date(2025, 5, 5), False) == probabilities
    assert predict_probabilities([], cutoff, True) == [0.5] * 4


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_zero_and_naive_baselines(spark, samples, size):
    forecasts = demand_forecast(spark, str(samples / size)).toPandas()
    actual = forecasts.actual_qty.astype(float)
    naive = forecasts.naive_qty.astype(float)
    assert (forecasts.forecast_qty >= 0).all()
    assert ((actual - forecasts.forecast_qty) ** 2).sum() < (actual**2).sum()
    assert (actual - forecasts.forecast_qty).abs().sum() <= (actual - naive).abs().sum()


def test_forecast_uses_only_historical_data(spark):
    posting_dates = [
        f"{year}-{month:02}-28" for year in (2023, 2024) for month in range(1, 13)
    ]
    history = [
        *(make_ledger_entry("steady", -10, day) for day in posting_dates),
        *(make_ledger_entry("returned", 10, day) for day in posting_dates),
        make_ledger_entry("ancient", -10, "2015-01-01"),
    ]
    future_entries = [
        make_ledger_entry("steady", -999, "2025-01-01"),
        make_ledger_entry("new", -5, "2025-02-01"),
    ]

    def run_forecast(entries):
        forecast_df = forecast_demand(
            create_df(spark, "item_ledger", entries), date(2025, 1, 1)
        )
        return collect_sorted_rows(forecast_df, "item_no year_month forecast_qty")

    levels = {"ancient": 0, "returned": 0, "steady": pytest.approx(10)}
    expected = [
        (item, f"2025-0{n}", level) for item, level in levels.items() for n in (1, 2, 3)
    ]
    assert run_forecast(history) == run_forecast(history + future_entries) == expected


def test_outlook_starts_at_current_month_and_ignores_future_postings(spark, tmp_path):
    history = [
        make_ledger_entry("A", -10, f"{2024 + (month < 6)}-{month:02}-15")
        for month in range(1, 13)
    ]
    future_entries = [
        make_ledger_entry("A", -7, day) for day in ("2025-06-19", "2025-07-01")
    ]
    data_dir = write_tables(
        tmp_path,
        item_ledger=[
            *history,
            make_ledger_entry("A", -500),
            make_ledger_entry("new", -1),
            *future_entries,
        ],
    )
    assert collect_sorted_rows(demand_outlook(spark, data_dir)) == [
        ("A", "2025-06", 10, 500),
        ("A", "2025-07", 10, 0),
        ("A", "2025-08", 10, 0),
    ]


def test_expected_demand_captures_long_term_trend_and_seasonality(spark):
    def simulate_usage(year, month):
        return round(100 * 1.2 ** (year - 2015 + month / 12) * (2 if month == 2 else 1))

    months = [(year, month) for year in range(2015, 2025) for month in range(1, 13)]
    ledger_df = create_df(
        spark,
        "item_ledger",
        [
            make_ledger_entry("A", -simulate_usage(y, m), f"{y}-{m:02}-09")
            for y, m in months
        ],
    )
    predicted = [
        row[1]
        for row in collect_sorted_rows(
            forecast_demand(ledger_df, date(2025, 1, 1)), "year_month expected_qty"
        )
    ]
    assert predicted == pytest.approx(
        [simulate_usage(2025, month) for month in (1, 2, 3)], rel=0.15
    )


@pytest.mark.parametrize(
    "first_month", [add_months(date(2024, 3, 1), 3 * n) for n in range(5)]
)
def test_total_expected_demand_approximates_actual_usage(spark, samples, first_month):
    forecast_df = forecast_demand(
        spark.read.parquet(str(samples / "sf0.1/item_ledger.parquet")), first_month
    )
    [ratio] = forecast_df.selectExpr("sum(expected_qty) / sum(actual_qty)").first()
    assert ratio == pytest.approx(1, abs=0.2)
