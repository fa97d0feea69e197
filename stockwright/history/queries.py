"""Entry points that compute the monthly time series from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.config import DEFAULT_AS_OF
from stockwright.history import monthly, turns
from stockwright.sources.tables import read_table


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly quantities per item, location and entry type."""
    return monthly.compute_monthly_demand(read_table(spark, data_dir, "item_ledger"))


def monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost, sales and quantity per item, location and entry type."""
    return monthly.monthly_value(read_table(spark, data_dir, "value_entries"))


def demand_history_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's full monthly usage history, with trailing 12-month and prior-year quantities."""
    return monthly.compute_trailing_demand(read_table(spark, data_dir, "item_ledger"))


def purchase_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's monthly purchase unit cost and its change since the previous purchase month."""
    return monthly.compute_purchase_cost_trend(
        read_table(spark, data_dir, "value_entries")
    )


def inventory_turns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return inventory value, annual turnover and gross margin return per item and location."""
    return turns.compute_inventory_turns(
        read_table(spark, data_dir, "value_entries"), as_of
    )
