"""Persist user edits to reviews, exclusions, box sizes, item supplements and settings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stockwright.config import PLANNING_DEFAULTS, PlanningParameters
from stockwright.functions.sql import is_in
from stockwright.operators.frames import create_local_df
from stockwright.sinks.store import Store
from stockwright.sources.settings import (
    EDIT_ORDER,
    SUBJECT_KEY,
    flatten_edits,
    select_settings,
)
from stockwright.sources.tables import SCHEMAS

STATE_TABLE = "planner_state"
SETTINGS_TABLE = "app_settings"
PARAMETERS_TABLE = "parameters"
PARAMETERS_SCHEMA = "key STRING, value STRING, units STRING, notes STRING"


def upsert_edits(store: Store, edits: DataFrame) -> DataFrame:
    """Upsert a batch of edits into the state table, partitioned by kind, and return the table.

    The latest edit per key replaces the whole row, so stale and duplicate edits have no effect.
    """
    return store.upsert(
        STATE_TABLE, flatten_edits(edits), SUBJECT_KEY, EDIT_ORDER, partition="kind"
    )


def upsert_settings(store: Store, settings: DataFrame) -> DataFrame:
    """Upsert settings, such as the budget group mapping, keyed by kind and code."""
    aligned_settings = settings.to(StructType.fromDDL(SCHEMAS[SETTINGS_TABLE]))
    return store.upsert(
        SETTINGS_TABLE, aligned_settings, ["kind", "code"], [], partition="kind"
    )


def read_stored_settings(store: Store) -> DataFrame:
    """Read the stored settings with the input table's schema; empty if none have been saved."""
    schema = SCHEMAS[SETTINGS_TABLE]
    return (
        store.read(SETTINGS_TABLE, schema)
        if store.has(SETTINGS_TABLE)
        else create_local_df(store.spark, [], schema)
    )


def save_settings(
    store: Store,
    parameters: Iterable[tuple[str, str]] = (),
    budget_groups: Iterable[tuple[str, str]] = (),
) -> None:
    """Save (parameter, value) and (location, budget group) pairs, keeping the last value per key.

    Unknown parameters and values of the wrong type are rejected before anything is written.
    """
    parameters = {key: str(value) for key, value in parameters}
    PlanningParameters.from_text(parameters)
    rows = [("parameter", key, None, value) for key, value in parameters.items()]
    rows += [
        ("budget_map", location, group, None)
        for location, group in dict(budget_groups).items()
    ]
    schema = "kind STRING, code STRING, budget_group STRING, label STRING"
    upsert_settings(store, create_local_df(store.spark, rows, schema))
    seed_parameters(
        store,
        (
            read_stored_parameters(store)
            if store.has(PARAMETERS_TABLE)
            else PLANNING_DEFAULTS
        ),
    )


def seed_parameters(
    store: Store, defaults: PlanningParameters = PLANNING_DEFAULTS
) -> None:
    """Write the full parameters table, using saved values and falling back to ``defaults``."""
    rows = defaults.as_rows()
    parameter_settings = select_settings(
        read_stored_settings(store), "parameter", "code", "label"
    )
    saved_values = dict(
        parameter_settings.filter(is_in("code", (key for key, *_ in rows))).collect()
    )
    rows = [
        (key, saved_values.get(key, value), *metadata) for key, value, *metadata in rows
    ]
    store.write(
        PARAMETERS_TABLE,
        create_local_df(store.spark, rows, PARAMETERS_SCHEMA).coalesce(1),
    )


def read_stored_parameters(
    store: Store, overrides: Mapping[str, str] | None = None
) -> PlanningParameters:
    """The store's planning parameters, with any ``overrides`` on top."""
    stored = store.read(PARAMETERS_TABLE, "key STRING, value STRING").collect()
    return PlanningParameters.from_text({**dict(stored), **(overrides or {})})
