"""Business settings shared by the jobs."""

from dataclasses import dataclass, field, fields
from datetime import date
from fractions import Fraction

# Reports take the as-of date as an argument so that reruns are reproducible.
DEFAULT_AS_OF = date(2025, 6, 18)

LEDGER_YEARS = 4
PURCHASING_YEARS = 2

# Sources whose backlog is read from spreadsheet exports, even if they also provide API pages.
SPREADSHEET_SOURCES = ("DELTA",)


@dataclass(frozen=True)
class Companies:
    """The active company and the frozen legacy companies, in load order."""

    live: str = "MAIN"
    legacy: tuple[str, ...] = ("ALDER", "BIRCH", "CEDAR")

    @property
    def all(self) -> tuple[str, ...]:
        return (self.live, *self.legacy)


def _parameter(default, units: str, description: str):
    return field(default=default, metadata={"units": units, "meaning": description})


@dataclass(frozen=True)
class PlanningParameters:
    """Configurable inventory planning parameters."""

    abc_a_threshold: float = _parameter(
        0.80, "share", "Running spend share that ends class A"
    )
    abc_b_threshold: float = _parameter(
        0.95, "share", "Running spend share that ends class B"
    )
    order_freq_a: int = _parameter(10, "days", "Time between orders of an A item")
    order_freq_b: int = _parameter(20, "days", "Time between orders of a B item")
    order_freq_c: int = _parameter(30, "days", "Time between orders of a C item")
    ss_days_a: int = _parameter(10, "days", "Usage held in reserve for an A item")
    ss_days_b: int = _parameter(15, "days", "Usage held in reserve for a B item")
    ss_days_c: int = _parameter(20, "days", "Usage held in reserve for a C item")
    working_days_year: int = _parameter(252, "days", "Working days in a year")
    outlier_std_dev: float = _parameter(
        2, "deviations", "Distance from the mean that is too far"
    )
    min_order_qty_floor: int = _parameter(1, "units", "Smallest order worth placing")
    one_bin_adu_threshold: float = _parameter(
        5, "units per day", "Most usage one bin can serve"
    )
    default_reorder_policy: str = _parameter(
        "Fixed Reorder Qty", "", "ERP reordering policy"
    )
    default_lot_accum_period: str = _parameter("10D", "", "ERP lot accumulation period")
    default_resch_period: str = _parameter("20D", "", "ERP rescheduling period")
    ile_lookback_days: int = _parameter(
        182, "days", "Ledger window behind average daily usage"
    )
    aging_no_movement_days: int = _parameter(
        180, "days", "Standstill after which stock is aged"
    )
    aging_overstock_multiplier: float = _parameter(
        2.0, "years", "Cover above which is overstock"
    )
    default_lead_time_days: int = _parameter(
        5, "days", "Lead time of an item that states none"
    )
    default_service_level: float = _parameter(
        0.95, "share", "Target of a class that sets none"
    )
    xyz_x_threshold: float = _parameter(0.5, "ratio", "Greatest variation of an X item")
    xyz_y_threshold: float = _parameter(1.0, "ratio", "Greatest variation of a Y item")

    @property
    def lookback_working_days(self) -> Fraction:
        """Working days in the lookback window, as the exact divisor for average daily usage."""
        return Fraction(self.ile_lookback_days * self.working_days_year, 365)

    def as_rows(self) -> list[tuple[str, str, str, str]]:
        """Serialize each parameter as a (key, value, units, meaning) row for storage."""
        return [
            (
                f.name,
                str(getattr(self, f.name)),
                f.metadata["units"],
                f.metadata["meaning"],
            )
            for f in fields(self)
        ]

    @classmethod
    def from_text(cls, overrides: dict[str, str]) -> "PlanningParameters":
        """Parse string overrides from user input or a store and apply them to the defaults."""
        field_types = {f.name: f.type for f in fields(cls)}
        if unknown := sorted(overrides.keys() - field_types.keys()):
            raise ValueError(
                f"Unknown planning parameters {unknown}; known: {sorted(field_types)}"
            )
        return cls(**{key: field_types[key](value) for key, value in overrides.items()})


COMPANIES = Companies()
PLANNING_DEFAULTS = PlanningParameters()
