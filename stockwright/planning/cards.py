"""Item attributes for planning, taken from live item cards and planner overrides."""

from pyspark.sql import DataFrame

from stockwright.config import COMPANIES
from stockwright.functions.sql import literal
from stockwright.operators.frames import project
from stockwright.operators.joins import lookup_join
from stockwright.sources.settings import get_latest_edits


def get_live_items(
    item_master: DataFrame, live_company: str = COMPANIES.live
) -> DataFrame:
    """Return the live company's item cards, including blocked items, which may still be in stock."""
    return item_master.filter(f"company = {literal(live_company)}")


def with_item_fields(df: DataFrame, item_lookup: DataFrame, fields: str) -> DataFrame:
    """Left join ``fields`` from ``item_lookup`` on ``item_no``; unmatched items get nulls."""
    return lookup_join(df, project(item_lookup, f"item_no, {fields}"), ["item_no"])


def resolve_pack_sizes(item_cards: DataFrame, edits: DataFrame) -> DataFrame:
    """Resolve pack size from the ERP order multiple, else the planner's latest box size, else 1."""
    box_overrides = project(
        get_latest_edits(edits, "box_qty", "box_qty"), "ref_no AS item_no, box_qty"
    )
    return project(
        item_cards.join(box_overrides, "item_no", "left"),
        """item_no,
        CASE WHEN order_multiple > 0 THEN order_multiple WHEN box_qty > 0 THEN box_qty ELSE 1 END
            AS pack_size,
        CASE WHEN order_multiple > 0 THEN 'erp' WHEN box_qty > 0 THEN 'override' ELSE 'default' END
            AS origin""",
    )
