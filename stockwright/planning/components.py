"""The as-built bill of materials (BOM), derived from posted production and assembly orders."""

from pyspark.sql import DataFrame

from stockwright.functions import erp
from stockwright.operators.closure import shortest_paths
from stockwright.operators.frames import project
from stockwright.operators.joins import lookup_join

_ORDER_KEY = ("company", "order_type", "order_no")


def build_bom_edges(item_ledger: DataFrame) -> DataFrame:
    """Build edges from each order's products (``origin``) to the items it consumed (``target``).

    Both sides are deduplicated before the join, so repeated postings on an order do not cause
    fan-out.
    """

    def get_order_items(predicate: str, alias: str) -> DataFrame:
        entries = item_ledger.filter(
            f"{predicate} AND order_type IS NOT NULL AND order_no != ''"
        )
        return entries.selectExpr(*_ORDER_KEY, f"item_no AS {alias}").distinct()

    products = get_order_items(erp.IS_OUTPUT, "origin")
    return lookup_join(
        get_order_items(erp.IS_CONSUMPTION, "target"), products, _ORDER_KEY, "inner"
    )


def explode_components(item_ledger: DataFrame) -> DataFrame:
    """Return each product's components at their minimum depth. Leaves have no subcomponents."""
    paths = shortest_paths(build_bom_edges(item_ledger))
    manufactured_items = project(
        paths.filter("depth = 1"), "origin AS target, true AS is_made"
    ).distinct()
    return project(
        lookup_join(paths, manufactured_items, ["target"]),
        "origin AS product_no, target AS component_no, depth, is_made IS NULL AS is_leaf",
    )
