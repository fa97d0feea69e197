"""Master data extracts for items, customers, vendors and locations."""

from pyspark.sql import DataFrame

from stockwright.operators.joins import lookup_join


def get_active_items(item_master: DataFrame) -> DataFrame:
    """Return unblocked item cards with their cost and planning fields."""
    return item_master.filter("NOT blocked").drop("vendor_catalog")


def get_active_address_cards(address_cards: DataFrame) -> DataFrame:
    """Return unblocked customers and vendors, and all locations, since blocked ones can hold stock."""
    return address_cards.filter(
        "kind IN ('customer', 'vendor') AND blocked = 0 OR kind = 'location'"
    )


def explode_catalog_entries(item_master: DataFrame) -> DataFrame:
    """Explode each item's vendor catalog into one row per non-null entry."""
    entries = item_master.selectExpr(
        "company", "item_no", "explode(vendor_catalog) AS entry"
    )
    return entries.filter("entry IS NOT NULL").selectExpr(
        "company", "item_no", "entry.*"
    )


def vendor_catalog(item_master: DataFrame, address_cards: DataFrame) -> DataFrame:
    """Return each item's vendors, enriched with the name and terms from any matching vendor card."""
    vendors = address_cards.filter("kind = 'vendor'").selectExpr(
        "company",
        "code AS vendor_no",
        "name AS vendor_name",
        "currency_code",
        "payment_terms",
    )
    return lookup_join(
        explode_catalog_entries(item_master), vendors, ["company", "vendor_no"]
    ).selectExpr("company", "item_no", "* EXCEPT (company, item_no)")
