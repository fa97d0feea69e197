"""Columns, validation rules and keys for the twelve loadable feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from stockwright.functions.erp import entry_type_label
from stockwright.functions.parsing import day, flag, number
from stockwright.functions.sql import literal

PURCHASE_PATTERN = r"\A(?i:0|purchase)\z"
NOT_PURCHASE = "not_purchase"

FieldParser = Callable[[str], str]


def text(value: str) -> str:
    return value


def null_if_empty(parser: FieldParser) -> FieldParser:
    """Wrap a parser to return null for empty fields, so unknown values do not become 0 or false."""
    return lambda value: f"if({value} = '', NULL, {parser(value)})"


def purchase_or_other(value: str) -> str:
    return f"if({value} RLIKE {literal(PURCHASE_PATTERN)}, 'Purchase', {value})"


@dataclass(frozen=True)
class Field:
    """A target column, matched by any of ``headers`` (default: its name), ignoring punctuation.

    ``absent`` is the SQL expression for its raw value when the column is missing from the header.
    """

    name: str
    read: FieldParser = text
    headers: tuple[str, ...] = ()
    absent: str = "''"

    @property
    def spellings(self) -> tuple[str, ...]:
        return self.headers or (self.name,)


@dataclass(frozen=True)
class Feed:
    """Specification for loading a feed's exports into a table.

    A record is rejected as ``missing_key`` if a ``required`` column is empty, otherwise by the
    first matching rule in ``checks``. With a ``key``, records are deduplicated keeping the last per
    key; if ``updated`` is set, only those columns are overwritten. Without a key, all accepted
    records are kept.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    required: tuple[str, ...]
    checks: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    updated: tuple[str, ...] = ()
    provenance: tuple[str, ...] = ("row_no",)

    def __getitem__(self, name: str) -> Field:
        return next(column for column in self.fields if column.name == name)

    @property
    def screened(self) -> list[Field]:
        """The fields used to validate a record."""
        return [
            self[name]
            for name in (*self.required, *(n for n, _ in self.checks.values()))
        ]

    def only(self, *field_names: str) -> "Feed":
        """Return a copy of this feed pruned to the given fields and those needed for validation."""
        return replace(
            self, fields=(*self.screened, *(self[name] for name in field_names))
        )


def _make_fields(parser: FieldParser, field_names: str) -> tuple[Field, ...]:
    return tuple(Field(name, parser) for name in field_names.split())


_BAD_DATE_RULE = {"bad_date": ("posting_date", "IS NULL")}
_COMPANY_SOURCE = Field("company_source", absent="company")
_BRANCH = Field("branch_code", headers=("Branch Code", "Global Dimension 1 Code"))
_LEDGER_PROVENANCE = ("file_name", "row_no", "stamp AS batch_date")

ITEMS = Feed(
    "Items",
    "items",
    (
        Field("item_no", headers=("Item No.", "No.")),
        *_make_fields(text, "description description_2"),
        Field("base_uom", headers=("Base Unit of Measure",), absent="'EA'"),
        *_make_fields(number, "unit_cost standard_cost unit_price"),
        Field("vendor_no"),
        Field("blocked", flag),
        Field("lead_time_calc", headers=("Lead Time Calculation",)),
        Field("item_category_code"),
        Field("last_date_modified", day),
        *_make_fields(text, "inventory_posting_group reordering_policy"),
        Field("reorder_point", number),
        Field("safety_stock_qty", number, ("Safety Stock Quantity",)),
        Field(
            "minimum_order_qty", number, ("Minimum Order Quantity", "Min. Order Qty")
        ),
        Field(
            "maximum_order_qty", number, ("Maximum Order Quantity", "Max. Order Qty")
        ),
        *_make_fields(number, "reorder_quantity maximum_inventory order_multiple"),
        *_make_fields(text, "costing_method purchasing_code"),
        *_make_fields(flag, "sales_blocked purchasing_blocked"),
        Field("qty_on_hand", number, ("Quantity on Hand", "Qty. on Hand")),
        Field("inventory_planning_group"),
        Field("drop_shipment", flag),
    ),
    required=("item_no",),
    key=("item_no",),
    updated=(
        "description",
        "unit_cost",
        "lead_time_calc",
        "item_category_code",
        "inventory_posting_group",
        "reorder_point",
        "safety_stock_qty",
        "order_multiple",
        "qty_on_hand",
        "inventory_planning_group",
    ),
    provenance=("row_no", "company"),
)

ITEM_LEDGER = Feed(
    "ILE",
    "item_ledger",
    (
        _COMPANY_SOURCE,
        Field("entry_no"),
        Field("posting_date", day),
        Field("entry_type", entry_type_label),
        *_make_fields(text, "document_no item_no description location_code"),
        *_make_fields(number, "quantity invoiced_quantity remaining_quantity"),
        *_make_fields(text, "source_no source_type"),
        Field("drop_shipment", flag),
        *_make_fields(text, "order_type order_no"),
        _BRANCH,
        Field("item_category_code"),
    ),
    required=("item_no",),
    checks=_BAD_DATE_RULE,
    provenance=_LEDGER_PROVENANCE,
)

VALUE_ENTRIES = Feed(
    "ValueEntry",
    "value_entries",
    (
        _COMPANY_SOURCE,
        Field("entry_no"),
        Field("ile_entry_no", headers=("ILE Entry No.", "Item Ledger Entry No.")),
        Field("posting_date", day),
        Field(
            "entry_type", purchase_or_other, ("Entry Type", "Item Ledger Entry Type")
        ),
        *_make_fields(
            text, "item_no document_no description location_code source_no source_type"
        ),
        *_make_fields(
            number,
            "invoiced_quantity valued_quantity cost_amount_actual cost_amount_expected",
        ),
        *_make_fields(
            number,
            "sales_amount_actual sales_amount_expected cost_per_unit cost_posted_to_gl",
        ),
        _BRANCH,
        Field("purchase_amount_actual", number),
        *_make_fields(text, "document_type item_charge_no order_type order_no"),
        *_make_fields(flag, "drop_shipment expected_cost"),
    ),
    required=("item_no",),
    checks={**_BAD_DATE_RULE, NOT_PURCHASE: ("entry_type", "!= 'Purchase'")},
    provenance=_LEDGER_PROVENANCE,
)

PURCHASE_ORDERS = Feed(
    "PO",
    "purchase_orders",
    (
        *_make_fields(text, "po_no line_no vendor_no vendor_name"),
        *_make_fields(day, "order_date expected_receipt_date"),
        *_make_fields(text, "status location_code"),
        Field("completely_received", flag),
        *_make_fields(text, "item_no description"),
        *_make_fields(number, "quantity quantity_received outstanding_quantity"),
        Field("unit_cost", number, ("Unit Cost", "Direct Unit Cost")),
        Field("is_late", flag),
        Field("days_late", number),
        Field("unconfirmed", flag),
        *_make_fields(number, "qty_rni rni_value"),
        Field("drop_shipment", flag),
        Field("purchaser_code", null_if_empty(text)),
    ),
    required=("po_no",),
)

STOCK = Feed(
    "QoH",
    "stock",
    (*_make_fields(text, "item_no location_code"), Field("qty_on_hand", number)),
    required=("item_no",),
    key=("item_no", "location_code"),
)

LOCATIONS = Feed(
    "Locations",
    "locations",
    (
        Field("location_code", headers=("Code",)),
        Field("location_name", headers=("Name",)),
    ),
    required=("location_code",),
    key=("location_code",),
)

_PARTNER_FIELDS = (
    *_make_fields(text, "name city state country"),
    Field("payment_terms", headers=("Payment Terms Code",)),
    Field("blocked", flag),
)

CUSTOMERS = Feed(
    "Customers",
    "customers",
    (Field("customer_no"), *_PARTNER_FIELDS, Field("credit_limit", number)),
    required=("customer_no",),
    key=("customer_no",),
)

VENDORS = Feed(
    "Vendors",
    "vendors",
    (
        Field("vendor_no"),
        *_PARTNER_FIELDS,
        *_make_fields(text, "currency_code lead_time"),
    ),
    required=("vendor_no",),
    key=("vendor_no",),
)

ITEM_VENDORS = Feed(
    "ItemVendor",
    "item_vendors",
    (
        *_make_fields(text, "item_no vendor_no vendor_item_no vendor_lead_time"),
        *_make_fields(number, "last_unit_cost min_order_qty"),
    ),
    required=("item_no", "vendor_no"),
    key=("item_no", "vendor_no"),
)

RETURNS = Feed(
    "ReturnReceipts",
    "returns",
    (
        Field("return_no", headers=("Return Receipt No.", "Return Shipment No.")),
        Field("vendor_no"),
        Field("posting_date", day),
        *_make_fields(text, "return_order_no item_no description"),
        *_make_fields(number, "quantity unit_cost"),
        Field("return_reason"),
    ),
    required=("return_no",),
)

LEAD_TIMES = Feed(
    "ObservedLT",
    "lead_times",
    (
        *_make_fields(text, "item_no vendor_no receipt_no po_no"),
        Field("location_code", null_if_empty(text)),
        *_make_fields(day, "order_date promised_receipt_date actual_receipt_date"),
        Field("actual_days", number, ("Actual Lead Time Days",)),
        Field("promised_days", null_if_empty(number), ("Promised Lead Time Days",)),
        Field("days_variance", null_if_empty(number)),
        Field("on_time", null_if_empty(flag)),
        *_make_fields(number, "qty_received unit_cost"),
    ),
    required=("item_no", "vendor_no"),
    checks={"bad_lead_time": ("actual_days", "<= 0")},
)

SHIPMENTS = Feed(
    "SalesLines",
    "shipments",
    (
        *_make_fields(
            text,
            "shipment_no so_no line_no customer_no item_no description location_code",
        ),
        *_make_fields(number, "quantity unit_price line_discount_pct amount"),
        Field("shipment_date", day),
        Field("item_category_code"),
        Field("drop_shipment", flag),
    ),
    required=("item_no", "shipment_no"),
    provenance=("row_no", "company"),
)

LEDGER_FEEDS = (ITEM_LEDGER, VALUE_ENTRIES)
HISTORY_FEEDS = (ITEMS, *LEDGER_FEEDS)
LIVE_FEEDS = (
    *HISTORY_FEEDS,
    PURCHASE_ORDERS,
    STOCK,
    LOCATIONS,
    CUSTOMERS,
    VENDORS,
    ITEM_VENDORS,
    RETURNS,
    LEAD_TIMES,
    SHIPMENTS,
)


def names(feeds: tuple[Feed, ...]) -> list[str]:
    return [feed.name for feed in feeds]
