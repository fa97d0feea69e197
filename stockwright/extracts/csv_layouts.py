"""CSV headers and header-to-column mappings for each exported feed."""

from collections.abc import Mapping, Sequence

from stockwright.sources.column_names import normalize_name

# ERP field captions in file order. Downstream consumers of these files depend on them.
HEADERS = {
    "Items": """Item No., Description, Description 2, Base Unit of Measure, Unit Cost,
        Standard Cost, Unit Price, Vendor No., Blocked, Lead Time Calculation, Item Category Code,
        Last Date Modified, Inventory Posting Group, Reordering Policy, Reorder Point,
        Safety Stock Quantity, Minimum Order Quantity, Maximum Order Quantity, Reorder Quantity,
        Maximum Inventory, Order Multiple, Costing Method, Purchasing Code, Sales Blocked,
        Purchasing Blocked""",
    "ILE": """Posting Date, Entry Type, Document Type, Document No., Item No., Description,
        Location Code, Quantity, Invoiced Quantity, Remaining Quantity, Source No., Source Type,
        Entry No., Drop Shipment, Document Line No_, Order Type, Order No_, Variant Code,
        Branch Code, Global Dimension 2 Code, Company Source""",
    "ValueEntry": """Posting Date, Entry No., Item No., ILE Entry No., Entry Type, Document No.,
        Description, Location Code, Invoiced Quantity, Valued Quantity, Cost Amount (Actual),
        Cost Amount (Expected), Sales Amount (Actual), Sales Amount (Expected), Cost per Unit,
        Cost Posted to GL, Source No., Source Type, Branch Code""",
    "PO": """PO No., Vendor No., Vendor Name, Order Date, Expected Receipt Date, Status,
        Location Code, Completely Received, Line No., Item No., Description, Quantity,
        Quantity Received, Outstanding Quantity, Unit Cost, Drop Shipment, Purchaser Code,
        Promised Date, Is Late, Days Late, Unconfirmed, Qty RNI, RNI Value""",
    "VendorLedger": """Vendor No., Posting Date, Due Date, Document Type, Document No.,
        Description, Amount, Remaining Amount, Open""",
    "QoH": "Item No., Location Code, Qty on Hand",
    "Locations": "Code, Name, Name 2, City, County",
    "Customers": """Customer No., Name, Name 2, Address, City, State, Zip, Country, Phone, Email,
        Customer Posting Group, Customer Price Group, Salesperson Code, Payment Terms Code,
        Credit Limit, Blocked""",
    "Vendors": """Vendor No., Name, Name 2, Address, City, State, Zip, Country, Phone, Email,
        Vendor Posting Group, Payment Terms Code, Currency Code, Lead Time, Blocked""",
    "ItemVendor": """Item No_, Vendor No_, Vendor Item No_, Vendor Lead Time, Last Unit Cost,
        Min Order Qty, Vendor Name, Currency Code, Payment Terms Code""",
    "ReturnReceipts": """Return Receipt No., Vendor No., Posting Date, Return Order No., Item No.,
        Description, Quantity, Unit Cost, Return Reason""",
    "ObservedLT": """Item No., Vendor No., Receipt No., PO No., Actual Receipt Date, Order Date,
        Expected Receipt Date, Requested Receipt Date, Line Promised Receipt Date,
        Actual Lead Time Days, Promised Receipt Date, Promised Lead Time Days, Days Variance,
        On Time, Qty Received, Unit Cost""",
    "SalesLines": """Shipment No, SO No, Line No, Customer No, Item No, Description, Location Code,
        Quantity, Unit Price, Line Discount Pct, Amount, Shipment Date, Item Category Code,
        Drop Shipment""",
}

_ADDRESS_CARD_COLUMNS = {"Zip": "post_code", "Payment Terms Code": "payment_terms"}

# Overrides for headers whose column has a different name in the ERP extract.
ERP_COLUMNS = {
    "Items": {
        "Base Unit of Measure": "base_uom",
        "Lead Time Calculation": "lead_time_calc",
        "Safety Stock Quantity": "safety_stock_qty",
        "Minimum Order Quantity": "minimum_order_qty",
        "Maximum Order Quantity": "maximum_order_qty",
    },
    "ILE": {"Company Source": "company"},
    "ValueEntry": {"ILE Entry No.": "item_ledger_entry_no"},
    "VendorLedger": {"Open": "is_open"},
    "Locations": {"County": "state"},
    "Customers": {
        **_ADDRESS_CARD_COLUMNS,
        "Customer No.": "code",
        "Customer Posting Group": "posting_group",
        "Customer Price Group": "price_group",
    },
    "Vendors": {
        **_ADDRESS_CARD_COLUMNS,
        "Vendor No.": "code",
        "Vendor Posting Group": "posting_group",
        "Lead Time": "lead_time_calc",
    },
    "ItemVendor": {
        **_ADDRESS_CARD_COLUMNS,
        "Vendor Lead Time": "lead_time_calc",
        "Last Unit Cost": "last_direct_cost",
        "Min Order Qty": "minimum_order_qty",
    },
    "ReturnReceipts": {"Return Receipt No.": "return_no"},
    "ObservedLT": {
        "Actual Receipt Date": "receipt_date",
        "Line Promised Receipt Date": "line_expected_date",
        "Actual Lead Time Days": "actual_days",
        "Promised Receipt Date": "promised_date",
        "Promised Lead Time Days": "promised_days",
    },
    "SalesLines": {"SO No": "order_no"},
}


def layout(
    feed: str, columns: Sequence[str], overrides: Mapping[str, str]
) -> dict[str, str]:
    """Map each feed header to its override, else the column with the same normalized name, else NULL."""
    columns_by_name = {normalize_name(column): column for column in columns}
    headers = (header.strip() for header in HEADERS[feed].split(","))
    return {
        h: overrides.get(h) or columns_by_name.get(normalize_name(h), "NULL")
        for h in headers
    }
