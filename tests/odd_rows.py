"""Edge-case rows for the business rules. All data, including the corrupted text, is synthetic."""

from decimal import Decimal

from tests.support import (
    make_item_card,
    edit,
    export,
    make_ledger_entry,
    page,
    make_sales_line,
    make_value_entry,
)

EDGE_CASE_TEXT = ' 1/2" tee, \\ "90°"\r\nsecond\rthird\nline\\'


def _build_ledger_entries() -> list[dict]:
    monthly_dates = [f"{2024 + (month < 6)}-{month:02}-15" for month in range(1, 13)]
    bom_cycle_entries = [
        make_ledger_entry(
            f"LINK{(step + offset) % 11}",
            1,
            entry_type=entry_type,
            order_type=1,
            order_no=f"M{step}",
        )
        for step in range(11)
        for offset, entry_type in ((0, 6), (1, 5))
    ]
    return [
        *(make_ledger_entry("AT-TWO-SIGMA", -qty) for qty in (10.1, 10.5, *[10.3] * 7)),
        *(
            make_ledger_entry("LOW-OUTLIER", -qty, location_code=None)
            for qty in (-90, *[5] * 9)
        ),
        *(
            make_ledger_entry("NESTED-SPIKES", -qty, entry_type=7)
            for qty in (9000, 400, 30, *[1, 2] * 6)
        ),
        *(
            make_ledger_entry("HUGE", qty)
            for qty in ("-9999999999999.99", *["-0.01"] * 7)
        ),
        *(
            make_ledger_entry("HALF-COV", -(0.1, 0.3)[i % 2], day)
            for i, day in enumerate(monthly_dates)
        ),
        *(make_ledger_entry("FULL-COV", -0.7, day) for day in monthly_dates[:6]),
        *(
            make_ledger_entry("EDGE", -1, day)
            for day in ("2024-12-17", "2024-12-18", "2025-06-18", "2025-06-19")
        ),
        *(
            make_ledger_entry("WINDOW", 1, day)
            for day in ("2021-06-17", "2021-06-18", "2021-06-19")
        ),
        make_ledger_entry("WHOLE-PACKS", "-458.64"),
        make_ledger_entry("STILL", 730, "2024-12-20", entry_type=2),
        make_ledger_entry(
            " PADDED\t",
            3,
            entry_type=42,
            location_code=" 9 ",
            description=EDGE_CASE_TEXT,
        ),
        make_ledger_entry(" ", 3),
        *(
            make_ledger_entry("ELSEWHERE", 3, company=name)
            for name in ("ZETA", "", "a/b=1")
        ),
        make_ledger_entry("BILLED", 9, "2025-01-01", entry_type=0, entry_no=77),
        *(
            make_ledger_entry(
                "BOUGHT", 1, entry_type=0, document_no="R-ODD", location_code=location
            )
            for location in ("b", "B", "", None)
        ),
        *bom_cycle_entries,
    ]


def _build_value_entries() -> list[dict]:
    timestamps = (
        "2024-12-31 23:59:59",
        "2025-01-01",
        "2025-03-02",
        "2025-03-02 00:00:01",
    )
    return [
        *(
            make_value_entry(
                "BILLED",
                cost,
                item_ledger_entry_no=77,
                invoiced_quantity=2,
                created_at=timestamp,
            )
            for cost, timestamp in zip((1, None, 4, 8), timestamps)
        ),
        make_value_entry("STEADY", "0.10", "2025-01-05", invoiced_quantity=3),
        make_value_entry("STEADY", "0.70", "2025-04-05", invoiced_quantity=21),
        make_value_entry("FREE", 0, "2025-01-05", invoiced_quantity=1, source_no=""),
        make_value_entry(
            "FREE", "-1249950.00", "2025-02-05", invoiced_quantity=1, source_no="NOSUCH"
        ),
        make_value_entry(
            "FREE",
            "999950.00",
            "2024-02-05",
            source_no="NOSUCH",
            description=EDGE_CASE_TEXT,
        ),
    ]


def _make_document(
    document_no: str,
    stage: str,
    document_type: int = 1,
    occurrence: int = 0,
    version: int = 0,
) -> dict:
    key = {
        "document_no": document_no,
        "company": "MAIN",
        "stage": stage,
        "document_type": document_type,
    }
    return {**key, "occurrence": occurrence, "version_no": version}


def _build_purchases() -> tuple[list[dict], list[dict]]:
    receipt = _make_document("R-ODD", "receipt", 0)
    reused_order_receipt = _make_document("R-REUSED", "receipt", 0)
    archive_v1, archive_v2 = (
        _make_document("P-ODD", "archive", 1, 2, version) for version in (1, 2)
    )
    open_order = _make_document("P-OPEN", "open")
    order_fields = {"order_date": "2025-01-02", "vendor_no": "V-ODD"}
    headers = [
        {
            **receipt,
            "order_no": "P-ODD",
            "vendor_no": "V-ODD",
            "posting_date": "2025-02-01",
        },
        {
            **reused_order_receipt,
            "order_no": "P-REUSED",
            "vendor_no": "V-ODD",
            "posting_date": "2025-02-01",
        },
        {**_make_document("P-ODD", "archive", 1, 1, 9), "order_date": "2024-12-01"},
        {**archive_v1, **order_fields, "requested_receipt_date": "2025-02-01"},
        {**archive_v2, **order_fields, "expected_receipt_date": "1753-01-01"},
        {**_make_document("P-REUSED", "archive", 1, 1, 1), **order_fields},
        {**_make_document("P-REUSED", "archive", 5, 2, 1), **order_fields},
        {
            **open_order,
            **order_fields,
            "expected_receipt_date": "2025-06-17",
            "vendor_order_no": "  ",
        },
    ]
    item_fields = {"line_type": 2, "item_no": "BOUGHT", "line_no": 1}
    lines = [
        {**receipt, **item_fields, "quantity": 2, "direct_unit_cost": 7},
        {**receipt, **item_fields, "line_no": 2, "quantity": 9},
        {**receipt, **item_fields, "line_no": 3, "quantity": 1, "item_no": None},
        {**reused_order_receipt, **item_fields, "quantity": 1},
        {
            **archive_v1,
            **item_fields,
            "quantity": 50,
            "expected_receipt_date": "2025-01-20",
        },
        {**archive_v2, **item_fields, "quantity": 5},
        {
            **archive_v2,
            **item_fields,
            "line_no": 2,
            "quantity": 5,
            "item_no": "NEVER-CAME",
        },
        {
            **open_order,
            **item_fields,
            "quantity_received": 3,
            "direct_unit_cost": 0,
            "unit_cost_lcy": 2,
        },
    ]
    return headers, lines


def _exports() -> list[dict]:
    ignored_filenames = (
        "Items_MAIN_20250230.csv",
        "Items_MAIN_2025_0619.csv",
        "Items_MAIN_20250619.CSV",
    )
    dates = (
        "1/2/2024",
        "13/2/2024",
        "2024-2-30",
        "2024-1-5 8:00",
        "45292.7",
        '"45,292"',
        "30000",
    )
    numbers = ('"1,234.5"', "-.5", "5.", "1E2", "1d", "NaN", "0x1p3")
    return [
        *(
            row
            for name in ignored_filenames
            for row in export(name, "No.", "GHOST", folder="api")
        ),
        *export("Items_MAIN_20250619.csv", "No.", "GHOST", folder="mail"),
        *export(
            "ILE_ZETA_20250101.csv",
            "Old Item No,Item Nos,Invoiced Quantity,,#",
            "a,b,1,,x",
        ),
        *export(
            "Items_ZETA_20250101.csv",
            "No,Unit Cost,Vendor No",
            "A,1.0,v",
            "B,2,",
            "C,x,",
        ),
        *export(
            "Items_ZETA_2025_01_02.csv",
            "Item No,Unit Cost",
            "A,1.00",
            "b,2",
            "C,5",
            "C,0",
        ),
        *export(
            "ValueEntry_CEDAR_20250407.csv",
            '\ufeff"Item, No.",Posting Date,Entry Type,Cost Amount (Actual),Description',
            *(
                f'A,{day},PURCHASE,{cost}," x,""y""\n"'
                for day, cost in zip(dates, numbers)
            ),
            *(f"B,2024-01-05T10:00, 0 ,{cost},z,surplus" for cost in numbers),
            "",
            '"",""',
            'C,2024-01-05,0,,""""',
        ),
        *export(
            "ValueEntry_CEDAR_20250407.csv",
            "Item Ledger Entry Type,item_no,Entry Type,Item No,Posting Date,Company Source",
            "1,first,0,last,2024-01-05",
            "0,first,1,last,2024-01-05,X",
        ),
        *export(
            "ReturnShipments_MAIN_20250101.csv",
            "Return Receipt No.,Return Shipment No.,Posting Date,Quantity",
            "R1,S1,31/12/2024,2",
            "R2,,junk,2",
            ",S3,0000-01-01",
            folder="api",
        ),
        *export(
            "OpenOrders_ZETA_20250618.csv",
            "Document No.,Line No.,Outstanding Quantity,On PO,Quantity on Hand",
            *("S1,1.9,5,1,", "S1,1.2,4,0,4", "S1,1,0,0,0", "S2,x,1,0.5", ",1,1"),
        ),
    ]


def _build_pages() -> list[dict]:
    proration_cases = [
        (2.01, 1, 2),
        (-2.01, 1, 2),
        (1.005, 3, 3),
        ("7.5", " 1e0 ", 0),
        (1, 0.333333333, -1),
    ]
    lines = [
        make_sales_line(
            " S-ODD",
            Line_No=f"{i}.9",
            Line_Amount=amount,
            Outstanding_Quantity=outstanding,
            Quantity=qty,
        )
        for i, (amount, outstanding, qty) in enumerate(proration_cases)
    ]
    lines += [
        make_sales_line(
            "S-KIND",
            Line_No=1,
            No=12,
            Drop_Shipment="true",
            Shipment_Date=" 2025-01-01",
        ),
        make_sales_line(
            "S-KIND", Line_No=2, No="B", Drop_Shipment=True, Shipment_Date="0001-01-01"
        ),
        make_sales_line(
            "S-KIND", Line_No=3, No="C", Location_Code=None, Inventory="1,000"
        ),
        make_sales_line("S-KIND", Line_No=3, Outstanding_Quantity=0),
        make_sales_line(
            "S-KIND", Line_No=4, No="D", Outstanding_Quantity=0.8, Inventory=0.1
        ),
        {},
    ]
    malformed_bodies = (
        '{"value":[]} trailing',
        '{"value":[]},{"value":[]}',
        '[{"value":[]}]',
        '{"value":[null]}',
        '{"value":[1]}',
        '{"value":{}}',
        "{'value':[]}",
        '{"Value":[]}',
        "",
        None,
    )
    purchase_line = {"Document_Type": "Order ", "No": "D", "Location_Code": "001"}
    purchase_page = page(
        "purchase_lines", [{**purchase_line, "Outstanding_Quantity": 0.35}] * 2, "ODD"
    )
    entry = {"Item_No": "A", "Posting_Date": "2021-06-19T00:00:00Z"}
    assembly_orders = [
        {"Item_No": " ", "Assembly_Item_No": "12", "Location_Code": "001"},
        {"Item_No": "B", "Location_Code": "001", "Remaining_Qty": None, "Quantity": 5},
    ]
    return [
        page("sales_lines", lines, "ODD"),
        page("sales_lines", [make_sales_line("S-NEWER")], "ODD", "2025-06-19"),
        *(page("sales_lines", body, "ODD", "2025-06-19") for body in malformed_bodies),
        page("sales_lines", [], "IDLE"),
        page("sales_lines", [make_sales_line("S-NAMELESS")], ""),
        page(
            "sales_orders",
            [{"No": "S-ODD", "Created_By": "x"}, {"No": "S-ODD "}],
            "ODD",
        ),
        page("assembly_orders", assembly_orders, "ODD"),
        page(
            "production_orders",
            [{"Source_No": "C", "Item_No": "B", "Quantity": "2"}],
            "ODD",
        ),
        purchase_page,
        purchase_page,
        page(
            "item_ledger",
            [{**entry, "Entry_No": n} for n in (1, "2", 3.0, None, True, -4)],
            "ODD",
        ),
        page(
            "item_ledger",
            [{**entry, "Entry_No": 1, "Posting_Date": "2021-02-30"}],
            "ODD",
        ),
        page(
            "item_list",
            [
                {"Type": "Inventory", "Blocked": blocked}
                for blocked in (False, "false", 0)
            ],
            "ODD",
        ),
        page("locations", [{}, {"Name": EDGE_CASE_TEXT}], "ODD ONE"),
        page("sku", [{"Item_No": "A"}], "ODD", http_status=503),
    ]


def _make_exclusion_rule(
    code: str, field: str, operator: str, value: str | None
) -> dict:
    rule = {
        "field_name": field,
        "operator": operator,
        "field_value": value,
        "is_active": True,
    }
    return {
        "kind": "exclusion_rule",
        "code": code,
        "label": f"it's ${{{code}}}\\",
        "rule": rule,
    }


def build_edge_case_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by input table name."""
    headers, lines = _build_purchases()
    catalog_entries = [
        {"vendor_no": "V-ODD", "lead_time_calc": formula}
        for formula in (" 2w ", "0D", "1000D", "1M")
    ]
    return {
        "item_ledger": _build_ledger_entries(),
        "value_entries": _build_value_entries(),
        "item_master": [
            make_item_card(
                "WHOLE-PACKS",
                order_multiple="36.50",
                lead_time_calc="3d",
                description="O'Neil 5%",
            ),
            make_item_card(
                "BOUGHT",
                vendor_catalog=[
                    *catalog_entries,
                    None,
                    {"last_direct_cost": Decimal(1)},
                ],
            ),
            make_item_card(
                "EDGE", description="ÉCROU", unit_cost=-1, lead_time_calc="10D\n"
            ),
            make_item_card(" PADDED\t", description=EDGE_CASE_TEXT),
        ],
        "purchase_headers": headers,
        "purchase_lines": lines,
        "export_rows": _exports(),
        "api_pages": _build_pages(),
        "planner_edits": [
            edit("order_review", "S-ODD", ship_this_month="no", notes=""),
            edit("order_review", "S-ODD", ship_this_month=" yES ", location_code="9"),
            edit(
                "order_review", "S-ODD", "2025-06-01", reviewed_ship_date="2025-07-01"
            ),
            edit("box_qty", "EDGE", "2025-06-01", box_qty=12),
            edit("box_qty", "EDGE", box_qty=0),
            edit("", "EDGE"),
            edit("item_exclusion", "LOW-OUTLIER", excluded=True),
        ],
        "app_settings": [
            _make_exclusion_rule("A1", "description", "contains", "o'neil 5%"),
            _make_exclusion_rule("A2", "description", "=", "écrou"),
            _make_exclusion_rule("A3", "unit_cost", "<", "-0.99999"),
            _make_exclusion_rule("A4", "unit_cost", ">", "1e-9"),
            _make_exclusion_rule("A5", "item_no", "!=", None),
            {"kind": "budget_map", "code": " 9 "},
            {
                "kind": "service_level",
                "code": "CZ",
                "amount": 1,
                "label": "statistical",
            },
        ],
    }
