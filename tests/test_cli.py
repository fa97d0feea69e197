"""Tests for the command-line interface."""

from pathlib import Path

from stockwright import catalog, cli
from stockwright.backlog.queries import backlog_all_sources
from stockwright.sources.tables import read_table
from tests.support import (
    make_ledger_entry,
    page,
    collect_sorted_rows,
    make_sales_line,
    write_tables,
)


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text("utf-8")
    for name, job in catalog.discover_jobs().items():
        assert f"`{name}`" in docs and job.__doc__.splitlines()[0] in docs


def test_run_passes_options_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, item_ledger=[make_ledger_entry("A", 5, "2025-01-01", entry_type=0)]
    )
    options = ["--as-of", "2025-01-11", "--set", "aging_no_movement_days=10"]
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["run", "aging_overstock", data_dir, *options, "--save", output_path])
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "item_no aging_flag"
    ) == [("A", True)]


def test_landing_is_idempotent_and_jobs_read_landed_data(spark, tmp_path):
    partition_template = (
        "pages/source_system=007/pull_date=2025-06-{}/endpoint=sales_lines"
    )
    files = {
        f"{partition_template.format(17)}/1.200.json": page(
            "sales_lines", [make_sales_line("S1")]
        )["body"]
        + "\n",
        f"{partition_template.format(18)}/2.503.json": "Unavailable",
        "drops/OpenOrders_DELTA_20250618.csv": 'Document No.,Outstanding Quantity\r\n"S,""2",3\r\n',
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content.encode())

    data_dir = str(tmp_path / "tables")
    for _ in range(2):
        assert cli.main(["land-pages", str(tmp_path / "pages"), data_dir]) == 0
        assert cli.main(["land-exports", str(tmp_path / "drops"), data_dir]) == 0

    assert [
        read_table(spark, data_dir, name).count()
        for name in ("api_pages", "export_rows")
    ] == [2, 1]
    backlog_df = backlog_all_sources(spark, data_dir)
    assert collect_sorted_rows(
        backlog_df, "source_system document_no outstanding_quantity"
    ) == [
        ("007", "S1", 2),
        ("DELTA", 'S,"2', 3),
    ]
