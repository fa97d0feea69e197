"""Write feeds as CSV exports.

An export is a directory of CSV part files, written in parallel and each with a header. Loaders
ignore it until it contains the success marker. It is written to a staging directory and moved into
place once complete. Any previous export with the same name is moved to ``_withdrawn``.
"""

import csv
import io
import logging
import re
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from stockwright.functions.sql import quote_identifier, literal
from stockwright.operators.frames import with_columns, create_local_df, aggregate_by
from stockwright.sinks.files import SharedPath

log = logging.getLogger(__name__)

EXPORT_ERRORS = (PySparkException, Py4JError, OSError, ValueError)
WITHDRAWN_FOLDER = "_withdrawn"

# Export names are derived from the data, so guard against path traversal and glob patterns.
_PATH_SPECIAL_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\^\[\]{}]""")

# Spreadsheet-style RFC 4180: quotes are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def build_csv_projection(layout: dict[str, str]) -> list[str]:
    """Build string-typed select expressions from a mapping of CSV headers to SQL expressions."""
    return [
        f"string({expr}) AS {quote_identifier(header)}"
        for header, expr in layout.items()
    ]


def is_path_safe_name(name: str) -> bool:
    return not _PATH_SPECIAL_CHARS.search(name)


def format_csv_record(fields: Sequence[str]) -> str:
    """Format fields as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_exports(
    export_dir: SharedPath,
    names: Sequence[str],
    build_df: Callable[[Sequence[str]], DataFrame],
    order_by: Sequence[str] = (),
    marker: str | None = None,
) -> dict[str, str]:
    """Write several exports of one feed and return error messages keyed by failed export name.

    ``build_df(names)`` returns the rows for those exports, with the export name in ``file_name``.
    Each part file is sorted by the ``order_by`` columns; neither they nor ``file_name`` are written.
    All exports share one pass over the source. If that fails, each is retried individually to
    isolate the failure. A failed export leaves any previous export of the same name unchanged.
    If ``marker`` is set, each export gets an empty file of that name so its writer can identify it.
    """
    failures = {
        name: "Not a plain file name" for name in names if not is_path_safe_name(name)
    }
    batches = [[name for name in names if name not in failures]]
    for batch in filter(None, batches):
        try:
            _publish_exports(export_dir, batch, build_df(batch), order_by, marker)
        except EXPORT_ERRORS as error:
            if len(batch) > 1:
                log.warning(
                    "Writing %s together failed; trying one by one: %s", batch, error
                )
                batches += [[name] for name in batch]
            else:
                failures[batch[0]] = f"{type(error).__name__}: {error}"
    for name, reason in failures.items():
        log.error("Export %s failed: %s", name, reason)
    return failures


def withdraw_export(export_dir: SharedPath, name: str) -> SharedPath:
    """Archive an export so that loaders ignore it, and return its new path. Nothing is deleted."""
    archive_path = export_dir / WITHDRAWN_FOLDER / f"{name}.{uuid.uuid4().hex}"
    (export_dir / WITHDRAWN_FOLDER).make_folder()
    (export_dir / name).move_to(archive_path)
    return archive_path


def _publish_exports(
    export_dir: SharedPath,
    names: Sequence[str],
    df: DataFrame,
    order_by: Sequence[str],
    marker: str | None,
) -> None:
    indexed = with_columns(
        df, export=f"array_position(array({', '.join(map(literal, names))}), file_name)"
    )
    records = indexed.sortWithinPartitions("export", *order_by).drop(
        "file_name", *order_by
    )
    with export_dir.staging_area() as staging_dir:
        records.write.options(**CSV_DIALECT).partitionBy("export").csv(str(staging_dir))
        for index, name in enumerate(names, 1):
            partition_dir = staging_dir / f"export={index}"
            if not partition_dir.exists():
                (partition_dir / "part-00000.csv").create(
                    format_csv_record(records.drop("export").columns) + "\n"
                )
            if marker:
                (partition_dir / marker).create()
            previous_export = (
                withdraw_export(export_dir, name)
                if (export_dir / name).exists()
                else None
            )
            try:
                partition_dir.move_to(export_dir / name)
            except EXPORT_ERRORS:
                if previous_export:
                    previous_export.move_to(export_dir / name)
                raise
            (export_dir / name).mark_finished()


def count_records(export_dir: SharedPath, names: Sequence[str]) -> DataFrame:
    """Read the exports back and return ``row_count`` per ``file_name``, omitting empty exports."""
    if not names:
        return create_local_df(
            export_dir.spark, [], "file_name STRING, row_count BIGINT"
        )
    reader = export_dir.spark.read.options(**CSV_DIALECT).schema("first_field STRING")
    records = reader.csv([str(export_dir / name) for name in names])
    file_counts = aggregate_by(
        records.select("_metadata.file_path"), ["file_path"], records="count(*)"
    )
    export_name_expr = (
        "url_decode(replace(split_part(file_path, '/', -2), '+', '%2B')) AS file_name"
    )
    return aggregate_by(file_counts, [export_name_expr], row_count="sum(records)")
