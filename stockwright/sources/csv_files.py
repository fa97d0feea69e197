"""Parallel reader for CSV exports, each a single file or a directory of part files.

Files are read line by line, in the blocks that Spark splits them into. A quoted field may contain
newlines, so a block cannot tell whether its first line starts a record. A first pass therefore computes
each block's end state for both cases. Chaining these summaries gives every block its start state and
first line number, and a second pass assembles the records. Only records that span a block boundary
are shuffled, and the output is the same regardless of how the files are split.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockwright.functions.sql import literal, is_in
from stockwright.operators.frames import (
    with_columns_once,
    project,
    union_by_name,
    aggregate_by,
)
from stockwright.sinks.files import SharedPath
from stockwright.sources.csv_records import FIRST_RECORD_PATTERN

_HEADER_CHUNK_SIZE = 1 << 12
_BLOCK_KEY = ["export", "file", "offset", "length"]
_RECORD_PARTS_SCHEMA = (
    "export INT, row_no BIGINT, line_no BIGINT, record STRING, is_whole BOOLEAN"
)
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# Matches a line that ends inside a quoted field when parsed from the start of a record.
_ENDS_IN_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def read_header(export_path: SharedPath) -> str:
    """Return the first record of an export, regardless of its length."""
    file_path = (
        export_path.first_file("part-") if export_path.is_folder() else export_path
    )
    size = _HEADER_CHUNK_SIZE
    while file_path:
        chunk = file_path.head(size)
        text = chunk.decode("utf-8-sig", errors="replace")
        header = re.match(FIRST_RECORD_PATTERN, text)[0]
        if len(header) < len(text) or len(chunk) < size:
            return header.removesuffix("\r")
        size *= 8
    return ""


def read_records(export_paths: Sequence[SharedPath]) -> DataFrame:
    """Return the raw text of each non-header ``record`` with the index of its ``export``.

    ``row_no`` is the number of lines before the record in its export. Empty lines are skipped.
    """
    lines = _read_lines(export_paths)
    start_states, boundary_blocks = _resolve_block_boundaries(lines)
    records = _assemble_records(lines, start_states).filter("is_whole")
    if boundary_blocks:
        boundary_lines = lines.filter(
            is_in("concat(offset, ':', file)", boundary_blocks)
        )
        spanning_records = aggregate_by(
            _assemble_records(boundary_lines, start_states).filter("NOT is_whole"),
            ["export", "row_no"],
            record=r"array_join(sort_array(collect_list(struct(line_no, record))).record, '\n')",
        )
        records = union_by_name([records, spanning_records])
    strip_cr_expr = (
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    return project(
        records.filter(r"record NOT IN ('', '\r')"),
        f"export, row_no, {strip_cr_expr} AS record",
    )


def _read_lines(export_paths: Sequence[SharedPath]) -> DataFrame:
    """Read each line with its block key and whether it ends inside quotes, for both start states."""
    spark = export_paths[0].spark
    # Both passes need identical splits, so these must not depend on the current executor count.
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    lines = union_by_name(
        project(
            spark.read.text(str(path), lineSep="\n"),
            f"""{index} AS export, _metadata.file_name AS file, _metadata.file_block_start AS offset,
            _metadata.file_block_length AS length, value, contains(value, '"') AS has_quote""",
        )
        for index, path in enumerate(export_paths)
    )
    ends_in_quotes = f"RLIKE {literal(_ENDS_IN_QUOTES)}"
    lines = with_columns_once(
        lines,
        opens=f"has_quote AND value {ends_in_quotes}",
        stays_open=f"""NOT has_quote OR '"' || value {ends_in_quotes}""",
    )
    return lines.selectExpr(
        *_BLOCK_KEY, "make_valid_utf8(value) AS line", "opens", "stays_open"
    )


def _resolve_block_boundaries(lines: DataFrame) -> tuple[dict[tuple, tuple], list[str]]:
    """Return each block's start state, and the blocks that start or end mid-record.

    A start state holds three line numbers: the block's first line, the start of the record that line
    continues (None if it starts a new one), and the file's header. One row per block is collected
    to the driver, as many as Spark itself lists to plan the scan.
    """
    transition_expr = (
        "if(opens OR NOT stays_open, struct(turn, opens, stays_open), NULL)"
    )
    transitions = f"sort_array(collect_list({transition_expr}))"
    # The accumulator is the line ID (`turn`) where the open record began: null if none is open,
    # -1 if it began before this block.
    merge_expr = """(began, line) -> CASE
        WHEN began IS NULL AND line.opens THEN line.turn WHEN line.stays_open THEN began
    END"""
    blocks = aggregate_by(
        lines.selectExpr("*", "monotonically_increasing_id() AS turn"),
        _BLOCK_KEY,
        lines="count(*)",
        from_outside=f"aggregate({transitions}, bigint(NULL), {merge_expr}) - min(turn)",
        from_inside=f"aggregate({transitions}, -1L, {merge_expr}) - min(turn)",
    )

    def block_sort_key(block) -> tuple:
        padded_name = re.sub("[0-9]+", lambda digits: digits[0].zfill(20), block.file)
        return block.export, padded_name, block.offset

    start_states = {}
    boundary_blocks = []
    export = None
    for block in sorted(blocks.collect(), key=block_sort_key):
        if block.export != export:
            export, line_no = block.export, 0
        if block.offset == 0:
            open_row_no, header_line = None, line_no
        start_states[block[: len(_BLOCK_KEY)]] = (line_no, open_row_no, header_line)
        open_row_offset = (
            block.from_outside if open_row_no is None else block.from_inside
        )
        if (open_row_no, open_row_offset) != (None, None):
            boundary_blocks.append(f"{block.offset}:{block.file}")
        if open_row_offset is None or open_row_offset >= 0:
            open_row_no = None if open_row_offset is None else line_no + open_row_offset
        line_no += block.lines
    return start_states, boundary_blocks


def _assemble_records(lines: DataFrame, start_states: dict[tuple, tuple]) -> DataFrame:
    """Merge each block's lines into records. A record spanning blocks yields one fragment per block.

    The helpers are nested so they are pickled by value and executors don't need this package installed.
    """

    def split_by_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_changes = reduce(
                pc.or_, (pc.not_equal(batch[n][1:], batch[n][:-1]) for n in _BLOCK_KEY)
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(key_changes) + 1, len(batch)]
            ):
                yield tuple(batch[name][start].as_py() for name in _BLOCK_KEY), batch[
                    start:end
                ]

    def number_lines(
        chunks: Iterator[tuple], line_no: int, open_row_no: int | None
    ) -> Iterator[pa.Table]:
        """Add each line's number, its record's ``row_no``, and whether it ends that record."""
        for _, chunk in chunks:
            line_nos = line_no + np.arange(len(chunk))
            opens, stays_open = (
                chunk[name].to_numpy(False) for name in ("opens", "stays_open")
            )
            is_transition = opens | ~stays_open
            states = [open_row_no is not None]
            for next_states in zip(
                opens[is_transition].tolist(), stays_open[is_transition].tolist()
            ):
                states.append(next_states[states[-1]])
            in_quotes = np.array(states)[np.append(0, np.cumsum(is_transition))]
            row_nos = np.maximum.accumulate(
                np.where(in_quotes[:-1], open_row_no or 0, line_nos)
            )
            columns = [
                chunk["export"],
                row_nos,
                line_nos,
                chunk["line"],
                ~in_quotes[1:],
            ]
            yield pa.table(
                columns, names=["export", "row_no", "line_no", "record", "is_last"]
            )
            line_no = line_no + len(chunk)
            open_row_no = row_nos[-1] if in_quotes[-1] else None

    def merge_lines(
        tables: list[pa.Table], header_line: int
    ) -> Iterator[pa.RecordBatch]:
        lines = pa.concat_tables(tables)
        bounds = np.flatnonzero(
            np.diff(lines["row_no"].to_numpy(), prepend=-1, append=-2)
        )
        first_lines = lines.drop_columns("record").take(bounds[:-1])
        has_ended = lines["is_last"].take(bounds[1:] - 1)
        record_lines = pa.ListArray.from_arrays(
            bounds.astype(np.int32), lines["record"].combine_chunks()
        )
        is_whole = pc.and_(
            pc.equal(first_lines["row_no"], first_lines["line_no"]), has_ended
        )
        parts = first_lines.set_column(3, "record", pc.binary_join(record_lines, "\n"))
        parts = parts.append_column("is_whole", is_whole)
        yield from parts.filter(pc.not_equal(parts["row_no"], header_line)).to_batches()

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_key, chunks in groupby(split_by_block(batches), key=itemgetter(0)):
            line_no, open_row_no, header_line = start_states[block_key]
            buffer = []
            for chunk in number_lines(chunks, line_no, open_row_no):
                if len(record_ends := np.flatnonzero(chunk["is_last"])):
                    yield from merge_lines(
                        [*buffer, chunk[: record_ends[-1] + 1]], header_line
                    )
                    buffer, chunk = [], chunk[record_ends[-1] + 1 :]
                buffer.append(chunk)
            yield from merge_lines(buffer, header_line)

    return lines.mapInArrow(assemble_partition, _RECORD_PARTS_SCHEMA)
