"""Extract fields from raw CSV records by column name, using each record's own header."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from stockwright.functions import parsing
from stockwright.functions.sql import choose, literal
from stockwright.operators.frames import (
    collect_if_small,
    with_columns,
    with_columns_once,
)
from stockwright.sources.column_names import normalize_name, normalize_name_expr

BYTE_ORDER_MARK = "\ufeff"

# Above this many distinct headers, each record's header is parsed on the executors instead.
MAX_PLANNED_HEADERS = 64
# Number of fields extracted per codegen method, which must stay small enough to compile.
_PICKS_PER_STEP = 3

# A field is quoted if it starts with a quote. Anywhere else a quote, such as an inch mark, is a
# literal character, as is anything after the closing quote.
_QUOTED_PART = r'"([^"]*(?:""[^"]*)*)"?'
FIRST_RECORD_PATTERN = rf"(?:{_QUOTED_PART})?[^,\n]*(?:,(?:{_QUOTED_PART})?[^,\n]*)*"
# Java regex equivalents, which need possessive quantifiers to handle long fields.
_JAVA_QUOTED_PART = r'"(?:[^"]++|"")*+'
_JAVA_FIELD = rf"(?:{_JAVA_QUOTED_PART})?+[^,]*+"


def _unquote_expr(field: str) -> str:
    pattern = literal(rf'(?s)\A({_JAVA_QUOTED_PART})"?+(.*+)')
    quoted, suffix = (
        f"regexp_extract({field}, {pattern}, {group})" for group in (1, 2)
    )
    return f"""if(startswith({field}, '"'), replace(substr({quoted}, 2), '""', '"') || {suffix}, {field})"""


def split_record_expr(record: str) -> str:
    """Build a SQL expression that splits a CSV record into an array of all its fields."""
    pattern = literal(rf"\G,({_JAVA_FIELD})")
    regex_split = f"transform(regexp_extract_all(',' || {record}, {pattern}), cell -> {_unquote_expr('cell')})"
    return f"""if(contains({record}, '"'), {regex_split}, split({record}, ','))"""


def _raw_field_expr(record: str, position: str) -> str:
    """Build a SQL expression for one raw field, including quotes; empty if the record is too short."""
    skip_pattern = literal(rf"\A(?:{_JAVA_FIELD},){{")
    field_pattern = literal(rf"}}+({_JAVA_FIELD})")
    regex_field = f"regexp_extract({record}, {skip_pattern} || string({position}) || {field_pattern})"
    prefix = (
        f"substring_index({record} || repeat(',', {position}), ',', {position} + 1)"
    )
    return f"""if(contains({record}, '"'), {regex_field}, substring_index({prefix}, ',', -1))"""


def column_names(header: str) -> str:
    """Build a SQL expression for the array of normalized column names in a header."""
    without_bom = f"replace({header}, {literal(BYTE_ORDER_MARK)}, '')"
    return f"transform({split_record_expr(without_bom)}, name -> {normalize_name_expr('name')})"


def split_header(header: str) -> list[str]:
    """Split a header into column names, using the same rules as :func:`split_record_expr`."""
    fields = re.findall(
        rf",(?:{_QUOTED_PART})?([^,]*)", "," + header.lstrip(BYTE_ORDER_MARK)
    )
    return [quoted.replace('""', '"') + suffix for quoted, suffix in fields]


class Layouts:
    """Maps column names to positions in a record's ``cells``, for a set of headers.

    Exports share a few distinct headers, so positions are resolved once, at planning time.
    If the headers are unknown (None) or too numerous, positions are resolved per record.
    """

    def __init__(self, headers: Iterable[str | None]):
        distinct_headers = list(dict.fromkeys(headers))
        self.planned = (
            None not in distinct_headers
            and len(distinct_headers) <= MAX_PLANNED_HEADERS
        )
        self._positions = {
            header: {
                normalize_name(name): i for i, name in enumerate(split_header(header))
            }
            for header in (distinct_headers if self.planned else ())
        }

    @classmethod
    def of(cls, records: DataFrame) -> "Layouts":
        """Build layouts from the distinct headers in ``records``."""
        header_rows = collect_if_small(
            records.select("header").distinct(), MAX_PLANNED_HEADERS
        )
        return cls(
            [None] if header_rows is None else [row.header for row in header_rows]
        )

    def attach(self, records: DataFrame) -> DataFrame:
        """Add the ``layout`` and ``cells`` columns that :meth:`field` requires."""
        return with_columns_once(
            records, layout=self._layout(), cells=split_record_expr("record")
        )

    def pick(
        self, records: DataFrame, fields: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Extract a small set of ``fields`` as columns, with the same values as :meth:`field`.

        Records are parsed only up to these fields, which is much cheaper than splitting them.
        """
        if not self.planned:
            value_exprs = {
                name: self.field(aliases) for name, aliases in fields.items()
            }
            return with_columns_once(self.attach(records), **value_exprs).select(
                *records.columns, *fields
            )
        names = list(fields)
        df = records.selectExpr("*", f"{self._layout()} AS layout")
        for start in range(0, len(names), _PICKS_PER_STEP):
            positions, raw_exprs, value_exprs = {}, {}, {}
            for name in names[start : start + _PICKS_PER_STEP]:
                position = self._position(
                    [normalize_name(alias) for alias in fields[name]]
                )
                positions[f"{name}_at"] = position or "int(NULL)"
                raw_exprs[f"{name}_written"] = _raw_field_expr("record", f"{name}_at")
                value_exprs[name] = (
                    f"coalesce({parsing.trimmed(_unquote_expr(f'{name}_written'))}, '')"
                )
            df = with_columns_once(
                with_columns(with_columns(df, **positions), **raw_exprs), **value_exprs
            )
        return df.select(*records.columns, *fields)

    def field(self, aliases: Sequence[str], default: str = "''") -> str:
        """Build a SQL expression for the trimmed value of the last column matching any alias.

        It evaluates to '' if the record is too short, and to ``default`` if the header lacks the column.
        """
        position = self._position([normalize_name(alias) for alias in aliases])
        if position is None:
            return default
        value_expr = f"coalesce({parsing.trimmed(f'get(cells, {position})')}, '')"
        return (
            value_expr
            if default == "''"
            else f"if({position} IS NULL, {default}, {value_expr})"
        )

    def _layout(self) -> str:
        if not self.planned:
            return f"reverse({column_names('header')})"
        return choose(
            "header",
            {header: index for index, header in enumerate(self._positions)},
            "-1",
        )

    def _position(self, names: Sequence[str]) -> str | None:
        if not self.planned:
            reverse_positions = (
                f"nullif(array_position(layout, {literal(name)}), 0)" for name in names
            )
            return (
                f"int(size(layout) - array_min(array({', '.join(reverse_positions)})))"
            )
        position_by_layout = [
            max((positions[name] for name in names if name in positions), default=None)
            for positions in self._positions.values()
        ]
        if set(position_by_layout) <= {None}:
            return None
        if len(set(position_by_layout)) == 1:
            return str(position_by_layout[0])
        return f"get(array({', '.join(map(literal, position_by_layout))}), layout)"
