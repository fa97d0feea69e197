"""Landing zones for CSV exports, backed by folders or by a table of raw records."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.sql import choose, literal, is_in
from stockwright.operators.frames import (
    with_columns,
    iter_batches,
    create_local_df,
    union_by_name,
    aggregate_by,
)
from stockwright.sinks.files import SUCCESS_MARKER, SharedPath
from stockwright.sinks.scratch import materialize
from stockwright.sources.csv_files import read_header, read_records
from stockwright.sources.snapshots import (
    FALLBACK,
    FORMER_FEED_NAMES,
    PRIMARY,
    rank_snapshots,
)
from stockwright.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Export:
    """Metadata for a completed export. ``header`` is None if its records have differing headers.

    ``layer`` is 1 for an export in the older layer of a :class:`LayeredLanding`.
    """

    folder: str
    file_name: str
    feed: str
    company: str
    stamp: date
    preference: int
    header: str | None
    layer: int = 0


def filter_by_companies(
    exports: Sequence[Export], companies: Sequence[str]
) -> list[Export]:
    """Return the exports for ``companies``, in the order the companies are given."""
    return [
        export
        for company in companies
        for export in exports
        if export.company == company
    ]


class Landing(ABC):
    """Base class for selecting and reading exports from a landing zone."""

    spark: SparkSession

    def candidates(
        self,
        feeds: Sequence[str],
        companies: Sequence[str] | None = None,
        newest: int | None = None,
    ) -> DataFrame:
        """Return the top ``newest`` completed exports per feed and company, or all if None.

        Exports are ranked by path, and only those that would be returned are checked for completion.
        """
        filters = [is_in("feed", feeds)]
        filters += [] if companies is None else [is_in("company", companies)]
        filters += [] if newest is None else [f"preference <= {newest}"]
        incomplete = []
        while True:
            ranked = rank_snapshots(self._files(feeds, incomplete)).filter(
                " AND ".join(filters)
            )
            group_keys = ranked.drop("header").columns
            candidates_df = materialize(
                aggregate_by(
                    ranked, group_keys, header="if(count(*) = 1, min(header), NULL)"
                )
            )
            exports = (
                Export(**row.asDict())
                for rows in iter_batches(candidates_df)
                for row in rows
            )
            if not (
                skipped := [
                    export for export in exports if not self._is_finished(export)
                ]
            ):
                return candidates_df
            incomplete += skipped

    def batches(self, candidates: DataFrame) -> Iterator[list[Export]]:
        """Yield the :meth:`candidates` in batches small enough to read in one job."""
        for rows in iter_batches(candidates):
            yield [self._described(Export(**row.asDict())) for row in sorted(rows)]

    def choose(
        self,
        feeds: Sequence[str],
        companies: Sequence[str] | None = None,
        newest: int = 1,
    ) -> list[Export]:
        """Collect the :meth:`candidates` into a single list."""
        batches = self.batches(self.candidates(feeds, companies, newest))
        return [export for batch in batches for export in batch]

    def records(self, exports: Sequence[Export]) -> DataFrame:
        """Read the records of ``exports``, with each export's location, feed, company and date stamp."""
        metadata_exprs = []
        for name, data_type in (
            ("feed", "STRING"),
            ("company", "STRING"),
            ("stamp", "DATE"),
        ):
            value_by_file = {
                export.file_name: getattr(export, name) for export in exports
            }
            metadata_exprs.append(
                f"CAST({choose('file_name', value_by_file)} AS {data_type}) AS {name}"
            )
        df = (
            self._read(exports)
            if exports
            else create_local_df(self.spark, [], SCHEMAS["export_rows"])
        )
        return df.selectExpr("*", *metadata_exprs)

    def _described(self, export: Export) -> Export:
        """Populate the export's header if the file listing does not provide it."""
        return export

    def _is_finished(self, export: Export) -> bool:
        return True

    @abstractmethod
    def _files(self, feeds: Sequence[str], incomplete: Sequence[Export]) -> DataFrame:
        """List ``folder``, ``file_name`` and ``header`` for ``feeds``, excluding ``incomplete`` exports."""

    @abstractmethod
    def _read(self, exports: Sequence[Export]) -> DataFrame:
        """Read exports as ``folder``, ``file_name``, ``row_no``, ``header`` and ``record`` columns."""


class LandedTable(Landing):
    """Exports stored as a table of raw records, which can be read in parallel."""

    def __init__(self, export_rows: DataFrame):
        self.spark = export_rows.sparkSession
        self._rows = export_rows

    def _files(self, feeds: Sequence[str], incomplete: Sequence[Export]) -> DataFrame:
        feed_names = [
            *feeds,
            *(old for old, new in FORMER_FEED_NAMES.items() if new in feeds),
        ]
        prefix_filter = " OR ".join(
            f"startswith(file_name, {literal(name + '_')})" for name in feed_names
        )
        return (
            self._rows.filter(prefix_filter)
            .selectExpr("folder", "file_name", "header")
            .distinct()
        )

    def _read(self, exports: Sequence[Export]) -> DataFrame:
        filters = []
        for folder in sorted({export.folder for export in exports}):
            file_names = [
                export.file_name for export in exports if export.folder == folder
            ]
            filters.append(
                f"folder = {literal(folder)} AND {is_in('file_name', file_names)}"
            )
        return self._rows.filter(" OR ".join(filters))


class ExportFolders(Landing):
    """Exports in a primary and an optional fallback folder, as CSV files or part-file directories."""

    def __init__(self, spark: SparkSession, primary: str, fallback: str | None = None):
        self.spark = spark
        paths = {PRIMARY: primary, FALLBACK: fallback}
        self._folders = {
            role: SharedPath(spark, str(path)) for role, path in paths.items() if path
        }
        for folder in self._folders.values():
            if not folder.is_folder():
                raise FileNotFoundError(
                    f"Export folder {folder} does not exist; run an export first"
                )

    def _described(self, export: Export) -> Export:
        return replace(export, header=read_header(self._path(export)))

    def _files(self, feeds: Sequence[str], incomplete: Sequence[Export]) -> DataFrame:
        excluded = {(export.folder, export.file_name) for export in incomplete}
        listing = {
            (role, name)
            for role, folder in self._folders.items()
            for name in folder.names()
        }
        files = create_local_df(
            self.spark, listing - excluded, "folder STRING, file_name STRING"
        )
        return with_columns(files, header="string(NULL)").coalesce(1)

    def _is_finished(self, export: Export) -> bool:
        return (self._path(export) / SUCCESS_MARKER).exists() or not self._path(
            export
        ).is_folder()

    def _path(self, export: Export) -> SharedPath:
        return self._folders[export.folder] / export.file_name

    def _read(self, exports: Sequence[Export]) -> DataFrame:
        metadata_exprs = {
            name: choose(
                "export", {i: getattr(export, name) for i, export in enumerate(exports)}
            )
            for name in ("folder", "file_name", "header")
        }
        return with_columns(
            read_records([self._path(export) for export in exports]), **metadata_exprs
        ).drop("export")


class LayeredLanding(Landing):
    """Overlay of two landing zones. ``newer`` overrides ``older`` for the same folder and file name."""

    def __init__(self, newer: Landing, older: Landing):
        self.spark = newer.spark
        self._layers = (newer, older)

    def _files(self, feeds: Sequence[str], incomplete: Sequence[Export]) -> DataFrame:
        newer, older = (
            with_columns(
                landing._files(feeds, [e for e in incomplete if e.layer == layer]),
                layer=str(layer),
            )
            for layer, landing in enumerate(self._layers)
        )
        return newer.unionByName(
            older.join(newer, ["folder", "file_name"], "left_anti")
        )

    def _described(self, export: Export) -> Export:
        return self._layers[export.layer]._described(export)

    def _is_finished(self, export: Export) -> bool:
        return self._layers[export.layer]._is_finished(export)

    def _read(self, exports: Sequence[Export]) -> DataFrame:
        return union_by_name(
            self._layers[layer]._read(
                [export for export in exports if export.layer == layer]
            )
            for layer in sorted({export.layer for export in exports})
        )
