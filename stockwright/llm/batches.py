"""Apply vectorized kernels to DataFrame columns in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

Kernel = Callable[..., pa.StructArray]


def sanitize_utf8(name: str = "text") -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def iter_slices(batch, slice_bytes: int = SLICE_BYTES) -> Iterator[list[pa.Array]]:
    """Yield row slices of a struct array's columns, split by the byte size of the first (text) column.

    A slice exceeds ``slice_bytes`` by less than the size of its first text, so memory usage scales
    with the longest text rather than with the batch size.
    """
    columns = batch.flatten()
    slice_ids = (
        np.cumsum(pc.binary_length(columns[0]).fill_null(0).to_numpy()) // slice_bytes
    )
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    for start, end in zip(offsets, offsets[1:]):
        yield [column[start:end] for column in columns]


def with_kernel_columns(
    df: DataFrame,
    inputs: list[Column],
    make_kernel: Callable[[], Kernel],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    Each task calls ``make_kernel`` once. The kernel receives ``inputs`` split by :func:`iter_slices` and
    returns one struct per row. No other column leaves the JVM. The struct is unpacked by a generator
    expression, which prevents downstream filters from re-evaluating the UDF.
    """
    output_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_type)

    @F.arrow_udf(output_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            results = [
                kernel(*columns).cast(arrow_type)
                for columns in iter_slices(batch, slice_bytes)
            ]
            yield pa.concat_arrays(results or [pa.array([], arrow_type)])

    passthrough_columns = (
        f"`{name.replace('`', '``')}`" for name in df.drop(*output_type.names).columns
    )
    return df.select(
        *passthrough_columns, F.inline(F.array(apply_kernel(F.struct(*inputs))))
    )


def flat_map(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``kernel`` to each slice from :func:`iter_slices`, emitting any number of rows per slice."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_slices(batch.to_struct_array(), slice_bytes):
                yield pa.RecordBatch.from_struct_array(
                    kernel(*columns).cast(arrow_type)
                )

    return df.mapInArrow(apply_kernel, schema)
