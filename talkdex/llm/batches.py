"""Helpers for running vectorized functions on size-bounded Arrow slices in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from talkdex.llm.arrays import lengths_to_offsets, find_runs

Columns = Sequence[pa.Array | np.ndarray | Sequence]

SLICE_SIZE = 4 << 20
SLICE_ROWS = 4096


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` to produce the columns of ``schema``, with no shuffle.

    A slice has at most ``SLICE_ROWS`` rows and, excluding its last row, at most ``size`` bytes
    or elements in the column ``by``, which must not contain nulls.
    """
    return map_slices_with_state(df, lambda slices: map(func, slices), schema, by, size)


def map_slices_with_state(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    by: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Like ``map_slices``, but ``func`` can keep state across the slices of a partition."""
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(iter_slices(batches, by, size)))

    return df.mapInArrow(process_partition, schema)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts columns to a record batch matching a Spark ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def iter_slices(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices bounded as in ``map_slices``, releasing unused Arrow memory after each one."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_func(batch[by]).to_numpy())
        target_size = offsets[-1] // (offsets[-1] // size + 1) + 1
        slice_ranges = find_runs(
            offsets[:-1] // target_size, np.arange(len(batch)) // SLICE_ROWS
        )
        for start, length in zip(*slice_ranges):
            yield batch.slice(start, length)
            pa.default_memory_pool().release_unused()
