"""The single entry point to Python workers, for I/O and audio steps with no Spark built-in."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Step = Callable[..., Iterable[tuple]]

# Flush results to the JVM at about this size, regardless of how much a step expands its input.
_FLUSH_BYTES = 2 << 20


def expand_rows(
    df: DataFrame,
    step_factory: Callable[[], Step],
    reads: Sequence[str],
    adds: str,
    drops: Sequence[str] = (),
) -> DataFrame:
    """Flat-map each row to zero or more rows, in Arrow batches and without a shuffle.

    ``step_factory`` is called once per non-empty task. The step receives a row's ``reads``
    columns and yields tuples with the schema ``adds``. Input columns are passed through to each
    output row, except those listed in ``drops`` or replaced by ``adds``.
    """
    added_schema = StructType.fromDDL(adds)
    passthrough_fields = [
        field for field in df.schema if field.name not in {*drops, *added_schema.names}
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    added_arrow_schema = to_arrow_schema(added_schema)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        arrays = [batch[name].take(row_indices) for name in passthrough_names]
        arrays += [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*results), added_arrow_schema.types)
        ]
        return pa.RecordBatch.from_arrays(
            arrays, passthrough_names + added_arrow_schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        step = None
        for batch in batches:
            if step is None:
                step = step_factory()
            row_indices, results, buffer_size = [], [], 0
            for row_idx, values in enumerate(zip(*(batch[name] for name in reads))):
                for result in step(*(value.as_py() for value in values)):
                    row_indices.append(row_idx)
                    results.append(result)
                    buffer_size += sum(
                        len(value)
                        for value in result
                        if isinstance(value, (bytes, str))
                    )
                    if buffer_size >= _FLUSH_BYTES:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffer_size = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return df.mapInArrow(
        process_partition,
        StructType(passthrough_fields + added_schema.fields).toNullable(),
    )


def format_error(error: Exception) -> str:
    """Format an exception for an ``error`` column."""
    return f"{type(error).__name__}: {error}".removesuffix(": ")
