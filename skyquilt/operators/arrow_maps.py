"""Shuffle-free ``mapInArrow`` wrappers that process cubes as NumPy stacks and files row by row."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyquilt.functions.pixels import has_valid_shape
from skyquilt.schemas import BANDS, MAX_PIXEL_VALUE

# Stacks of this many values fit in the CPU cache and bound task memory regardless of image size.
STACK_VALUES = 1 << 17
_BATCH_BYTES = 16 << 20
_DEFAULT_FIELD_BYTES = 64

CubeKernel = Callable[..., Iterable[Mapping[str, object]]]


def to_arrow(values: object, data_type: pa.DataType, n_rows: int) -> pa.Array:
    if pa.types.is_list(data_type):
        flat = np.ascontiguousarray(
            values, data_type.value_type.to_pandas_dtype()
        ).ravel()
        has_nan = flat.dtype.kind == "f" and bool(np.isnan(flat).any())
        offsets = np.arange(n_rows + 1, dtype=np.int32) * (flat.size // n_rows)
        return pa.ListArray.from_arrays(offsets, pa.array(flat, from_pandas=has_nan))
    if isinstance(values, (np.ndarray, list)):
        return pa.array(values, data_type)
    return pa.repeat(pa.scalar(values, data_type), n_rows)


def iter_valid_stacks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and pixels of valid cubes, stacked by image size. Shapes must already be validated."""
    pixels = batch["pixels"]
    flat = pixels.values.fill_null(-1).to_numpy()
    offsets = pixels.offsets.to_numpy()
    size_keys = (
        batch["height"].to_numpy().astype(np.int64) << 32 | batch["width"].to_numpy()
    )
    for size_key in np.unique(size_keys).tolist():
        shape = (*divmod(size_key, 1 << 32), len(BANDS))
        group_indices = np.flatnonzero(size_keys == size_key)
        stack_size = max(1, STACK_VALUES // math.prod(shape))
        windows = sliding_window_view(flat, math.prod(shape))
        for start in range(0, len(group_indices), stack_size):
            row_indices = group_indices[start : start + stack_size]
            values = windows[offsets[row_indices]]
            # Negative values exceed the maximum when viewed as unsigned, so one comparison checks both bounds.
            is_valid = values.view(np.uint32).max(axis=1) <= MAX_PIXEL_VALUE
            if not is_valid.all():
                row_indices = row_indices[is_valid]
                values = values[is_valid]
            if len(row_indices):
                yield row_indices, values.reshape(-1, *shape)


def map_cubes(
    cubes: DataFrame,
    kernel: CubeKernel,
    result_ddl: str,
    *,
    keep: Sequence[str] = ("image_prefix",),
    uses: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to the valid cubes and drop invalid ones.

    The kernel receives a stack of shape (image, row, column, band) and one array per column in ``uses``. Each
    mapping it yields produces one row per image, with the columns in ``keep`` and ``result_ddl``. Each mapping
    value is either a scalar or an array indexed by image on its first axis. NaN in an array column becomes null.
    """
    keep, uses, result_schema = list(keep), list(uses), StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, images in iter_valid_stacks(batch):
                passthrough_columns = [batch[name].take(row_indices) for name in keep]
                kernel_args = [
                    batch[name].take(row_indices).to_numpy(zero_copy_only=False)
                    for name in uses
                ]
                for result in kernel(images, *kernel_args):
                    new_columns = [
                        to_arrow(result[field.name], field.type, len(row_indices))
                        for field in arrow_schema
                    ]
                    yield pa.record_batch(
                        passthrough_columns + new_columns,
                        names=keep + arrow_schema.names,
                    )

    input_df = cubes.where(has_valid_shape()).select(
        *dict.fromkeys([*keep, *uses, "height", "width", "pixels"])
    )
    return input_df.mapInArrow(
        process_partition,
        StructType([input_df.schema[name] for name in keep] + result_schema.fields),
    )


def _estimate_bytes(value: object) -> int:
    return (
        len(value)
        if isinstance(value, bytes)
        else getattr(value, "nbytes", _DEFAULT_FIELD_BYTES)
    )


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], result_ddl: str
) -> DataFrame:
    """Replace each row with the tuples yielded by ``func(*row)``, emitted in batches of bounded size."""
    schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), arrow_schema)
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                for result in func(*row):
                    buffer.append(result)
                    buffered_bytes += sum(map(_estimate_bytes, result))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_record_batch(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, schema)
