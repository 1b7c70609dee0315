"""Apply vectorised functions to DataFrame text columns in Arrow batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally.session import unique_column_name

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

# Intermediate arrays are tens of times larger than their input text, so slice the input to bound
# memory use regardless of Spark's batch size.
_SLICE_BYTES = 2**21


def to_valid_utf8(column: str | Column) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch by selecting, ordering and casting `columns` to match `schema`."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def slice_by_size(values: pa.Array, target_size: int = _SLICE_BYTES) -> list[slice]:
    """Return slices of about `target_size` string bytes or list items, never splitting a value."""
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and add its fields as columns, replacing any with the same name."""
    temp_col = unique_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Columns], ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns declared in `ddl`, computed by `func` from one Arrow array per input.

    Batches are sliced by the size of the first input. Only the input columns leave the JVM.
    """
    schema = arrow_schema(ddl)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(batch.field(0)):
                yield record_batch(
                    func(*batch[row_slice].flatten()), schema
                ).to_struct_array()

    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(df, arrow_udf(compute_columns, ddl)(input_struct))


def map_arrow_batches(
    df: DataFrame, func: Callable[..., Columns], ddl: str, *inputs: Column
) -> DataFrame:
    """Like `with_arrow_columns`, but return only the output of `func`, with any number of rows."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch.column(0)):
                yield record_batch(func(*batch[row_slice].columns), schema)

    input_cols = (column.alias(f"input{i}") for i, column in enumerate(inputs))
    return df.select(*input_cols).mapInArrow(process_batches, ddl)
