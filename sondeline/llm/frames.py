"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sondeline.functions.barrier import pushdown_barrier
from sondeline.llm.arrays import slice_by_bytes

# Maximum number of keys (ids or digests) to broadcast. Keeps the hash table under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

_SMALL_INPUT_BYTES = 64 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

Kernel = Callable[[pa.Array], Sequence]


def to_valid_utf8(column: str | Column) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    value = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(value.cast("string"), lit("")))


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame with large rows for an expensive UDF.

    Small inputs with too few files to use all cores are repartitioned. The session's Arrow batch
    size limit is also lowered unless the user has set it, because executors and their Python
    workers each hold several off-heap copies of a batch. The setting is not restored afterwards,
    since plans are evaluated lazily.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes <= _SMALL_INPUT_BYTES and 0 < len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism)
    return df


def apply_text_kernel(
    kernel: Kernel, schema_ddl: str, text: str | Column, batch_bytes: int = 1 << 20
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, returning a ``schema_ddl`` struct.

    ``kernel`` receives about ``batch_bytes`` bytes of complete texts per call, which bounds task
    memory. It must return one sequence per struct field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_chunk(texts: pa.Array) -> pa.Array:
        columns = zip(kernel(texts), arrow_fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(schema)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_chunk(texts[chunk])
                for chunk in slice_by_bytes(texts, batch_bytes)
            ]
        )

    return apply(to_valid_utf8(text))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once and add its fields as columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, pushdown_barrier(struct))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of keys and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the text side of the join. Larger inputs are returned unchanged.
    """
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def hash_sample(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct rows, regardless of partitioning.

    Rows are first filtered by hash to a few times the limit, so that each task does not contribute
    a full ``limit`` rows to the final sort.
    """
    row_hash = xxhash64(*df.columns)
    stride = max(df.count() // (2 * limit), 1)
    return (
        df.where(pmod(row_hash, lit(stride)) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )
