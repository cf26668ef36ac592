"""Running numpy code in Spark tasks on bounded pieces of a table: batches of texts, and buckets of shuffled rows."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelindex.llm.arrays import to_list_array, run_offsets
from reelindex.llm.texts import Texts

BATCH_BYTES = 2**20
BUCKET_BYTES = 8 * 2**20
# A task works through its buckets one by one. It gets more of them once every core has many tasks.
_MIN_BUCKETS_PER_TASK = 3
_MAX_BUCKETS_PER_TASK = 128
_TASKS_PER_CORE = 32

Columns = Sequence[np.ndarray | pa.Array | list]


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """The columns as a batch with exactly the types that Spark expects."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive portions of about ``limit`` in all. An item is never cut."""
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(np.cumsum(sizes) // limit).tolist())
    )


def text_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``batch_bytes`` in its column ``text``, plus one text at most."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[portion] for portion in slices_by_size(sizes, batch_bytes))


def map_texts(
    rows: DataFrame,
    function: Callable[[Texts, pa.RecordBatch], Columns],
    returns: str,
    keep: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Call ``function(texts, batch)`` on bounded batches of rows that have a column ``text``.

    It gives the columns that ``returns`` declares. If it gives one row for each text, the input columns named in
    ``keep`` can be put in front of them.
    """
    schema = StructType(
        [*(rows.schema[name] for name in keep), *StructType.fromDDL(returns)]
    )
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, batch_bytes):
            columns = function(Texts.of(batch["text"]), batch)
            yield to_batch([*(batch[name] for name in keep), *columns], arrow_schema)

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def bucket_count(
    spark: SparkSession, total_bytes: float, bucket_bytes: int = BUCKET_BYTES
) -> int:
    """Enough buckets to bound their size, and to give every core some."""
    return max(
        _MIN_BUCKETS_PER_TASK * spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / bucket_bytes),
    )


def pack_by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Columns:
    """One row for each bucket: its number, and its records as one list per column.

    Spark shuffles such a row at about the price of a single record.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    return [
        buckets[order[offsets[:-1]]],
        *(to_list_array(column[order], offsets) for column in columns),
    ]


def unpack_bucket_column(bucket: pa.Table, name: str) -> np.ndarray:
    """The values in a list column that ``by_bucket`` made, end to end."""
    return pc.list_flatten(bucket[name]).to_numpy()


def _task_count(spark: SparkSession, buckets: int) -> int:
    """The session's number of shuffle partitions, or more where tasks would get too long. None is left empty."""
    per_task = buckets / (_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    per_task = min(max(per_task, _MIN_BUCKETS_PER_TASK), _MAX_BUCKETS_PER_TASK)
    return min(
        buckets,
        max(
            math.ceil(buckets / per_task),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )


def map_buckets(
    rows: DataFrame, buckets: int, function: Callable[[pa.Table], Columns], returns: str
) -> DataFrame:
    """Call ``function`` on the rows of each value of the int column ``bucket``, from 0 to ``buckets - 1``.

    Buckets are dealt to the tasks in turn. Hashing so few numbers would give some tasks several times their share.
    """
    schema = StructType.fromDDL(returns)
    arrow_schema = to_arrow_schema(schema)

    def run(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(function(bucket), arrow_schema)])

    run.__name__ = function.__name__
    dealt = rows.repartitionById(_task_count(rows.sparkSession, buckets), "bucket")
    return dealt.groupBy("bucket").applyInArrow(run, schema)
