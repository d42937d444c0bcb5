"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator
from weakref import WeakSet

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tablecraft.session import ship_to_executors

# Rows handled at once inside a task, so that long texts stay within a worker's memory.
ROWS_AT_ONCE = 1000


# Longer words are not remembered, so that a number of words bounds the memory they take.
REMEMBERED_CHARS = 32
# What the operator now running in this worker keeps from one task to the next.
_KEPT: dict = {}
_BROADCASTS: WeakSet[Broadcast] = WeakSet()


def kept(key: Hashable, make: Callable):
    """The value of ``make()``, made once per worker and operator.

    Workers live on between tasks. Tokenizers and caches of words stay for an operator's next
    task and are let go when the worker turns to another operator.
    """
    if key not in _KEPT:
        _KEPT[key] = make()
    return _KEPT[key]


def _turn_to(operator: str) -> None:
    if _KEPT.get("operator") != operator:
        _KEPT.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _KEPT["operator"] = operator


def shared(spark: SparkSession, value) -> Broadcast:
    """Broadcast ``value`` until ``release_shared`` is called."""
    sent = spark.sparkContext.broadcast(value)
    _BROADCASTS.add(sent)
    return sent


def release_shared() -> None:
    """Free the executors' copies of broadcast values; a later use sends them again."""
    for sent in list(_BROADCASTS):
        sent.unpersist()
    _BROADCASTS.clear()


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors first."""
    ship_to_executors(df.sparkSession)
    operator = function.__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _turn_to(operator)
        yield from function(batches)

    return df.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches into slices of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
