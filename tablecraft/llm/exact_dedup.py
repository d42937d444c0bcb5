"""Exact deduplication by sorting whole texts.

Sampled splitters range-partition the normalised text, each partition is sorted (spilling
to disk when it is large), so equal texts lie side by side, and neighbours are compared in
full. Rows are ordered by the text's first bytes, then its digest, then the identifier: a
text with very many copies is split over several partitions, and only the runs at the
partition edges, two per partition, have to be put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import map_batches
from tablecraft.session import stored

# Bytes of each text that the sort and the sampled splitters look at before the digest.
HEAD_BYTES = 64
DECISIONS = ["keep_id", "group_size", "kept", "text_sha256"]
NO_ID = np.iinfo(np.int64).max


def collapsed_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space made one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one before it and describe the run it belongs to.

    Columns in: ``_text``, ``_id``, then those to return. Rows of the run that is still
    open are held back, all others leave at once.
    """
    part = TaskContext.get().partitionId()
    held: list[pa.RecordBatch] = []
    last: pa.Scalar | None = None
    first_run = True

    def finished(batch: pa.RecordBatch, starts: np.ndarray, edge: bool, keep=None, size=None) -> pa.RecordBatch:
        ids = batch.column("_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        sizes = np.diff(np.r_[starts, len(ids)])
        if keep is None:
            keep = np.repeat(np.minimum.reduceat(ids, starts), sizes)
            size = np.repeat(sizes, sizes)
            lead = np.zeros(len(ids), bool)
            lead[starts] = True  # rows are sorted by id within a run
        else:
            keep, size, lead = np.full(len(ids), keep), np.full(len(ids), size), starts_here(batch)
        more = {"_keep": pa.array(keep), "_size": pa.array(size.astype(np.int64)), "_lead": pa.array(lead),
                "_edge": pa.array(np.full(len(ids), edge)), "_part": pa.array(np.full(len(ids), part, np.int64))}
        out = batch.drop_columns(["_text", "_id"])
        return pa.RecordBatch.from_arrays([*out.columns, *more.values()], names=[*out.schema.names, *more])

    def starts_here(batch: pa.RecordBatch) -> np.ndarray:
        lead = np.zeros(batch.num_rows, bool)
        lead[0] = batch is held[0]
        return lead

    def close(edge: bool) -> Iterator[pa.RecordBatch]:
        if held:
            ids = [b.column("_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).min() for b in held]
            size = sum(b.num_rows for b in held)
            for batch in held:
                yield finished(batch, np.zeros(1, np.int64), edge, min(ids), np.int64(size))
            held.clear()

    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("_text")
        new = np.ones(batch.num_rows, bool)
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or text[0].as_py() != last
        last = text[-1].as_py()
        cuts = np.flatnonzero(new)
        if not len(cuts):
            held.append(batch)
            continue
        if cuts[0]:
            held.append(batch.slice(0, cuts[0]))
        if held:
            yield from close(edge=first_run)
            first_run = False
        if len(cuts) > 1:
            if first_run:  # the partition's first run ends inside its first batch
                held.append(batch.slice(0, cuts[1]))
                yield from close(edge=True)
                first_run = False
                cuts = cuts[1:]
            if len(cuts) > 1:
                yield finished(batch.slice(cuts[0], cuts[-1] - cuts[0]), cuts[:-1] - cuts[0], edge=False)
        held.append(batch.slice(cuts[-1]))
    yield from close(edge=True)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs`` with its group of equal texts.

    Returns ``id_col``, the columns in ``carry``, and keep_id (smallest identifier of the
    group), group_size, kept (true for one row of each group, the one with keep_id) and
    text_sha256 of the normalised text. Texts are equal when they are identical after each
    run of ASCII white space becomes one space; null counts as empty. A null identifier
    comes after all others. Of rows that repeat an identifier and a text one is kept.
    Carried columns named like a result column are left out.
    """
    names = list(dict.fromkeys([id_col, *(c for c in carry or [] if c not in DECISIONS)]))
    rows = docs.select(F.struct(*names).alias("_row"), F.col(id_col).cast("long").alias("_id"),
                       F.col(text_col).alias("_raw"))
    keyed = rows.withColumn("_text", collapsed_space(F.col("_raw")))
    keyed = keyed.select("_row", "_id", "_text", F.substring(F.col("_text").cast("binary"), 1, HEAD_BYTES).alias("_head"),
                         F.unhex(F.sha2("_text", 256)).alias("_sha"))
    order = ["_head", "_sha", F.col("_id").asc_nulls_last()]
    dealt = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    runs = stored(map_batches(
        dealt.select("_text", "_id", "_row", "_sha"), _mark_runs,
        f"_row struct<{fields.replace('` ', '`:')}>, _sha binary, _keep long, _size long, _lead boolean, _edge boolean, "
        "_part long"), "exact_dedup")
    # At most two runs per partition touch its edges, so this side has a known bound.
    edges = runs.where("_edge").groupBy("_sha").agg(
        F.min(F.struct("_keep", "_part")).alias("_first"), F.count("*").alias("_total"))
    joined = runs.join(F.broadcast(edges), "_sha", "left")
    leads = F.col("_lead") & (F.col("_first").isNull() | ~F.col("_edge")
                              | (F.struct("_keep", "_part") == F.col("_first")))
    keep = F.when(F.col("_edge"), F.col("_first._keep")).otherwise(F.col("_keep"))
    return joined.select(
        "_row.*", F.when(keep != NO_ID, keep).alias("keep_id"),
        F.when(F.col("_edge"), F.col("_total")).otherwise(F.col("_size")).alias("group_size"),
        leads.alias("kept"), F.lower(F.hex("_sha")).alias("text_sha256"))
