"""A Merkle manifest of a table: one root digest, and a proof for every row.

Every row is a leaf. The leaves of a group (a language, say) stand in the order of their
identifiers and are hashed in runs of eight, level by level, until one node is left; the
groups' last nodes are hashed the same way up to the root.

No table is sorted to find a leaf's place. Identifiers become bits in 64-bit words, merged
per group with only non-empty words kept, and a directory holds the number of bits before
each word. A leaf's place is its rank: the directory's entry plus the bits below its own.
Each level then gathers its nodes in arrays of eight slots keyed by their parent's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.ordering import with_positions
from tablecraft.session import stored

RUN = 8
# Words of bits that one directory block spans, as a power of two.
BLOCK_BITS = 16
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as ``-`` if null, else its length in bytes, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and all else as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(steps: Column) -> Column:
    """One digest over all siblings, from the leaf's up to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _directory(counts: DataFrame, low: int, high: int) -> DataFrame:
    """Add ``before``: the sum of ``n`` over the group's smaller values of ``at``.

    ``low`` and ``high`` bound ``at``. A window sees one block of values at a time, and the
    blocks' own sums are a smaller table of the same kind.
    """
    def sums(*keys: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    if high - low < 1 << BLOCK_BITS:
        return counts.withColumn("before", sums("group"))
    counts = counts.withColumn("block", F.shiftright("at", BLOCK_BITS))
    blocks = _directory(counts.groupBy("group", F.col("block").alias("at")).agg(F.sum("n").alias("n")),
                        low >> BLOCK_BITS, high >> BLOCK_BITS)
    blocks = blocks.select("group", F.col("at").alias("block"), F.col("before").alias("_base"))
    return (counts.withColumn("before", sums("group", "block")).join(blocks, ["group", "block"])
            .withColumn("before", F.col("before") + F.col("_base")).drop("block", "_base"))


def ranks(ids: DataFrame) -> DataFrame:
    """Add ``place`` to rows of ``group`` and ``id`` (a long): how many smaller identifiers its group has."""
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    keyed = ids.withColumn("at", F.shiftright("id", 6))
    words = keyed.groupBy("group", "at").agg(F.bit_or(bit).alias("bits"))
    words = stored(words.withColumn("n", F.bit_count("bits").cast("long")), "manifest")
    low, high = words.agg(F.min("at"), F.max("at")).first()
    if low is None:
        return ids.withColumn("place", F.lit(0).cast("long"))
    below = F.bit_count(F.expr("bits & ~shiftleft(-1L, cast(id & 63 as int))"))
    return (keyed.join(_directory(words, low, high), ["group", "at"])
            .withColumn("place", F.col("before") + below).select(*ids.columns, "place"))


def _runs(nodes: DataFrame) -> DataFrame:
    """Nodes (group, place, node) gathered in arrays of slots under their parents' places.

    A group's only node moves up as it is; otherwise a run of any size becomes its digest.
    """
    slot = F.pmod("place", F.lit(RUN))
    slots = F.array_compact(F.array(*(F.min(F.when(slot == i, F.col("node"))) for i in range(RUN))))
    runs = nodes.groupBy("group", F.shiftright("place", 3).alias("place")).agg(slots.alias("slots"))
    alone = (F.col("place") == 0) & (F.size("slots") == 1)
    return runs.withColumn("node", F.when(alone, F.col("slots")[0]).otherwise(F.sha2(F.array_join("slots", ""), 256)))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels above ``nodes``, until every group has one node."""
    levels = []
    while True:
        levels.append(stored(_runs(nodes if not levels else levels[-1]), "manifest"))
        if not levels[-1].agg(F.max("place")).first()[0]:
            return levels


def _step(slot: Column) -> Column:
    """The siblings of one slot as an array of one step, or of none for an only node."""
    joined = lambda part: F.array_join(part, "")
    step = F.struct(joined(F.slice("slots", 1, slot)).alias("before"),
                    joined(F.slice("slots", slot + 2, RUN)).alias("after"))
    alone = (F.col("place") == 0) & (F.size("slots") == 1)
    return F.when(alone, F.array().cast(STEPS)).otherwise(F.array(step).cast(STEPS))


def _ways(level: DataFrame) -> DataFrame:
    """The steps from every node in a level's slots up to the root."""
    slots = level.select("group", "place", "slots", "steps", "subroot", F.posexplode("slots").alias("slot", "_"))
    return slots.select("group", (F.col("place") * RUN + F.col("slot")).alias("place"), "subroot",
                        F.concat(_step(F.col("slot")), "steps").alias("steps"))


def prove(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf") -> DataFrame:
    """Add subroot, root and steps to every row of ``leaves``.

    ``subroot`` is the last node of the row's group, ``root`` that of all groups, in bytewise
    order of their names with null first. ``steps`` holds the siblings on the way from the
    leaf to the root, those before and those after the node on it. ``fold`` turns a leaf and
    its steps into the root; a changed leaf gives another one.

    A null identifier counts as the smallest long. Repeated rows have one place and the same
    proof. Of different rows with one identifier in one group, the smallest digest stands in
    the tree, and the others do not fold to the root. Other columns are kept; columns named
    like results are replaced. An empty table gives an empty result.
    """
    kept = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "steps")]
    group = F.when(F.col(group_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group_col).cast("string")))
    rows = leaves.select(group.alias("group"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                         F.col(leaf_col).alias("node"), F.struct(*kept).alias("row"))
    placed = stored(ranks(rows), "manifest")
    levels = _levels(placed)
    # The groups' last nodes are the leaves of one more tree.
    tops = stored(with_positions(levels[-1].select("group", "node"), [F.col("group")], "at"), "manifest")
    upper = _levels(tops.select(F.lit("").alias("group"), F.col("at").alias("place"), "node"))
    top = upper[-1].select("node").first()
    root = F.lit(top[0] if top else None).cast("string")

    way = upper[-1].withColumn("steps", F.array().cast(STEPS)).withColumn("subroot", F.lit(None).cast("string"))
    for level in reversed(upper[:-1]):
        way = level.join(_ways(way), ["group", "place"])
    ends = _ways(way).select(F.col("place").alias("at"), "steps")
    ends = tops.join(ends, "at").select("group", "steps", F.col("node").alias("subroot"))
    way = levels[-1].join(ends, "group")
    for level in reversed(levels[:-1]):
        way = level.join(_ways(way), ["group", "place"])
    slot = F.pmod(F.col("_place"), F.lit(RUN)).cast("int")
    found = (placed.select("group", F.col("place").alias("_place"), F.shiftright("place", 3).alias("place"), "row")
             .join(way, ["group", "place"]))
    return found.select("row.*", "subroot", root.alias("root"), F.concat(_step(slot), "steps").alias("steps"))
