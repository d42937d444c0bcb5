"""Nearest neighbours and groups of neighbours on the earth's surface.

Places are points in space on a sphere, so poles and the 180th meridian are like any other
spot. Space is cut into cubes: two points can only be near each other when their cubes are,
which turns a search by distance into a join on cube numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.components import connected_components
from tablecraft.session import ship_to_executors, stored

EARTH_METRES = 6_371_000
# The first search reaches this many metres, each further one this many times as far.
FIRST_REACH, GROWTH = 24, 3
# The last search covers the whole earth.
REACHES = [FIRST_REACH * GROWTH ** i for i in range(13)]
# A search deals places to cubes this many times as wide as it reaches. It is only begun in
# cubes with this many rows for each one wanted, where most places find enough.
WIDTH, ROWS_PER_WANTED = 4, 8
# Distances that a task computes at once.
PAIRS_AT_ONCE = 100_000
# More than half of the way around the earth.
MOST_METRES = 1 << 25
AXES = ("x", "y", "z")
# Cubes along each side of the cells through which close cubes find each other.
CELL_CUBES = 16


def valid_position(latitude: Column, longitude: Column) -> Column:
    """Whether both are numbers in range; false for NULL and NaN."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def in_space(latitude: Column, longitude: Column) -> list[Column]:
    """The point's x, y and z in metres from the earth's centre."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    values = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [(v * EARTH_METRES).alias(axis) for axis, v in zip(AXES, values)]


def squared_chord(a: str, b: str) -> Column:
    """Square of the straight distance between two points in space, given as column prefixes."""
    apart = [F.col(f"{a}{c}") - F.col(f"{b}{c}") for c in AXES]
    return apart[0] * apart[0] + apart[1] * apart[1] + apart[2] * apart[2]


def surface_metres(squared: Column) -> Column:
    """Great-circle distance for a squared straight distance."""
    return 2 * EARTH_METRES * F.asin(F.least(F.lit(1.0), F.sqrt(squared) / (2 * EARTH_METRES)))


def _cube(side: float, shift: Column | float = 0) -> list[Column]:
    return [F.floor((F.col(c) + shift) / side).alias(f"c{c}") for c in AXES]


def _group_key(group: str) -> Column:
    """The group as text that also tells NULL from every value."""
    return F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))


class _Search:
    """The nearest rows of the places in one cube, from rows that come piece by piece."""

    def __init__(self, wanted: int, reach: float) -> None:
        self.wanted, self.reach = wanted, reach
        self.places, self.spots = np.zeros(0, np.int64), np.zeros((3, 0))
        self.found: list[tuple] = []

    def ask(self, places: np.ndarray, spots: np.ndarray) -> None:
        self.places, self.spots = np.r_[self.places, places], np.c_[self.spots, spots]

    def offer(self, ids: np.ndarray, spots: np.ndarray, values: pa.Array) -> None:
        order = np.argsort(ids, kind="stable")
        ids, spots, rows = ids[order], spots[:, order], len(ids)
        step, found = max(1, PAIRS_AT_ONCE // rows), []
        for at in range(0, len(self.places), step):
            squared = sum((a[at:at + step, None] - b) ** 2 for a, b in zip(self.spots, spots))
            near = np.flatnonzero(squared <= self.reach * self.reach)
            half = np.sqrt(squared.ravel()[near]) / (2 * EARTH_METRES)
            metres = np.floor(2 * EARTH_METRES * np.arcsin(np.minimum(1, half)) + 0.5).astype(np.int64)
            # One number sorts by place, metres and identifier.
            place, row = np.divmod(near, rows)
            keys = np.sort((place * MOST_METRES + metres) * rows + row)
            counts = np.bincount(place, minlength=1)
            keys = keys[np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts) < self.wanted]
            far, row = np.divmod(keys, rows)
            found.append((far // MOST_METRES + at, far % MOST_METRES, row))
        place, metres, row = map(np.concatenate, zip(*found))
        more = place, metres, ids[row], values.take(pa.array(order[row]))
        if self.found:
            *numbers, values = zip(self.found[0], more)
            more = self._first(*map(np.concatenate, numbers), pa.concat_arrays(values))
        self.found = [more]

    def _first(self, place: np.ndarray, metres: np.ndarray, ids: np.ndarray, values: pa.Array) -> tuple:
        order = np.lexsort((ids, metres, place))
        sorted_places = place[order]
        order = order[np.arange(len(order)) - np.searchsorted(sorted_places, sorted_places) < self.wanted]
        return place[order], metres[order], ids[order], values.take(pa.array(order))

    def answer(self, everywhere: bool) -> pa.RecordBatch | None:
        """What was found, and whether that is complete: no unseen row can be as near."""
        if not self.found:
            return None
        place, metres, ids, values = self.found[0]
        ends = np.searchsorted(place, np.arange(len(self.places) + 1))
        complete = np.diff(ends) == self.wanted
        complete[complete] = metres[ends[1:][complete] - 1] < self.reach
        near = pa.StructArray.from_arrays([pa.array(metres), pa.array(ids), values], ["metres", "id", "value"])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.places), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), near), pa.array(complete | everywhere)],
            names=["place", "near", "complete"])


def _search_cubes(wanted: int, reach: float, everywhere: bool):
    """Search cube by cube. Rows come sorted by cube, in each the places that ask before the others."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, now = None, _Search(wanted, reach)
        for batch in batches:
            cubes, offered, ids, *spots = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
            spots, answers = np.stack(spots), []
            edges = np.flatnonzero(np.r_[True, cubes[1:] != cubes[:-1], True]) if len(cubes) else []
            for start, end in zip(edges[:-1], edges[1:]):
                if cubes[start] != current:
                    answers.append(now.answer(everywhere))
                    current, now = cubes[start], _Search(wanted, reach)
                middle = end - int(np.count_nonzero(offered[start:end]))
                if start < middle:
                    now.ask(ids[start:middle], spots[:, start:middle])
                if middle < end and len(now.places):
                    now.offer(ids[middle:end], spots[:, middle:end], batch.column(6).slice(middle, end - middle))
            answers = [a for a in answers if a]
            if answers:
                yield from pa.Table.from_batches(answers).combine_chunks().to_batches()
        if rest := now.answer(everywhere):
            yield rest

    return search


def _first_searches(places: DataFrame, others: DataFrame, enough: int) -> DataFrame:
    """Add ``turn``: the first of the searches in whose cube a place has ``enough`` rows, or the last."""
    corner = [f"c{c}" for c in AXES]
    smallest = others.groupBy("_group", *_cube(WIDTH * FIRST_REACH)).agg(F.count("*").alias("n"))
    smallest = stored(smallest, "nearby")
    around = [F.floor(F.col(c) / F.pow(F.lit(GROWTH), "turn")).alias(f"{c}_") for c in corner]
    wider = smallest.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(REACHES) - 2))).alias("turn")).select("*", *around)
    keys = ["_group", "turn", *(f"{c}_" for c in corner)]
    crowded = wider.groupBy(keys).agg(F.sum("n").alias("_rows")).where(F.col("_rows") >= enough)
    turns = wider.join(crowded, keys).groupBy("_group", *corner).agg(F.min("turn").alias("turn"))
    return (places.select("*", *_cube(WIDTH * FIRST_REACH)).join(turns, ["_group", *corner], "left")
            .withColumn("turn", F.coalesce("turn", F.lit(len(REACHES) - 1))))


def nearest_rows(points: DataFrame, k: int, id_col: str, group: str, value: str) -> DataFrame:
    """Each row's ``k`` nearest other rows of the same ``group``.

    ``points`` has a unique ``id_col`` of whole numbers, valid latitude and longitude, and a
    ``value`` that is handed on. Adds ``near``, an array of (metres, id, value) from the nearest
    on; distances are rounded to whole metres and equal ones take the smaller identifier first.

    Rows at one spot share a search, and of them only the first ``k + 1`` can be anyone's
    neighbour, so a crowded spot costs no more than others. How far a search reaches follows
    from how crowded its surroundings are: it starts in the smallest cubes, and places whose
    cube holds too few rows wait for larger ones. A search that finds fewer than ``k + 1`` rows
    within its reach is repeated farther out; one that finds them is complete, because all
    unseen rows are farther away.
    """
    spark = points.sparkSession
    ship_to_executors(spark)
    spot, corner = ["_group", "latitude", "longitude"], [f"c{c}" for c in AXES]
    space = in_space(F.col("latitude"), F.col("longitude"))
    rows = points.withColumn("_group", _group_key(group))
    places = stored(rows.select(spot).distinct().withColumn("place", F.monotonically_increasing_id()).select("*", *space), "nearby")
    first = Window.partitionBy(spot).orderBy(id_col)
    others = stored(rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
                    .select("_group", F.col(id_col).cast("long").alias("id"), F.col(value).alias("value"), *space), "nearby")
    kind = others.schema["value"].dataType.simpleString()
    # One number for a cube and group: 64 bits keep those of neighbouring cubes apart.
    cube = F.xxhash64("_group", *corner).alias("cube")
    left = stored(_first_searches(places, others, ROWS_PER_WANTED * (k + 1)).select("place", "_group", *AXES, "turn"), "nearby")
    turns, finished = {r.turn for r in left.select("turn").distinct().collect()}, []
    for turn, reach in enumerate(REACHES):
        if turn not in turns:
            continue
        side, everywhere = WIDTH * reach, turn == len(REACHES) - 1
        here = left.where(F.col("turn") == turn).select("*", *_cube(side)).select(cube, "place", *AXES)
        asked = stored(here.select("cube").distinct(), "nearby")
        # A row is offered to every cube within reach of it: at most two along each axis.
        ends = zip(_cube(side, -reach), _cube(side, reach))
        cubes = F.array_distinct(F.array(*(F.struct(*at) for at in product(*ends))))
        offered = others.select("*", F.inline(cubes)).select(cube, "id", *AXES, "value").join(asked, "cube", "left_semi")
        both = (here.select("cube", F.lit(False).alias("offered"), "place", *AXES, F.lit(None).cast(kind).alias("value"))
                .union(offered.select("cube", F.lit(True), "id", *AXES, "value")))
        found = stored(both.repartition("cube").sortWithinPartitions("cube", "offered").mapInArrow(
            _search_cubes(k + 1, reach, everywhere),
            f"place long, near array<struct<metres:bigint,id:bigint,value:{kind}>>, complete boolean"), "nearby")
        finished.append(found.where("complete").select("place", "near"))
        again = found.where("not complete").select("place")
        if not again.isEmpty():
            turns.add(turn + 1)
            later = left.where(F.col("turn") == turn).join(again, "place", "left_semi").withColumn("turn", F.lit(turn + 1))
            left = stored(left.where(F.col("turn") > turn).union(later), "nearby")
    if not finished:
        return points.withColumn("near", F.lit(None).cast(f"array<struct<metres:bigint,id:bigint,value:{kind}>>"))
    searched = finished[0]
    for more in finished[1:]:
        searched = searched.union(more)
    near = F.slice(F.filter("near", lambda n: n["id"] != F.col(id_col)), 1, k)
    return (rows.join(places.select(*spot, "place"), spot).join(searched, "place")
            .select(*points.columns, near.alias("near")))


def cells_within(distance: int) -> Column:
    """The cells, ``CELL_CUBES`` cubes wide, that hold the cubes up to ``distance`` cubes away."""
    ends = [[F.floor((F.col(f"c{c}") + step) / CELL_CUBES).alias(f"g{c}") for step in (-distance, distance)] for c in AXES]
    return F.array_distinct(F.array(*(F.struct(*corner) for corner in product(*ends))))


def neighbour_groups(points: DataFrame, metres: float, owner: str, id_col: str) -> DataFrame:
    """Groups of an owner's items that chains of neighbours connect.

    ``points`` has one or more valid positions for each item. Two items of one owner are
    neighbours when positions of theirs are at most ``metres`` apart. Returns owner, item,
    group_id (the smallest item in the group) and group_size.

    All positions in a cube with a diagonal of ``metres`` are neighbours, so cubes are linked
    instead of items: a crowded address is one cube. Cubes find each other through larger
    cells, of which most cubes reach only one or two. One position of each cube is compared
    first; the others are only read for close cubes that this leaves undecided.
    """
    def name(owner: str, prefix: str = "") -> Column:
        return F.concat_ws(" ", F.coalesce(F.col(owner).cast("string"), F.lit("-")), *(f"{prefix}c{c}" for c in AXES))

    place = in_space(F.col("latitude"), F.col("longitude"))
    side = metres / math.sqrt(3) * (1 - 1e-9)
    spots = points.select(owner, id_col, "latitude", "longitude", *place).select("*", *_cube(side)).withColumn("cube", name(owner))
    spot = F.struct("latitude", "longitude")
    cubes = stored(spots.groupBy(owner, *(f"c{c}" for c in AXES)).agg(F.min(spot).alias("first"), F.max(spot).alias("last"))
                   .select(F.col(owner).alias("owner"), *(f"c{c}" for c in AXES), "first.*", (F.col("first") != F.col("last")).alias("several")),
                   "nearby").select("*", *place).drop("latitude", "longitude")
    here = cubes.select("*", F.inline(cells_within(2)))
    there = cubes.select("*", *(F.floor(F.col(f"c{c}") / CELL_CUBES).alias(f"g{c}") for c in AXES))
    there = there.toDF(*(f"o{c}" for c in there.columns))
    same_cell = [F.col("owner").eqNullSafe(F.col("oowner")), *(F.col(f"g{c}") == F.col(f"og{c}") for c in AXES)]
    # Of two cubes, one finds the other.
    ahead = F.struct(*(f"c{c}" for c in AXES)) < F.struct(*(f"oc{c}" for c in AXES))
    around = [F.abs(F.col(f"c{c}") - F.col(f"oc{c}")) <= 2 for c in AXES]
    linked = surface_metres(squared_chord("", "o")) <= metres
    pairs = here.join(there, [*same_cell, ahead, *around]).withColumn("linked", linked)
    pairs = stored(pairs.where("linked or several or oseveral")
                   .select(name("owner").alias("cube_a"), name("oowner", "o").alias("cube_b"), "linked"), "nearby")
    unsure = stored(pairs.where("not linked").select("cube_a", "cube_b"), "nearby")
    asked = unsure.select(F.col("cube_a").alias("cube")).union(unsure.select("cube_b"))
    places = spots.select("cube", *AXES).join(asked, "cube", "left_semi").distinct()
    sure = (unsure.join(places.withColumnRenamed("cube", "cube_a"), "cube_a")
            .join(places.toDF("cube_b", *(f"o{c}" for c in AXES)), "cube_b").where(linked).select("cube_a", "cube_b").distinct())
    # An item with several positions ties their cubes together.
    first = stored(spots.groupBy(owner, id_col).agg(F.min("cube").alias("cube_a"), F.max("cube").alias("last"))
                   .select(owner, id_col, "cube_a", (F.col("cube_a") != F.col("last")).alias("spread")), "nearby")
    spread = stored(first.where("spread").select(F.col(owner).alias("_owner"), F.col(id_col).alias("_id"), "cube_a"), "nearby")
    own = (spots.join(spread, F.col(owner).eqNullSafe(F.col("_owner")) & F.col(id_col).eqNullSafe(F.col("_id")))
           .where("cube != cube_a").select("cube_a", F.col("cube").alias("cube_b")).distinct())
    links = pairs.where("linked").select("cube_a", "cube_b").union(sure).union(own)
    parts = connected_components(links).withColumnRenamed("node", "cube_a")
    grouped = (first.join(parts, "cube_a", "left")
               .select(owner, id_col, F.coalesce("component", "cube_a").alias("component")))
    sizes = grouped.groupBy("component").agg(F.min(id_col).alias("group_id"), F.count("*").alias("group_size"))
    return grouped.join(sizes, "component").select(owner, id_col, "group_id", "group_size")
