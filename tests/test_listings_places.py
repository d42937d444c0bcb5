"""Places on the sphere, compared with the distances between all pairs."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablecraft.operators.nearby import REACHES, _first_searches, _Search, cells_within, nearest_rows, neighbour_groups
from tablecraft.plans.listings_places import host_location_groups, listings_nearest_prices


def metres(lat, lon, lats, lons):
    lat, lon, lats, lons = map(np.radians, (lat, lon, lats, lons))
    half = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(1, half)))


def all_nearest(rows, k):
    """Rows are (id, group, latitude, longitude, value)."""
    found, groups = {}, defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    for members in groups.values():
        ids, lats, lons = (np.array([m[i] for m in members]) for i in (0, 2, 3))
        for at, member in enumerate(members):
            apart = np.round(metres(member[2], member[3], lats, lons)).astype(int)
            order = [i for i in np.lexsort((ids, apart)) if i != at][:k]
            found[member[0]] = [(int(apart[i]), int(ids[i]), members[i][4]) for i in order]
    return found


def valid_rows(spark, folder):
    rows = spark.read.parquet(f"{folder}/listings_raw.parquet").collect()
    return [r for r in rows if r.latitude is not None and r.longitude is not None
            and -90 <= r.latitude <= 90 and -180 <= r.longitude <= 180]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nearest_prices(spark, data_root, folder):
    last = lambda v: (v is None, v if v is not None else 0)
    firsts = {}
    for r in valid_rows(spark, f"{data_root}/{folder}"):
        key = (last(r.arrived_at), r.price, r.latitude, r.longitude, (r.room_type is None, r.room_type or ""))
        if r.price is not None and r.price > 0 and (r.id not in firsts or key < firsts[r.id][0]):
            firsts[r.id] = key, r
    rows = [(i, r.room_type, r.latitude, r.longitude, r.price) for i, (_, r) in firsts.items()]
    wanted = all_nearest(rows, 10)
    found = {r.id: r for r in listings_nearest_prices(spark, f"{data_root}/{folder}").collect()}
    assert set(found) == set(wanted)
    for i, near in wanted.items():
        row, (_, raw) = found[i], firsts[i]
        assert (row.room_type, row.price, row.comparables) == (raw.room_type, raw.price, len(near))
        assert row.nearby_price == (pytest.approx(np.mean([n[2] for n in near])) if near else None)
        assert row.farthest_metres == (near[-1][0] if near else None)


def test_crowds_meridian_and_poles(spark):
    rng = np.random.default_rng(5)
    spots = [(10.0, 20.0)] * 60 + [(10 + a / 1e5, 20 + b / 1e5) for a, b in rng.integers(0, 90, (60, 2))]
    spots += [(0.0, 180.0), (0.0, -180.0), (0.001, 179.999), (-0.001, -179.999), (90.0, 0.0), (90.0, 50.0), (89.9999, -120.0), (-90.0, 3.0)]
    rows = [(int(i), "a" if i % 3 else None, float(lat), float(lon), int(i) * 2) for i, (lat, lon) in enumerate(spots)]
    rows += [(900, "alone", 1.0, 1.0, 1)]
    points = spark.createDataFrame(rows, "id long, kind string, latitude double, longitude double, price int")
    found = {r.id: [tuple(n) for n in r.near] for r in nearest_rows(points, 4, "id", "kind", "price").collect()}
    assert found == all_nearest(rows, 4)
    assert nearest_rows(points.where("false"), 4, "id", "kind", "price").count() == 0


def test_searches_start_as_near_as_places_are_dense(spark):
    # Made-up places: 100 close together, 100 over some hundred metres, and a lonely one.
    rows = [("a", i, 6_371_000.0, 50 + i % 10, 50.0 + i // 10) for i in range(100)]
    rows += [("a", i, 6_371_000.0, 1e6 + i % 10 * 60, 1e6 + i // 10 * 60.0) for i in range(100, 200)] + [("b", 200, 6_371_000.0, 50.0, 50.0)]
    places = spark.createDataFrame([(g, i, x, float(y), z) for g, i, x, y, z in rows], "_group string, place long, x double, y double, z double")
    turns = {r.place: r.turn for r in _first_searches(places, places, 20).collect()}
    assert {turns[i] for i in range(100)} == {0} and turns[200] == len(REACHES) - 1
    assert all(1 <= turns[i] <= 4 for i in range(100, 200))


def test_rows_in_pieces_give_the_same_neighbours():
    rng = np.random.default_rng(4)
    spots, ids, found = np.floor(rng.uniform(0, 90, (3, 700))), rng.permutation(700), []
    for pieces in (1, 2, 9):
        search = _Search(11, 24)
        search.ask(np.arange(700), spots)
        for part in np.array_split(np.arange(700), pieces):
            search.offer(ids[part], spots[:, part], pa.array(ids[part] * 2))
        found.append(search.answer(False).to_pylist())
    assert found[0] == found[1] == found[2] and any(r["complete"] for r in found[0])


def all_groups(rows, limit):
    """Rows are (owner, item, latitude, longitude); joins items pair by pair."""
    parent = {(r[0], r[1]): (r[0], r[1]) for r in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owners = defaultdict(list)
    for r in rows:
        owners[r[0]].append(r)
    for members in owners.values():
        lats, lons = (np.array([m[i] for m in members]) for i in (2, 3))
        for m in members:
            for at in np.flatnonzero(metres(m[2], m[3], lats, lons) <= limit):
                a, b = sorted((top((m[0], m[1])), top((m[0], members[at][1]))))
                parent[b] = a
    groups = defaultdict(list)
    for item in parent:
        groups[top(item)].append(item)
    return {(o, i): (min(m[1] for m in members), len(members)) for members in groups.values() for o, i in members}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_location_groups(spark, data_root, folder):
    rows = [(r.host_id, r.id, r.latitude, r.longitude) for r in valid_rows(spark, f"{data_root}/{folder}")]
    found = {(r.host_id, r.id): (r.group_id, r.group_size) for r in host_location_groups(spark, f"{data_root}/{folder}").collect()}
    assert found == all_groups(rows, 50)


def test_long_chains_and_crowded_addresses(spark):
    step = 45 / 111_195  # degrees of latitude
    rows = [(1, i, 40 + (i - 100) * step, 179.99999) for i in range(100, 160)] + [(2, i, 40.0, 5.0) for i in range(3000)]
    rows += [(2, 5000, 40 + 2 * step, 5.0), (1, 7, 50.0, 5.0), (1, 7, 40 - step, -179.99999), (1, 8, 50.0, 5.0)]
    points = spark.createDataFrame(rows, "host_id long, id long, latitude double, longitude double")
    found = neighbour_groups(points.union(points), 50, "host_id", "id").groupBy("host_id", "group_id", "group_size").agg(F.count("*")).collect()
    assert {tuple(r) for r in found} == {(1, 7, 62, 62), (2, 0, 3000, 3000), (2, 5000, 1, 1)}


def test_most_cubes_search_few_cells(spark):
    cubes = spark.range(32 ** 3).select(*(F.floor(F.col("id") / 32 ** i % 32 - 16).alias(f"c{c}") for i, c in enumerate("xyz")))
    assert cubes.agg(F.avg(F.size(cells_within(2))), F.max(F.size(cells_within(2)))).first() == (1.25 ** 3, 8)


def test_cubes_with_several_positions(spark):
    # Made-up positions: many owners with dense clusters, in which single positions decide.
    rng = np.random.default_rng(3)
    rows = [(int(o) if o else None, int(i), 40 + float(a) / 1e6, 5 + float(b) / 1e6)
            for i, (o, a, b) in enumerate(zip(rng.integers(0, 12, 900), rng.integers(0, 4000, 900), rng.integers(0, 4000, 900)))]
    points = spark.createDataFrame(rows, "host_id long, id long, latitude double, longitude double")
    found = {(r.host_id, r.id): (r.group_id, r.group_size) for r in neighbour_groups(points, 50, "host_id", "id").collect()}
    assert found == all_groups(rows, 50)
