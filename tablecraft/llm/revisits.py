"""Resolve web-archive revisit records that say "not modified".

A revisit has no body. It stands for the latest full response captured earlier under the
same canonical address, provided the validators agree. Its headers then update those of
that response, as far as a not-modified answer is allowed to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer may bring up to date (RFC 9110, section 15.4.5).
UPDATABLE = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
MICROS_PER_DAY = 86_400_000_000


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without fragment, default port or empty path."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(bare, F.length(head) + 1, F.length(bare))
    host = F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case the last value stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda all_, e: F.map_concat(
        F.map_filter(all_, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, time, outcome, response_id, headers, payload.

    ``records`` has record_id, url, time (timestamp), status, headers (a string map) and
    payload (string or binary). Rows with status 304 are revisits, rows with another status
    and a payload full responses; others are ignored, as are responses without time or
    address. Of responses at the same time the largest record_id counts; a response at the
    revisit's own time is not earlier. The outcome is ``resolved``, ``changed`` when an etag,
    or without one a last-modified date, is on both sides and differs, or ``missing`` without
    an earlier response; headers and payload are then the revisit's own and null. Repeated
    record_ids of responses count as one, with the smallest payload. Other columns are
    ignored.

    Captures of an address are split by day, and one row per address and day carries the
    latest response on, so an address with very many captures is spread over many tasks.
    Payloads join only at the end, by record.
    """
    rows = records.select(
        "record_id", "url", "time", canonical_url(F.col("url")).alias("_key"), F.unix_micros("time").alias("_at"),
        (F.col("status") == 304).alias("_revisit"), _lower_keys(F.col("headers")).alias("headers"),
        ((F.col("status") != 304) & F.col("payload").isNotNull()).alias("_full"))
    rows = rows.withColumn("_day", F.floor(F.col("_at") / MICROS_PER_DAY)).withColumn("_response", F.when(
        F.col("_full") & F.col("_at").isNotNull() & F.col("_key").isNotNull(),
        F.struct("_at", "record_id", F.to_json("headers").alias("headers"))))
    rows = rows.where("_revisit or _response is not null")
    before = Window.partitionBy("_key", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("_key", "_day").agg(F.max("_response").alias("_last"))
    carried = days.select("_key", "_day", F.max("_last").over(
        Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    found = (rows.withColumn("_same_day", F.max("_response").over(before)).where("_revisit")
             .join(carried, ["_key", "_day"], "left")
             .withColumn("_found", F.when(F.col("_at").isNotNull(), F.coalesce("_same_day", "_carried"))))
    old = F.coalesce(F.from_json("_found.headers", "map<string,string>"), F.create_map().cast("map<string,string>"))
    found = found.withColumn("_old", old)
    differs = lambda name: F.coalesce(F.col("headers")[name] != F.col("_old")[name], F.lit(False))
    has_etag = F.col("headers")["etag"].isNotNull() & F.col("_old")["etag"].isNotNull()
    # A revisit compares tags weakly: W/"x" and "x" name the same content.
    strong = lambda tags: F.regexp_replace(F.trim(tags["etag"]), "^W/", "")
    retagged = strong(F.col("headers")) != strong(F.col("_old"))
    outcome = (F.when(F.col("_found").isNull(), "missing")
               .when(F.when(has_etag, retagged).otherwise(differs("last-modified")), "changed")
               .otherwise("resolved"))
    updates = F.map_filter("headers", lambda k, _: k.isin(UPDATABLE))
    merged = F.map_concat(F.map_filter("_old", lambda k, _: ~F.map_contains_key(updates, k)), updates)
    found = found.withColumn("outcome", outcome).select(
        "record_id", "url", "time", "outcome", F.col("_found.record_id").alias("response_id"),
        F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"))
    bodies = (records.where((F.col("status") != 304) & F.col("payload").isNotNull())
              .groupBy(F.col("record_id").alias("_body")).agg(F.min("payload").alias("payload")))
    wanted = F.when(F.col("outcome") == "resolved", F.col("response_id"))
    return found.join(bodies, wanted == F.col("_body"), "left").drop("_body")
