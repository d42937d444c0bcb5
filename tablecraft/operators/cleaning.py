"""Policy-driven cleaning of listing rows.

One cleaner, six presets. The presets differ in how they treat missing or unparseable
review dates, missing review rates and coordinates, and whether they clip, deduplicate
or add bands. Every step is a column expression or a filter, so the whole cleaner is one
narrow stage; only the presets that need a whole-table minimum add a scalar subquery,
and only deduplication adds a shuffle (by id, after a partial aggregate).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.bands import price_band, price_tier, stay_band
from tablecraft.functions.dates import valid_date
from tablecraft.functions.numeric import clip, nan_to_null

# How review dates are treated.
DATE_AS_TEXT_NAT = "text_nat"            # keep text, NULL becomes the text NaT
DATE_FILL_MIN_KEPT = "fill_min_kept"      # parse; missing or bad gets the earliest kept date
DATE_DEFAULT = "default"                  # parse; missing or bad gets a default date
DATE_NULL = "null"                        # parse; missing or bad stays NULL
DATE_FILL_MIN_VALID = "fill_min_valid"    # NULL gets the earliest raw date; bad text drops the row
DATE_DEFAULT_MISSING = "default_missing"  # NULL gets a default date, bad text becomes NULL


@dataclass(frozen=True)
class CleaningPolicy:
    review_date: str = DATE_NULL
    default_date: dt.date = dt.date(2000, 1, 1)
    fill_names: str | None = None            # text for NULL name and host_name
    reviews_per_month_zero: bool = True      # NULL or NaN review rate becomes 0
    require_coordinates: bool = True         # drop rows without latitude or longitude
    clip_values: bool = False                # clip coordinates and review rate
    coordinate_limit: float = 999.999999
    review_rate_limit: float = 9.99
    dedupe: bool = False                     # keep one row per id
    add_price_band: bool = False             # Low / Medium / High
    add_stay_band: bool = False              # Short-term / Medium-term / Long-term
    add_price_tier: bool = False             # budget / mid-range / luxury


EXPLORE = CleaningPolicy(review_date=DATE_AS_TEXT_NAT, fill_names="Unknown",
                         reviews_per_month_zero=False, require_coordinates=False,
                         add_price_band=True, add_stay_band=True)
FULL_REFRESH = CleaningPolicy(review_date=DATE_FILL_MIN_KEPT, clip_values=True, dedupe=True)
LAKE = CleaningPolicy(review_date=DATE_DEFAULT, add_price_tier=True)
WAREHOUSE = CleaningPolicy(review_date=DATE_NULL)
WAREHOUSE_DAILY = CleaningPolicy(review_date=DATE_FILL_MIN_VALID)
DATAFLOW = CleaningPolicy(review_date=DATE_DEFAULT_MISSING)

PRESETS = {
    "explore": EXPLORE, "full_refresh": FULL_REFRESH, "lake": LAKE, "warehouse": WAREHOUSE,
    "warehouse_daily": WAREHOUSE_DAILY, "dataflow": DATAFLOW,
}


def keep_positive_price(df: DataFrame) -> DataFrame:
    """Keep rows whose price is present and above 0."""
    return df.filter(F.col("price") > 0)


def loaded_condition():
    """Rows a warehouse or lake load keeps: price above 0 and both coordinates present."""
    return (F.col("price") > 0) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def bad_review_date():
    """Rows whose review date is text that is no date; a missing one is not bad."""
    return F.col("last_review").isNotNull() & valid_date(F.col("last_review")).isNull()


def clean(df: DataFrame, policy: CleaningPolicy, raw: DataFrame | None = None) -> DataFrame:
    """Clean listing rows by ``policy``.

    ``raw`` is the unfiltered table whose earliest valid review date fills missing dates under
    ``DATE_FILL_MIN_VALID``; it defaults to ``df``.
    """
    columns = df.columns
    out = keep_positive_price(df)

    # Review dates.
    lr = F.col("last_review")
    if policy.review_date == DATE_AS_TEXT_NAT:
        out = out.withColumn("last_review", F.coalesce(lr, F.lit("NaT")))
    elif policy.review_date == DATE_DEFAULT:
        out = out.withColumn("last_review", F.coalesce(valid_date(lr), F.lit(policy.default_date)))
    elif policy.review_date == DATE_NULL:
        out = out.withColumn("last_review", valid_date(lr))
    elif policy.review_date == DATE_DEFAULT_MISSING:
        out = out.withColumn("last_review", F.when(lr.isNull(), F.lit(policy.default_date))
                             .otherwise(valid_date(lr)))
    elif policy.review_date == DATE_FILL_MIN_KEPT:
        out = out.withColumn("last_review", valid_date(lr))
        # A scalar subquery: one value computed once, no join.
        first = out.agg(F.min("last_review")).scalar()
        out = out.withColumn("last_review", F.coalesce(lr, first))
    elif policy.review_date == DATE_FILL_MIN_VALID:
        source = raw if raw is not None else df
        earliest = source.agg(F.min(valid_date(F.col("last_review")))).scalar()
        out = out.filter(~bad_review_date()).withColumn("last_review", F.coalesce(valid_date(lr), earliest))
    else:
        raise ValueError(f"unknown review date rule {policy.review_date!r}")

    rpm = F.col("reviews_per_month")
    if policy.reviews_per_month_zero:
        out = out.withColumn("reviews_per_month", F.coalesce(nan_to_null(rpm), F.lit(0.0)))
    else:
        out = out.withColumn("reviews_per_month", nan_to_null(rpm))

    if policy.fill_names is not None:
        out = out.withColumns({
            "name": F.coalesce(F.col("name"), F.lit(policy.fill_names)),
            "host_name": F.coalesce(F.col("host_name"), F.lit(policy.fill_names)),
        })

    if policy.require_coordinates:
        out = out.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())

    if policy.clip_values:
        lim, rate = policy.coordinate_limit, policy.review_rate_limit
        out = out.withColumns({
            "latitude": clip(F.col("latitude"), -lim, lim),
            "longitude": clip(F.col("longitude"), -lim, lim),
            "reviews_per_month": clip(F.col("reviews_per_month"), -rate, rate),
        })

    if policy.dedupe:
        out = dedupe_first(out)

    extra = []
    if policy.add_price_band:
        out = out.withColumn("price_category", price_band(F.col("price")))
        extra.append("price_category")
    if policy.add_price_tier:
        out = out.withColumn("price_category", price_tier(F.col("price")))
        extra.append("price_category")
    if policy.add_stay_band:
        out = out.withColumn("length_of_stay_category", stay_band(F.col("minimum_nights")))
        extra.append("length_of_stay_category")
    return out.select(*columns, *extra)


def dedupe_first(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key``: earliest ``arrived_at``, then the smaller price (NULL last).

    Written as ``min`` over a struct whose leading fields are the ordering, so the
    aggregate runs partially in every task: even an id holding a third of all rows is
    reduced to one row per task before the shuffle. Rows tied on the ordering are
    identical, so the remaining fields only make the choice deterministic.
    """
    rest = [c for c in df.columns if c != key]
    order = [F.col("arrived_at").alias("__tc_a"), F.col("price").isNull().alias("__tc_pn"),
             F.col("price").alias("__tc_p")]
    best = F.min(F.struct(*order, *[F.col(c) for c in rest])).alias("__tc_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__tc_best.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


WHITE_SPACE = " \t\n\x0b\f\r"


def repair_labels(df: DataFrame, label: str, near: str, report: str = "repair") -> DataFrame:
    """Give every row the usual spelling of its ``label``, filled from its neighbours where missing.

    Texts that differ only in case and surrounding white space are one label; its usual
    spelling is the text most rows use. A row without a label (NULL or blank) gets the one
    named most often among rows with the same ``near``. Ties take the smallest text.
    ``report`` says what was done: none, spelling, neighbourhood (filled) or unknown.

    Only counts per distinct text are compared and joined back to the rows.
    """
    form = F.lower(F.btrim(F.col(label), F.lit(WHITE_SPACE)))
    named = df.groupBy(label, near).agg(F.count(F.lit(1)).alias("__n")).withColumn("__form", form).where("__form != ''")

    def most_rows(counts: DataFrame, by: str, text: str, name: str) -> DataFrame:
        sums = counts.groupBy(by, text).agg(F.sum("__n").alias("__n"))
        return sums.groupBy(by).agg(F.min(F.struct(-F.col("__n"), F.col(text).alias("text")))["text"].alias(name))

    usual = most_rows(named, "__form", label, "__usual")
    texts = named.select(label, "__form").distinct().join(usual, "__form").select(label, "__usual")
    filled = most_rows(named.where(F.col(near).isNotNull()).join(usual, "__form"), near, "__usual", "__filled")
    done = (F.when(F.col("__usual") == F.col(label), "none").when(F.col("__usual").isNotNull(), "spelling")
            .when(F.col("__filled").isNotNull(), "neighbourhood").otherwise("unknown"))
    return df.join(texts, label, "left").join(filled, near, "left").select(
        *[F.coalesce("__usual", "__filled").alias(c) if c == label else F.col(c) for c in df.columns], done.alias(report))
