"""Set-based table maintenance: bulk updates, back-dating, audit logs, compounding price
rises, archiving.

Parquet tables cannot be updated in place, so each change returns the next snapshot of
the table (and any log) as a DataFrame; the caller writes it to a new location.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.numeric import round_half_up
from tablecraft.operators.ordering import previous_values

CENT = Decimal("0.01")
PRICE_LIMIT = Decimal("99999999.99")


def most_rises(factor: Decimal) -> int:
    """After how many changes by ``factor`` every price stands still or is past the limit.

    Small prices do not move, because the change rounds away. A rising price takes longest
    from the smallest one that moves, a falling one from the limit.
    """
    if factor == 1:
        return 0
    price = PRICE_LIMIT
    if factor > 1:
        price = max(CENT, (CENT / 2 / (factor - 1)).quantize(CENT, ROUND_CEILING))
    rises = 0
    while price <= PRICE_LIMIT:
        price, before = (price * factor).quantize(CENT, ROUND_HALF_UP), price
        rises += 1
        if price == before:
            break
    return rises


def bulk_update_prices(books: DataFrame, genre_id: int, percent) -> tuple[DataFrame, DataFrame]:
    """Change one genre's prices by ``percent``, rounded half away from zero to cents.

    Returns the updated books and a one-row report of books matched (NULL prices too).
    """
    factor = Decimal(1) + Decimal(str(percent)) / Decimal(100)
    match = F.col("genre_id") == F.lit(genre_id)
    updated = books.withColumn(
        "price", F.when(match, round_half_up(F.col("price") * F.lit(factor))).otherwise(F.col("price")))
    report = books.agg(F.count_if(F.coalesce(match, F.lit(False))).cast("bigint").alias("books_matched"))
    return updated.select(*books.columns), report


def backdate_join_dates(customers: DataFrame, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move a join date back to the customer's first purchase when that is earlier.

    The purchases are aggregated per customer first (partial per task), so only one row
    per customer meets the customers in the join. A NULL join date stays NULL.
    """
    first = purchases.filter(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()) \
        .groupBy("customer_id").agg(F.min("sale_date").alias("__first"))
    joined = customers.join(first, "customer_id", "left")
    earlier = F.col("__first").isNotNull() & (F.col("__first") < F.col("join_date"))
    changed = joined.withColumn("__changed", F.coalesce(earlier, F.lit(False)))
    out = changed.withColumn("join_date", F.when(F.col("__changed"), F.col("__first"))
                             .otherwise(F.col("join_date")))
    report = changed.agg(F.count_if("__changed").cast("bigint").alias("customers_changed"))
    return out.select(*customers.columns), report


AUDITED_COLUMNS = ("first_name", "last_name", "email")


def audit_changes(base: DataFrame, edits: DataFrame, key: str = "customer_id",
                  order: str = "edit_id", at: str = "edited_at", actor: str = "etl_user",
                  columns=AUDITED_COLUMNS, block_size: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """Apply full-record edits in ``order`` and log each changed column (NULL-safe).

    The old record of an edit is the base row or the previous edit of the same key. Edits
    of keys absent from ``base`` are ignored. Returns the change log and the table after
    all edits.

    A key's edits are cut into blocks of ``block_size`` consecutive ``order`` values and
    the previous record is carried across blocks (``previous_values``), so no task holds
    more than one block of a key, however many edits that key has.
    """
    known = edits.join(base.select(key), key, "left_semi")
    seq = "__seq"
    states = base.select(key, *columns, F.lit(0).alias(seq), F.lit(None).cast("bigint").alias(order),
                         F.lit(None).cast("timestamp_ntz").alias(at)) \
        .unionByName(known.select(key, *columns, F.lit(1).alias(seq), F.col(order).cast("bigint"),
                                  F.col(at).cast("timestamp_ntz")))
    block = F.when(F.col(seq) == 0, F.lit(-1)).otherwise(F.expr(f"`{order}` div {block_size}"))
    with_old = previous_values(states, key, [seq, order], block, columns, prefix="__old_")
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__old_{c}").cast("string").alias("old_value"),
                 F.col(c).cast("string").alias("new_value"),
                 (~F.col(f"__old_{c}").eqNullSafe(F.col(c))).alias("__diff"))
        for c in columns
    ])
    log = with_old.filter(F.col(seq) == 1).select(order, key, at, F.inline(changes)) \
        .filter("__diff").select(
            F.col(order).alias(order), key, "column_name", "old_value", "new_value",
            F.col(at).alias("changed_at"), F.lit(actor).alias("changed_by"))
    record = F.struct(F.col(seq).alias("s"), F.col(order).alias("o"), *[F.col(c) for c in columns])
    final = states.groupBy(key).agg(F.max(record).alias("__last")) \
        .select(key, *[F.col(f"__last.{c}").alias(c) for c in columns])
    after = base.drop(*columns).join(final, key).select(*base.columns)
    return log, after


def running_total(df: DataFrame, key: str, order: str, value: str, block_size: int = 1 << 20,
                  name: str = "running_total") -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order`` (a unique integer column), without a
    single window over a hot key.

    Rows are cut into blocks of ``block_size`` consecutive ``order`` values. Block sums
    (one row per key and block) get their offsets from a window over blocks, and the
    running sum inside a block is a window over at most ``block_size`` rows, so no task
    holds more than one block of one key however large that key is.
    """
    block = F.expr(f"`{order}` div {block_size}").cast("bigint")
    data = df.withColumn("__blk", block)
    sums = data.groupBy(key, "__blk").agg(F.sum(value).alias("__blk_sum"))
    before = Window.partitionBy(key).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(key, "__blk", F.coalesce(F.sum("__blk_sum").over(before), F.lit(0)).alias("__off"))
    inside = Window.partitionBy(key, "__blk").orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return data.join(offsets, [key, "__blk"]) \
        .withColumn(name, F.col("__off") + F.sum(value).over(inside)) \
        .drop("__blk", "__off")


def _raised(price: Column, factor: Decimal) -> Column:
    """``price`` after one rise, rounded half up to cents; NULL if DECIMAL(10,2) cannot hold it."""
    after = F.round(price * F.lit(factor), 2).cast("decimal(20,2)")
    return F.when(F.abs(after) <= F.lit(PRICE_LIMIT), after)


def compound(price: Column, steps: Column, factor=Decimal("1.10")) -> Column:
    """A price and the number of rises after up to ``steps`` rises by ``factor``.

    Every rise is rounded half up to cents, and one lost to rounding counts. The first rise
    that DECIMAL(10,2) cannot hold, and all after it, are left out.
    """
    factor = Decimal(factor)
    n = F.least(steps, F.lit(most_rises(factor))).cast("int")
    state = lambda price, rises, full: F.struct(price.alias("price"), rises.alias("rises"), full.alias("full"))

    def step(now, _):
        after = _raised(now["price"], factor)
        return F.when(now["full"] | after.isNull(), state(now["price"], now["rises"], F.lit(True))) \
            .otherwise(state(after, now["rises"] + 1, F.lit(False)))

    start = state(price.cast("decimal(20,2)"), F.lit(0), F.lit(False))
    end = F.aggregate(F.array_repeat(F.lit(0), n), start, step)
    # A price that stands still after most_rises steps goes on counting rises.
    rises = F.when(end["full"], end["rises"].cast("bigint")).otherwise(steps.cast("bigint"))
    return F.when(price.isNotNull(), F.struct(end["price"].cast("decimal(10,2)").alias("price"), rises.alias("rises"))) \
        .otherwise(F.struct(F.lit(None).cast("decimal(10,2)").alias("price"), F.lit(0).cast("bigint").alias("rises")))


def _sales_below(sales: DataFrame, threshold: int) -> DataFrame:
    """For books whose price cannot rise: the sales that keep their total below ``threshold``.

    Takes book_id, total (sold before), sale_id and quantity; returns book_id, accepted and
    quantity_accepted. A sale is accepted if the total stays below. Whenever one is, all
    earlier ones of its quantity were too, so at most ``(threshold - 1) / quantity`` first
    sales of each quantity can be accepted, and a book is decided from a handful of rows.
    """
    first = Window.partitionBy("book_id", "quantity").orderBy("sale_id")
    few = (sales.where(F.col("quantity").between(1, threshold - 1)).withColumn("_n", F.row_number().over(first))
           .where(F.col("_n") < threshold).where(F.col("_n") * F.col("quantity") < threshold))
    state = lambda total, accepted: F.struct(total.alias("total"), accepted.alias("accepted"))

    def take(now, sale):
        after = now["total"] + sale["quantity"]
        return F.when(after < threshold, state(after, now["accepted"] + 1)).otherwise(now)

    in_order = few.groupBy("book_id").agg(F.first("total").alias("_total"),
                                          F.array_sort(F.collect_list(F.struct("sale_id", "quantity"))).alias("_sales"))
    end = F.aggregate("_sales", state(F.col("_total"), F.lit(0).cast("bigint")), take)
    return (in_order.withColumn("_end", end)
            .select("book_id", F.col("_end.accepted").alias("accepted"), (F.col("_end.total") - F.col("_total")).alias("quantity_accepted")))


def apply_sales(books: DataFrame, purchases: DataFrame, threshold: int = 10, factor=Decimal("1.10"),
                block_size: int = 1 << 20) -> DataFrame:
    """Reprice books by their sales, taken one at a time in sale_id order.

    ``books`` has book_id, price and total, the quantity accepted before. A sale that brings
    a book's total to ``threshold`` or finds it there raises the price by ``factor``. If the
    new price does not fit DECIMAL(10,2), the sale is refused and its quantity does not count.
    A NULL price stays NULL and refuses nothing; sales of unknown books are ignored, and
    quantities must not be negative.

    Returns, per book, book_id, price, total (no more than ``threshold``), rises, refused_sales
    and sales. A book's sales are never gathered: counts and running totals by block decide
    books whose price can rise, and a few first sales those whose price cannot.
    """
    factor = Decimal(factor)
    sales = purchases.select("sale_id", "book_id", "quantity").join(books, "book_id")
    totals = running_total(sales.select("sale_id", "book_id", "quantity", "total"), "book_id", "sale_id", "quantity", block_size, "_running")
    counts = totals.groupBy("book_id").agg(
        F.count("*").alias("sales"), F.sum("quantity").alias("quantity"), F.count_if(F.col("quantity") == 0).alias("empty"),
        F.count_if(F.col("total") + F.col("_running") >= threshold).alias("due"))
    stuck = F.col("price").isNotNull() & _raised(F.col("price"), factor).isNull()
    below = _sales_below(sales.where(stuck & (F.col("total") < threshold)), threshold)
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    priced = (books.join(counts, "book_id", "left").join(below, "book_id", "left")
              .withColumn("_end", compound(F.col("price"), zero("due"), factor)))
    # A sale of nothing raises no price below the threshold.
    kept = F.when(F.col("total") < threshold, zero("accepted") + zero("empty")).otherwise(0)
    refused = F.when(F.col("price").isNull(), 0).when(stuck, zero("sales") - kept).otherwise(zero("due") - F.col("_end.rises"))
    added = F.when(stuck, zero("quantity_accepted")).otherwise(zero("quantity"))
    return priced.select("book_id", F.col("_end.price").alias("price"),
                         F.least(F.lit(threshold), F.col("total") + added).cast("bigint").alias("total"),
                         F.col("_end.rises").alias("rises"), refused.cast("bigint").alias("refused_sales"), zero("sales").alias("sales"))


def reprice_on_volume(books: DataFrame, purchases: DataFrame, threshold: int = 10,
                      factor=Decimal("1.10"), block_size: int = 1 << 20) -> DataFrame:
    """Final price, rises and refused sales of every book, sold or not; see ``apply_sales``."""
    unsold = books.select("book_id", "price", F.lit(0).cast("bigint").alias("total"))
    return apply_sales(unsold, purchases, threshold, factor, block_size).select("book_id", "price", "rises", "refused_sales")


def archive_split(purchases: DataFrame, books: DataFrame, customers: DataFrame, cutoff) -> DataFrame:
    """Tag each purchase ``archive``, ``rejected`` (dated before the cutoff but breaking an
    archive rule) or ``live``. Existence flags come from left joins with the unique key
    columns, so no purchase is duplicated.
    """
    has_book = books.select("book_id", F.lit(True).alias("__has_book"))
    has_cust = customers.select("customer_id", F.lit(True).alias("__has_cust"))
    tagged = purchases.join(has_book, "book_id", "left").join(has_cust, "customer_id", "left")
    old = F.coalesce(F.col("sale_date") < F.lit(cutoff), F.lit(False))
    valid = (F.col("sale_date").isNotNull() & F.col("book_id").isNotNull()
             & F.col("customer_id").isNotNull()
             & F.coalesce(F.col("__has_book"), F.lit(False)) & F.coalesce(F.col("__has_cust"), F.lit(False)))
    state = F.when(old & valid, "archive").when(old, "rejected").otherwise("live")
    return tagged.withColumn("__state", state).select(*purchases.columns, "__state")
