"""Orders from the keyed order replica: decode, label by creation time, total.

Replica rows are sparse text cells.  Amounts become ``decimal(18,2)`` only
when the text is a plain decimal with at most two decimals, so totals are
exact and do not depend on row order.  An order without a real creation
date-time cannot be placed in a period and is set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell name -> column name of the text cells of an order row.
TEXT_CELLS = (
    ("orderId", "order_id"),
    ("userId", "user_id"),
    ("merchantId", "merchant_id"),
    ("commodityId", "commodity_id"),
    ("activityNum", "activity_num"),
    ("payMethod", "pay_method"),
)
# Cell name -> column name of the money cells.
AMOUNT_CELLS = (
    ("orderAmount", "order_amount"),
    ("payAmount", "pay_amount"),
    ("benefitAmount", "benefit_amount"),
    ("voucherAmount", "voucher_amount"),
)
MONEY = "decimal(18,2)"
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_LAYOUT = "yyyy-MM-dd HH:mm:ssXXX"

NO_CREATE_TIME = "no_create_time"
BAD_CREATE_TIME = "bad_create_time"

ORDER_COLUMNS = (
    "row_key", "order_id", "user_id", "merchant_id", "commodity_id", "activity_num", "pay_method",
    "order_amount", "pay_amount", "benefit_amount", "voucher_amount", "create_time", "pay_time",
)
ENRICHED_COLUMNS = ("row_key", "order_id", "merchant_id", "pay_method", "pay_amount", "create_time",
                    "day", "month", "year")

# (grain, label length) of the order reports.
GRAINS = (("day", 8), ("month", 6), ("year", 4))


def amount(text: Column) -> Column:
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast(MONEY))


def local_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as UTC; null unless it is a real date-time in that layout."""
    return F.when(text.rlike(TIME_TEXT), F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(TIME_LAYOUT)))


def classify_orders(replica: DataFrame) -> DataFrame:
    """Replica rows decoded, with ``reason`` null for usable rows."""
    cells = F.col("cells")
    created_text = cells["createTime"]
    created = local_time(created_text)
    fields = {col: cells[name] for name, col in TEXT_CELLS}
    fields.update({col: amount(cells[name]) for name, col in AMOUNT_CELLS})
    fields["create_time"] = created
    fields["pay_time"] = local_time(cells["payTime"])
    fields["_created_text"] = created_text
    fields["reason"] = (
        F.when(created_text.isNull() | (created_text == ""), F.lit(NO_CREATE_TIME))
        .when(created.isNull(), F.lit(BAD_CREATE_TIME))
    )
    return replica.select("row_key", *[v.alias(k) for k, v in fields.items()])


def decode_orders(replica: DataFrame) -> DataFrame:
    return classify_orders(replica).where(F.col("reason").isNull()).select(*ORDER_COLUMNS)


def order_rejects(replica: DataFrame) -> DataFrame:
    return classify_orders(replica).where(F.col("reason").isNotNull()).select("row_key", "reason")


def label_orders(classified: DataFrame) -> DataFrame:
    """Usable rows of :func:`classify_orders` with day, month and year labels cut from the creation time text."""
    t = F.col("_created_text")
    day = F.concat(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2))
    return classified.where(F.col("reason").isNull()).withColumns({
        "day": day, "month": F.substring(day, 1, 6), "year": F.substring(day, 1, 4),
    }).select(*ENRICHED_COLUMNS)


def enrich_orders(replica: DataFrame) -> DataFrame:
    """Decoded orders with their labels."""
    return label_orders(classify_orders(replica))


def revenues(orders: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Order count and exact paid amount by day, month and year, for each of several key columns.

    Columns: ``by`` (the key column's name), ``key``, ``grain``, ``period``,
    ``order_count``, ``amount``.  One pass: each order is fanned out to its
    keys and labels, and a single partially-aggregated ``groupBy`` sums them.
    """
    fan = F.array(*[
        F.struct(F.lit(key).alias("by"), F.col(key).alias("key"), F.lit(grain).alias("grain"), F.substring("day", 1, length).alias("period"))
        for key in keys for grain, length in GRAINS
    ])
    return orders.select("pay_amount", F.inline(fan)).groupBy("by", "key", "grain", "period").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("pay_amount"), F.lit(0)).cast(MONEY).alias("amount"),
    )


def revenue(orders: DataFrame, key: str) -> DataFrame:
    """:func:`revenues` by one key column, under its own name."""
    return revenues(orders, (key,)).drop("by").withColumnRenamed("key", key)
