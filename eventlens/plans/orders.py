"""Order topic -> per-product window revenue -> product sales table.

The sales job decodes order messages, derives event time from ``payTime``,
drops orders that arrive after the watermark passed their window (greatest
earlier event time minus two seconds), sums amounts per product and
five-second window, and upserts each product's latest window into the sales
table.  The functions below are the batch form: they give, for a complete
topic, exactly what the stream has emitted once its input is exhausted.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.messages import decode_orders
from eventlens.functions.names import goods_name, register_goods_name
from eventlens.functions.timefmt import format_millis_trimmed, truncate_to_second
from eventlens.operators.lateness import arrival_clock, is_late, tumbling
from eventlens.operators.latest import latest_per_key, merge_upsert
from eventlens.operators.scan import DEFAULT_ROWS_PER_CHUNK
from eventlens.plans.outputs import with_side_output, written
from eventlens.sources.tables import read_table
from eventlens.sources.topics import RECORD_ID, distinct_records

WINDOW_MS = 5_000
WATERMARK_DELAY_MS = 2_000
SALES_COLUMNS = ["goodsId", "goodsName", "amount", "rowtime"]


def decoded_orders(records: DataFrame) -> DataFrame:
    """Distinct order records with their decoded fields and reject reason.

    Replays are removed after decoding, so that only the columns in use are shuffled.
    """
    return distinct_records(decode_orders(records))


def order_arrivals(records: DataFrame, window_ms: int = WINDOW_MS,
                   delay_ms: int = WATERMARK_DELAY_MS,
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each distinct order record with ``valid``, its window, ``watermark`` and ``late``.

    ``watermark`` is the greatest event time of the valid orders that arrived
    earlier, minus the delay (NULL before the first valid order).
    """
    decoded = decode_orders(records).withColumn("valid", F.col("reject").isNull())
    clocked = arrival_clock(decoded, F.when(F.col("valid"), F.col("rt")), "recv_seq",
                            out="_clock", dedup_on=RECORD_ID, rows_per_chunk=rows_per_chunk)
    windowed = tumbling(clocked, "rt", window_ms)
    watermark = F.timestamp_millis(F.unix_millis(F.col("_clock")) - F.lit(delay_ms))
    return (windowed.withColumn("watermark", watermark)
            .withColumn("late", F.col("valid") & is_late(F.col("window_end"), F.col("_clock"),
                                                         delay_ms))
            .drop("_clock"))


def on_time_windows(arrivals: DataFrame) -> DataFrame:
    """Every product window the stream emits: on-time revenue and product name.

    Revenue of more than 13 integer digits does not fit the sales table and is NULL there.
    """
    ontime = arrivals.filter(F.col("valid") & ~F.col("late"))
    return (ontime.groupBy("goodsId", "window_start")
            .agg(F.sum("amount").alias("amount"))
            .select(F.col("goodsId").cast("long").alias("goodsId"),
                    goods_name(F.col("goodsId")).alias("goodsName"),
                    F.col("amount").try_cast("decimal(23,10)").alias("amount"),
                    F.col("window_start").alias("rowtime")))


def apply_latest_windows(current: DataFrame, windows: DataFrame) -> DataFrame:
    """The sales table after upserting each product's window with the greatest start."""
    latest = latest_per_key(windows, ["goodsId"], "rowtime", ["goodsName", "amount"])
    return merge_upsert(current, latest, ["goodsId"], ["goodsName", "amount", "rowtime"])


def revenue_by_window(records: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Plain batch revenue per product and window over all decodable orders (no lateness)."""
    usable = decode_orders(records).filter(F.col("goods_ok") & F.col("goodsId").isNotNull()
                                           & F.col("rt").isNotNull())
    return (tumbling(distinct_records(usable), "rt", window_ms)
            .groupBy("goodsId", "window_start")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("orders")))


def late_orders(arrivals: DataFrame) -> DataFrame:
    """Orders the stream drops as late, with how far the watermark had passed their window."""
    return (arrivals.filter(F.col("late"))
            .select("recv_seq", "goodsId", "rt", "window_start", "watermark",
                    (F.unix_millis("watermark") - F.unix_millis("window_end")).alias("lag_ms")))


def order_routes(arrivals: DataFrame) -> DataFrame:
    """One row per (record, named output): rejected, valid, unknown_goods, late."""
    routes = F.when(~F.col("valid"), F.array(F.lit("rejected"))).otherwise(
        F.filter(F.array(F.lit("valid"),
                         F.when(~F.col("goodsId").isin(0, 1, 2), F.lit("unknown_goods")),
                         F.when(F.col("late"), F.lit("late"))),
                 lambda r: r.isNotNull()))
    return arrivals.select("recv_seq", F.explode(routes).alias("route"), *[
        c for c in arrivals.columns if c != "recv_seq"])


def encode_orders(decoded: DataFrame, pay_time=None) -> DataFrame:
    """Orders as JSON text holding exactly their non-NULL fields."""
    fields = F.struct(
        F.col("address"), F.col("amount"), F.col("goodsId"), F.col("orderId"),
        (pay_time if pay_time is not None else F.col("payTime")).alias("payTime"),
        F.col("userId"))
    return decoded.withColumn("json", F.to_json(fields))


def restamp_pay_time(send_time: datetime, key: str = "recv_seq", jitter_ms: int = 100):
    """``payTime`` = send time plus a jitter in [0, jitter_ms) ms, as trimmed millisecond text.

    The jitter is a hash of the record key, so a retried send writes the same text.
    """
    base_ms = int(send_time.replace(tzinfo=send_time.tzinfo or timezone.utc).timestamp() * 1000)
    jitter = F.pmod(F.xxhash64(F.col(key)), F.lit(jitter_ms))
    return format_millis_trimmed(F.timestamp_millis(F.lit(base_ms) + jitter))


# ---------------------------------------------------------------- jobs on a folder of tables

def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_log")


def product_window_revenue_ontime(spark: SparkSession, root: str) -> DataFrame:
    """All windows the sales stream emits, before the upsert keeps the latest."""
    return on_time_windows(order_arrivals(_orders(spark, root)))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """The product sales table after the stream has consumed the whole order topic."""
    windows = on_time_windows(order_arrivals(_orders(spark, root)))
    return apply_latest_windows(read_table(spark, root, "goods_sale_current"), windows)


def product_window_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_window(_orders(spark, root))


def late_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Late orders, written to their own side table and read back."""
    return written(spark, late_orders(order_arrivals(_orders(spark, root))), "late_orders")


def order_routing(spark: SparkSession, root: str) -> DataFrame:
    """Every route of every order, written as one output folder per route name."""
    routed = order_routes(order_arrivals(_orders(spark, root))).select("recv_seq", "route")
    return written(spark, routed, "order_routes", partition_col="route")


def decoded_order_table(spark: SparkSession, root: str) -> DataFrame:
    """Orders decoded by the declared schema; undecodable ones go to a reject table."""
    dec = decoded_orders(_orders(spark, root)).persist()
    ok = F.col("is_object") & F.col("ids_ok")
    good = dec.filter(ok).select(
        "recv_seq", "payTime", "orderId", "goodsId", "userId", "amount", "address")
    return with_side_output(spark, good, dec.filter(~ok).select("recv_seq", "value"),
                            "decoded_orders", source=dec)


def order_event_times(spark: SparkSession, root: str) -> DataFrame:
    dec = decoded_orders(_orders(spark, root))
    return dec.filter(F.col("is_object")).select(
        "recv_seq", F.col("payTimeString").alias("payTime"), "rt")


def pay_time_seconds(spark: SparkSession, root: str) -> DataFrame:
    dec = decoded_orders(_orders(spark, root))
    cut = truncate_to_second(F.col("payTimeString"))
    return dec.filter(F.col("is_object") & cut.isNotNull()).select(
        "recv_seq", F.col("payTimeString").alias("payTime"), cut.alias("pay_second"))


def goods_names(spark: SparkSession, root: str) -> DataFrame:
    """Product names through the registered SQL function."""
    fn = register_goods_name(spark)
    dec = decoded_orders(_orders(spark, root))
    usable = dec.filter(F.col("is_object") & F.col("goods_ok"))
    return usable.select("recv_seq", "goodsId", F.expr(f"{fn}(goodsId)").alias("goodsName"))


def order_json(spark: SparkSession, root: str) -> DataFrame:
    dec = decoded_orders(_orders(spark, root)).filter(F.col("is_object") & F.col("ids_ok"))
    return encode_orders(dec).select("recv_seq", "json")


def order_messages(spark: SparkSession, root: str, send_time: datetime | None = None) -> DataFrame:
    """Keyless order messages restamped with the send clock, written to a topic folder.

    Returns ``orderId, value`` as read back from the written messages.  With
    a broker, :func:`eventlens.sinks.kafka.publish` sends the same rows.
    """
    send = send_time or datetime.now(timezone.utc).replace(microsecond=0)
    dec = decoded_orders(_orders(spark, root)).filter(F.col("is_object") & F.col("ids_ok"))
    messages = encode_orders(dec, restamp_pay_time(send)).select(
        "orderId", F.lit(None).cast("binary").alias("key"), F.col("json").alias("value"))
    return written(spark, messages, "order_topic").select("orderId", "value")
