"""Clickstream jobs: ingestion, quarantine, sessions and behavioural reports.

The raw feed has re-delivered copies (same ``event_id``), late arrivals,
unnormalized event types and broken JSON. ``distinct_events`` keeps one row
per ``event_id`` - a valid copy whenever one exists - so the clean table and
the quarantine are exact complements whatever order copies arrive in.

One scripted device produces about a tenth of all events, so nothing here
orders a device's whole history in one task: per-device ordered passes use
the chunked scans of ``operators.scans``, and per-device totals are plain
aggregations with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonprops as J
from ..functions import urls as U
from ..functions.text import is_known_event_type, norm_event_type, norm_search_term
from ..operators.calendar import explode_days, utc_date
from ..operators.graph import connected_components
from ..operators.latest import latest_by
from ..operators.scalars import join_null_safe, with_total
from ..operators.scans import CHUNK_SECONDS, last_marker_before, sessionize, time_chunk
from ..session import scratch_path
from ..sources import ShopTables
from . import catalog as C
from . import purchases as P

RAW_COLUMNS = ["event_ts", "received_ts", "shopper_id", "device_id", "event_type", "page_url", "referrer",
               "product_id", "purchase_id", "props"]
CLEAN_COLUMNS = ["event_id", "event_ts", "received_ts", "event_date", "shopper_id", "device_id", "event_type",
                 "page_url", "referrer", "product_id", "purchase_id", "props", "props_valid"]
EVENTS_PER_TASK = 1_000_000  # whole events to sort at once: about 300 MB
SESSION_GAP_SECONDS = 30 * 60
SHOP_ORIGIN = "https://shop.example.com"
FUNNEL_STEPS = ["product_view", "add_to_cart", "begin_checkout", "purchase"]


def validity(event_type="event_type", event_ts="event_ts", received_ts="received_ts") -> Column:
    """Known event type and not stamped after the server received it."""
    return is_known_event_type(event_type) & (F.col(event_ts) <= F.col(received_ts))


def distinct_events(raw: DataFrame, columns: list[str] = RAW_COLUMNS, feed: DataFrame | None = None) -> DataFrame:
    """One row per event_id with ``columns`` and an ``is_valid`` flag; a valid copy is preferred.

    Only ``columns`` travel to the events' other copies, so jobs name those that they use.
    Few events have copies: combining them before the shuffle would sort every input split, however
    large, to drop hardly a row. So the rows are dealt out by event first.

    Each task sorts its share. There are as many tasks as ``feed`` needs (``raw`` itself by default; jobs
    that have narrowed it down name the table it came from), so that shares don't grow with the table.
    """
    flagged = raw.select("event_id", *columns, validity().alias("is_valid"))
    tasks = -(-(raw if feed is None else feed).count() // EVENTS_PER_TASK)
    if tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        dealt = flagged.repartition(tasks, "event_id")
    else:
        dealt = flagged.repartition("event_id")
    return latest_by(dealt, ["event_id"], ["is_valid"], [*columns, "is_valid"])


def clean_from_distinct(events: DataFrame) -> DataFrame:
    props_valid = J.is_object(J.parsed("props"))
    return (events.where(F.col("is_valid"))
            .withColumn("event_date", utc_date("event_ts"))
            .withColumn("event_type", norm_event_type("event_type"))
            .withColumn("props_valid", props_valid)
            .select(*CLEAN_COLUMNS))


def clean_events_from(raw: DataFrame) -> DataFrame:
    return clean_from_distinct(distinct_events(raw))


def valid_events_from(raw: DataFrame, columns: list[str]) -> DataFrame:
    """The clean events with ``columns`` only, event_type among them, for jobs that need no whole rows."""
    return distinct_events(raw, columns).where("is_valid").withColumn("event_type", norm_event_type("event_type")).drop("is_valid")


def failed_checks() -> Column:
    """Names of the checks that a raw event fails, in a fixed order."""
    malformed = F.col("props").isNotNull() & ~J.is_object(J.parsed("props"))
    checks = [("unknown_event_type", ~is_known_event_type("event_type")),
              ("event_after_receipt", F.col("event_ts") > F.col("received_ts")),
              ("malformed_props", malformed)]
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())


def quarantine_from(raw: DataFrame) -> DataFrame:
    """One row per event whose preferred copy fails a check.

    Few events have a copy that fails, and no others can end up here. Only their copies are sorted and
    compared, the valid ones too; all other events just pass by the table of those ids.
    """
    suspects = raw.where(F.size(failed_checks()) > 0).select("event_id").hint("shuffle_hash")
    events = distinct_events(join_null_safe(raw, suspects, ["event_id"], "left_semi"), feed=raw)
    return (events.select("event_id", F.col("event_type").alias("raw_event_type"), "event_ts", "received_ts",
                          "props", failed_checks().alias("reasons"))
            .where(F.size("reasons") > 0))


def props_from(events: DataFrame) -> DataFrame:
    """Typed JSON properties of distinct events that carry props."""
    v = J.parsed("props")
    return events.where(F.col("props").isNotNull()).select(
        "event_id", norm_event_type("event_type").alias("event_type"),
        J.string_field(v, "query").alias("search_query"), J.int_field(v, "results").alias("search_results"),
        J.int_field(v, "qty").alias("cart_qty"), J.number_field(v, "price").alias("cart_price"),
        J.int_field(v, "items").alias("purchase_items"), J.string_field(v, "payment").alias("payment_method"),
        (~J.is_object(v)).alias("is_malformed"))


def url_parameters_from(events: DataFrame) -> DataFrame:
    pairs = U.query_pairs("page_url")
    return events.select(
        "event_id", U.url_path("page_url").alias("url_path"),
        U.param(pairs, "utm_source").alias("utm_source"), U.param(pairs, "utm_medium").alias("utm_medium"),
        U.param(pairs, "utm_campaign").alias("utm_campaign"), U.param(pairs, "ref").alias("ref"),
        U.has_param(pairs, "gclid").alias("has_gclid"))


def late_event_report_from(events: DataFrame) -> DataFrame:
    delay_us = F.unix_micros("received_ts") - F.unix_micros("event_ts")
    n = F.count(F.lit(1))
    n_late = F.count(F.when(delay_us > F.lit(3600 * 1_000_000), 1))
    return (events.withColumn("event_date", utc_date("event_ts")).groupBy("event_date")
            .agg(n.alias("n_events"), n_late.alias("n_late"), (n_late / n).alias("late_share"),
                 F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_s")))


def sessionized_from(clean: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Clean events with device sessions (30 idle minutes end a session)."""
    s = sessionize(clean, "device_id", "event_ts", "event_id", SESSION_GAP_SECONDS, chunk_seconds)
    return s.withColumn("session_id", F.concat_ws("#", F.col("device_id"), F.col("session_no").cast("string")))


def sessionize_events_from(clean: DataFrame) -> DataFrame:
    return sessionized_from(clean).select("event_id", "device_id", "event_ts", "session_no", "session_id",
                                          "event_seq")


def session_summary_from(sessions: DataFrame, also: dict[str, Column] | None = None) -> DataFrame:
    """One row per session; ``also`` names further aggregates, taken in the same pass."""
    also = also or {}
    first = F.min(F.struct("event_ts", "event_id", "referrer"))
    first_shopper = F.min(F.when(F.col("shopper_id").isNotNull(), F.struct("event_ts", "event_id", "shopper_id")))
    agg = sessions.groupBy("session_id", "device_id").agg(
        first_shopper.alias("__fs"), first.alias("__first"),
        F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("event_type") == "product_view", 1)).alias("n_product_views"),
        F.count(F.when(F.col("event_type") == "add_to_cart", 1)).alias("n_cart_adds"),
        F.max(F.col("event_type") == "purchase").alias("converted"), *(c.alias(name) for name, c in also.items()))
    duration = F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000)).cast("bigint")
    return agg.select("session_id", "device_id", F.col("__fs.shopper_id").alias("shopper_id"), "start_ts", "end_ts",
                      duration.alias("duration_s"), "n_events", "n_product_views", "n_cart_adds", "converted",
                      F.col("__first.referrer").alias("entry_referrer"), *also)


def visitor_key() -> Column:
    return F.when(F.col("shopper_id").isNotNull(), F.concat(F.lit("s:"), F.col("shopper_id").cast("string"))) \
            .otherwise(F.concat(F.lit("d:"), F.col("device_id")))


def conversion_funnel_from(clean: DataFrame, window_days: int = 7) -> DataFrame:
    ev = clean.where(F.col("event_type").isin(FUNNEL_STEPS)).select(
        visitor_key().alias("visitor"), "event_type", "event_ts")
    reached = ev.where(F.col("event_type") == FUNNEL_STEPS[0]).groupBy("visitor").agg(
        F.min("event_ts").alias("t1"))
    steps = [reached.select("visitor", F.lit(1).alias("step"))]
    prev = reached.select("visitor", "t1", F.col("t1").alias("t_prev"))
    for k, name in enumerate(FUNNEL_STEPS[1:], start=2):
        cand = ev.where(F.col("event_type") == name).select("visitor", F.col("event_ts").alias("t"))
        limit = F.col("t1") + F.expr(f"INTERVAL {window_days} DAYS")
        nxt = (prev.join(cand, "visitor")
               .where((F.col("t") > F.col("t_prev")) & (F.col("t") <= limit))
               .groupBy("visitor", "t1").agg(F.min("t").alias("t_prev")))
        steps.append(nxt.select("visitor", F.lit(k).alias("step")))
        prev = nxt
    counts = steps[0]
    for s in steps[1:]:
        counts = counts.unionByName(s)
    per = counts.groupBy("step").agg(F.count(F.lit(1)).alias("n_visitors"))
    names = F.create_map(*[x for k, n in enumerate(FUNNEL_STEPS, start=1) for x in (F.lit(k), F.lit(n))])
    grid = clean.sparkSession.createDataFrame([(k,) for k in range(1, len(FUNNEL_STEPS) + 1)], "step int")
    w = Window.orderBy("step")  # four rows
    full = grid.join(per, "step", "left").withColumn("n_visitors", F.coalesce("n_visitors", F.lit(0)).cast("bigint"))
    first = F.first("n_visitors").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev_n = F.lag("n_visitors").over(w)
    return full.select(
        F.col("step").cast("int").alias("step"), names[F.col("step")].alias("event_type"), "n_visitors",
        F.when(F.col("step") == 1, F.lit(1.0)).otherwise(F.try_divide("n_visitors", prev_n)).alias("rate_prev"),
        F.try_divide(F.col("n_visitors"), first).alias("rate_first"))


def touch_source(referrer: Column) -> Column:
    return F.coalesce(U.url_host(referrer), F.lit("direct"))


def last_touch_attribution_from(clean: DataFrame, lookback_days: int = 30) -> DataFrame:
    signed = clean.where(F.col("shopper_id").isNotNull())
    is_touch = F.col("referrer").isNotNull() & ~F.col("referrer").startswith(SHOP_ORIGIN)
    is_purchase = (F.col("event_type") == "purchase") & F.col("purchase_id").isNotNull()
    cols = ["event_id", "shopper_id", "event_ts", "referrer", "purchase_id"]
    # An event can be both a purchase and a touch: it enters the scan once in each role.
    rows = (signed.where(is_purchase).select(*cols, F.lit(False).alias("is_touch"), F.lit(True).alias("is_purchase"))
            .unionByName(signed.where(is_touch).select(*cols, F.lit(True).alias("is_touch"),
                                                       F.lit(False).alias("is_purchase"))))
    # At equal instants purchases sort before touches, so a touch must be strictly earlier.
    order = [F.unix_micros("event_ts"), F.when(F.col("is_purchase"), 0).otherwise(1), F.col("event_id")]
    scanned = last_marker_before(rows, "shopper_id", order, time_chunk("event_ts", 24 * 3600),
                                 F.col("is_touch"), F.struct("event_id", "event_ts", "referrer"), "__touch")
    t = F.col("__touch")
    ok = t.isNotNull() & (t.event_ts >= F.col("event_ts") - F.expr(f"INTERVAL {lookback_days} DAYS"))
    return scanned.where("is_purchase").select(
        F.col("event_id").alias("purchase_event_id"), "purchase_id", "shopper_id",
        F.when(ok, t.event_id).alias("touch_event_id"), F.when(ok, t.event_ts).alias("touch_ts"),
        F.when(ok, t.referrer).alias("touch_referrer"),
        F.when(ok, touch_source(t.referrer)).otherwise(F.lit("direct")).alias("source"))


def campaign_report_from(clean: DataFrame) -> DataFrame:
    params = url_parameters_from(clean.select("event_id", "page_url"))
    rows = clean.select("event_id", "device_id", "shopper_id", "event_ts").join(params, "event_id") \
                .where(F.col("utm_source").isNotNull())
    return rows.groupBy("utm_source", "utm_medium", "utm_campaign").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("device_id").alias("n_devices"),
        F.count_distinct("shopper_id").alias("n_shoppers"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))


def searches_from(clean: DataFrame) -> DataFrame:
    """Search events with a normalized term: event_id, device_id, event_ts, term, search_results."""
    searches = clean.where(F.col("event_type") == "search")
    p = props_from(searches.select("event_id", "event_type", "props"))
    return (searches.select("event_id", "device_id", "event_ts")
            .join(p.where(F.col("search_query").isNotNull()).select("event_id", "search_query", "search_results"),
                  "event_id")
            .withColumn("term", norm_search_term("search_query"))
            .where(F.col("term").isNotNull()))


def search_terms_from(clean: DataFrame, follow_minutes: int = 10) -> DataFrame:
    s = searches_from(clean).select("event_id", "device_id", "event_ts", "term", "search_results",
                                    F.lit(True).alias("is_search"))
    views = clean.where(F.col("event_type") == "product_view").select(
        "event_id", "device_id", "event_ts", F.lit(None).cast("string").alias("term"),
        F.lit(None).cast("int").alias("search_results"), F.lit(False).alias("is_search"))
    rows = s.unionByName(views)
    # Scan backwards in time: the "last view before" in reverse order is the next view after the search;
    # at equal instants the search sorts first, so the view must be strictly later.
    order = [-F.unix_micros("event_ts"), F.when(F.col("is_search"), 0).otherwise(1), -F.col("event_id")]
    chunk = -time_chunk("event_ts", CHUNK_SECONDS)
    scanned = last_marker_before(rows, "device_id", order, chunk, ~F.col("is_search"), F.col("event_ts"), "__next_view")
    followed = (F.col("__next_view").isNotNull()
                & (F.col("__next_view") <= F.col("event_ts") + F.expr(f"INTERVAL {follow_minutes} MINUTES")))
    return scanned.where("is_search").groupBy("term").agg(
        F.count(F.lit(1)).alias("n_searches"), F.count_distinct("device_id").alias("n_devices"),
        F.avg("search_results").alias("avg_results"),
        (F.count(F.when(followed, 1)) / F.count(F.lit(1))).alias("view_share"))


def product_engagement_from(clean: DataFrame, facts: DataFrame, lines_clean: DataFrame,
                            products: DataFrame) -> DataFrame:
    ev = clean.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.when(F.col("event_type") == "product_view", 1)).alias("n_views"),
        F.count(F.when(F.col("event_type") == "add_to_cart", 1)).alias("n_cart_adds"),
        F.count(F.when(F.col("event_type") == "remove_from_cart", 1)).alias("n_cart_removes"))
    sold = C.valued_lines(facts, lines_clean).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"))
    catalog = products.select("product_id", F.lit(True).alias("__in")).distinct()
    both = ev.join(sold, "product_id", "full_outer").join(catalog, "product_id", "left")
    views = F.coalesce("n_views", F.lit(0)).cast("bigint")
    adds = F.coalesce("n_cart_adds", F.lit(0)).cast("bigint")
    return both.select(
        "product_id", views.alias("n_views"), adds.alias("n_cart_adds"),
        F.coalesce("n_cart_removes", F.lit(0)).cast("bigint").alias("n_cart_removes"),
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.when(views > 0, adds / views).alias("cart_rate"), F.col("__in").isNotNull().alias("in_catalog"))


def bot_detection_from(clean: DataFrame, sessions: DataFrame, min_share: float = 0.005,
                       min_days: int = 30) -> DataFrame:
    per = clean.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct(utc_date("event_ts")).cast("int").alias("active_days"))
    total = clean.agg(F.count(F.lit(1)).alias("__n"))
    flagged = (with_total(per, total).withColumn("share", F.col("n_events") / F.col("__n"))
               .where((F.col("share") >= min_share) & (F.col("active_days") >= min_days)))
    n_sessions = sessions.groupBy("device_id").agg(F.max("session_no").cast("bigint").alias("n_sessions"))
    pairs = (clean.where(F.col("shopper_id").isNotNull()).select("device_id", "shopper_id").distinct()
             .join(flagged.select("device_id"), "device_id"))
    ids = pairs.groupBy("device_id").agg(F.array_sort(F.collect_list("shopper_id")).alias("shopper_ids"))
    return (flagged.join(n_sessions, "device_id", "left").join(ids, "device_id", "left")
            .select("device_id", "n_events", "share", "active_days", "n_sessions",
                    F.coalesce("shopper_ids", F.array().cast("array<bigint>")).alias("shopper_ids")))


def device_identity_graph_from(clean: DataFrame) -> DataFrame:
    # Written once: every step and round below starts from the pairs, not from the events.
    path = scratch_path(clean.sparkSession, "device-shoppers")
    clean.select("device_id", "shopper_id").distinct().write.parquet(path)
    pairs = clean.sparkSession.read.parquet(path)
    devices = pairs.select("device_id").distinct()
    edges = pairs.where(F.col("shopper_id").isNotNull())
    labels = connected_components(devices, edges)
    sizes = labels.groupBy("component").agg(
        F.count(F.lit(1)).alias("component_devices"))
    members = edges.join(labels, "device_id").select("shopper_id", "component").distinct()
    n_shoppers = members.groupBy("component").agg(F.count(F.lit(1)).alias("component_shoppers"))
    return (labels.join(sizes, "component").join(n_shoppers, "component", "left")
            .select("device_id", F.col("person_id"), "component_devices",
                    F.coalesce("component_shoppers", F.lit(0)).cast("bigint").alias("component_shoppers")))


def _coverage(active: DataFrame, key: str, length: int, first: str, last: str, out: str) -> DataFrame:
    """Per day: number of keys with an active day within the ``length`` days ending on it.

    Each key's active days are merged into runs of covered days; a run adds
    +1 on its first day and -1 after its last, and a running sum over the
    calendar counts covered keys. Only per-key day lists are ordered, never
    a whole day's rows.
    """
    w = Window.partitionBy(key).orderBy("day")
    starts = active.withColumn("__prev", F.lag("day").over(w)).withColumn(
        "__new", F.col("__prev").isNull() | (F.datediff("day", "__prev") > length))
    runs = starts.withColumn("__run", F.sum(F.col("__new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy(key, "__run").agg(F.min("day").alias("__from"), F.max("day").alias("__to"))
    deltas = (spans.select(F.col("__from").alias("day"), F.lit(1).alias("d"))
              .unionByName(spans.select(F.date_add("__to", length).alias("day"), F.lit(-1).alias("d")))
              .groupBy("day").agg(F.sum("d").alias("d")))
    cal = explode_days(active.agg(F.min("day").alias(first), F.max("day").alias(last)), first, last, "day") \
        .select("day")
    series = cal.join(deltas, "day", "left").withColumn("d", F.coalesce("d", F.lit(0)))
    # One row per calendar day: the running sum orders days, not events.
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return series.select("day", F.sum("d").over(run).cast("bigint").alias(out))


def active_users_from(clean: DataFrame) -> DataFrame:
    active = clean.where(F.col("shopper_id").isNotNull()).select(
        "shopper_id", F.col("event_date").alias("day")).distinct()
    dau = _coverage(active, "shopper_id", 1, "__a", "__b", "dau")
    wau = _coverage(active, "shopper_id", 7, "__a", "__b", "wau")
    mau = _coverage(active, "shopper_id", 28, "__a", "__b", "mau")
    days = active.agg(F.min("day").alias("__a"), F.max("day").alias("__b"))
    cal = explode_days(days, "__a", "__b", "event_date").select("event_date")
    out = (cal.join(dau.withColumnRenamed("day", "event_date"), "event_date", "left")
           .join(wau.withColumnRenamed("day", "event_date"), "event_date", "left")
           .join(mau.withColumnRenamed("day", "event_date"), "event_date", "left"))
    z = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("dau", "wau", "mau")]
    out = out.select("event_date", *z)
    return out.withColumn("stickiness", F.when(F.col("mau") > 0, F.col("dau") / F.col("mau")))


def with_cart_value(events: DataFrame) -> DataFrame:
    """Replace ``props`` by what the event adds to the value of the cart, negative for removals, null for others."""
    v = J.parsed(F.when(F.col("event_type").isin("add_to_cart", "remove_from_cart"), F.col("props")))
    value = J.int_field(v, "qty").cast("decimal(10,0)") * J.number_field(v, "price")
    return events.withColumn("cart_value", F.when(F.col("event_type") == "add_to_cart", value).otherwise(-value)).drop("props")


def abandoned_carts_from(sessions: DataFrame) -> DataFrame:
    """Sessions with cart additions and no purchase, from sessionized events with their ``cart_value``."""
    carts = session_summary_from(sessions, {
        "n_products": F.count_distinct(F.when(F.col("event_type") == "add_to_cart", F.col("product_id"))),
        "cart_value": F.coalesce(F.sum("cart_value"), F.lit(0)).cast("decimal(18,2)"),
        "reached_checkout": F.max(F.col("event_type") == "begin_checkout")})
    return carts.where((F.col("n_cart_adds") >= 1) & ~F.col("converted")).select(
        "session_id", "shopper_id", "start_ts", "n_cart_adds", "n_products", "cart_value", "reached_checkout")


# ---------------------------------------------------------------- jobs over a table folder

def clean_events(t: ShopTables) -> DataFrame:
    return clean_events_from(t.web_events)


def ingest_web_events(spark: SparkSession, base: str) -> DataFrame:
    """Write the validated, de-duplicated clickstream, one row per valid event_id, and return the table."""
    path = scratch_path(spark, "clean-events")
    write_clean_events(clean_events(ShopTables(spark, base)), path)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def quarantine_web_events(spark: SparkSession, base: str) -> DataFrame:
    """Write every distinct event failing a check, with the reasons, and return the table."""
    path = scratch_path(spark, "quarantine")
    write_quarantine(quarantine_from(ShopTables(spark, base).web_events), path)
    return spark.read.parquet(path)


def event_props_extract(spark: SparkSession, base: str) -> DataFrame:
    """Typed columns from the JSON properties of events."""
    return props_from(distinct_events(ShopTables(spark, base).web_events, ["event_type", "props"]))


def url_parameters(spark: SparkSession, base: str) -> DataFrame:
    """Page URL path and tracking parameters per event."""
    return url_parameters_from(distinct_events(ShopTables(spark, base).web_events, ["page_url"]))


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily measure of how late events reach the server."""
    return late_event_report_from(distinct_events(ShopTables(spark, base).web_events, ["event_ts", "received_ts"]))


def sessionize_events(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean events with their device sessions (30 idle minutes end one) and return the table."""
    path = scratch_path(spark, "sessionized-events")
    write_sessionized(sessionize_events_from(clean_events(ShopTables(spark, base))), path)
    return spark.read.parquet(path)


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per browsing session with span, activity and conversion."""
    return session_summary_from(sessionized_from(clean_events(ShopTables(spark, base))))


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Visitors reaching view, cart, checkout and purchase in order within seven days."""
    return conversion_funnel_from(clean_events(ShopTables(spark, base)))


def last_touch_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase credited to the shopper's latest earlier outside visit."""
    return last_touch_attribution_from(clean_events(ShopTables(spark, base)))


def campaign_report(spark: SparkSession, base: str) -> DataFrame:
    """Traffic and reach per marketing campaign from URL tracking parameters."""
    return campaign_report_from(clean_events(ShopTables(spark, base)))


def search_terms(spark: SparkSession, base: str) -> DataFrame:
    """Site-search terms with result counts and follow-up product views."""
    return search_terms_from(clean_events(ShopTables(spark, base)))


def product_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Views, cart activity and units sold per product."""
    t = ShopTables(spark, base)
    i = P.sales_inputs(t)
    facts = P.facts_from(i["current"], i["lines"], i["rates"])
    return product_engagement_from(clean_events(t), facts, i["lines"], t.products)


def bot_detection(spark: SparkSession, base: str) -> DataFrame:
    """Devices whose volume and regularity look scripted."""
    clean = clean_events(ShopTables(spark, base))
    return bot_detection_from(clean, sessionized_from(clean))


def device_identity_graph(spark: SparkSession, base: str) -> DataFrame:
    """Devices and accounts seen together, linked into persons."""
    return device_identity_graph_from(valid_events_from(ShopTables(spark, base).web_events, ["device_id", "shopper_id", "event_type"]))


def active_users(spark: SparkSession, base: str) -> DataFrame:
    """Daily, weekly and monthly active signed-in shoppers and stickiness."""
    return active_users_from(clean_events(ShopTables(spark, base)))


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    """Sessions with cart additions and no purchase."""
    events = valid_events_from(ShopTables(spark, base).web_events, ["event_ts", "shopper_id", "device_id", "event_type", "referrer",
                                                                   "product_id", "props"])
    return abandoned_carts_from(sessionized_from(with_cart_value(events)))


def write_clean_events(clean: DataFrame, path: str) -> None:
    """Write the clean table partitioned by event_date.

    Only the dates present in ``clean`` are replaced (dynamic partition
    overwrite), so re-running a day's ingestion leaves the same table.
    Rows are rebalanced by date: adaptive execution splits a large day into
    advisory-size tasks and merges small ones, so a day never lands in one
    task and small days do not scatter into many tiny files.
    """
    (clean.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


def write_sessionized(sessions: DataFrame, path: str) -> None:
    """Replace the sessionized table; late events can move the sessions of any day."""
    sessions.write.mode("overwrite").parquet(path)


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    quarantine.write.mode("overwrite").parquet(path)

