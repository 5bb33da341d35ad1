"""Order events: admin status changes, verification keypresses and call-status callbacks,
applied in ``seq`` order to the orders snapshot.

* status: the order with that id takes the status exactly as given (unless it is longer
  than the status column allows) and ``updated_at = ts``;
* keypress: digit 1 confirms and 2 cancels, each appending a note; other digits do nothing;
* call_status: appends a note with the call status.

Appending a note sets ``notes = coalesce(notes, '') + '\n' + note``; every applied event sets
``updated_at`` to its ``ts``.  Callbacks match the stored order number exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.operators.running import block_edges, carry_last
from brickyard.sources.callbacks import parse_callbacks

STATUS_MAX = 20


def keypress_note(digit: Column, outcome: str) -> Column:
    # Note text written when the customer answers the verification call.
    return F.concat(F.lit("Customer pressed "), digit,
                    F.lit(f" in verification call. Order {outcome}."))


def call_status_note(status: Column) -> Column:
    # Note text written for each call-status callback.
    return F.concat(F.lit("Verification call status: "), status, F.lit("."))


def event_effects(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Effects of events on existing orders: (order_id, seq, ts, kind, sets_status,
    new_status, note).  ``events`` has one row per distinct seq."""
    status_events = (events.filter((F.col("kind") == "status")
                                   & F.coalesce(F.length("status") <= STATUS_MAX, F.lit(True)))
                     .join(orders.select(F.col("id").alias("order_id")), "order_id")
                     .select("order_id", "seq", "ts", "kind", F.lit(True).alias("sets_status"),
                             F.col("status").alias("new_status"),
                             F.lit(None).cast("string").alias("note")))
    calls = parse_callbacks(events).filter(F.col("action") != "none")
    numbers = orders.select(F.col("id").alias("order_id"), "order_number")
    confirm = F.col("action") == "confirm"
    call_effects = calls.join(numbers, "order_number").select(
        "order_id", "seq", "ts", "kind",
        F.col("action").isin("confirm", "cancel").alias("sets_status"),
        F.when(confirm, F.lit("confirmed")).when(F.col("action") == "cancel",
                                                  F.lit("cancelled")).alias("new_status"),
        F.when(confirm, keypress_note(F.col("value"), "confirmed"))
        .when(F.col("action") == "cancel", keypress_note(F.col("value"), "cancelled"))
        .otherwise(call_status_note(F.col("value"))).alias("note"))
    return status_events.unionByName(call_effects)


def order_status_timeline(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Every applied event with the order's status before and after it.

    ``status_after`` is a forward fill of status-setting events per order (block-wise over
    seq, so an order with a very long history is spread over many tasks).  ``status_before``
    is the same fill over strictly earlier events: events are placed at 2*seq+1 and probes
    at 2*seq, so each probe sees exactly the events before it.  The snapshot status stands
    in where no earlier event set one."""
    effects = event_effects(orders, events)
    edges = block_edges(effects, "seq")
    setting = F.when(F.col("sets_status"), F.struct(F.col("new_status").alias("s")))
    with_after = carry_last(effects.withColumn("_set", setting), "order_id", "seq", "_set",
                            "_after", edges=edges)
    # Status before = status after the previous applied event; computed as the forward fill
    # of status-setting events over strictly earlier rows (seq shifted by a half step).
    earlier = with_after.select(
        "order_id", (F.col("seq") * 2 + 1).alias("_q"), F.col("_set").alias("_v"))
    probes = with_after.select("order_id", (F.col("seq") * 2).alias("_q"),
                               F.lit(None).cast(with_after.schema["_set"].dataType).alias("_v"),
                               F.col("seq").alias("_probe"))
    stacked = earlier.withColumn("_probe", F.lit(None).cast("bigint")).unionByName(probes)
    filled = carry_last(stacked, "order_id", "_q", "_v", "_before",
                        edges=[2 * edge for edge in edges])
    before = filled.filter(F.col("_probe").isNotNull()).select(
        "order_id", F.col("_probe").alias("seq"), "_before")
    snapshot = orders.select(F.col("id").alias("order_id"), F.col("status").alias("_start"))
    out = with_after.join(before, ["order_id", "seq"]).join(snapshot, "order_id")
    return out.select(
        "order_id", "seq", "ts", "kind",
        F.when(F.col("_before").isNull(), F.col("_start")).otherwise(F.col("_before.s"))
        .alias("status_before"),
        F.when(F.col("_after").isNull(), F.col("_start")).otherwise(F.col("_after.s"))
        .alias("status_after"),
        "note")


def fold_effects(orders: DataFrame, effects: DataFrame) -> DataFrame:
    """New status, notes and updated_at per order from its effects (one row per order)."""
    per_order = effects.groupBy("order_id").agg(
        F.max_by(F.struct(F.col("new_status").alias("s")),
                 F.when(F.col("sets_status"), F.col("seq"))).alias("_status"),
        F.max_by("ts", "seq").alias("_ts"),
        F.sort_array(F.collect_list(F.when(F.col("note").isNotNull(),
                                           F.struct("seq", "note")))).alias("_notes"))
    joined = orders.join(per_order, orders["id"] == per_order["order_id"], "left")
    appended = F.concat_ws("", F.transform("_notes", lambda x: F.concat(F.lit("\n"), x["note"])))
    has_notes = F.coalesce(F.size("_notes") > 0, F.lit(False))
    return joined.select(
        *[c for c in orders.columns if c not in ("status", "notes", "updated_at")],
        F.when(F.col("_status").isNotNull(), F.col("_status.s")).otherwise(F.col("status"))
        .alias("status"),
        F.when(has_notes, F.concat(F.coalesce("notes", F.lit("")), appended))
        .otherwise(F.col("notes")).alias("notes"),
        F.coalesce(F.col("_ts"), F.col("updated_at")).alias("updated_at"))


def apply_order_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """The orders snapshot after every event, all other columns unchanged."""
    return fold_effects(orders, event_effects(orders, events))


def callback_outcomes_daily(events: DataFrame) -> DataFrame:
    calls = parse_callbacks(events)
    return (calls.groupBy(F.to_date("ts").alias("date"), "kind", "value")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("order_number").alias("orders")))
