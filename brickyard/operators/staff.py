"""Staff access upkeep: logins, approvals, revocations and deletions applied in ``seq``
order to the staff table, and the access queue listing.

A login inserts an absent email (new id, unapproved); of each row that has the email it
refreshes ``requested_at`` if that is unapproved, else ``last_login``.  A decision acts only on
the row whose id it names, while that row exists.  The job is built from grouped aggregates:

* An email's rows form a chain of *epochs*: the snapshot rows (if any), then a new row born
  at the first login after all earlier ones were deleted.  A row ends at the first delete
  naming its id.  Epochs are found in rounds, one link per email per round (rounds = the
  most deletions of one email, plus one), with ``min`` aggregates per email.
* New ids are global - one above the largest so far in seq order of inserting logins - and
  decisions may name those new ids, so the id assignment is iterated until it no longer
  changes; every pass fixes at least the earliest disagreement.
* A live row's approval state at each login is a forward fill over seq, computed block-wise
  so one very busy row is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.text import clean_key, timestamp_text
from brickyard.operators.catalog import largest_id
from brickyard.operators.ranking import report_pos, with_position
from brickyard.operators.running import carry_last
from brickyard.session import materialize

EMAIL_MAX = 120
DECISIONS = ("approve", "revoke", "delete")


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Exact equality of two id assignments (both directions of a multiset difference)."""
    cols = ["email", "born", "id"]
    return (a.select(*cols).exceptAll(b.select(*cols)).limit(1).count() == 0
            and b.select(*cols).exceptAll(a.select(*cols)).limit(1).count() == 0)


def _epochs(snapshot: DataFrame, logins: DataFrame, deletes: DataFrame) -> DataFrame:
    """Every row an email has over the log: (email, ref_kind, ref, born, ended).

    ``snapshot``: (email, id); ``logins``: (email, seq) of logins that may insert;
    ``deletes``: (seq, ref_kind, ref) of deletes naming a row.
    """
    first_delete = deletes.groupBy("ref_kind", "ref").agg(F.min("seq").alias("ended"))
    current = (snapshot.select("email", F.lit("old").alias("ref_kind"), F.col("id").alias("ref"),
                               F.lit(-1).cast("bigint").alias("born"))
               .join(first_delete, ["ref_kind", "ref"], "left"))
    current = materialize(current, "staff-epochs")
    epochs = current
    # Emails without a snapshot row start dead.
    dead_from_start = (logins.select("email").distinct()
                       .join(snapshot.select("email"), "email", "left_anti")
                       .select("email", F.lit(-1).cast("bigint").alias("ended")))
    all_ended = (current.groupBy("email")
                 .agg(F.max("ended").alias("ended"), F.bool_and(F.col("ended").isNotNull()).alias("_all"))
                 .filter("_all").drop("_all"))
    frontier = all_ended.unionByName(dead_from_start)
    while True:
        births = (logins.join(frontier, "email")
                  .filter(F.col("seq") > F.col("ended"))
                  .groupBy("email").agg(F.min("seq").alias("born")))
        born = (births.select("email", F.lit("new").alias("ref_kind"),
                              F.col("born").alias("ref"), "born")
                .join(first_delete, ["ref_kind", "ref"], "left"))
        born = materialize(born, "staff-epochs")
        if born.limit(1).count() == 0:
            return epochs
        epochs = epochs.unionByName(born)
        frontier = born.filter(F.col("ended").isNotNull()).select("email", "ended")


def _final_rows(staff: DataFrame, epochs: DataFrame, logins: DataFrame,
                decisions: DataFrame, login_ts: DataFrame) -> DataFrame:
    """Values of every live row after replaying its logins and approval decisions."""
    live = epochs.filter(F.col("ended").isNull()).withColumn("row", F.concat("ref_kind", "ref"))
    start = (live.alias("e").join(
        staff.select(F.col("id").alias("_sid"), F.col("approved").alias("_a0"),
                     F.col("requested_at").alias("_r0"), F.col("approved_at").alias("_t0"),
                     F.col("last_login").alias("_l0")).alias("s"),
        (F.col("e.ref_kind") == "old") & (F.col("e.ref") == F.col("s._sid")), "left")
        .join(login_ts.select(F.col("seq").alias("_bseq"), F.col("ts").alias("_bts")),
              (F.col("e.ref_kind") == "new") & (F.col("e.born") == F.col("_bseq")), "left")
        .select("row", "email", "ref_kind", "ref", "born",
                F.when(F.col("ref_kind") == "old", F.col("_a0")).otherwise(F.lit(0))
                .alias("a0"),
                F.when(F.col("ref_kind") == "old", F.col("_r0")).otherwise(F.col("_bts"))
                .alias("r0"),
                F.when(F.col("ref_kind") == "old", F.col("_t0")).alias("t0"),
                F.when(F.col("ref_kind") == "old", F.col("_l0")).alias("l0")))
    on_row = decisions.filter(F.col("kind") != "delete").join(
        live.select("row", "ref_kind", "ref", "born"), ["ref_kind", "ref"])
    on_row = on_row.filter(F.col("seq") > F.col("born"))
    later_logins = (logins.join(live.select("row", "email", "born"), "email")
                    .filter(F.col("seq") > F.col("born")))
    decision_value = F.struct(F.when(F.col("kind") == "approve", F.lit(1)).otherwise(F.lit(0))
                              .alias("a"))
    events = (on_row.select("row", "seq", "ts", F.lit(False).alias("is_login"),
                      decision_value.alias("_set"))
              .unionByName(later_logins.select(
                  "row", "seq", "ts", F.lit(True).alias("is_login"),
                  F.lit(None).cast("struct<a:int>").alias("_set"))))
    filled = carry_last(events, "row", "seq", "_set", "_state")
    approved_now = F.when(F.col("_state").isNull(), F.col("a0")).otherwise(F.col("_state.a"))
    per_row = (filled.join(start.select("row", "a0"), "row")
               .withColumn("_approved", approved_now)
               .groupBy("row").agg(
                   F.max_by(F.struct(F.col("_set.a").alias("a"), F.col("ts")),
                            F.when(~F.col("is_login"), F.col("seq"))).alias("_last_decision"),
                   F.max_by("ts", F.when(F.col("is_login")
                                         & F.coalesce(F.col("_approved") != 1, F.lit(True)),
                                         F.col("seq"))).alias("_req"),
                   F.max_by("ts", F.when(F.col("is_login") & (F.col("_approved") == 1),
                                         F.col("seq"))).alias("_login")))
    rows = start.join(per_row, "row", "left")
    decided = F.col("_last_decision").isNotNull()
    return rows.select(
        "email", "ref_kind", "ref",
        F.when(decided, F.col("_last_decision.a")).otherwise(F.col("a0")).alias("approved"),
        F.coalesce(F.col("_req"), F.col("r0")).alias("requested_at"),
        F.when(decided, F.when(F.col("_last_decision.a") == 1, F.col("_last_decision.ts")))
        .otherwise(F.col("t0")).alias("approved_at"),
        F.coalesce(F.col("_login"), F.col("l0")).alias("last_login"))


def maintain_staff(staff: DataFrame, events: DataFrame) -> DataFrame:
    """The staff table after the event log (one row per distinct seq)."""
    base_id = largest_id(staff)
    login_rows = events.filter(F.col("kind") == "login").select(
        clean_key(F.col("email"), case="lower").alias("email"), "seq", "ts")
    login_rows = materialize(login_rows.filter(F.col("email").isNotNull()), "staff-logins")
    insertable = login_rows.filter(F.length("email") <= EMAIL_MAX).select("email", "seq")
    decisions = events.filter(F.col("kind").isin(*DECISIONS)).select("seq", "ts", "kind",
                                                                     "staff_id")
    old_ids = staff.select(F.col("id").alias("staff_id"), "email",
                           F.lit("old").alias("ref_kind"), F.col("id").alias("ref"),
                           F.lit(None).cast("bigint").alias("born"))
    assigned, previous = None, None
    while True:
        ids = old_ids
        if assigned is not None:
            ids = ids.unionByName(assigned.select(
                F.col("id").alias("staff_id"), "email", F.lit("new").alias("ref_kind"),
                F.col("born").alias("ref"), "born"))
        mapped = materialize(
            decisions.join(ids, "staff_id")
            .filter(F.col("born").isNull() | (F.col("born") < F.col("seq")))
            .select("email", "seq", "ts", "kind", "ref_kind", "ref"), "staff-decisions")
        epochs = _epochs(staff.select("email", "id"), insertable,
                         mapped.filter(F.col("kind") == "delete"))
        inserts = epochs.filter(F.col("ref_kind") == "new").select("email", "born")
        numbered = with_position(inserts, [F.col("born").asc()], name="_n")
        assigned = materialize(numbered.select(
            "email", "born", (F.lit(base_id) + F.col("_n")).cast("bigint").alias("id")),
            "staff-ids")
        if previous is not None and _same(previous, assigned):
            break
        previous = assigned
    rows = _final_rows(staff, epochs, login_rows, mapped, login_rows)
    new_ids = assigned.select(F.col("born").alias("ref"), F.col("id").alias("_new_id"))
    resolved = rows.join(new_ids, "ref", "left")
    return resolved.select(
        F.when(F.col("ref_kind") == "old", F.col("ref")).otherwise(F.col("_new_id"))
        .alias("id"), "email", "approved", "requested_at", "approved_at", "last_login")


def staff_queue(staff: DataFrame) -> DataFrame:
    """Staff without secrets: unapproved first, then newest request; times as text."""
    order = [F.col("approved").asc_nulls_last(), F.col("requested_at").desc_nulls_first(),
             F.col("id").asc()]
    positioned = with_position(staff.select("id", "email", "approved", "requested_at",
                                            "approved_at", "last_login"), order)
    return positioned.select(
        report_pos(), "id", "email", "approved",
        *[timestamp_text(F.col(c), "").alias(c) for c in ("requested_at", "approved_at",
                                                          "last_login")])
