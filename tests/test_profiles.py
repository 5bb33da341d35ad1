import os

import duckdb
import pytest

from brickyard.operators import profiles
from brickyard.sources.tables import read_log, read_table

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       " \
     "         　"


def _rows(path, cols):
    con = duckdb.connect()
    cur = con.execute(f"SELECT {', '.join(cols)} FROM read_parquet('{path}')")
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def serial(customers, edits):
    """Edits applied one at a time, as the rules state them."""
    state = {c["id"]: dict(c) for c in customers}
    start_phone = {}
    for c in customers:
        start_phone.setdefault(c["phone"], set()).add(c["id"])
    claimed, seen, out = {}, set(), {}
    for e in sorted(edits, key=lambda e: e["seq"]):
        if e["seq"] in seen:
            continue
        seen.add(e["seq"])
        v = {k: (e[k] or "").strip(WS) for k in ("name", "phone", "email", "address")}
        cid = e["customer_id"]
        if cid is None or cid == 0:
            reason = "id_required"
        elif not v["name"] or not v["phone"] or not v["address"]:
            reason = "required_fields"
        elif cid not in state:
            reason = "not_found"
        elif len(v["name"]) > 100 or len(v["email"]) > 100 or len(v["phone"]) > 15:
            reason = "constraint"
        elif start_phone.get(v["phone"], set()) - {cid} or \
                claimed.get(v["phone"], cid) != cid:
            reason = "phone_in_use"
        else:
            reason = None
            claimed.setdefault(v["phone"], cid)
            state[cid].update(v)
            state[cid]["_ts"] = e["ts"]
        out[e["seq"]] = (cid, reason is None, reason)
    return out, state


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_profile_edits_match_serial_model(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    customers = _rows(f"{data_dir}/customers.parquet", ["id", "name", "phone", "email", "address"])
    edits = _rows(f"{data_dir}/profile_edits.parquet",
                  ["seq", "ts", "customer_id", "name", "phone", "email", "address"])
    want, state = serial(customers, edits)
    snap = read_table(spark, data_dir, "customers")
    decisions = profiles.decide_edits(snap, read_log(spark, data_dir, "profile_edits"))
    got = {r.seq: (r.customer_id, r.accepted, r.reason) for r in decisions.collect()}
    assert got == want
    new = {r.id: (r.name, r.phone, r.email, r.address)
           for r in profiles.apply_profile_edits(snap, decisions).collect()}
    assert new == {k: (v["name"], v["phone"], v["email"], v["address"]) for k, v in state.items()}
    orders = read_table(spark, data_dir, "shop_orders")
    for r in profiles.cascade_to_orders(orders, decisions).filter("customer_id is not null").collect():
        s = state.get(r.customer_id)
        if s and "_ts" in s:
            assert (r.customer_name, r.customer_phone, r.delivery_address, r.updated_at) == \
                   (s["name"], s["phone"], s["address"], s["_ts"])


def test_update_profiles_publishes_only_edited_orders(spark, sf0001):
    from brickyard.plans import profiles as plan
    from brickyard.session import checkpoint_root
    from brickyard.sources import publish as pub
    new_customers = plan.update_profiles(spark, sf0001)
    assert new_customers.count() == read_table(spark, sf0001, "customers").count()
    runs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{checkpoint_root(spark)}/brickyard/profiles")
    fs = runs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    latest = max(fs.listStatus(runs), key=lambda s: s.getModificationTime()).getPath().toString()
    changes = pub.read_published(spark, latest, 0, "order_changes")
    decisions = profiles.decide_edits(read_table(spark, sf0001, "customers"),
                                      read_log(spark, sf0001, "profile_edits"))
    edited = {r.customer_id for r in decisions.filter("accepted").collect()}
    assert {r.customer_id for r in changes.select("customer_id").collect()} <= edited
    assert changes.columns == read_table(spark, sf0001, "shop_orders").columns
