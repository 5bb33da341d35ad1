import os

import duckdb
import pytest

from brickyard.operators import staff
from brickyard.sources.tables import read_log, read_table

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       " \
     "         　"


def _rows(path, cols):
    con = duckdb.connect()
    cur = con.execute(f"SELECT {', '.join(cols)} FROM read_parquet('{path}')")
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def serial(rows, events):
    table = {r["id"]: dict(r) for r in rows}
    next_id = max(table, default=0)
    seen = set()
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["seq"] in seen:
            continue
        seen.add(e["seq"])
        if e["kind"] == "login":
            if e["email"] is None:
                continue
            email = e["email"].strip(WS).lower()
            hits = [r for r in table.values() if r["email"] == email]
            if not hits:
                if len(email) <= 120:
                    next_id += 1
                    table[next_id] = {"id": next_id, "email": email, "approved": 0,
                                      "requested_at": e["ts"], "approved_at": None,
                                      "last_login": None}
            else:
                for r in hits:
                    if r["approved"] != 1:
                        r["requested_at"] = e["ts"]
                    else:
                        r["last_login"] = e["ts"]
        elif e["staff_id"] in table:
            if e["kind"] == "approve":
                table[e["staff_id"]].update(approved=1, approved_at=e["ts"])
            elif e["kind"] == "revoke":
                table[e["staff_id"]].update(approved=0, approved_at=None)
            elif e["kind"] == "delete":
                del table[e["staff_id"]]
    return table


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_staff_matches_serial_model(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    cols = ["id", "email", "approved", "requested_at", "approved_at", "last_login"]
    want = serial(_rows(f"{data_dir}/staff_users.parquet", cols),
                  _rows(f"{data_dir}/staff_events.parquet", ["seq", "ts", "kind", "email",
                                                             "staff_id"]))
    got = staff.maintain_staff(read_table(spark, data_dir, "staff_users"),
                               read_log(spark, data_dir, "staff_events"))
    assert {r.id: tuple(r) for r in got.collect()} == {
        k: tuple(v[c] for c in cols) for k, v in want.items()}


def test_delete_relogin_and_stale_ids(spark):
    import datetime as dt
    from brickyard.sources.tables import SCHEMAS
    t = lambda d: dt.datetime(2025, 1, d)
    # Made-up staff accounts and events for the test.
    users = [(1, "a@x.io", 1, t(1), t(1), None), (2, "b@x.io", 0, t(1), None, None)]
    events = [(1, t(2), "login", " A@X.io ", None),      # approved: last_login
              (2, t(3), "delete", None, 1),
              (3, t(4), "login", "a@x.io", None),        # re-inserted as id 3
              (4, t(5), "approve", None, 1),             # stale id: nothing
              (5, t(6), "approve", None, 3),
              (6, t(7), "login", "a@x.io", None),        # now approved: last_login
              (7, t(8), "login", "c@x.io", None),        # new: id 4
              (8, t(9), "revoke", None, 2),
              (9, t(10), "login", "b@x.io", None),       # unapproved: requested_at
              (10, t(11), "delete", None, 4),
              (11, t(12), "approve", None, 4)]           # deleted: nothing
    cols = ["id", "email", "approved", "requested_at", "approved_at", "last_login"]
    want = serial([dict(zip(cols, u)) for u in users],
                  [dict(zip(["seq", "ts", "kind", "email", "staff_id"], e)) for e in events])
    got = staff.maintain_staff(spark.createDataFrame(users, SCHEMAS["staff_users"]),
                               spark.createDataFrame(events, SCHEMAS["staff_events"]))
    rows = {r.id: tuple(r) for r in got.collect()}
    assert rows == {k: tuple(v[c] for c in cols) for k, v in want.items()}
    assert sorted(rows) == [2, 3]
    assert rows[3][2:] == (1, t(4), t(6), t(7))


def test_rows_that_share_an_email_keep_their_own_state(spark):
    import datetime as dt
    from brickyard.sources.tables import SCHEMAS
    t = lambda d: dt.datetime(2025, 1, d)
    # Made-up staff accounts and events for the test.
    users = [(1, "a@x.io", 0, t(1), None, None), (2, "a@x.io", 0, t(1), None, None),
             (3, "b@x.io", 1, t(1), t(1), None), (4, "b@x.io", None, t(1), None, None)]
    events = [(1, t(2), "approve", None, 1),
              (2, t(3), "login", "a@x.io", None),        # id 1: last_login, id 2: requested_at
              (3, t(4), "delete", None, 3),
              (4, t(5), "login", "b@x.io", None),        # id 4 still has the email
              (5, t(6), "delete", None, 4),
              (6, t(7), "login", "b@x.io", None)]        # now it is absent: id 5
    got = staff.maintain_staff(spark.createDataFrame(users, SCHEMAS["staff_users"]),
                               spark.createDataFrame(events, SCHEMAS["staff_events"]))
    assert sorted(map(tuple, got.collect())) == [
        (1, "a@x.io", 1, t(1), t(2), t(3)), (2, "a@x.io", 0, t(3), None, None),
        (5, "b@x.io", 0, t(7), None, None)]
