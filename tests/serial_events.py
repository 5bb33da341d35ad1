"""One-event-at-a-time model of order events, written directly from the rules."""

from __future__ import annotations

from urllib.parse import unquote_plus

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       " \
     "         　"


def pairs(text):
    if text is None:
        return []
    out = []
    for p in text.split("&"):
        if "=" in p:
            k, v = p.split("=", 1)
        else:
            k, v = p, ""
        out.append((unquote_plus(k), unquote_plus(v)))
    return out


def field(text, key):
    for k, v in pairs(text):
        if k == key:
            return True, v
    return False, None


def callback_value(kind, form_body, query_string):
    key = "Digits" if kind == "keypress" else "CallStatus"
    in_form, fv = field(form_body, key)
    in_query, qv = field(query_string, key)
    value = fv if in_form and fv != "" else (qv if in_query else "")
    if kind == "keypress":
        return value.strip(WS)
    return value or "unknown"


def apply(orders, events):
    """orders: {id: dict(order_number, status, notes, updated_at)}; events: rows with seq,
    ts, kind, order_number, order_id, form_body, query_string, status.
    Returns (new orders, timeline rows)."""
    state = {k: dict(v) for k, v in orders.items()}
    by_number = {}
    for oid, o in state.items():
        by_number.setdefault(o["order_number"], []).append(oid)
    seen, timeline = set(), []
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["seq"] in seen:
            continue
        seen.add(e["seq"])
        if e["kind"] == "status":
            if e["order_id"] in state and (e["status"] is None or len(e["status"]) <= 20):
                o = state[e["order_id"]]
                timeline.append((e["order_id"], e["seq"], e["ts"], "status", o["status"],
                                 e["status"], None))
                o["status"], o["updated_at"] = e["status"], e["ts"]
            continue
        if e["kind"] not in ("keypress", "call_status"):
            continue
        value = callback_value(e["kind"], e["form_body"], e["query_string"])
        for oid in by_number.get(e["order_number"], []):
            o = state[oid]
            before = o["status"]
            if e["kind"] == "keypress":
                if value not in ("1", "2"):
                    continue
                word = "confirmed" if value == "1" else "cancelled"
                note = f"Customer pressed {value} in verification call. Order {word}."
                o["status"] = word
            else:
                note = f"Verification call status: {value}."
            o["notes"] = (o["notes"] or "") + "\n" + note
            o["updated_at"] = e["ts"]
            timeline.append((oid, e["seq"], e["ts"], e["kind"], before, o["status"], note))
    return state, timeline
