"""A one-request-at-a-time model of order intake, written directly from the rules, used to
check the distributed job on small tables."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       " \
     "         　"
INT_RE = re.compile(f"^[{WS}]*[+-]?[0-9]+[{WS}]*$")
NUM_RE = re.compile(f"^[{WS}]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[{WS}]*$")
NOTE = "Auto call verification requested. Customer should press 1 to confirm or 2 to cancel."


def _is_num(x):
    return isinstance(x, (int, Decimal, float)) and not isinstance(x, bool)


def _text(x):
    if isinstance(x, str):
        return x
    return str(x) if _is_num(x) else json.dumps(x, separators=(",", ":"))


def _integral(x):
    if _is_num(x):
        try:
            return int(x)
        except (ValueError, OverflowError):
            return None
    if isinstance(x, str) and INT_RE.match(x):
        return int(x.strip(WS))
    return None


def _price(x):
    if _is_num(x):
        d = Decimal(str(x))
    elif isinstance(x, str) and NUM_RE.match(x):
        d = Decimal(x.strip(WS))
    else:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def decode(body):
    """Typed request dict, or None when malformed."""
    try:
        data = json.loads(body, parse_float=Decimal)
    except (ValueError, TypeError):
        return None
    if not isinstance(data, dict):
        return None
    out = {}
    for key in ("name", "phone", "address"):
        out[key] = _text(data.get(key)) if data.get(key) is not None else None
        if out[key] is None:
            return None
    items = data.get("items")
    if not isinstance(items, list):
        return None
    typed = []
    for it in items:
        if not isinstance(it, dict):
            return None
        vals = {k: it.get(k) for k in ("id", "name", "qty", "unit", "price")}
        if any(v is None for v in vals.values()):
            return None
        iid, qty = _integral(vals["id"]), _integral(vals["qty"])
        name, unit, price = _text(vals["name"]), _text(vals["unit"]), _price(vals["price"])
        if None in (iid, qty, name, unit, price) or qty < 0 or qty >= 2 ** 31 \
                or not -2 ** 63 <= iid < 2 ** 63:
            return None
        typed.append({"id": iid, "name": name, "qty": qty, "unit": unit, "price": price})
    out["items"] = typed
    for key in ("email", "notes", "payment_method"):
        v = data.get(key)
        out[key] = _text(v) if v is not None else None
    for key in ("lat", "lng"):
        v = data.get(key)
        out[key] = Decimal(str(v)) if _is_num(v) else None
    return out


def _long(s, n):
    return s is not None and len(s) > n


def run(requests, materials, customers, orders, items):
    """requests: (seq, received_at, body); materials: {id: stock}; customers: list of dicts
    (id, phone, ...); orders/items: largest ids.  Returns outcomes, customers, orders, lines,
    stock."""
    stock = dict(materials)
    seen, outcomes = set(), {}
    cust = {c["phone"]: dict(c) for c in customers}
    next_cust = max([c["id"] for c in customers] or [0])
    next_order, next_line = orders, items
    new_orders, new_lines, per_second = [], [], {}
    for seq, received_at, body in sorted(requests, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        req = decode(body)
        if req is None:
            outcomes[seq] = (False, "malformed", None)
            continue
        total = sum((i["price"] * i["qty"] for i in req["items"]), Decimal(0))
        rounded = total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if total < 1000:
            outcomes[seq] = (False, "below_minimum", rounded)
            continue
        lim = Decimal(10) ** 8
        if (_long(req["name"], 100) or _long(req["email"], 100) or _long(req["phone"], 15)
                or any(_long(i["name"], 100) or _long(i["unit"], 20) or abs(i["price"]) >= lim
                       for i in req["items"])
                or abs(total) >= lim
                or (req["lat"] is not None and abs(req["lat"]) >= 100)
                or (req["lng"] is not None and abs(req["lng"]) >= 1000)):
            outcomes[seq] = (False, "constraint", rounded)
            continue
        need = {}
        for i in req["items"]:
            need[i["id"]] = need.get(i["id"], 0) + i["qty"]
        if any(stock.get(m) is None or stock[m] < q for m, q in need.items()):
            outcomes[seq] = (False, "insufficient_stock", rounded)
            continue
        for m, q in need.items():
            stock[m] -= q
        outcomes[seq] = (True, None, rounded)
        q8 = Decimal("0.00000001")
        lat = req["lat"].quantize(q8, rounding=ROUND_HALF_UP) if req["lat"] is not None else None
        lng = req["lng"].quantize(q8, rounding=ROUND_HALF_UP) if req["lng"] is not None else None
        phone = req["phone"]
        if phone in cust:
            cust[phone].update(name=req["name"], address=req["address"], lat=lat, lng=lng)
        else:
            next_cust += 1
            cust[phone] = {"id": next_cust, "name": req["name"], "phone": phone,
                           "email": req["email"] or "" if req["email"] is not None else "",
                           "address": req["address"], "lat": lat, "lng": lng,
                           "created_at": received_at}
        second = received_at.strftime("%Y%m%d%H%M%S")
        k = per_second.get(second, 0)
        per_second[second] = k + 1
        next_order += 1
        pm = (req["payment_method"] or "").strip(WS).lower()
        new_orders.append({
            "seq": seq, "id": next_order, "order_number": f"ORD{second}{100 + k}",
            "customer_id": cust[phone]["id"], "total_amount": rounded,
            "payment_method": "online" if pm == "online" else "cod",
            "notes": (req["notes"] or "") + "\n" + NOTE})
        for i in req["items"]:
            next_line += 1
            new_lines.append({"id": next_line, "order_id": next_order, "material_id": i["id"],
                              "quantity": i["qty"],
                              "price": i["price"].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)})
    return outcomes, cust, new_orders, new_lines, stock
