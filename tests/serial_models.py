"""Plain-Python, one-step-at-a-time models of the order-dependent jobs.

They follow the written rules literally, row by row, and serve to check the
set-at-a-time Spark plans on small tables.
"""

from __future__ import annotations

from collections import defaultdict

from tests.oracle import duckdb_rows

RENTED = "Арендована"


def _rows(folder, sql):
    cols, rows = duckdb_rows(folder, sql)
    return [dict(zip(cols, r)) for r in rows]


def fulfil_serial(folder: str) -> dict:
    moves = _rows(folder, "select * from equipment_moves")
    lessons = {r["class_id"]: r["course_id"] for r in _rows(folder, "select * from lessons")}
    courses = {r["course_id"]: r["place_id"] for r in _rows(folder, "select * from courses")}
    studios = {r["place_id"] for r in _rows(folder, "select place_id from studios")}
    need = {}
    for r in sorted(_rows(folder, "select * from equipment_needs"), key=lambda r: r["equipment_id"]):
        need.setdefault(r["equipment_type"], r["amount_of_equipment"])
    stock = defaultdict(list)
    for r in sorted((m for m in moves if m["move_kind"] == "stock"), key=lambda r: r["move_id"]):
        stock[(r["equipment_type"], r["place_id"])].append(r["amount_of_equipment"])
    orders = [m for m in moves if m["move_kind"] == "order"]
    first = {}
    for o in orders:
        k = (o["equipment_type"], o["class_id"])
        first[k] = min(first.get(k, o["move_id"]), o["move_id"])
    consumed = set()
    out = {}
    for (t, cls), _ in sorted(first.items(), key=lambda kv: kv[1]):
        place = courses.get(lessons.get(cls))
        if place is None or place not in studios:
            out[(t, cls)] = ("no_studio", None, None, 0)
            continue
        mine = [o for o in orders if o["equipment_type"] == t and o["class_id"] == cls
                and o["place_id"] == place and o["move_id"] not in consumed]
        q = sum(o["amount_of_equipment"] for o in mine) if mine else None
        rows = stock.get((t, place))
        if not rows:
            consumed |= {o["move_id"] for o in mine}
            out[(t, cls)] = ("no_stock", None, None, q or 0)
            continue
        a = rows[0]
        if q is None:
            out[(t, cls)] = ("no_orders", a, None, 0)
            continue
        n = need.get(t)
        if n is None:
            new, why = a + q, "no_need"
        elif n < a:
            new, why = n, "surplus"
        elif q > n - a:
            new, why = n, "capped"
        else:
            new, why = a + q, "fits"
        stock[(t, place)] = [amount + new - a for amount in rows]
        consumed |= {o["move_id"] for o in mine}
        out[(t, cls)] = (why, a, new, q)
    left = sorted(amount for amounts in stock.values() for amount in amounts)
    return out, left


def buy_serial(requests: list[tuple], places: dict, stock: dict, orders: list[tuple]) -> tuple[list, dict, list]:
    """Requests ``(type, lesson, need)`` in order, one by one.

    ``stock`` maps (type, studio) to the amounts of its rows, ``orders`` are ``(id, type, lesson, studio, units)``.
    """
    stock, orders, out = {k: list(v) for k, v in stock.items()}, list(orders), []
    for kind, lesson, need in requests:
        place = places.get(lesson)
        if place is None:
            out.append(("no_studio", None, None, 0, 0))
            continue
        mine = [o for o in orders if o[1:4] == (kind, lesson, place)]
        if (kind, place) not in stock:
            out.append(("no_stock", None, None, 0, len(mine)))
            orders = [o for o in orders if o not in mine]
            continue
        a = stock[kind, place][0]
        if not mine:
            out.append(("no_orders", a, a, 0, 0))
            continue
        q = sum(o[4] for o in mine)
        if need is None:
            why, new = "no_need", a + q
        elif need < a:
            why, new = "surplus", need
        elif q > need - a:
            why, new = "capped", need
        else:
            why, new = "fits", a + q
        stock[kind, place] = [x + new - a for x in stock[kind, place]]
        orders = [o for o in orders if o not in mine]
        out.append((why, a, new, new - a, len(mine)))
    return out, stock, orders


def assign_serial(folder: str, order: str = "course_id") -> dict:
    courses = _rows(folder, f"select * from courses order by {order}")
    studios = {r["place_id"]: dict(r) for r in _rows(folder, "select * from studios")}
    price = {}
    for r in sorted(_rows(folder, "select * from equipment_needs"), key=lambda r: r["equipment_id"]):
        price.setdefault(r["equipment_type"], r["average_rent_cost"])
    score = {}
    for m in _rows(folder, "select * from equipment_moves where move_kind = 'stock'"):
        s = studios.get(m["place_id"])
        if s is None:
            continue
        score.setdefault(m["place_id"], -s["rent_price"])
        score[m["place_id"]] += price.get(m["equipment_type"], 0)
    out = {}
    for c in courses:
        if c["place_id"] is not None:
            continue
        best = None
        for pid, sc in score.items():
            s = studios[pid]
            status_ok = s["status"] is not None and s["status"] != RENTED
            if not (status_ok or s["rental_end_date"] < c["course_start_date"]):
                continue
            if s["capacity"] < c["number_of_members"]:
                continue
            if best is None or (sc, -pid) > (score[best], -best):
                best = pid
        out[c["course_id"]] = best
        if best is not None:
            studios[best]["status"] = RENTED
    return out


def payment_walk(events: list[tuple], live: dict) -> list[tuple]:
    """Apply ``(seq, op, document, registration)`` in order to ``live``; the acts that counted."""
    acts = []
    for _, op, doc, reg in sorted(events):
        if op == "INSERT" and doc not in live:
            live[doc] = reg
            acts.append((op, reg))
        elif op == "DELETE" and doc in live:
            acts.append((op, live.pop(doc)))
    return acts
