"""A plain sequential statement of the checked loads, used to test the distributed ones.

Batches are taken one by one in ascending batch_id, rows in row_no order,
exactly as a database applying insert batches would; nothing here is fast.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pandas as pd

MONEY_MAX = decimal.Decimal("99999999.99")


def _nn(v) -> bool:
    return v is not None and not (isinstance(v, float) and pd.isna(v))


def parse_ts(s):
    """(value, failed) for 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' text."""
    if not _nn(s):
        return None, False
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"), (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, s):
            try:
                return dt.datetime.strptime(s, fmt), False
            except ValueError:
                return None, True
    return None, True


def parse_money(s):
    if not _nn(s):
        return None, False
    if not re.fullmatch(r"\s*[+-]?\d+(\.\d{1,2})?\s*", s):
        return None, True
    v = decimal.Decimal(s.strip())
    if abs(v) > MONEY_MAX:
        return None, True
    return v.quantize(decimal.Decimal("0.01")), False


def parse_int(s):
    if not _nn(s):
        return None, False
    if not re.fullmatch(r"\s*[+-]?\d+\s*", s):
        return None, True
    v = int(s.strip())
    if not -2**31 <= v < 2**31:
        return None, True
    return v, False


def _batches(feed: pd.DataFrame):
    return feed.sort_values(["batch_id", "row_no"], kind="stable").groupby("batch_id", sort=True)


def load_users(feed: pd.DataFrame, users: pd.DataFrame):
    """Returns ({(user_id, batch_id, row_no)}, {batch_id: (rows, accepted, rules)})."""
    seen = {"email": set(users.email.dropna()), "phone": set(users.phone.dropna())}
    nxt = int(users.user_id.max()) + 1 if len(users) else 1
    out, report = [], {}
    for b, g in _batches(feed):
        rules, local = set(), {"email": [], "phone": []}
        for r in g.itertuples():
            if not _nn(r.first_name) or not _nn(r.last_name) or not _nn(r.email):
                rules.add("not_null")
            for c, n in (("first_name", 50), ("last_name", 50), ("email", 100), ("phone", 15), ("loyalty_status", 20)):
                v = getattr(r, c)
                if _nn(v) and len(v) > n:
                    rules.add("length")
            if _nn(r.loyalty_status) and r.loyalty_status not in ("Gold", "Silver", "Bronze"):
                rules.add("domain")
            for c in ("email", "phone"):
                v = getattr(r, c)
                if _nn(v):
                    if v in seen[c] or v in local[c]:
                        rules.add("unique")
                    local[c].append(v)
        report[int(b)] = (len(g), not rules, sorted(rules))
        if not rules:
            for r in g.itertuples():
                out.append((nxt, int(r.batch_id), int(r.row_no)))
                nxt += 1
            for c in ("email", "phone"):
                seen[c].update(local[c])
    return sorted(out), report


def load_orders(feed: pd.DataFrame, users: pd.DataFrame, orders: pd.DataFrame):
    uids = set(users.user_id)
    nxt = int(orders.order_id.max()) + 1 if len(orders) else 1
    out, report = [], {}
    for b, g in _batches(feed):
        rules = set()
        for r in g.itertuples():
            for c in ("order_date", "delivery_date"):
                if parse_ts(getattr(r, c))[1]:
                    rules.add("type")
            if not _nn(r.total_amount):
                rules.add("not_null")
            elif parse_money(r.total_amount)[1]:
                rules.add("type")
            if _nn(r.status):
                if len(r.status) > 20:
                    rules.add("length")
                if r.status not in ("Pending", "Completed", "Canceled"):
                    rules.add("domain")
            if _nn(r.user_id) and int(r.user_id) not in uids:
                rules.add("reference")
        report[int(b)] = (len(g), not rules, sorted(rules))
        if not rules:
            for r in g.itertuples():
                out.append((nxt, int(r.batch_id), int(r.row_no)))
                nxt += 1
    return sorted(out), report


def load_details(feed: pd.DataFrame, orders: pd.DataFrame, products: pd.DataFrame, details: pd.DataFrame):
    oids, pids = set(orders.order_id), set(products.product_id)
    nxt = int(details.order_detail_id.max()) + 1 if len(details) else 1
    out, report = [], {}
    for b, g in _batches(feed):
        rules = set()
        for r in g.itertuples():
            q, q_bad = parse_int(r.quantity)
            p, p_bad = parse_money(r.price_per_unit)
            if not _nn(r.quantity) or not _nn(r.price_per_unit):
                rules.add("not_null")
            if q_bad or p_bad:
                rules.add("type")
            if _nn(r.total_price):
                rules.add("generated")
            if q is not None and p is not None and abs(q * p) > MONEY_MAX:
                rules.add("generated")
            if _nn(r.order_id) and int(r.order_id) not in oids:
                rules.add("reference")
            if _nn(r.product_id) and int(r.product_id) not in pids:
                rules.add("reference")
        report[int(b)] = (len(g), not rules, sorted(rules))
        if not rules:
            for r in g.itertuples():
                out.append((nxt, int(r.batch_id), int(r.row_no)))
                nxt += 1
    return sorted(out), report
