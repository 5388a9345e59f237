"""Change-record jobs against a plain Python replay of the stored records."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from tillroll.operators import changes as ch
from tillroll.sources import messages as msg


def _records(root):
    rows = pq.read_table(f"{root}/erp_messages.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _classify(value):
    if value is None:
        return "rejected", "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "rejected", "not_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "rejected", "bad_json", None
    if not isinstance(obj, dict):
        return "rejected", "not_object", None
    if obj == {"init": True}:
        return "init", None, obj
    return "routed", None, obj


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classification_matches_replay(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = {(r["topic"], r["partition"], r["offset"]): _classify(r["value"])[:2]
                for r in _records(root)}
    got = {(r.topic, r.partition, r.offset): (r.status, r.reason)
           for r in msg.decode_and_route(msg.read_messages(spark, root)).collect()}
    assert got == expected


def _int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(Decimal(str(v)))
    except (InvalidOperation, ValueError):
        return None


def _money(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return Decimal(str(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None


def _time(v):
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if isinstance(v, str) and len(v) == 19 else None
    except ValueError:
        return None


def _double(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _date(v):
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d").date() if isinstance(v, str) and len(v) == 10 else None
    except ValueError:
        return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


SALE_CASTS = {"sale_datetime": _time, "customer_id": _int, "store_id": _text,
              "payment_type": _text, "items_count": _int, "gross_amount": _money,
              "discount_header": _money, "tax": _money, "total_amount": _money}

ENTITY_CASES = {
    "sales": ("sale_headers", ch.SALES, SALE_CASTS),
    "products": ("products", ch.PRODUCTS, {
        "name": _text, "category": _text, "subcategory": _text, "unit_price": _money,
        "unit_cost": _money, "supplier_code": _text, "stock": _int, "created_at": _date,
        "active": _int}),
    "customers": ("customers", ch.CUSTOMERS, {
        "first_name": _text, "last_name": _text, "email": _text, "phone": _text, "city": _text,
        "state": _text, "country": _text, "segment": _text, "age": _int,
        "registration_date": _date}),
    "sales_items": ("sales_items", ch.SALES_ITEMS, {
        "product_id": _int, "quantity": _double, "unit_price": _money, "gross_amount": _money,
        "line_discount": _money, "net_amount": _money}),
}


@pytest.mark.parametrize("entity", sorted(ENTITY_CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_matches_replay(spark, data_dir, scale, entity):
    root = f"{data_dir}/{scale}"
    table, spec, casts = ENTITY_CASES[entity]
    keys = spec.keys
    state = {}
    for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
        r.pop("ingest_seq", None)
        state[tuple(r[k] for k in keys)] = r
    routed = []
    for r in _records(root):
        status, _, obj = _classify(r["value"])
        if r["topic"] == spec.topic and status == "routed" and all(_int(obj.get(k)) is not None for k in keys):
            routed.append(((r["offset"], r["partition"]), obj))
    for _, obj in sorted(routed, key=lambda x: x[0]):
        key = tuple(_int(obj[k]) for k in keys)
        row = state.setdefault(key, {**{c: None for c in casts}, **dict(zip(keys, key))})
        for field, cast in casts.items():
            if field in obj:
                row[field] = cast(obj[field])
    start = spark.read.parquet(f"{root}/{table}.parquet")
    if "ingest_seq" in start.columns:
        start = start.drop("ingest_seq")
    merged = ch.merge_changes(start, msg.read_messages(spark, root), spec)
    got = {tuple(r[k] for k in keys): r.asDict() for r in merged.collect()}
    assert set(got) == set(state)

    def same(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return abs(a - b) <= 1e-9 * max(1.0, abs(b))
        return a == b

    diffs = [(k, c, got[k][c], state[k][c]) for k in state for c in casts if not same(got[k][c], state[k][c])]
    assert not diffs, diffs[:5]
