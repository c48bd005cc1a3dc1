"""Payload checks against a brute-force reading of every envelope with Python's json module."""

import json
import math
import re

import pytest

from marketflow.plans import bronze_jobs as bj
from marketflow.sources import tables

REQUIRED = ["id", "symbol", "name", "current_price", "market_cap", "total_volume"]
MEASURES = ["current_price", "market_cap", "total_volume"]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def converts(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    if isinstance(v, str):
        t = v.strip(" ")
        return bool(NUMBER.match(t)) or t.lower() == "nan"
    return False


def to_double(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, str):
        t = v.strip(" ")
        return None if t.lower() == "nan" else float(t)
    return float(v)


def page_defect(data):
    try:
        arr = json.loads(data)
    except ValueError:
        return "unparseable", None
    if not isinstance(arr, list):
        return "not_array", None
    if any(not isinstance(x, dict) or any(k not in x for k in REQUIRED) for x in arr):
        return "missing_key", arr
    if any(m in x and not converts(x[m]) for x in arr for m in MEASURES):
        return "bad_value", arr
    return None, arr


def _text_key(t):
    return tuple("" if v is None else str(v) for v in t)


@pytest.fixture(scope="module")
def envelopes(spark, odd_dir):
    df = tables.read_table(spark, odd_dir, "bronze_envelopes").dropDuplicates(["object_key", "page_number"])
    return [r.asDict() for r in df.collect()]


def test_rejected_batches(spark, odd_dir, envelopes):
    want = {}
    for e in envelopes:
        d, _ = page_defect(e["data"])
        if d:
            cur = want.get(e["object_key"])
            page = min(cur[0], e["page_number"]) if cur else e["page_number"]
            defect = d if not cur or e["page_number"] < cur[0] else cur[1]
            want[e["object_key"]] = (page, defect, (cur[2] if cur else 0) + 1)
    got = {r.object_key: (r.page_number, r.reason, r.defect_pages) for r in bj.rejected_bronze_batches(spark, odd_dir).collect()}
    assert got == want and len(want) > 0


def test_bronze_to_stage_rows(spark, odd_dir, envelopes):
    bad = {e["object_key"] for e in envelopes if page_defect(e["data"])[0]}
    want = []
    for e in envelopes:
        if e["object_key"] in bad:
            continue
        for x in json.loads(e["data"]):
            want.append((x["id"], x["symbol"], x["name"], *[to_double(x[m]) for m in MEASURES], e["page_number"]))
    got = [(r.coin_id, r.symbol, r.name, r.current_price, r.market_cap, r.total_volume, r.page_number)
           for r in bj.bronze_to_stage(spark, odd_dir).collect()]
    assert sorted(got, key=_text_key) == sorted(want, key=_text_key)


def test_flatten_and_missing_keys_and_type_errors(spark, odd_dir, envelopes):
    flat, missing, errors = set(), set(), set()
    for e in envelopes:
        try:
            arr = json.loads(e["data"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for i, x in enumerate(arr, 1):
            ident = x.get("id")
            flat.add((e["object_key"], e["page_number"], i, ident if isinstance(ident, str) or ident is None else "non-string"))
            lack = tuple(k for k in REQUIRED if k not in x)
            if lack:
                missing.add((e["object_key"], e["page_number"], i, lack))
            for m in MEASURES:
                if m in x and not converts(x[m]):
                    raw = x[m] if isinstance(x[m], str) else json.dumps(x[m], separators=(",", ":"))
                    errors.add((e["object_key"], e["page_number"], i, m, raw))
    got_flat = {(r.object_key, r.page_number, r.position, r.coin_id) for r in bj.flatten_payloads(spark, odd_dir).collect()}
    assert got_flat == flat
    got_missing = {(r.object_key, r.page_number, r.position, tuple(r.missing)) for r in bj.payload_missing_keys(spark, odd_dir).collect()}
    assert got_missing == missing
    got_errors = {(r.object_key, r.page_number, r.position, r.field, r.raw_value) for r in bj.payload_type_errors(spark, odd_dir).collect()}
    assert got_errors == errors


def test_key_drift_counts(spark, odd_dir, envelopes):
    want = {}
    for e in envelopes:
        try:
            arr = json.loads(e["data"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        day = e["ingestion_ts"][:10]
        for x in arr:
            for k, v in x.items():
                n, nulls = want.get((day, k), (0, 0))
                want[(day, k)] = (n + 1, nulls + (v is None))
    got = {(str(r.ingestion_date), r.key_name): (r.objects, r.null_values) for r in bj.payload_key_drift(spark, odd_dir).collect()}
    assert got == want
