"""Strict JSON reading, compared with Python's json module on invented bodies."""

import json

import pytest
from pyspark.sql import functions as F

from marketflow.functions.jsontext import array_length, error_message, is_json, missing_keys, page_shape, parse_assets

BODIES = [
    '[{"id": "a", "price": 1.5}]', '[{"id":"a"}] junk', '[{"id":"a"}][{"id":"b"}]', "[{'id':'a'}]", '[null, {"id":"a"}]',
    '[1, {"id":"a","x":{"y":[1,2]}}, "t", []]', "[]", " [ ] ", '{"status":{"error_message":"slow"}} junk', '{"status":{"error_message":"slow"}}',
    '{"status":"down"}', "{}", "<html>", "", "3", "null", '"text"', '[{"id":NaN}]', '[{"id":"a"},', '[{"id":"a","id2":null}]',
    '[{"id":"a"}],"x":1', '{"error":1},"value":[{"id":"b"}]', '[{"id":"a"}],[{"id":"b"}]', '1,"end":1}', '[{"id":"a"}],"end":1}', "[1]]", "1],[1", ",", "[],",
]
# A sound page damaged at every place: cut short, or with one character left out or put in.
SOUND = '[{"id":"a","p":[1,{}]},{"id":null}]'
BODIES += [SOUND[:i] for i in range(1, len(SOUND))] + [SOUND[:i] + SOUND[i + 1:] for i in range(len(SOUND))]
BODIES += [SOUND[:i] + x + SOUND[i:] for i in range(len(SOUND) + 1) for x in ',]}["']
BODIES = list(dict.fromkeys(BODIES))


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame([(i, x) for i, x in enumerate([*BODIES, None])], "i int, body string")
    assets = parse_assets("body")
    return rows.select(
        "i", is_json("body").alias("valid"), array_length("body").alias("n"), page_shape("body").alias("shape"), assets.alias("assets"),
        F.transform(assets, lambda x: F.size(missing_keys(x, ["id"]))).alias("missing"), error_message("body", "none").alias("message"),
    ).orderBy("i").collect()


def test_null_body(found):
    last = found[-1]
    assert (last["valid"], last["n"], last["shape"], last["assets"], last["message"]) == (False, None, "not_array", None, None)


@pytest.mark.parametrize("i", range(len(BODIES)))
def test_reads_like_a_strict_parser(found, i):
    row = found[i]
    try:
        value, valid = json.loads(BODIES[i]), True
    except ValueError:
        value, valid = None, False
    assert row["valid"] == valid
    assert row["n"] == (len(value) if isinstance(value, list) else None)
    assert row["shape"] == ("not_array" if not isinstance(value, list) else "accepted" if value else "empty")
    keys = [set(x) if isinstance(x, dict) else None for x in value] if isinstance(value, list) else None
    assert (row["assets"] and [x if x is None else set(x) for x in row["assets"]]) == keys
    assert row["missing"] == (None if keys is None else [int("id" not in (x or ())) for x in keys])
    status = value.get("status") if isinstance(value, dict) else None
    assert row["message"] == (None if not valid else status["error_message"] if isinstance(status, dict) else "none")
