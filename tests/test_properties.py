"""Property tests: the strict text and payload rules against Python statements
of them, on generated inputs."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.functions.parsing import integer_text
from tidepool.functions.payloads import payload_status
from tidepool.operators.transforms import split_by_time

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

int_like = st.one_of(
    st.integers(-(10**20), 10**20).map(str),
    st.integers(-999, 999).map(lambda i: f"{i}.0"),
    st.integers(0, 999).map(lambda i: f"{i}.00"),
    st.text(alphabet="0123456789.-+ eNA", max_size=6),
    st.none(),
)


def python_integer_text(v):
    if v is None or not re.fullmatch(r"-?[0-9]+(\.0+)?", v):
        return None
    n = int(v.split(".")[0])
    return n if -(2**63) <= n < 2**63 else None


@SETTINGS
@given(st.lists(int_like, min_size=1, max_size=40))
def test_integer_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(integer_text("v")).collect()] == [python_integer_text(v) for v in values]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**12), 10**12) | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.text(max_size=4), children, max_size=3),
    max_leaves=8,
)
payload_text = st.one_of(
    json_values.map(json.dumps),
    st.tuples(json_values, json_values).map(lambda p: json.dumps(p[0]) + json.dumps(p[1])),
    json_values.map(lambda v: json.dumps(v)[:-1]),
    st.tuples(st.sampled_from(["", " ", "\n", "\t"]), json_values, st.sampled_from(["", " ", "\r\n"])).map(
        lambda p: p[0] + json.dumps(p[1]) + p[2]
    ),
)


def python_status(data: bytes):
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json"
    return "ok" if isinstance(obj, dict) else "bad_json"


@SETTINGS
@given(st.lists(st.one_of(payload_text.map(lambda t: t.encode("utf-8")), st.binary(max_size=6)), min_size=1, max_size=30))
def test_payload_status_matches_python(spark, payloads):
    # Generated payloads, including cut-off, concatenated and invalid byte strings.
    df = spark.createDataFrame([(p,) for p in payloads], "data binary")
    _, _, status = payload_status(F.col("data"))
    assert [r[0] for r in df.select(status).collect()] == [python_status(p) for p in payloads]


@SETTINGS
@given(st.lists(st.integers(0, 20), min_size=1, max_size=50), st.integers(0, 20), st.integers(0, 20))
def test_time_split_is_disjoint_and_strict(spark, days, a, b):
    import datetime as dt

    lo, hi = sorted((a, b))
    base = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(days=d),) for d in days], "ts timestamp")
    train, test = split_by_time(df, "ts", base + dt.timedelta(days=lo), base + dt.timedelta(days=hi))
    tr = [r.ts for r in train.collect()]
    te = [r.ts for r in test.collect()]
    assert all(t < base + dt.timedelta(days=lo) for t in tr)
    assert all(t > base + dt.timedelta(days=hi) for t in te)
    assert len(tr) + len(te) == sum(1 for d in days if d < lo or d > hi)
