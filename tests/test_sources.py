"""CSV and JSON codecs on small hand-made inputs with awkward values."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from ledgerlens.functions.names import normalize_names
from ledgerlens.operators.columns import ORDER_DENY_LIST, drop_columns, drop_if_present
from ledgerlens.sources import json_codec


def _write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="csv-in-")
    with open(os.path.join(d, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return d


def test_json_encode_and_wrapped_round_trip(spark):
    # Invented rows: quotes, backslashes, a line break, non-ASCII and nulls.
    rows = [(1, 'a "q" \\ b', 1.5, None), (2, "línea\nnueva ✓", None, 7), (3, None, 0.1, -2)]
    df = spark.createDataFrame(rows, "id long, s string, x double, k int")
    enc = json_codec.encode_rows(df).collect()
    assert '"k":null' in enc[0]["json"]
    back = json_codec.roundtrip_wrapped(df)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    plain = df.select(json_codec.row_json(df.columns).alias("value"))
    once = plain.select(json_codec.decode_object(F.col("value"), df.schema).alias("r")).select("r.*")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(rows, key=str)


def test_names_and_deny_list(spark):
    df = spark.createDataFrame([(1, "x", 2.0, 0, 5)], "`Row ID` long, `Sub-Category` string, Sales double, `Unnamed: 0.1` int, `New Col` int")
    out = drop_if_present(normalize_names(df), ORDER_DENY_LIST)
    assert out.columns == ["row_id", "sales", "new_col"]
    try:
        drop_columns(out, ["absent"])
    except ValueError:
        pass
    else:
        raise AssertionError("drop_columns must fail on an absent name")


def test_replay_messages_round_trip(spark):
    import json as pyjson

    from ledgerlens.plans.feed_jobs import replay_messages
    from ledgerlens.sources.json_codec import ORDER_EXPORT_HEADERS

    # Invented order lines: commas and inch marks in names, nulls, a repeat.
    rows = [
        (1, 'Rack, 14" x 2", Oak', None, 3.5), (2, "plain", "FUR", None), (2, "plain", "FUR", None), (3, "Ünïcode ✓", "STA", 0.0),
    ]
    df = spark.createDataFrame(rows, "row_id long, product_name string, category string, sales double")
    a = replay_messages(df.repartition(1), 42).collect()
    b = replay_messages(df.repartition(3), 42).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r["seq"] for r in a) == [0, 1, 2, 3] and {r["key"] for r in a} == {"1"}
    back = {v: k for k, v in ORDER_EXPORT_HEADERS.items()}
    decoded = []
    for r in a:
        obj = pyjson.loads(pyjson.loads(r["value"]))
        assert list(obj) == ["Row ID", "Product Name", "Category", "Sales"]
        decoded.append(tuple(obj[h] for h in obj) if all(back.get(h) for h in obj) else None)
    assert sorted(decoded, key=str) == sorted(rows, key=str)
