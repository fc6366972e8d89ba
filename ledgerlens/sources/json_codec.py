"""JSON message payloads.

Rows travel as JSON object text with every column written, nulls as JSON
null. The raw order topic wraps that text once more as a JSON string (the
payload is ``"{\\"Row ID\\": 7, ...}"``); the decoder accepts both the wrapped
form and a plain object. Everything here is a built-in expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The order export's column headers, by the table's column names.
ORDER_EXPORT_HEADERS = {
    "row_id": "Row ID",
    "order_id": "Order ID",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "segment": "Segment",
    "country": "Country",
    "city": "City",
    "state": "State",
    "postal_code": "Postal Code",
    "region": "Region",
    "product_id": "Product ID",
    "category": "Category",
    "sub_category": "Sub-Category",
    "product_name": "Product Name",
    "sales": "Sales",
    "unnamed_0": "Unnamed: 0",
}

_WRITE_NULLS = {"ignoreNullFields": "false"}


def row_json(cols: Sequence[str], names: Mapping[str, str] | None = None) -> Column:
    """A JSON object of the named columns, in order, nulls written out;
    ``names`` renames members (for example to export headers)."""
    names = names or {}
    return F.to_json(F.struct(*[F.col(c).alias(names.get(c, c)) for c in cols]), _WRITE_NULLS)


def encode_rows(df: DataFrame, key_col: str | None = None, names: Mapping[str, str] | None = None) -> DataFrame:
    """One JSON object text per row (column ``json``), optionally next to a
    key column kept as is."""
    js = row_json(df.columns, names).alias("json")
    return df.select(key_col, js) if key_col else df.select(js)


def wrap_as_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal (quotes, backslashes and control
    characters escaped): the JSON array of one string, without its brackets."""
    arr = F.to_json(F.array(text))
    return F.when(text.isNotNull(), F.substr(arr, F.lit(2), F.length(arr) - 2))


def object_text(payload: Column) -> Column:
    """The JSON object text inside a payload: a plain object is used as is, a
    JSON string is unwrapped once. Null, empty or truncated payloads give text
    that fails to parse (or null)."""
    plain = F.ltrim(payload).startswith("{")
    return F.when(plain, payload).otherwise(F.get_json_object(payload, "$"))


def decode_object(payload: Column, schema: StructType | str) -> Column:
    """Parse a (possibly wrapped) payload into a struct of ``schema``; null
    when it is not a JSON object."""
    return F.from_json(object_text(payload), schema)


# A number that is a value at any depth, after everything since the last such
# number: the object's opening brace or the end of the last match, then text that
# holds no number, strings taken whole.
_NUMBER = (
    r'((?:^\s*\{|\G(?!^))(?:[^"\d-]|"(?:[^"\\]|\\.)*+")*+)'
    r'(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}\]])'
)
# Marks a string that was a number, as it is written in JSON.
_MARK = "\\u0001"


def _with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use``
    refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _named_fields(text: Column, value_type: str, rename: Callable[[Column], Column]) -> Column:
    """Parse JSON object text into a map of renamed fields, of which the last
    of one name counts. Null when the text is not exactly one JSON object, so
    also when more text follows it."""
    # As the only element of an array, an object can't be followed by anything.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<map<string,{value_type}>>")

    def renamed(objects: Column) -> Column:
        only = F.when(F.size(objects) == 1, F.get(objects, 0))
        return F.transform(F.map_entries(only), lambda e: F.struct(rename(e["key"]).alias("key"), e["value"].alias("value")))

    def last_of_each_name(fields: Column) -> Column:
        return F.filter(fields, lambda e, i: ~F.exists(F.slice(fields, i + 2, F.size(fields)), lambda later: later["key"] == e["key"]))

    return F.map_from_entries(_with_value(_with_value(listed, renamed), last_of_each_name))


def object_fields(text: Column, rename: Callable[[Column], Column] = lambda name: name) -> Column:
    """Parse JSON object text into map<string,string> with renamed fields:
    string values unquoted, numbers as written at any depth, JSON null as null.
    Of fields with one name the last counts. Null when the text is not exactly
    one JSON object, so also when more text follows it."""
    # Numbers keep their spelling (1.50, 12345678.9) through the parser as marked strings.
    fields = _named_fields(F.regexp_replace(text, _NUMBER, f'$1"\\{_MARK}$2"'), "string", rename)
    nested = lambda v: F.regexp_replace(v, f'"\\{_MARK}([^"]*)"', "$1")
    plain = lambda v: F.when(v.startswith("\x01"), F.substr(v, F.lit(2))).when(v.contains(_MARK), nested(v)).otherwise(v)
    return F.transform_values(fields, lambda _, v: plain(v))


def typed_values(payload: Column, rename: Callable[[Column], Column] = lambda name: name) -> Column:
    """The fields of a plain or wrapped payload with their JSON types, as
    map<string,variant>; null when it holds no JSON object."""
    return _named_fields(object_text(payload), "variant", rename)


def typed_value(value: Column, data_type: str) -> Column:
    """A value of ``typed_values`` as text, ``double`` or ``bigint``. Null when
    it has another JSON type; a whole number may be written as 5.0."""
    kind = F.schema_of_variant(value)
    if data_type == "string":
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    number = F.when(~kind.isin("STRING", "BOOLEAN", "VOID"), F.try_variant_get(value, "$", "double"))
    if data_type == "double":
        return number
    whole = F.coalesce(F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint")), number.try_cast("bigint"))
    return F.when(number == F.floor(number), whole)


def decode_fields(payload: Column, rename: Callable[[Column], Column] = lambda name: name) -> Column:
    """``object_fields`` of a plain or wrapped payload."""
    return object_fields(object_text(payload), rename)


def roundtrip_wrapped(df: DataFrame) -> DataFrame:
    """Encode each row twice (object, then JSON string) and decode it back
    into the table's columns and types."""
    wrapped = df.select(wrap_as_json_string(row_json(df.columns)).alias("value"))
    return wrapped.select(decode_object(F.col("value"), df.schema).alias("r")).select("r.*")
