"""Decoders that apply a declared schema to raw message payloads.

Every decoder is a column transform: it keeps the input columns (so topic,
partition, offset and timestamp stay available), adds the typed fields, and
adds ``reason``, which is null for a well-formed message and otherwise names
the first rule the message breaks:

``null_value``   the payload is null (a tombstone)
``field_count``  CSV without exactly three fields (an empty payload included),
                 or a key,value line with fewer than two fields
``bad_json``     the payload is not one JSON object
``unknown_field``a JSON field the record type does not declare (strict decoders)
``bad_type``     a number or time that does not fit its field

Numbers are first read as text and then checked and cast, because producers
write integers both as JSON numbers and as quoted strings; a typed JSON read
would silently turn the quoted ones into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-text patterns. \z anchors at the very end (``$`` would also match
# before a final line break).
INT_TEXT = r"^-?[0-9]+\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# One CSV field: either wrapped in double quotes (a doubled quote inside
# stands for one quote, commas inside are literal) or free of quotes and commas.
# No repeat gives back what it took, so long fields need no recursion.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
CSV3_RECORD = rf"^({_CSV_FIELD}),({_CSV_FIELD}),({_CSV_FIELD})\z"

# Strict JSON: no single quotes, no NaN/Infinity, no bare field names.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}

NULL_VALUE, FIELD_COUNT, BAD_JSON, UNKNOWN_FIELD, BAD_TYPE = (
    "null_value", "field_count", "bad_json", "unknown_field", "bad_type")


def payload_text(col: str = "value") -> Column:
    """A binary payload read as UTF-8 text."""
    return F.col(col).cast("string")


def int_or_null(text: Column, pattern: str = INT_TEXT, type_: str = "bigint") -> Column:
    """Integer text to a number; null when the text is null, not an integer or out of range."""
    return F.when(text.rlike(pattern), text.try_cast(type_))


def _bad_int(text: Column, type_: str = "bigint") -> Column:
    return text.isNotNull() & int_or_null(text, INT_TEXT, type_).isNull()


def _bound(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column behind a generator, so that it is computed once per row
    however often later columns and filters use it."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _with_json(df: DataFrame, text: Column, fields: list[str]) -> DataFrame:
    """Add ``__j``, the text's fields, null unless it is exactly one JSON object.

    The JSON reader ignores what follows a value. So the text is read as the
    first of two array elements, and the second, which names the text's
    length, must come right after it.
    """
    schema = "array<struct<" + ", ".join(f"`{f}`: string" for f in [*fields, "__end"]) + ">>"
    end = F.length(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',{"__end":'), end, F.lit("}]")), schema, JSON_OPTIONS)
    d = _bound(df, both, "__both")
    whole = (F.size("__both") == 2) & (F.col("__both")[1]["__end"] == end)
    return d.withColumn("__j", F.when(whole, F.col("__both")[0])).drop("__both")


def decode_score_json(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Score messages ``{"user_name", "score", "ts"}``; score and ts are 64-bit integers."""
    d = _with_json(df, payload_text(value_col), ["user_name", "score", "ts"])
    score_t, ts_t = F.col("__j.score"), F.col("__j.ts")
    reason = (F.when(F.col(value_col).isNull(), F.lit(NULL_VALUE))
              .when(F.col("__j").isNull(), F.lit(BAD_JSON))
              .when(_bad_int(score_t) | _bad_int(ts_t), F.lit(BAD_TYPE)))
    return (d.withColumn("user_name", F.col("__j.user_name"))
             .withColumn("score", int_or_null(score_t))
             .withColumn("ts", int_or_null(ts_t))
             .withColumn("reason", reason)
             .drop("__j"))


def decode_metric_json(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Metric messages ``{"key1", "val1", "val2"}``.

    val1 is a 64-bit integer (number or string, spaces around it allowed);
    val2 is ``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit fraction,
    read as a zone-free timestamp.
    """
    d = _with_json(df, payload_text(value_col), ["key1", "val1", "val2"])
    v1 = F.trim(F.col("__j.val1"))
    v2 = F.col("__j.val2")
    v2_ts = F.when(v2.rlike(TIMESTAMP_TEXT), v2.try_cast("timestamp_ntz"))
    reason = (F.when(F.col(value_col).isNull(), F.lit(NULL_VALUE))
              .when(F.col("__j").isNull(), F.lit(BAD_JSON))
              .when(_bad_int(v1) | (v2.isNotNull() & v2_ts.isNull()), F.lit(BAD_TYPE)))
    return (d.withColumn("key1", F.col("__j.key1"))
             .withColumn("val1", int_or_null(v1))
             .withColumn("val2", v2_ts)
             .withColumn("reason", reason)
             .drop("__j"))


PERSON_FIELDS = ["name", "age"]


def decode_person_json(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Person messages ``{"name", "age"}``; strict: any other field rejects the message.

    age is a 32-bit integer written as a JSON number or a string holding one.
    """
    text = payload_text(value_col)
    d = _with_json(df, text, PERSON_FIELDS).withColumn("__keys", F.json_object_keys(text))
    age_t = F.col("__j.age")
    unknown = F.size(F.array_except(F.col("__keys"),
                                    F.array(*[F.lit(f) for f in PERSON_FIELDS]))) > 0
    reason = (F.when(F.col(value_col).isNull(), F.lit(NULL_VALUE))
              .when(F.col("__j").isNull() | F.col("__keys").isNull(), F.lit(BAD_JSON))
              .when(unknown, F.lit(UNKNOWN_FIELD))
              .when(_bad_int(age_t, "int"), F.lit(BAD_TYPE)))
    return (d.withColumn("name", F.col("__j.name"))
             .withColumn("age", int_or_null(age_t, INT_TEXT, "int"))
             .withColumn("reason", reason)
             .drop("__j", "__keys"))


def _csv_field(text: Column, i: int) -> Column:
    raw = F.regexp_extract(text, CSV3_RECORD, i)
    quoted = F.regexp_replace(F.substring(raw, 2, 1 << 30), '"\\z', "")
    return F.when(raw.startswith('"'), F.regexp_replace(quoted, '""', '"')).otherwise(raw)


def _csv_int(field: Column) -> Column:
    return int_or_null(F.trim(field))


def decode_behavior_csv(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Behavior messages ``user_id,item_id,behavior`` (CSV, exactly three fields).

    Ids are 64-bit integers with an optional minus sign, spaces around them
    ignored; behavior is the third field's text exactly (quotes removed,
    doubled quotes made single, everything else kept).
    """
    text = payload_text(value_col)
    # A payload without quotes is three fields exactly when it has two commas;
    # only quoted payloads need the full CSV pattern.
    fields = (F.when(~text.contains('"'), F.split(text, ",", -1))
              .when(text.rlike(CSV3_RECORD), F.array(*[_csv_field(text, i) for i in (1, 2, 3)])))
    d = _bound(df, fields, "__f")
    shaped = F.coalesce(F.size("__f") == 3, F.lit(False))
    d = d.withColumns({f"__f{i + 1}": F.when(shaped, F.col("__f")[i]) for i in range(3)})
    uid, iid = _csv_int(F.col("__f1")), _csv_int(F.col("__f2"))
    reason = (F.when(F.col(value_col).isNull(), F.lit(NULL_VALUE))
              .when(~shaped, F.lit(FIELD_COUNT))
              .when(uid.isNull() | iid.isNull(), F.lit(BAD_TYPE)))
    return (d.withColumn("user_id", uid)
             .withColumn("item_id", iid)
             .withColumn("behavior", F.col("__f3"))
             .withColumn("reason", reason)
             .drop("__f", "__f1", "__f2", "__f3"))


def decode_key_value(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``key,value`` lines: cut at every comma, drop trailing empty fields,
    keep the first two; fewer than two fields is malformed. No trimming."""
    fields = F.split(F.regexp_replace(F.col(line_col), ",+\\z", ""), ",", -1)
    d = df.withColumn("__kv", fields)
    ok = F.size(F.col("__kv")) >= 2
    return (d.withColumn("k", F.when(ok, F.col("__kv")[0]))
             .withColumn("v", F.when(ok, F.col("__kv")[1]))
             .withColumn("reason", F.when(~ok, F.lit(FIELD_COUNT)))
             .drop("__kv"))


def accepted(decoded: DataFrame) -> DataFrame:
    """Well-formed rows of a decoded table."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


def quarantined(decoded: DataFrame, source: str | Column | None = None) -> DataFrame:
    """Rejected rows with their source position and reason."""
    rows = decoded.where(F.col("reason").isNotNull())
    if source is not None:
        rows = rows.withColumn("source", source if isinstance(source, Column) else F.lit(source))
    return rows
