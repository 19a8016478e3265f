"""Decoding of the JSON envelope stream.

A line is one JSON object from record key to record object.  Every line is parsed
once, in Arrow batches inside the tasks, and gives both its records and the reason
why it is none.  Numbers stay as written, and a value keeps whether it was a
string, so "17" differs from 17 and 1.50 from 1.5.  Repeated keys, of records and
of fields, keep their last value at the place of their first appearance.  Lines
that are not envelopes are classified for the quarantine table instead of failing
the job.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

FIELDS = "map<string,struct<text:string,quoted:boolean>>"
DECODED = f"reason string, records array<struct<position:int,record_key:string,fields:{FIELDS}>>"
FEATURES = 9
#: Lines that are held as Python values at a time.
AT_ONCE = 500

WHITE = " \t\n\v\f\r"
ESCAPES = str.maketrans({chr(i): f"\\u{i:04X}" for i in range(32)}
                        | {"\b": r"\b", "\t": r"\t", "\n": r"\n", "\f": r"\f", "\r": r"\r", '"': r'\"', "\\": r"\\"})


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id: its earliest delivery (replays carry the same value)."""
    first = F.min_by(F.struct("topic", "value"), "received_at")
    return lines.groupBy("line_id").agg(first.alias("f"), F.min("received_at").alias("received_at")) \
        .select("line_id", F.col("f.topic").alias("topic"), "received_at", F.col("f.value").alias("value"))


class Number(str):
    """A JSON number as written."""


class Pairs(list):
    """The (key, value) pairs of a JSON object as written, with repeated keys."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def json_text(value) -> str:
    """A parsed value as JSON text without white space."""
    if isinstance(value, Pairs):
        return "{" + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    if type(value) is str:
        return f'"{value.translate(ESCAPES)}"'
    return value if isinstance(value, Number) else {None: "null", True: "true", False: "false"}[value]


def parsed(value: str | None) -> tuple[str | None, dict[str, Pairs]]:
    """(reason, records): 'null', 'empty', 'invalid_json' or 'not_envelope', or None and the records by key."""
    if value is None:
        return "null", {}
    if not value.strip(WHITE):
        return "empty", {}
    try:
        found = json.loads(value, object_pairs_hook=Pairs, parse_int=Number, parse_float=Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return "invalid_json", {}
    if not isinstance(found, Pairs) or not all(isinstance(v, Pairs) for _, v in found):
        return "not_envelope", {}
    return None, dict(found)


def _strings(values: list) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:  # half of a character that JSON escapes in two parts
        return pa.array([v if v is None else v.encode("utf-8", "replace").decode() for v in values], pa.string())


def _decode(values: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The columns of ``DECODED`` for some lines."""
    reasons, lines, places, record_keys, records, names, found = [], [0], [], [], [0], [], []
    for value in values.cast(pa.binary()).to_pylist():
        reason, by_key = parsed(value if value is None else value.decode("utf-8", "replace"))
        reasons.append(reason)
        places += range(len(by_key))
        record_keys += by_key
        lines.append(len(places))
        for record in by_key.values():
            fields = dict(record)
            names += fields
            found += fields.values()
            records.append(len(names))
    texts = [v if v is None or isinstance(v, str) else json_text(v) for v in found]
    quoted = [v if v is None else type(v) is str for v in found]
    items = pa.StructArray.from_arrays([_strings(texts), pa.array(quoted, pa.bool_())], ["text", "quoted"])
    fields = pa.MapArray.from_arrays(pa.array(records, pa.int32()), _strings(names), items)
    rows = pa.StructArray.from_arrays([pa.array(places, pa.int32()), _strings(record_keys), fields], ["position", "record_key", "fields"])
    return pa.array(reasons, pa.string()), pa.ListArray.from_arrays(pa.array(lines, pa.int32()), rows)


def with_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for decodable envelopes) and ``records``, unless ``lines`` have them already.

    Only lines with a reason keep their ``value``; the others have it in their records.
    """
    if "reason" in lines.columns:
        return lines

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(start, AT_ONCE)
                reason, records = _decode(part.column("value"))
                value = part.column("value").take(pa.array([i if r else None for i, r in enumerate(reason.to_pylist())], pa.int32()))
                kept = [value if name == "value" else part.column(name) for name in part.schema.names]
                yield pa.record_batch([*kept, reason, records], [*part.schema.names, "reason", "records"])

    columns = ", ".join(f"`{name}` {kind}" for name, kind in lines.dtypes)
    return lines.mapInArrow(decoded, f"{columns}, {DECODED}")


def rejects(lines: DataFrame) -> DataFrame:
    """(line_id, topic, received_at, reason, value) of lines that are not envelopes."""
    return with_reason(lines).where(F.col("reason").isNotNull()) \
        .select("line_id", "topic", "received_at", "reason", "value")


def records(lines: DataFrame) -> DataFrame:
    """One row per distinct record key of every valid envelope.

    Columns: line_id, topic, received_at, position (0-based place of the key's
    first appearance), record_key, fields (map of field name to ``text`` and
    ``quoted``, whether it was a JSON string; in written order).
    """
    return with_reason(lines).select("line_id", "topic", "received_at", F.inline("records"))


def _field(name: str) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(name))


def _integer(field: Column) -> Column:
    """The value of a JSON integer; null for anything else."""
    return F.when(~field["quoted"] & field["text"].rlike("^-?[0-9]+$"), field["text"].try_cast("bigint"))


def sentiment_rows(recs: DataFrame) -> DataFrame:
    """Sentiment records bound by name: label from 'sentiment', text from 'tweet', record_id from 'id'.

    A label may also be a string of decimal digits.
    """
    label = _field("sentiment")
    digits = F.when(label["text"].rlike("^[0-9]+$"), label["text"].try_cast("bigint"))
    return recs.select("line_id", "position", "record_key", "received_at",
                       F.coalesce(_integer(label), digits).alias("label"),
                       _field("tweet")["text"].alias("text"), _integer(_field("id")).alias("record_id"))


def positional_rows(recs: DataFrame) -> DataFrame:
    """Record fields by written position as feature0..feature8 (names ignored)."""
    vals = F.map_values(F.col("fields"))
    feats = [F.try_element_at(vals, F.lit(i + 1))["text"].alias(f"feature{i}") for i in range(FEATURES)]
    return recs.select("line_id", "topic", "position", *feats)


def incident_rows(recs: DataFrame) -> DataFrame:
    """Incident records bound by name into typed columns."""
    def g(name):
        return _field(name)["text"]

    return recs.select(
        "line_id", "position",
        F.try_to_timestamp(g("reported"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("reported_at"),
        g("category").alias("category"), g("description").alias("descript"), g("weekday").alias("day_of_week"),
        g("district").alias("district"), g("resolution").alias("resolution"), g("address").alias("address"),
        g("x").try_cast("double").alias("lon"), g("y").try_cast("double").alias("lat"))
