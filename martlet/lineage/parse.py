"""Parse raw JSON run-event deliveries into typed event rows.

Each payload is parsed once into a ``VARIANT`` (``try_parse_json``), which
keeps the JSON value types, so the checks below are exact: a run id written
as a number, a row count written as text or a truncated object all make the
delivery invalid.  Invalid deliveries are flagged in ``corrupt_record``
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATASET_ARRAY = ("array<struct<namespace:string,name:string,"
                 "fields:array<struct<name:string,type:string>>>>")
COLUMN_MAP_ARRAY = ("array<struct<src_namespace:string,src_dataset:string,src_column:string,"
                    "dst_namespace:string,dst_dataset:string,dst_column:string>>")
EVENT_TYPES = ("START", "COMPLETE", "FAIL")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# ISO-8601 date-time with a 'Z' or numeric offset; up to microseconds.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
_TIME_PATTERNS = tuple(f"yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]{zone}" for zone in ("XXX", "XX", "X"))
EVENT = ("struct<run_id:string,event_type:string,event_time:string,job_namespace:string,job_name:string,"
         f"inputs:{DATASET_ARRAY},outputs:{DATASET_ARRAY},column_map:{COLUMN_MAP_ARRAY}>")
COLUMN_ENDS = ("src_namespace", "src_dataset", "src_column", "dst_namespace", "dst_dataset", "dst_column")
# A key that follows the payload when it is checked for trailing text.
_AFTER = "after the payload"

PARSED_COLUMNS = ["run_id", "event_type", "event_time", "job_namespace", "job_name",
                  "inputs", "outputs", "column_map", "row_count"]


def _instant(text: Column) -> Column:
    parsed = [F.try_to_timestamp(text, F.lit(p)) for p in _TIME_PATTERNS]
    return F.when(text.rlike(_ISO_INSTANT), F.coalesce(*parsed))


def _delivery(payload: Column) -> Column:
    """The payload parsed as the first of two values in a larger object.

    The parser stops after one value.  Inside the larger object, text that follows
    the payload breaks the object, hides its last key or adds another.
    """
    return F.try_parse_json(F.concat(F.lit('{"payload": '), payload, F.lit(f', "{_AFTER}": 1}}')))


def _whole(delivery: Column) -> Column:
    """Whether nothing but blanks follows the payload's first JSON value."""
    values = F.try_variant_get(delivery, "$", "map<string,int>")
    return (F.size(values) == 2) & (values[_AFTER] == 1)


def _texts(delivery: Column) -> Column:
    """The payload as an ``EVENT`` in which all that isn't text is null.

    Numbers, objects and the like would turn into text, but none of them casts to binary.
    """
    return F.try_variant_get(delivery, "$.payload", EVENT.replace("string", "binary")).cast(EVENT)


def _filled(v: Column, names: Sequence[str]) -> Column:
    """Whether none of the fields ``names`` of ``v`` is null."""
    return reduce(Column.__and__, (v[name].isNotNull() for name in names))


def _is_dataset(v: Column) -> Column:
    return _filled(v, ("namespace", "name", "fields")) & F.forall(v["fields"], lambda f: _filled(f, ("name", "type")))


def _array(delivery: Column, event: Column, name: str, right: Callable[[Column], Column]) -> tuple[Column, Column]:
    """(value, ok): absent means empty; otherwise it must be an array of ``right`` elements.

    Keys that ``EVENT`` lacks are ignored.
    """
    value = event[name]
    absent = value.isNull() & F.variant_get(delivery, f"$.payload.{name}", "variant").isNull()
    return F.when(absent, F.array()).otherwise(value), absent | F.coalesce(F.forall(value, right), F.lit(False))


def _with_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with ``value`` as column ``name``, computed once for each row.

    Spark would compute a plain column again for each check that uses it, as soon as the result is
    filtered.  It doesn't move filters below an explode.
    """
    return rows.select("*", F.explode_outer(F.array(value)).alias(name))


def parse_events(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Typed events of raw deliveries, with ``corrupt_record`` for bad ones.

    Keeps every other column of ``feed``.
    """
    others = feed.columns
    delivery, event = F.col("_delivery"), F.col("_event")
    feed = _with_once(_with_once(feed, "_delivery", _delivery(F.col(payload))), "_event", _texts(delivery))
    event_time = _instant(event["event_time"])
    inputs, inputs_ok = _array(delivery, event, "inputs", _is_dataset)
    outputs, outputs_ok = _array(delivery, event, "outputs", _is_dataset)
    column_map, map_ok = _array(delivery, event, "column_map", lambda edge: _filled(edge, COLUMN_ENDS))
    rc_kind = F.schema_of_variant(F.variant_get(delivery, "$.payload.row_count", "variant"))
    rc_ok = rc_kind.isNull() | (rc_kind == "VOID") | rc_kind.isin(*INTEGER_TYPES)
    valid = (_whole(delivery) & _filled(event, ("run_id", "job_namespace", "job_name"))
             & event["event_type"].isin(*EVENT_TYPES) & event_time.isNotNull()
             & inputs_ok & outputs_ok & map_ok & rc_ok)
    parsed = {
        "run_id": event["run_id"],
        "event_type": event["event_type"],
        "event_time": event_time,
        "job_namespace": event["job_namespace"],
        "job_name": event["job_name"],
        "inputs": inputs,
        "outputs": outputs,
        "column_map": column_map,
        "row_count": F.when(rc_kind.isin(*INTEGER_TYPES),
                            F.try_variant_get(delivery, "$.payload.row_count", "bigint")),
    }
    with_flag = feed.select(*others, F.coalesce(valid, F.lit(False)).alias("_valid"),
                            *[expr.alias(f"_p_{name}") for name, expr in parsed.items()])
    return with_flag.select(
        *others,
        *[F.when(F.col("_valid"), F.col(f"_p_{name}")).alias(name) for name in parsed],
        F.when(~F.col("_valid"), F.col(payload)).alias("corrupt_record"))


def lineage_event_parse(feed: DataFrame) -> DataFrame:
    """One typed row per delivery of the raw event feed."""
    parsed = parse_events(feed.select("feed_seq", "received_at", "payload"))
    return parsed.select("feed_seq", "received_at", *PARSED_COLUMNS, "corrupt_record")
