"""Run histories and graph traversals on small hand-built event sets."""

from __future__ import annotations

import datetime as dt

from martlet.lineage import graph

UTC = dt.timezone.utc


def t(minute: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, 0, minute, tzinfo=UTC)


def ds(name: str, fields=(("id", "bigint"),)):
    return ("ns", name, [list(f) for f in fields])


def ev(eid, run, etype, minute, job, inputs, outputs, row_count=None, cmap=()):
    return (eid, run, etype, t(minute), "jobs", job, [ds(i) for i in inputs],
            [ds(o) for o in outputs], [list(c) for c in cmap], row_count)


def test_deliveries_of_the_wrong_shape_are_corrupt(spark):
    import json

    from martlet.lineage.parse import lineage_event_parse

    good = {"run_id": "r", "event_type": "START", "event_time": "2025-01-01T00:00:00Z", "job_namespace": "n",
            "job_name": "j", "inputs": [{"namespace": "n", "name": "a", "fields": [{"name": "c", "type": "int"}]}]}
    changed = lambda **x: json.dumps(good | x)
    right = [json.dumps(good), changed(event_time="2025-01-01T09:00+09"), changed(inputs=[]), json.dumps(good) + " \n"]
    wrong = [json.dumps(good) + " xyz", json.dumps(good) * 2, changed(inputs=None), changed(inputs=[{}]),
             changed(inputs=[{"namespace": "n", "name": 1, "fields": []}]), changed(event_time="2025-01-01"), "{}", "", None]
    feed = spark.createDataFrame([(i, None, p) for i, p in enumerate(right + wrong)],
                                 "feed_seq long, received_at timestamp, payload string")
    got = {r.feed_seq: r.run_id for r in lineage_event_parse(feed).collect()}
    assert got == {i: "r" if i < len(right) else None for i in range(len(right + wrong))}


def test_each_element_of_a_delivery_is_judged_by_itself(spark):
    import json

    from martlet.lineage.parse import lineage_event_parse

    event = {"run_id": "r", "event_type": "START", "event_time": "2025-01-01T00:00:00Z", "job_namespace": "n", "job_name": "j"}
    field = {"name": "c", "type": "int"}
    dataset = {"namespace": "n", "name": "a", "fields": [field]}
    edge = {k: "x" for k in ("src_namespace", "src_dataset", "src_column", "dst_namespace", "dst_dataset", "dst_column")}
    right = [{"inputs": [dataset | {"owner": "me"}]}, {"outputs": [dataset | {"fields": [field | {"note": 1}, field]}]},
             {"column_map": [edge | {"how": "copied"}, edge]}, {"inputs": [dataset | {"fields": []}, dataset]}, {"more": [1]}]
    wrong = [("column_map", edge, edge | {"dst_column": None}), ("column_map", edge, {}), ("inputs", dataset, None),
             ("inputs", dataset, dataset | {"fields": [field | {"name": None}]}), ("inputs", dataset, "a"),
             ("outputs", dataset, {"namespace": "n", "name": "a"}), ("inputs", dataset, dataset | {"fields": [field, 1]})]
    cases = right + [{part: [bad]} for part, _, bad in wrong] + [{part: [good, bad]} for part, good, bad in wrong] \
        + [{part: [bad, good]} for part, good, bad in wrong]
    feed = spark.createDataFrame([(i, None, json.dumps(event | case)) for i, case in enumerate(cases)],
                                 "feed_seq long, received_at timestamp, payload string")
    got = {r.feed_seq: r for r in lineage_event_parse(feed).collect()}
    assert [i for i in got if got[i].corrupt_record is None] == list(range(len(right)))
    assert [tuple(f) for f in got[1].outputs[0].fields] == [("c", "int")] * 2 and len(got[2].column_map) == 2


def test_each_delivery_is_parsed_once_and_only_text_counts_as_text(spark):
    import json

    from martlet.lineage.parse import parse_events

    # Deliveries made up for this test.
    event = {"run_id": "r", "event_type": "START", "event_time": "2025-01-01T00:00:00Z", "job_namespace": "n", "job_name": "j"}
    field = {"name": "c", "type": "int"}
    others = (1, 1.5, 1e300, True, None, {}, [])
    wrong = [json.dumps(event | {key: other}) for key in event for other in others] \
        + [json.dumps(event | {"inputs": [{"namespace": "n", "name": "a", "fields": [field | {"type": other}]}]}) for other in others] \
        + [json.dumps(event) + rest for rest in (', "x": 1', ', "payload": 1', "}")]
    right = [json.dumps(event | {"row_count": count, "column_map": []}) for count in (5, None)]
    feed = spark.createDataFrame([(i, p) for i, p in enumerate([*right, None, *wrong])], "feed_seq long, payload string")
    valid = parse_events(feed).where("corrupt_record IS NULL")
    assert valid._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
    found = {r.feed_seq: (r.run_id, r.row_count, r.inputs) for r in valid.collect()}
    assert found == {0: ("r", 5, []), 1: ("r", None, []), 2: (None, None, None)}


def test_components_of_a_long_chain(spark):
    from martlet.lineage.graph import connected_components

    chain = spark.range(40).selectExpr("id AS src", "id + 1 AS dst").union(spark.sql("SELECT 90L, 91L"))
    assert {r.node: r.label for r in connected_components(chain).collect()} == \
        {i: 0 for i in range(41)} | {90: 90, 91: 90}
