"""Routing truth table, quarantine reasons, fan-out and the typed store."""

import json

from epiflow.operators import ingest

ABSENT = object()


def _record(event_type, severity):
    obj = {"Timestamp": "2021-07-21 12:34:56", "Location": "x", "Details": "d"}
    if event_type is not ABSENT:
        obj["EventType"] = event_type
    if severity is not ABSENT:
        obj["Severity"] = severity
    return json.dumps(obj)


TABLE = [
    ("hospital_admission", "high", "hospital_admission", {"hospital_admission", "high"}),
    ("VACCINATION", "Low", "vaccination", {"vaccination", "low"}),
    ("health_mention", "medium", "medium", {"medium"}),
    ("health_mention", ABSENT, "low", {"low"}),
    ("health_mention", "critical", "general_events", {"general_events"}),
    (ABSENT, "high", "general_events", {"high"}),
    ("other", "high", "general_events", {"high"}),
    ("high", "low", "high", {"low"}),
    (" low", "low", "low", {"low"}),
]


def _msgs(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id bigint, value string")


def test_routing_truth_table(spark):
    msgs = _msgs(spark, [_record(t, s) for t, s, _, _ in TABLE])
    routed = {r["msg_id"]: r["topic"] for r in ingest.route_events(msgs).collect()}
    assert [routed[i] for i in range(len(TABLE))] == [row[2] for row in TABLE]
    fan = {}
    for r in ingest.fan_out_events(msgs).collect():
        fan.setdefault(r["msg_id"], set()).add(r["topic"])
    assert [fan[i] for i in range(len(TABLE))] == [row[3] for row in TABLE]


def test_quarantine_reasons(spark):
    # made-up records for the test, some deliberately broken
    values = [
        _record(None, "low"),                      # explicit null type
        _record("vaccination", None),              # explicit null severity
        _record("vaccination", 3),                 # numeric severity
        '{"EventType": "vaccination"',             # truncated
        "", "null", "[]", "plain words", None,
        json.dumps({"event_type": 7, "Severity": "low"}),   # snake_case key, not a string
        json.dumps({"EventType": "x", "event_type": 7}),    # PascalCase wins
        "{}",
    ]
    got = {r["msg_id"]: r["reason"] for r in ingest.quarantine(_msgs(spark, values)).collect()}
    assert got == {0: "bad_event_type", 1: "bad_severity", 2: "bad_severity", 3: "malformed",
                   4: "malformed", 5: "malformed", 6: "malformed", 7: "malformed", 8: "malformed",
                   9: "bad_event_type"}


def test_typed_events_keep_text_and_null_non_strings(spark):
    # made-up records for the test
    values = [json.dumps({"event_type": " Vaccination ", "timestamp": "2024-02-01T10:00:00",
                          "Location": 5, "severity": "HIGH", "details": None}), "[1]"]
    rows = ingest.typed_events(_msgs(spark, values)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["event_type"] == " Vaccination " and r["location"] is None
    assert r["severity"] == "HIGH" and r["details"] is None
    assert r["event_time"].isoformat() == "2024-02-01T10:00:00"


def test_parse_events_with_label(spark):
    values = [json.dumps({"EventType": "a", "Timestamp": "2021-07-21T12:34:56", "Is_Anomaly": 1}),
              json.dumps({"EventType": "b", "is_anomaly": "x"}), "nope"]
    rows = {r["msg_id"]: r for r in ingest.parse_events(_msgs(spark, values), labelled=True).collect()}
    assert rows[0]["is_anomaly"] == 1 and rows[1]["is_anomaly"] is None and 2 not in rows


def test_category_order(spark):
    from epiflow.operators.reports import order_by_category
    df = spark.createDataFrame([("high", 1), ("zzz", 2), (None, 3), ("low", 4), ("aaa", 5)],
                               "severity string, count bigint")
    got = [r["severity"] for r in order_by_category(df, "severity", ["low", "medium", "high"])
           .orderBy("rank").collect()]
    assert got == ["low", "high", "aaa", "zzz", None]
