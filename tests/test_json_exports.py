"""JSON exports: typed fields, unknown fields and bad lines."""

from __future__ import annotations

import json

from wardflow.plans.ingest import ingest_json_exports
from wardflow.sources.sinks import read_latest

TEXT = ' "Quoted" \\ back\n\r\t é 漢 '
# Made-up export lines.
GOOD = [
    {"obs_id": 1, "patientunitstayid": 7, "labname": TEXT, "labresult": 9999.0, "offset": "-5.5", "device": "monitor-1"},
    {"device": None, "offset": 1e-7, "obs_id": 2, "age": "> 89", "panel": {"rows": [1, 2]}},
    {"obs_id": 3, "labresult": "high"},
]
BAD = ['{"obs_id": 4', "[1]", "7", "", '{"labname": "pH"}', '{"obs_id": 5, "obs_id": 6}']


def test_fields_are_typed_kept_or_set_aside(spark, tmp_path):
    source, out = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "a.jsonl").write_text("\n".join([*map(json.dumps, GOOD), *BAD]) + "\n")
    rows = {r["obs_id"]: r for r in ingest_json_exports(spark, str(source), str(out)).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1]["labname"], rows[1]["labresult"], rows[1]["offset"]) == (TEXT, 9999.0, -5.5)
    assert (rows[2]["offset"], rows[2]["age"], rows[2]["patientunitstayid"]) == (1e-7, "> 89", None)
    assert rows[1]["other_fields"] == {"device": "monitor-1"}
    assert rows[2]["other_fields"] == {"device": None, "panel": '{"rows":[1,2]}'}
    assert rows[3]["labresult"] is None and rows[3]["other_fields"] == {"labresult": "high"}
    assert sorted(r[0] for r in read_latest(spark, f"{out}/quarantine").collect()) == sorted(BAD)
    assert {tuple(r) for r in read_latest(spark, f"{out}/unknown_fields").collect()} == {("device", 2), ("panel", 1), ("labresult", 1)}
