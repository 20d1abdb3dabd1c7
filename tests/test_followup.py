"""The follow-up timeline against a plain-Python pass over made-up circulars and triggers."""

from __future__ import annotations

import datetime as dt
import random

from skyalerts.operators.analytics import followup

START = dt.datetime(2024, 1, 1)
FINDINGS = {"the source is detected": "detected", "we give an upper limit": "upper_limit",
            "no counterpart was found": "not_detected", "observations go on": "unknown"}
BANDS = {"optical images": "optical", "radio data": "radio", "XRT data": "x-ray", "our data": None}


def test_triggers_and_first_detections_equal_brute_force(spark):
    rng = random.Random(5)
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    circulars = []
    for i in range(200):
        finding, band = rng.choice(list(FINDINGS)), rng.choice(list(BANDS))
        event = rng.choice(["GRB 240101A", "GRB 240101B", "S240101a", "S240101b", None])
        # Few distinct times, so that many circulars tie and their positions decide.
        circulars.append((i if i % 20 else None, event, at(rng.randint(60, 70)), i % 3, i, "A. Observer at Some Observatory",
                          "Follow-up", f"We report on behalf of the Team {i % 4}: in {band} {finding}."))
    notices = [("GRB 240101A", at(9)), ("GRB 240101A", at(5)), ("S240101a", at(7)), ("GRB 240101B", None), (None, at(1))]
    alerts = [("S240101a", at(2)), ("S240101b", at(4)), ("S240101b", at(3)), (None, at(0))]
    triggers = {"GRB 240101A": at(5), "S240101a": at(7), "S240101b": at(3)}

    first = {}
    known = [c for c in circulars if c[0] is not None]
    told = {c[0]: (next(b for w, b in BANDS.items() if w in c[7]), next(s for w, s in FINDINGS.items() if w in c[7]))
            for c in known}
    for c in sorted(known, key=lambda c: (c[2], c[3], c[4])):
        band, status = told[c[0]]
        if c[1] and band and status == "detected":
            first.setdefault((c[1], band), c[0])
    want = {c[0]: (triggers.get(c[1]), (c[2] - triggers[c[1]]).total_seconds() if c[1] in triggers else None,
                   f"Team {c[0] % 4}", *told[c[0]], first.get((c[1], told[c[0]][0])) == c[0]) for c in known}

    got = followup.followup_timeline(
        spark.createDataFrame(circulars, "circular_id long, event_id string, created_on timestamp, partition int, "
                                         "offset long, submitter_name string, subject string, body string"),
        spark.createDataFrame(notices, "notice_id string, trigger_time timestamp"),
        spark.createDataFrame(alerts, "event_id string, event_time timestamp")).collect()
    assert len(got) == len(want) and any(r.first_detection for r in got)
    assert {r.circular_id: (r.trigger_time, r.delay_seconds, r.team, r.band, r.status, r.first_detection)
            for r in got} == want
