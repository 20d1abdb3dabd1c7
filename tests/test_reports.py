"""Report rules that the sample defaults do not reach, on made-up rows."""

from __future__ import annotations

from builders import messages, record
from skyalerts.operators import reports
from skyalerts.operators.routing import raw_messages
from skyalerts.operators.silver import parse_circulars, parse_heartbeats, parse_notices


def test_sky_box_wraps_at_360(spark):
    t = "relay.notices.x.y"
    rows = [record(t, {"id": f"N{i}", "ra": ra, "dec": dec}, i)
            for i, (ra, dec) in enumerate([(355.0, 20.0), (5.0, 20.0), (10.0, 20.0), (180.0, 20.0),
                                           (358.0, 40.0), (350.0, 15.0), (None, 20.0)])]
    notices = parse_notices(raw_messages(messages(spark, rows)))
    got = {r.notice_id for r in reports.sky_box_search(notices, 350, 5, 15, 30).collect()}
    assert got == {"N0", "N1", "N5"}
    got = {r.notice_id for r in reports.sky_box_search(notices, 0, 10, 15, 30).collect()}
    assert got == {"N1", "N2"}


def test_token_rounding_and_exact_event_match(spark):
    t = "relay.circulars"
    bodies = ["x" * 10, "x" * 6, "x" * 5, "x" * 4]
    rows = [record(t, {"circularId": i, "eventId": eid, "body": b}, i)
            for i, (eid, b) in enumerate(zip(["S240615kq", " S240615kq ", "s240615kq", "S240615kq"], bodies))]
    circ = parse_circulars(raw_messages(messages(spark, rows)))
    est = {r.char_count: r.estimated_tokens for r in reports.token_estimates(circ, k=10).collect()}
    assert est == {10: 3, 6: 2, 5: 1, 4: 1}
    ids = [r.circular_id for r in reports.circulars_for_event(circ, "S240615kq").collect()]
    assert ids == [0, 3]


def test_heartbeat_span_without_heartbeats(spark):
    raw = raw_messages(messages(spark, [record("relay.heartbeat2", "{}", 0)]))
    r = reports.heartbeat_span(parse_heartbeats(raw)).collect()
    assert len(r) == 1 and r[0].total_heartbeats == 0 and r[0].first_heartbeat is None
