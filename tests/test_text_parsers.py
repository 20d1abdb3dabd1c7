"""Text, XML and JSON family parsers on made-up edge cases."""

from __future__ import annotations

import datetime as dt

from builders import messages, record
from skyalerts.operators.routing import raw_messages, topic_routing
from skyalerts.operators.silver import (parse_circulars, parse_gw_alerts, parse_heartbeats,
                                        parse_notices, parse_text_alerts, parse_voevents)


def parsed(spark, fn, rows):
    return {r["offset"]: r for r in fn(raw_messages(messages(spark, rows))).collect()}


def test_routing_families_and_unsubscribed(spark):
    rows = [record(t, "x", i) for i, t in enumerate([
        "relay.classic.text.A", "relay.classic.voevent.B", "relay.classic.binary.C",
        "relay.notices.icecube.x", "relay.circulars", "igwn.gwalert", "relay.heartbeat",
        "relay.heartbeat2", "igwn.gwalert.test", "relay.circulars.drafts", "Relay.circulars"])]
    rows.append(rows[0])  # the same broker record delivered twice
    got = {r["offset"]: r["family"] for r in topic_routing(messages(spark, rows)).collect()}
    assert len(got) == 11
    assert [got[i] for i in range(7)] == ["text", "voevent", "binary", "notice", "circular",
                                          "gw_alert", "heartbeat"]
    assert all(got[i] is None for i in range(7, 11))


def test_text_headers(spark):
    t = "relay.classic.text.SWIFT_BAT_GRB_ALERT"
    got = parsed(spark, parse_text_alerts, [
        record(t, "TITLE:   A NOTICE\nNOTICE_TYPE:  Alert\nNOTICE_DATE:  Mon 01 Jan 24 00:00:07 UT\n", 0),
        record(t, "TITLE:   CRLF TITLE\r\nNOTICE_TYPE: x\r\n", 1),
        record(t, "TITLE:\nNEXT LINE\n", 2),
        record(t, "NOTICE_TYPE: only\nTITLE:   last line without feed", 3),
        record(t, b"TITLE: bad \xff byte\n", 4),
        record(t, None, 5),
    ])
    assert got[0]["title"] == "A NOTICE" and got[0]["notice_type"] == "Alert"
    assert got[0]["notice_date"] == "Mon 01 Jan 24 00:00:07 UT"
    assert got[0]["event_type"] == "SWIFT_BAT_GRB_ALERT" and got[0]["parse_error"] is None
    assert got[0]["document_text"] == got[0]["message_text"]
    assert got[1]["title"] == "CRLF TITLE\r"
    assert got[2]["title"] == "NEXT LINE"
    assert got[3]["title"] == "" and got[3]["notice_type"] == "only"
    assert got[4]["message_text"] == "TITLE: bad � byte\n" and got[4]["parse_error"] is not None
    assert got[5]["message_text"] is None and got[5]["parse_error"] is not None


def test_voevent_variants(spark):
    t = "relay.classic.voevent.LVC_INITIAL"
    got = parsed(spark, parse_voevents, [
        record(t, '<?xml version="1.0"?>\n<voe:VOEvent xmlns:voe="urn:x" ivorn="ivo://a#1" role="observation">'
                  "<Who><Date>2024-01-01T00:00:07</Date></Who><How><Description>Inst</Description></How>"
                  "<Why><Inference><Concept>c1</Concept><Concept>c2</Concept></Inference></Why>"
                  "</voe:VOEvent>", 0),
        record(t, '<VOEvent xmlns="urn:d" role="test"><Who><Date>not a date</Date></Who></VOEvent>', 1),
        record(t, '<Other ivorn="ivo://c" role="x"><Why><Inference><Concept>k</Concept></Inference></Why></Other>', 2),
        record(t, '<VOEvent ivorn="ivo://d"><Who><Date>2024-01-0', 3),
        record(t, None, 4),
    ])
    a = got[0]
    assert (a["ivorn"], a["role"], a["concept"], a["description"]) == ("ivo://a#1", "observation", "c1", "Inst")
    assert a["voevent_date"] == dt.datetime(2024, 1, 1, 0, 0, 7) and a["event_type"] == "LVC_INITIAL"
    assert a["document_text"] == ("ID: ivo://a#1 | ROLE: observation | DATE: 2024-01-01T00:00:07 | "
                                  "CONCEPT: c1 | DESCRIPTION: Inst")
    assert got[1]["ivorn"] == "" and got[1]["role"] == "test" and got[1]["voevent_date"] is None
    assert got[2]["ivorn"] == "" and got[2]["role"] == "" and got[2]["concept"] == "k"
    for i in (3, 4):
        assert got[i]["parse_error"] is not None
        assert got[i]["ivorn"] is None and got[i]["concept"] is None


def test_notice_ids_and_types(spark):
    t = "relay.notices.icecube.gold"
    got = parsed(spark, parse_notices, [
        record(t, {"id": "GRB 240615A", "mission": "IceCube", "messenger": "Neutrino", "ra": "12.5",
                   "dec": 3, "nu_energy": "n/a", "n_events": "7", "trigger_time": "2024-06-15T09:32:03Z"}, 0),
        record(t, {"id": 123}, 1),
        record(t, {"id": ["a"]}, 2),
        record(t, {"id": ["a", "b"]}, 3),
        record(t, {"id": []}, 4),
        record(t, {"event_name": "EP240615a"}, 5),
        record(t, {"mission": "none"}, 6),
        record(t, '{"id": "x", "ra": ', 7),
    ])
    a = got[0]
    assert a["mission"] == "icecube" and a["mission_name"] == "IceCube" and a["notice_id"] == "GRB 240615A"
    assert a["notice_ids"] == ["GRB 240615A"]
    assert (a["ra"], a["dec"], a["nu_energy"], a["n_events"]) == (12.5, 3.0, None, 7)
    assert a["trigger_time"] == dt.datetime(2024, 6, 15, 9, 32, 3)
    assert a["document_text"] == ("MISSION: IceCube | MESSENGER: Neutrino | ID: GRB 240615A | "
                                  "RA: 12.5 | DEC: 3.0")
    assert (got[1]["notice_id"], got[1]["notice_ids"]) == ("123", ["123"])
    assert (got[2]["notice_id"], got[2]["notice_ids"]) == ("a", ["a"])
    assert (got[3]["notice_id"], got[3]["notice_ids"]) == ('a","b', ["a", "b"])
    assert (got[4]["notice_id"], got[4]["notice_ids"]) == ("", [])
    assert got[5]["notice_id"] == "EP240615a"
    assert got[6]["notice_id"] is None and got[6]["notice_ids"] is None
    assert got[7]["parse_error"] is not None and got[7]["notice_json"].startswith('{"id"')
    assert all(got[i]["parse_error"] is None for i in range(7))


def test_circular_fields(spark):
    t = "relay.circulars"
    body = "We observed   the field.\nNo source is detected."
    got = parsed(spark, parse_circulars, [
        record(t, {"circularId": 1, "eventId": "S240615kq", "subject": "S240615kq: obs", "body": body,
                   "submitter": "Zoë Ångström at Some Observatory <z.a@example.org>",
                   "submittedHow": "web", "createdOn": 1718443923417}, 0),
        record(t, {"circularId": 2, "eventId": " GRB 240615A ", "body": "", "submitter": "No Mail"}, 1),
        record(t, {"circularId": 3, "eventId": "MS240101abc"}, 2),
        record(t, {"circularId": 4, "eventId": "grb 240615a", "body": None}, 3),
        record(t, '{"circularId": 5, "body": "trunc', 4),
    ])
    a = got[0]
    assert (a["circular_id"], a["event_id"], a["event_type"]) == (1, "S240615kq", "GW")
    assert a["submitter_name"] == "Zoë Ångström at Some Observatory"
    assert a["submitter_email"] == "z.a@example.org" and a["submitted_how"] == "web"
    assert a["created_on"] == dt.datetime(2024, 6, 15, 9, 32, 3, 417000)
    assert (a["word_count"], a["char_count"]) == (8, len(body))
    assert a["document_text"] == ("SUBJECT: S240615kq: obs\nEVENT: S240615kq\n"
                                  "AUTHOR: Zoë Ångström at Some Observatory\n---\n" + body)
    b = got[1]
    assert b["event_type"] is None and b["word_count"] == 0 and b["submitter_email"] is None
    assert b["document_text"] == "EVENT:  GRB 240615A \nAUTHOR: No Mail\n---\n"
    assert got[2]["event_type"] == "GW" and got[3]["event_type"] == "grb"
    assert got[4]["parse_error"] is not None and got[4]["circular_id"] is None


def test_gw_alert_fields(spark):
    t = "igwn.gwalert"
    ev = {"time": "2024-06-15T09:32:03Z", "far": 1e-9, "significant": "true", "instruments": ["H1", "L1"],
          "group": "CBC", "pipeline": "gstlal", "classification": {"BNS": 0.95, "NSBH": 0.01, "BBH": 0.0,
                                                                   "Terrestrial": 0.04},
          "properties": {"HasNS": 1.0, "HasRemnant": 0.5}}
    got = parsed(spark, parse_gw_alerts, [
        record(t, {"superevent_id": "S240615kq", "alert_type": "INITIAL", "time_created": "2024-06-15T09:40:00Z",
                   "urls": {"gracedb": "https://example.org/S240615kq"}, "event": ev}, 0),
        record(t, {"superevent_id": "S240615kq", "alert_type": "RETRACTION", "event": None}, 1),
        record(t, {"superevent_id": "S1", "event": {"significant": False, "instruments": []}}, 2),
    ])
    a = got[0]
    assert (a["event_id"], a["significant"], a["instruments"], a["prob_bns"]) == ("S240615kq", True, "H1,L1", 0.95)
    assert a["event_time"] == dt.datetime(2024, 6, 15, 9, 32, 3) and a["far"] == 1e-9
    assert a["document_text"] == ("ID: S240615kq | TYPE: INITIAL | GROUP: CBC | PIPELINE: gstlal | "
                                  "INSTRUMENTS: H1,L1 | SIGNIFICANT: true | URL: https://example.org/S240615kq")
    r = got[1]
    assert r["significant"] is None and r["prob_bns"] is None and r["instruments"] is None
    assert got[2]["significant"] is False and got[2]["instruments"] == ""


def test_heartbeats_kept_unparsed(spark):
    got = parsed(spark, parse_heartbeats, [record("relay.heartbeat", "{broken", 0),
                                           record("relay.heartbeat2", "{}", 1)])
    assert list(got) == [0] and got[0]["heartbeat_json"] == "{broken"


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def test_voevents_match_elementtree_on_odd_rows(spark):
    import xml.etree.ElementTree as ET
    from conftest import data_dir
    from skyalerts.plans import batch
    rows = batch.parse_voevents_job(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        try:
            root = ET.fromstring(r["voevent_xml"].encode("utf-8")) if r["voevent_xml"] is not None else None
        except ET.ParseError:
            root = None
        if root is None:
            assert r["parse_error"] is not None and r["ivorn"] is None and r["concept"] is None
            continue
        assert r["parse_error"] is None
        is_voe = _local(root.tag) == "VOEvent"
        attrs = {_local(k): v for k, v in root.attrib.items()}
        assert r["ivorn"] == (attrs.get("ivorn", "") if is_voe else "")
        assert r["role"] == (attrs.get("role", "") if is_voe else "")
        who = _child(root, "Who")
        date = _child(who, "Date") if who is not None else None
        assert (r["voevent_date"] is None) == (date is None or not (date.text or "")[:4].isdigit())
        how = _child(root, "How")
        desc = _child(how, "Description") if how is not None else None
        assert r["description"] == (desc.text if desc is not None else None)
        concept = None
        why = _child(root, "Why")
        for inf in (why if why is not None else []):
            if _local(inf.tag) == "Inference":
                c = _child(inf, "Concept")
                if c is not None:
                    concept = c.text
                    break
        assert r["concept"] == concept


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def test_notices_and_gw_alerts_match_python_json_on_odd_rows(spark):
    import json
    from conftest import data_dir
    from skyalerts.plans import batch
    for r in batch.parse_notices_job(spark, data_dir("odd")).collect():
        try:
            obj = json.loads(r["notice_json"]) if r["notice_json"] is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert r["parse_error"] is not None
            continue
        assert r["parse_error"] is None
        v = obj.get("id") if obj.get("id") is not None else obj.get("event_name")
        if v is None:
            assert r["notice_id"] is None and r["notice_ids"] is None
        else:
            text = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
            assert r["notice_id"] == text.lstrip('["').rstrip(']"')
            vals = v if isinstance(v, list) else [v]
            assert r["notice_ids"] == [x if isinstance(x, str) else json.dumps(x) for x in vals]
        for f in ("ra", "dec", "ra_dec_error", "nu_energy", "p_astro", "luminosity_distance"):
            assert r[f] == _num(obj.get(f)), (f, obj.get(f), r[f])
        assert r["mission_name"] == obj.get("mission")
    for r in batch.parse_gw_alerts_job(spark, data_dir("odd")).collect():
        try:
            obj = json.loads(r["gwalert_json"]) if r["gwalert_json"] is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert r["parse_error"] is not None
            continue
        ev = obj.get("event") or {}
        assert r["superevent_id"] == obj.get("superevent_id")
        sig = ev.get("significant")
        assert r["significant"] == ({True: True, False: False, "true": True, "false": False}.get(sig)
                                    if isinstance(sig, (bool, str)) else None)
        inst = ev.get("instruments")
        assert r["instruments"] == (",".join(inst) if isinstance(inst, list) else None)
        assert r["prob_bns"] == _num((ev.get("classification") or {}).get("BNS"))


def test_circulars_match_python_on_odd_rows(spark):
    import json
    import re
    from conftest import data_dir
    from skyalerts.plans import batch
    epoch = dt.datetime(1970, 1, 1)
    for r in batch.parse_circulars_job(spark, data_dir("odd")).collect():
        try:
            obj = json.loads(r["circular_json"]) if r["circular_json"] is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert r["parse_error"] is not None and r["circular_id"] is None
            continue
        eid, body, sub = obj.get("eventId"), obj.get("body"), obj.get("submitter")
        assert r["event_id"] == eid
        if eid is None:
            cls = None
        elif re.fullmatch(r"M?S\d{6}[A-Za-z]+", eid, re.ASCII):
            cls = "GW"
        else:
            m = re.match(r"[A-Za-z]+", eid)
            cls = m.group(0) if m else None
        assert r["event_type"] == cls
        assert r["word_count"] == (len(body.split()) if body is not None else None)
        assert r["char_count"] == (len(body) if body is not None else None)
        name = sub.split("<", 1)[0].strip() if sub is not None else None
        assert r["submitter_name"] == name
        if sub is not None and "<" in sub:
            assert r["submitter_email"] == sub.split("<", 1)[1].split(">", 1)[0].strip()
        else:
            assert r["submitter_email"] is None
        ms = obj.get("createdOn")
        assert r["created_on"] == (epoch + dt.timedelta(milliseconds=ms) if isinstance(ms, int) else None)
        lines = [f"SUBJECT: {obj['subject']}" if obj.get("subject") is not None else None,
                 f"EVENT: {eid}" if eid is not None else None,
                 f"AUTHOR: {name}" if name is not None else None, "---", body]
        assert r["document_text"] == "\n".join(x for x in lines if x is not None)


def test_strict_headers_and_compact_documents(spark):
    t = "relay.classic.text.X"
    rows = [record(t, "NOTICE_TYPE: a\r\nTITLE:\r\nNEXT\r\n", 0), record(t, "COMMENTS: no title\n", 1)]
    raw = raw_messages(messages(spark, rows))
    got = {r["offset"]: r for r in parse_text_alerts(raw, strict=True).collect()}
    assert got[0]["title"] == "" and got[0]["notice_type"] == "a" and got[1]["title"] is None
    circ = raw_messages(messages(spark, [record("relay.circulars", {"subject": "S", "body": "B"}, 0)]))
    assert parse_circulars(circ, document_style="compact").first()["document_text"] == "SUBJECT: \nS\n---\nB"
    voe = raw_messages(messages(spark, [record("relay.classic.voevent.X", '<VOEvent ivorn="i"/>', 0)]))
    assert parse_voevents(voe, document_style="compact").first()["document_text"] == "ID | i"
