"""The retrieval corpus against a plain-Python pass over the family tables."""

from __future__ import annotations

from conftest import data_dir

from skyalerts.operators.documents import EVENT_COLUMNS
from skyalerts.plans import batch, inputs


def test_corpus_holds_each_document_once_with_its_first_record(spark):
    base = data_dir("odd")
    want = {}
    for table, event in EVENT_COLUMNS.items():
        columns = ["topic", "partition", "offset", "kafka_timestamp", "parse_error", "document_text"]
        columns += ["circular_id"] * (table == "circulars") + [event] * (event is not None)
        rows = inputs.whole_family(spark, base, table).select(*columns).collect()
        if table == "circulars":
            latest = {}
            for r in rows:
                order = (r.kafka_timestamp, r.partition, r.offset)
                if r.circular_id is not None and (r.circular_id not in latest or order > latest[r.circular_id][0]):
                    latest[r.circular_id] = order, r
            rows = [r for _, r in latest.values()]
        for r in rows:
            if r.parse_error is None and r.document_text and r.document_text.strip():
                place = (r.kafka_timestamp, r.topic, r.partition, r.offset, r[event] if event else None)
                first, copies = want.get((table, r.document_text), (place, 0))
                want[table, r.document_text] = min(first, place, key=lambda p: p[:4]), copies + 1
    got = {(r.table_name, r.document_text): ((r.kafka_timestamp, r.topic, r.partition, r.offset, r.event_id), r.copies)
           for r in batch.retrieval_corpus_job(spark, base).collect()}
    assert got == want and len(got) > 10 and any(copies > 1 for _, copies in got.values())
