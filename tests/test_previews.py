"""Previews against the whole family table, filtered and ordered in Python."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, rows_of
from skyalerts.operators import reports
from skyalerts.plans import inputs

# Preview, family table, rows shown, and the rows it may show.
PREVIEWS = [
    (reports.packet_preview, "packets", 5, lambda r: True),
    (reports.circular_preview, "circulars", 10, lambda r: True),
    (reports.notice_preview, "notices", 10, lambda r: True),
    (reports.localized_notices, "notices", 20, lambda r: r.ra is not None and r.dec is not None),
    (reports.neutrino_notices, "notices", 10, lambda r: r.messenger == "Neutrino"),
    (reports.gw_preview, "gw_alerts", 10, lambda r: r.superevent_id is not None),
    (reports.text_preview, "text_alerts", 5, lambda r: r.title is not None),
    (reports.voevent_preview, "voevents", 5, lambda r: True),
]


@pytest.mark.parametrize("preview, table, shown, wanted", PREVIEWS, ids=lambda v: getattr(v, "__name__", None))
def test_first_rows_by_broker_position(spark, preview, table, shown, wanted):
    family = inputs.whole_family(spark, data_dir("odd"), table)
    got = preview(family)
    every = sorted((r for r in family.collect() if wanted(r)), key=lambda r: (r.topic, r.partition, r.offset))
    assert len(every) > shown
    expected = spark.createDataFrame(every[:shown], family.schema)
    assert_same_rows(rows_of(got), rows_of(expected, got.columns), ordered=True)
