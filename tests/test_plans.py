"""Physical plans: parsers stay in the JVM, filters reach the scan, no nested loops."""

from __future__ import annotations

from conftest import data_dir
from skyalerts.plans import analytics, batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsers_have_no_python_evaluation(spark):
    for job in (batch.parse_packets_full_job, batch.parse_notices_job, batch.parse_circulars_job,
                batch.parse_voevents_job, batch.parse_text_alerts_job, batch.parse_gw_alerts_job,
                batch.event_summary_job):
        p = plan(job(spark, data_dir("sf0.001")))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__


def test_family_filter_reaches_the_scan(spark):
    df = batch.parse_circulars_job(spark, data_dir("sf0.001"))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,relay.circulars)]" in p


def test_column_pruning_for_counts(spark):
    p = plan(batch.topic_volume_job(spark, data_dir("sf0.001")))
    scan = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "value" not in scan and "key" not in scan


def test_spatial_and_time_joins_are_equi_joins(spark):
    for job in (analytics.sky_crossmatch_job, analytics.multimessenger_events_job,
                analytics.burst_gw_coincidences_job, analytics.catalog_enrichment_job):
        p = plan(job(spark, data_dir("sf0.001")))
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p, job.__name__


def test_hash_codes_of_vectors_are_not_broadcast(spark):
    p = plan(analytics.similar_events_job(spark, data_dir("sf0.001")))
    assert "SortMergeJoin [band" in p and "BroadcastHashJoin [band" not in p
