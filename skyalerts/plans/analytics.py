"""Analytics jobs over a folder of input tables."""

from __future__ import annotations

from ..operators import gold
from ..operators.analytics import (bursts, category_model, counterparts, crossmatch, events, followup, light_curves,
                                   refinements, skymaps, text_mining, transients, vectors)
from ..session import new_workspace
from . import inputs


def _fam(spark, base_dir, table):
    return inputs.family(spark, base_dir, table)


def current_circulars_job(spark, base_dir):
    """The current version of every circular id."""
    return events.current_circulars(_fam(spark, base_dir, "circulars"))


def gw_alert_sequences_job(spark, base_dir):
    """Each superevent's succession of alerts."""
    return events.gw_alert_sequences(_fam(spark, base_dir, "gw_alerts"))


def approx_daily_events_job(spark, base_dir):
    """Estimated distinct event ids per UTC day and source."""
    return events.approx_daily_events(_fam(spark, base_dir, "circulars"), _fam(spark, base_dir, "notices"),
                                      _fam(spark, base_dir, "gw_alerts"))


def notice_latency_quantiles_job(spark, base_dir):
    """Per mission, approximate quantiles of trigger-to-delivery delay."""
    return events.notice_latency_quantiles(_fam(spark, base_dir, "notices"))


def event_alias_components_job(spark, base_dir):
    """Event names listed together, grouped into connected components."""
    return events.event_alias_components(spark, _fam(spark, base_dir, "notices"))


def active_teams_job(spark, base_dir):
    """Submitting groups ranked by circulars sent."""
    return events.active_teams(_fam(spark, base_dir, "circulars"))


def followup_coverage_job(spark, base_dir):
    """Share of alerted events that received a circular, per source."""
    return events.followup_coverage(_fam(spark, base_dir, "gw_alerts"), _fam(spark, base_dir, "notices"),
                                    _fam(spark, base_dir, "circulars"))


def followup_response_job(spark, base_dir):
    """Delay from a mission's trigger to the first matching follow-up circular."""
    return events.followup_response(_fam(spark, base_dir, "notices"), _fam(spark, base_dir, "circulars"))


def afterglow_light_curves_job(spark, base_dir):
    """Magnitudes of each event and filter over time, and how fast they fade."""
    return light_curves.afterglow_light_curves(_fam(spark, base_dir, "circulars"), _fam(spark, base_dir, "notices"))


def counterpart_candidates_job(spark, base_dir):
    """Followed-up gravitational-wave candidates of a year by their chance of a counterpart."""
    return counterparts.counterpart_candidates(_fam(spark, base_dir, "gw_alerts"), _fam(spark, base_dir, "circulars"))


def position_refinements_job(spark, base_dir):
    """The notices that narrowed down each event's position."""
    return refinements.position_refinements(_fam(spark, base_dir, "notices"))


def followup_timeline_job(spark, base_dir):
    """Per circular: delay, team, band, detection status and first detections."""
    return followup.followup_timeline(_fam(spark, base_dir, "circulars"), _fam(spark, base_dir, "notices"),
                                      _fam(spark, base_dir, "gw_alerts"))


def instrument_performance_job(spark, base_dir):
    """Per instrument and month: triggers, confirmations, errors and latency."""
    return followup.instrument_performance(_fam(spark, base_dir, "notices"),
                                           _fam(spark, base_dir, "circulars"))


def circular_measurements_job(spark, base_dir):
    """Redshift, duration, host, position and magnitudes from circular prose."""
    return text_mining.circular_measurements(_fam(spark, base_dir, "circulars"))


def circular_categories_job(spark, base_dir):
    """Category of each circular by ordered keyword rules."""
    return text_mining.circular_categories(_fam(spark, base_dir, "circulars"))


def image_catalog_job(spark, base_dir):
    """Image links in circular bodies with their format."""
    return text_mining.image_catalog(_fam(spark, base_dir, "circulars"))


def burst_catalog_job(spark, base_dir):
    """One catalogue row per gamma-ray burst name."""
    return bursts.burst_catalog(_fam(spark, base_dir, "notices"), _fam(spark, base_dir, "packets"),
                                _fam(spark, base_dir, "circulars"))


def burst_gw_coincidences_job(spark, base_dir):
    """Short bursts within seconds of likely neutron-star mergers."""
    return bursts.burst_gw_coincidences(burst_catalog_job(spark, base_dir),
                                        _fam(spark, base_dir, "gw_alerts"))


def multimessenger_events_job(spark, base_dir):
    """GW candidates with overlapping gamma-ray and neutrino notices."""
    return bursts.multimessenger_events(_fam(spark, base_dir, "gw_alerts"), _fam(spark, base_dir, "notices"))


def sky_crossmatch_job(spark, base_dir):
    """Catalogue sources overlapping neutrino error circles."""
    return crossmatch.sky_crossmatch(_fam(spark, base_dir, "notices"),
                                     inputs.table(spark, base_dir, "source_catalog"))


def catalog_enrichment_job(spark, base_dir):
    """Nearest catalogue source inside each event's best error circle."""
    notices = _fam(spark, base_dir, "notices")
    summary = gold.event_summary(_fam(spark, base_dir, "circulars"), _fam(spark, base_dir, "gw_alerts"),
                                 notices)
    return crossmatch.catalog_enrichment(summary, notices, inputs.table(spark, base_dir, "source_catalog"))


def skymap_credible_area_job(spark, base_dir):
    """Credible-region area and peak pixel of each sky map."""
    return skymaps.skymap_credible_area(inputs.table(spark, base_dir, "skymap_pixels"))


def narrative_retrieval_job(spark, base_dir):
    """Top five event vectors per request by cosine similarity."""
    return vectors.narrative_retrieval(inputs.table(spark, base_dir, "query_vectors"),
                                       inputs.table(spark, base_dir, "event_vectors"))


def similar_events_job(spark, base_dir):
    """Pairs of events under different names with near-identical vectors."""
    return vectors.similar_events(inputs.table(spark, base_dir, "event_vectors"))


def circular_category_model_job(spark, base_dir):
    """Categories predicted by a classifier trained on hand labels; its held-out accuracy is stored as well."""
    return category_model.circular_category_model(
        _fam(spark, base_dir, "circulars"), inputs.table(spark, base_dir, "circular_labels"),
        report_path=f"{new_workspace(spark, 'category-model')}/held_out_accuracy")


def unified_transients_job(spark, base_dir):
    """One row per physical transient, uniting notices that missions issued under different names."""
    return transients.unified_transients(_fam(spark, base_dir, "notices"), _fam(spark, base_dir, "circulars"))
