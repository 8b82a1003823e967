"""Summary-based reports against their reference SQL on the stored tables."""

from __future__ import annotations

import os

import pytest

from campaign_lens.operators import  pricing, reports, summary
from campaign_lens.plans import reporting
from table_comparison import assert_same_rows, data_root, duck_over

FOLDERS = ("sf0.01", "odd")

REPORT_RUNS = {
    "overview_kpis": reporting.overview_kpis_report,
    "offer_metrics": reporting.offer_metrics_report,
    "daily_trend": reporting.daily_trend_report,
    "entity_daily_trend": reporting.entity_daily_trend_report,
    "publishers_summary": reporting.publishers_summary_report,
    "publisher_offer_matrix": reporting.publisher_offer_matrix_report,
    "pair_detail": reporting.pair_detail_report,
    "operations_recommendations": reporting.operations_recommendations_report,
    "leaderboards": reporting.leaderboards_report,
    "leaderboard_concentration": reporting.leaderboard_concentration_report,
    "top_n_dimension": reporting.top_offers_report,
    "offers_summary": reporting.offers_summary_report,
    "offers_summary_kpis": reporting.offers_summary_kpis_report,
    "publisher_activity": reporting.publisher_activity_report,
    "publisher_offer_detail": reporting.publisher_offer_detail_report,
    "top_n_with_others": reporting.top_partners_with_others_report,
}


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = os.path.join(data_root(), request.param)
    return root, duck_over(root)


def test_daily_summary_matches_sql(spark, folder):
    root, duck = folder
    assert_same_rows(reporting.daily_summary_rebuild(spark, root), duck, summary.DAILY_SUMMARY_SQL)


def test_enriched_summary_matches_sql(spark, folder):
    root, duck = folder
    assert_same_rows(reporting.enriched_summary_table(spark, root), duck, pricing.ENRICHED_SUMMARY_SQL)


def test_eligible_offers_match_sql(spark, folder):
    root, duck = folder
    assert_same_rows(reporting.eligible_offer_flags(spark, root), duck, pricing.ELIGIBLE_OFFERS_SQL)


def test_offer_name_ids_match_sql(spark, folder):
    root, duck = folder
    assert_same_rows(reporting.offer_name_ids(spark, root), duck, pricing.OFFER_NAME_TO_ID_SQL)


@pytest.mark.parametrize("name", sorted(REPORT_RUNS))
def test_report_matches_sql(spark, folder, name):
    root, duck = folder
    assert_same_rows(REPORT_RUNS[name](spark, root), duck, reports.REFERENCE_SQL[name])
