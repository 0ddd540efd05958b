"""Every library job with a SQL statement of its result agrees with DuckDB on the same tables.

Runs on sf0.01 and on the small tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cinerank.plans import accounts, catalog, corpus, exports, forms, recommend, titles
from conftest import assert_same_rows

CASES = [
    (accounts.register_accounts, accounts.REGISTER_ACCOUNTS_SQL),
    (accounts.apply_status_changes, accounts.APPLY_STATUS_CHANGES_SQL),
    (accounts.account_access_check, accounts.ACCOUNT_ACCESS_CHECK_SQL),
    (accounts.access_at_sign_in, accounts.ACCESS_AT_SIGN_IN_SQL),
    (accounts.user_profiles, accounts.USER_PROFILES_SQL),
    (accounts.masked_accounts, accounts.MASKED_ACCOUNTS_SQL),
    (accounts.account_pages, accounts.ACCOUNT_PAGES_SQL),
    (accounts.account_page_json, accounts.ACCOUNT_PAGE_JSON_SQL),
    (accounts.sample_items_to_rate, accounts.SAMPLE_ITEMS_TO_RATE_SQL),
    (accounts.rating_form_preparation, accounts.RATING_FORM_PREPARATION_SQL),
    (catalog.recent_listings, catalog.RECENT_LISTINGS_SQL),
    (catalog.new_arrivals_feed, catalog.NEW_ARRIVALS_FEED_SQL),
    (catalog.item_details, catalog.ITEM_DETAILS_SQL),
    (catalog.personal_new_arrivals, catalog.PERSONAL_NEW_ARRIVALS_SQL),
    (catalog.catalog_pages, catalog.CATALOG_PAGES_SQL),
    (catalog.catalog_page_json, catalog.CATALOG_PAGE_JSON_SQL),
    (catalog.rating_pool, catalog.RATING_POOL_SQL),
    (catalog.catalog_listing_mismatch, catalog.CATALOG_LISTING_MISMATCH_SQL),
    (catalog.table_totals, catalog.TABLE_TOTALS_SQL),
    (catalog.assign_item_ids, catalog.ASSIGN_ITEM_IDS_SQL),
    (catalog.apply_catalog_edits, catalog.APPLY_CATALOG_EDITS_SQL),
    (catalog.enrich_recommendations, catalog.ENRICH_RECOMMENDATIONS_SQL),
    (catalog.shown_result_counts, catalog.SHOWN_RESULT_COUNTS_SQL),
    (catalog.match_catalog_titles, catalog.MATCH_CATALOG_TITLES_SQL),
    (catalog.recommendation_coverage, catalog.RECOMMENDATION_COVERAGE_SQL),
    (corpus.training_set, corpus.TRAINING_SET_SQL),
    (corpus.known_ratings, corpus.KNOWN_RATINGS_SQL),
    (corpus.split_sizes, corpus.SPLIT_SIZES_SQL),
    (corpus.positive_personal_ratings, corpus.POSITIVE_PERSONAL_RATINGS_SQL),
    (corpus.rating_stats, corpus.RATING_STATS_SQL),
    (corpus.global_mean_rating, corpus.GLOBAL_MEAN_RATING_SQL),
    (corpus.baseline_rmse, corpus.BASELINE_RMSE_SQL),
    (corpus.cold_start_report, corpus.COLD_START_REPORT_SQL),
    (corpus.validate_rating_corpus, corpus.VALIDATE_RATING_CORPUS_SQL),
    (corpus.duplicate_rating_pairs, corpus.DUPLICATE_RATING_PAIRS_SQL),
    (corpus.account_corpus_overlap, corpus.ACCOUNT_CORPUS_OVERLAP_SQL),
    (corpus.users_without_positive_ratings, corpus.USERS_WITHOUT_POSITIVE_RATINGS_SQL),
    (exports.format_rating_lines, exports.FORMAT_RATING_LINES_SQL),
    (exports.export_recommendation_lines, exports.EXPORT_RECOMMENDATION_LINES_SQL),
    (forms.explode_rating_forms, forms.EXPLODE_RATING_FORMS_SQL),
    (forms.latest_form_per_user, forms.LATEST_FORM_PER_USER_SQL),
    (forms.apply_rating_forms, forms.APPLY_RATING_FORMS_SQL),
    (forms.rating_stamps, forms.RATING_STAMPS_SQL),
    (forms.rows_for_users, forms.ROWS_FOR_USERS_SQL),
    (forms.delete_user_ratings, forms.DELETE_USER_RATINGS_SQL),
    (forms.delete_user_recommendations, forms.DELETE_USER_RECOMMENDATIONS_SQL),
    (recommend.unseen_candidate_counts, recommend.UNSEEN_CANDIDATE_COUNTS_SQL),
    (recommend.similar_items, recommend.SIMILAR_ITEMS_SQL),
    (titles.parse_title_lines, titles.PARSED_TITLES_SQL),
    (titles.unique_titles, titles.UNIQUE_TITLES_SQL),
    (titles.attach_titles, titles.ATTACH_TITLES_SQL),
    (titles.quarantined_title_lines, titles.QUARANTINED_TITLE_LINES_SQL),
    (forms.rejected_rating_forms, forms.REJECTED_RATING_FORMS_SQL),
    (corpus.item_rating_summary, corpus.ITEM_RATING_SUMMARY_SQL),
    (corpus.rating_activity_by_month, corpus.RATING_ACTIVITY_BY_MONTH_SQL),
    (corpus.top_rated_items, corpus.TOP_RATED_ITEMS_SQL),
    (corpus.rater_activity_profile, corpus.RATER_ACTIVITY_PROFILE_SQL),
    (corpus.genre_rating_summary, corpus.GENRE_RATING_SUMMARY_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, base), sql, base)


def test_approximate_counts_within_five_percent(spark, base):
    exact = corpus.rating_stats(spark, base).first()
    approx = corpus.rating_stats_approx(spark, base).first()
    assert approx["n_ratings"] == exact["n_ratings"]
    assert abs(approx["approx_users"] - exact["n_users"]) <= 0.05 * exact["n_users"]
    assert abs(approx["approx_items"] - exact["n_items"]) <= 0.05 * exact["n_items"]
