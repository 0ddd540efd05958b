"""Physical-plan guards: no pair explosions, and scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from cinerank.plans import accounts, catalog, corpus, forms, recommend, titles

CHEAP_JOBS = [
    accounts.register_accounts, accounts.apply_status_changes, accounts.account_access_check,
    accounts.account_page_json, accounts.sample_items_to_rate, accounts.rating_form_preparation,
    catalog.item_details, catalog.catalog_page_json, catalog.apply_catalog_edits,
    catalog.catalog_listing_mismatch, catalog.shown_result_counts, corpus.baseline_rmse,
    corpus.cold_start_report, corpus.validate_rating_corpus, corpus.duplicate_rating_pairs,
    corpus.item_rating_summary, forms.apply_rating_forms, forms.latest_form_per_user,
    recommend.unseen_candidate_counts, titles.attach_titles,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", CHEAP_JOBS, ids=[j.__name__ for j in CHEAP_JOBS])
def test_no_cartesian_or_nested_loop_join(spark, base, job):
    plan = _plan(job(spark, base))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_are_pruned_and_filtered(spark, base):
    stats = corpus.rating_stats(spark, base)
    plan = _plan(stats)
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan
    access = _plan(accounts.account_access_check(spark, base))
    assert "attempted_at" not in access
    assert "PushedFilters: [IsNotNull(username)]" in access
    training = _plan(corpus.known_ratings(spark, base))
    assert "IsNotNull(rating)" in training and "IsNotNull(ts)" in training


def test_baseline_is_one_pass_over_the_corpus(spark, base):
    plan = _plan(corpus.baseline_rmse(spark, base))
    assert plan.count("user_ratings.parquet") == 1


def test_scorer_plan_is_a_cogroup_without_pairs(spark):
    from cinerank.operators.scoring import top_k_unseen
    uf = spark.createDataFrame([(u, [1.0, 0.5]) for u in range(1, 40)],
                               "id bigint, features array<double>")
    itf = spark.createDataFrame([(i, [0.5, 1.0]) for i in range(1, 60)],
                                "id bigint, features array<double>")
    users = spark.createDataFrame([(u,) for u in range(1, 40)], "user_id bigint")
    items = spark.createDataFrame([(i,) for i in range(1, 60)], "item_id bigint")
    seen = spark.createDataFrame([(1, 2), (3, 4)], "user_id bigint, item_id bigint")
    plan = _plan(top_k_unseen(uf, itf, users, items, seen, k=3, item_block_size=20))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
