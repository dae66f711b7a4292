"""Each check passes a clean row and reports the row that breaks its rule."""

import datetime as dt

import pytest

from jobpulse.operators import quality as Q


def frame(spark, *rows):
    """Rows as dicts, each later one with only what differs from the first."""
    full = [{**rows[0], **r} for r in rows]
    kinds = {int: "long", float: "double", str: "string", bool: "boolean", dt.datetime: "timestamp"}
    return spark.createDataFrame([tuple(r.values()) for r in full], ", ".join(f"{k} {kinds[type(v)]}" for k, v in rows[0].items()))


def faults(df):
    return {(r.row_key, r.detail) for r in df.collect()}


def test_lineage(spark):
    row = {"raw_job_posting_id": "1", "batch_id": "b", "request_id": "r", "source_job_key": "k", "snapshot_id": "1"}
    other = {"raw_job_posting_id": "2", "snapshot_id": "2"}
    one, two = frame(spark, row), frame(spark, row, other)
    moved = frame(spark, row, {"batch_id": "c", "snapshot_id": "3"})
    assert faults(Q.check_staging_lineage(two, one, two)) == set() == faults(Q.check_snapshot_lineage(two, two))
    assert faults(Q.check_staging_lineage(two, one, one)) == {("2", None)}
    assert faults(Q.check_snapshot_lineage(two, one)) == {("2", None)}
    assert faults(Q.check_snapshot_lineage(moved, one)) == {("3", None)}


def test_seen_order(spark):
    day = lambda d: dt.datetime(2026, 6, d)
    current = frame(spark, {"source_job_key": "ok", "first_seen_at": day(1), "last_seen_at": day(1)},
                    {"source_job_key": "back", "first_seen_at": day(2)}, {"source_job_key": "never", "last_seen_at": None})
    assert faults(Q.check_seen_order(current)) == {("back", "reversed"), ("never", "missing")}


def test_stale_active(spark):
    scored = frame(spark, {"source_job_key": "ok", "source_name": "f", "latest_search_scope_key": "s", "latest_batch_id": "new", "is_active": True},
                   {"source_job_key": "stale", "latest_batch_id": "old"},
                   {"source_job_key": "closed", "latest_batch_id": "old", "is_active": False},
                   {"source_job_key": "other scope", "latest_batch_id": "old", "latest_search_scope_key": "t"})
    latest = frame(spark, {"source_name": "f", "search_scope_key": "s", "latest_batch_id": "new"})
    assert faults(Q.check_no_stale_active(scored, latest)) == {("stale", "new")}


def test_relevance_ranges(spark):
    ok = {"source_job_key": "ok", "relevance_score": 100, **dict.fromkeys(Q.RELEVANCE_COMPONENTS + ["hard_penalty_score"] + Q.SKILL_COUNTS, 0)}
    scored = frame(spark, ok, {"source_job_key": "high", "relevance_score": 101}, {"source_job_key": "low", "recency_score": -1})
    assert faults(Q.check_relevance_ranges(scored)) == {("high", "relevance_score"), ("low", "recency_score")}


def test_fit_contract(spark):
    ok = {"source_job_key": "ok", **{c: most for c, most in Q.FIT_BOUNDS}, "candidate_fit_band": Q.R.FIT_BAND_VALUES[0],
          "application_priority": Q.R.PRIORITIES[0], "candidate_fit_reason": "because"}
    jobs = frame(spark, ok, {"source_job_key": "a", "role_fit_score": 26}, {"source_job_key": "b", "candidate_fit_band": "great"},
                 {"source_job_key": "c", "application_priority": None}, {"source_job_key": "d", "candidate_fit_reason": " "})
    assert faults(Q.check_fit_contract(jobs)) == {("a", "role_fit_score"), ("b", "candidate_fit_band"),
                                                  ("c", "application_priority"), ("d", "candidate_fit_reason")}


def test_demand_bounds(spark):
    skills = frame(spark, {"skill_name": "ok", "matching_job_count": 1, "total_job_count": 1, "share_of_jobs": 1.0},
                   {"skill_name": "more", "matching_job_count": 2})
    places = frame(spark, {"location_name": "ok", "job_count": 1, "distinct_companies": 1, "junior_friendly_job_count": 1, "share_of_jobs": 0.5},
                   {"location_name": "share", "share_of_jobs": 1.5})
    firms = frame(spark, {"company_name": "ok", "job_count": 1, "distinct_locations": 1, "relevant_job_count": 1, "junior_friendly_job_count": 1},
                  {"company_name": "part", "relevant_job_count": 2})
    missing = frame(spark, {"skill_name": "ok", "job_count": 1, "share_of_relevant_jobs": 0.0}, {"skill_name": "minus", "job_count": -1})
    assert faults(Q.check_demand_bounds(skills, places, firms, missing)) == {
        ("more", "matching_job_count"), ("share", "share_of_jobs"), ("part", "relevant_job_count"), ("minus", "job_count")}


@pytest.mark.parametrize("closed,active,expected", [(4, 6, None), (5, 6, "does_not_add_up"), (0, 11, "active_exceeds_total")])
def test_weekly_totals(spark, closed, active, expected):
    weekly = frame(spark, {"week_start_date": "2026-06-29", "total_active_jobs": active, "closed_or_missing_jobs": closed})
    found = faults(Q.check_weekly_reconciles(weekly, frame(spark, {"total_current_job_postings": 10})))
    assert found == ({("2026-06-29", expected)} if expected else set())


def test_summary_counts(spark):
    overview = frame(spark, {"overview_key": "ok", **dict.fromkeys(Q.OVERVIEW_COUNTS, 0)}, {"overview_key": "o", "active_job_count": -1})
    fresh = frame(spark, {"source_name": "ok", **dict.fromkeys(Q.FRESHNESS_COUNTS, 0)}, {"source_name": "f", "current_job_count": -1})
    weekly = frame(spark, {"week_start_date": "ok", **dict.fromkeys(Q.WEEKLY_COUNTS, 0)}, {"week_start_date": "w", "new_jobs": -1})
    assert faults(Q.check_summary_counts(overview, fresh, weekly)) == {("o", "active_job_count"), ("f", "current_job_count"), ("w", "new_jobs")}


def test_rules_for_raw_rows_checked_together_equal_each_check(spark, sf001):
    feeds = [spark.read.parquet(f"{sf001}/{feed}_raw_postings.parquet") for feed in ("ft", "az")]
    bad = feeds[0].limit(3).selectExpr("* except (source_name, payload_hash, raw_payload_json)", "'elsewhere' as source_name", "'[1]' as raw_payload_json", "cast(null as string) as payload_hash").select(*feeds[0].columns)
    feeds[0] = feeds[0].unionByName(bad)
    batches, requests = (spark.read.parquet(f"{sf001}/{t}.parquet").limit(0) for t in ("load_batches", "api_requests"))
    staged = spark.createDataFrame([], "raw_job_posting_id string, work_mode string, seniority_level string")
    each = {"check_not_null": Q.check_not_null(batches, requests, *feeds), "check_accepted_values": Q.check_accepted_values(batches, requests, *feeds, staged),
            "check_raw_constraints": Q.check_raw_constraints(batches, requests, *feeds)}
    want = sorted((name, *r) for name, rows in each.items() for r in rows.collect())
    assert sorted(map(tuple, Q.raw_row_checks(*feeds).collect())) == want and {w[0] for w in want} == set(each)
