"""The quality gate: every data-quality check over one build, as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.operators import health, lifecycle, marts, quality
from jobpulse.plans.layers import Layers


def published_marts(L: Layers) -> dict[str, DataFrame]:
    """The marts of one build, keyed by their published names."""
    skills = marts.skill_demand(L.scored, L.raw.skill_dictionary)
    missing = marts.missing_skills(L.jobs)
    locations = marts.location_demand(L.scored)
    companies = marts.company_demand(L.scored)
    overview = marts.market_overview(L.scored)
    tops = marts.top_lists(skills, missing, locations, companies)
    b = L.raw.load_batches
    freshness = health.data_freshness(b, L.raw.api_requests, L.current, L.snapshots)
    return {
        "market_overview": overview,
        "skill_demand": skills,
        "missing_skills": missing,
        "location_demand": locations,
        "location_activity": marts.location_activity(locations),
        "company_demand": companies,
        "company_activity": marts.company_activity(companies),
        "data_freshness": freshness,
        "feed_health": health.feed_health(freshness, health.batch_history(b), health.last_failure_per_feed(b), L.as_of),
        "weekly_summary": marts.weekly_summary(overview, tops, L.as_of),
    }


def other_checks(L: Layers, m: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every check by name, without the rules for single raw rows, which are checked together."""
    m = m or published_marts(L)
    r = L.raw
    return {
        "check_not_null": quality.check_not_null(r.load_batches, r.api_requests, None, None, L.snapshots, L.current),
        "check_unique_keys": quality.check_unique_keys(r.load_batches, r.api_requests, r.ft_raw_postings,
                                                       r.az_raw_postings, L.current),
        "check_accepted_values": quality.check_accepted_values(r.load_batches, r.api_requests, None, None, L.staged),
        "check_relationships": quality.check_relationships(r.load_batches, r.api_requests, r.ft_raw_postings,
                                                           r.az_raw_postings, r.landed_pages),
        "check_raw_constraints": quality.check_raw_constraints(r.load_batches, r.api_requests, None, None),
        "check_source_keys": quality.check_source_keys(r.ft_raw_postings, r.az_raw_postings),
        "check_latest_batch_loaded": quality.check_latest_batch_loaded(r.load_batches),
        "check_staging_lineage": quality.check_staging_lineage(L.staged, r.ft_raw_postings, r.az_raw_postings),
        "check_snapshot_lineage": quality.check_snapshot_lineage(L.snapshots, L.staged),
        "check_seen_order": quality.check_seen_order(L.current),
        "check_no_stale_active": quality.check_no_stale_active(L.scored, lifecycle.scope_latest_batch(L.scope_batches)),
        "check_relevance_ranges": quality.check_relevance_ranges(L.scored),
        "check_fit_contract": quality.check_fit_contract(L.jobs),
        "check_demand_bounds": quality.check_demand_bounds(m["skill_demand"], m["location_demand"],
                                                           m["company_demand"], m["missing_skills"]),
        "check_summary_counts": quality.check_summary_counts(m["market_overview"], m["data_freshness"],
                                                             m["weekly_summary"]),
        "check_weekly_reconciles": quality.check_weekly_reconciles(m["weekly_summary"], m["market_overview"]),
    }


def quality_gate(L: Layers, m: dict[str, DataFrame] | None = None) -> DataFrame:
    """All violations of all checks, labelled by check; the gate passes when it is empty."""
    frames = [df.select(F.lit(name).alias("check_name"), "table_name", "row_key", "detail")
              for name, df in other_checks(L, m).items()]
    return quality.union_all([*frames, quality.raw_row_checks(L.raw.ft_raw_postings, L.raw.az_raw_postings)])
