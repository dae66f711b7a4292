"""Named jobs over a folder of raw tables.

Each function takes (spark, base folder holding the raw tables) and returns a
lazy DataFrame with the published columns. Scheduled runs call these; each
one builds only the layers it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import discovery, explore, fit, health, history, ingest, lifecycle, marts, places, quality, skills, staging
from jobpulse.operators.lifecycle import CURRENT_COLUMNS
from jobpulse.plans.layers import Layers
from jobpulse.plans.materialize import cut_lineage


def _layers(spark: SparkSession, base: str, as_of=None) -> Layers:
    return Layers.load(spark, base, as_of=as_of)


def _shared(spark: SparkSession, base: str, layers: frozenset[str] = frozenset({"scored"}), as_of=None) -> Layers:
    """Layers with the named ones stored once, for jobs that read them from several branches."""
    return Layers.load(spark, base, as_of=as_of, shared=layers)


# ------------------------------------------------------------------ staging

def stage_postings(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).staged.drop("source_job_id")


def classify_work_mode(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    return staging.classify_work_mode(L.raw.ft_raw_postings, L.raw.az_raw_postings)


def classify_seniority(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    return staging.classify_seniority(L.raw.ft_raw_postings, L.raw.az_raw_postings)


def build_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).snapshots.select(
        "snapshot_id", "job_snapshot_id", "canonical_job_key", "source_job_key", "normalized_title",
        "company_key", "location_key", "is_seen_in_batch", "snapshot_loaded_at")


# ------------------------------------------------------------------ lifecycle

def scope_batches(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).scope_batches


def scope_latest_batch(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.scope_latest_batch(_layers(spark, base).scope_batches)


def posting_latest_version(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.posting_latest_version(_layers(spark, base).snapshots)


def posting_observation_stats(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.posting_observation_stats(_layers(spark, base).snapshots)


def posting_last_sighting(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.posting_last_sighting(_layers(spark, base).snapshots)


def posting_missing_since(spark: SparkSession, base: str) -> DataFrame:
    cur = _layers(spark, base).current
    return (cur.where(F.col("missing_since_batch_id").isNotNull())
            .select("source_job_key", "missing_since_batch_id", "missing_since_started_at"))


def derive_current_postings(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).current.select(*CURRENT_COLUMNS)


def payload_version_history(spark: SparkSession, base: str) -> DataFrame:
    return history.payload_version_history(_layers(spark, base).snapshots)


def posting_churn_by_batch(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    return history.posting_churn_by_batch(L.snapshots, L.raw.load_batches, L.current)


def active_postings_by_batch(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    return history.active_postings_by_batch(L.sightings, L.raw.load_batches, L.raw.api_requests)


# ------------------------------------------------------------------ scoring

def posting_skills(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).scored.select(
        "source_job_key", "detected_skills", "matched_candidate_skills", "missing_growth_skills",
        "detected_skills_count", "matched_candidate_skills_count", "missing_growth_skills_count")


def skill_matches(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    return skills.skill_matches(L.scored, L.raw.skill_dictionary)


def relevance_components(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return _layers(spark, base, as_of).scored.select(
        "source_job_key", "skill_match_score", "title_domain_score", "seniority_fit_score",
        "work_context_score", "recency_score", "data_quality_score")


def relevance_score(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return _layers(spark, base, as_of).scored.select("source_job_key", "hard_penalty_score", "relevance_score",
                                              "relevance_bucket")


def relevance_explanation(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).scored.select("source_job_key", "is_junior_friendly", "relevance_reason")


SCORED_COLUMNS = ["source_job_key", "source_name", "is_active", "company_name", "city", "job_url",
                  "seniority_level", "work_mode", "matched_candidate_skills", "missing_growth_skills",
                  "relevance_score", "relevance_bucket", "is_junior_friendly", "relevance_reason",
                  "first_seen_at", "last_seen_at"]


def score_postings(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).scored.select(*SCORED_COLUMNS)


def fit_role_signals(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).jobs.select("source_job_key", "is_strong_role", "is_adjacent_role",
                                            "is_low_role_fit", "has_wide_data_signal")


def fit_profile_signals(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).jobs.select("source_job_key", "has_junior_signal", "is_seniority_risk",
                                            "is_friendly_contract", "is_freelance_contract")


def fit_scores(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).jobs.select(
        "source_job_key", "role_fit_score", "skill_fit_score", "fit_seniority_score", "contract_fit_score",
        "location_fit_score", "growth_value_score", "negative_signal_penalty", "candidate_fit_score",
        "candidate_fit_band")


def application_priority(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).jobs.select("source_job_key", "is_stretch_opportunity", "is_learning_signal",
                                            "application_priority")


def fit_reasons(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).jobs.select("source_job_key", "positive_reason_codes", "negative_reason_codes")


def fit_reason_text(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).jobs.select("source_job_key", "candidate_fit_reason")


JOBS_COLUMNS = ["source_job_key", "source_name", "company_name", "city", "relevance_score", "candidate_fit_score",
                "candidate_fit_band", "application_priority", "is_stretch_opportunity", "is_learning_signal",
                "required_skills_count", "matched_skills_count", "positive_reason_codes", "negative_reason_codes",
                "candidate_fit_reason", "last_seen_at", "published_at"]


def build_relevant_jobs(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).jobs.select(*JOBS_COLUMNS)


def relevant_jobs_flat(spark: SparkSession, base: str) -> DataFrame:
    return fit.relevant_jobs_flat(_layers(spark, base).jobs).select(
        "source_job_key", *fit.FLAT_ARRAYS, "candidate_fit_score")


def fit_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return fit.fit_breakdown(_layers(spark, base).jobs)


# ------------------------------------------------------------------ marts

def _mart(L: Layers, name: str) -> DataFrame:
    if name == "skill_demand":
        return marts.skill_demand(L.scored, L.raw.skill_dictionary)
    if name == "location_demand":
        return marts.location_demand(L.scored)
    if name == "company_demand":
        return marts.company_demand(L.scored)
    if name == "missing_skills":
        return marts.missing_skills(L.jobs)
    raise ValueError(name)


def market_overview(spark: SparkSession, base: str) -> DataFrame:
    return marts.market_overview(_layers(spark, base).scored)


def skill_demand(spark: SparkSession, base: str) -> DataFrame:
    return _mart(_layers(spark, base), "skill_demand")


def location_demand(spark: SparkSession, base: str) -> DataFrame:
    return _mart(_layers(spark, base), "location_demand")


def company_demand(spark: SparkSession, base: str) -> DataFrame:
    return _mart(_layers(spark, base), "company_demand")


def missing_skills(spark: SparkSession, base: str) -> DataFrame:
    return _mart(_layers(spark, base), "missing_skills")


def location_activity(spark: SparkSession, base: str) -> DataFrame:
    return marts.location_activity(_mart(_layers(spark, base), "location_demand"))


def company_activity(spark: SparkSession, base: str) -> DataFrame:
    return marts.company_activity(_mart(_layers(spark, base), "company_demand"))


def _top_lists(L: Layers) -> DataFrame:
    return marts.top_lists(_mart(L, "skill_demand"), _mart(L, "missing_skills"), _mart(L, "location_demand"),
                           _mart(L, "company_demand"))


def top_lists(spark: SparkSession, base: str) -> DataFrame:
    return _top_lists(_shared(spark, base))


def _weekly(L: Layers) -> DataFrame:
    return marts.weekly_summary(marts.market_overview(L.scored), _top_lists(L), L.as_of)


def weekly_summary(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return _weekly(_shared(spark, base, as_of=as_of))


def latest_weekly_summary(spark: SparkSession, base: str) -> DataFrame:
    return explore.latest_weekly_summary(_weekly(_shared(spark, base)))


def overview_kpis(spark: SparkSession, base: str) -> DataFrame:
    return explore.overview_kpis(marts.market_overview(_layers(spark, base).scored))


def best_matches(spark: SparkSession, base: str) -> DataFrame:
    return explore.best_matches(_layers(spark, base).jobs)


def junior_opportunities(spark: SparkSession, base: str) -> DataFrame:
    return explore.junior_opportunities(_layers(spark, base).jobs)


def top_skills(spark: SparkSession, base: str) -> DataFrame:
    return explore.top_skills(_mart(_layers(spark, base), "skill_demand"))


def ranked_missing_skills(spark: SparkSession, base: str) -> DataFrame:
    return explore.ranked_missing_skills(_mart(_layers(spark, base), "missing_skills"))


def ranked_locations(spark: SparkSession, base: str) -> DataFrame:
    return explore.ranked_locations(_mart(_layers(spark, base), "location_demand"))


def ranked_companies(spark: SparkSession, base: str) -> DataFrame:
    return explore.ranked_companies(_mart(_layers(spark, base), "company_demand"))


def approx_distinct_companies_by_location(spark: SparkSession, base: str) -> DataFrame:
    return explore.approx_distinct_companies_by_location(_layers(spark, base).scored)


# ------------------------------------------------------------------ market analysis


# ------------------------------------------------------------------ dashboard filters

def sort_jobs(spark: SparkSession, base: str, mode: str = "fit") -> DataFrame:
    return explore.sort_jobs(_layers(spark, base).jobs, mode)


def top_n_by_metric(spark: SparkSession, base: str, mart: str = "skill_demand",
                    metric: str = "matching_job_count", n: int = 10) -> DataFrame:
    L = _layers(spark, base)
    return explore.top_n_by_metric(_mart(L, mart), explore.MART_LABELS[mart], metric, n)


def job_facet_filter(spark: SparkSession, base: str, facets: dict | None = None, min_score: float = 0,
                     junior_only: bool = False) -> DataFrame:
    jobs = _layers(spark, base).jobs
    return explore.job_facet_filter(jobs, facets, min_score, junior_only).select(
        "source_job_key", "application_priority", "candidate_fit_band", "city", "candidate_fit_score",
        "relevance_score")


def job_skill_search(spark: SparkSession, base: str, needle: str = "") -> DataFrame:
    return explore.job_skill_search(_layers(spark, base).jobs, needle)


def company_filter(spark: SparkSession, base: str, pattern: str = "", min_avg: float = 0) -> DataFrame:
    return explore.company_filter(_mart(_layers(spark, base), "company_demand"), pattern, min_avg)


def mart_facet_filter(spark: SparkSession, base: str, mart: str = "skill_demand", column: str = "skill_category",
                      values: list[str] | None = None) -> DataFrame:
    L = _layers(spark, base)
    return explore.mart_facet_filter(_mart(L, mart), explore.MART_LABELS[mart], column, values)


def enum_labels(spark: SparkSession, base: str) -> DataFrame:
    return explore.enum_labels(_layers(spark, base).jobs)


def shortlist_metrics(spark: SparkSession, base: str, facets: dict | None = None, min_score: float = 0,
                      junior_only: bool = False) -> DataFrame:
    jobs = _layers(spark, base).jobs
    return explore.shortlist_metrics(explore.job_facet_filter(jobs, facets, min_score, junior_only))


def facet_values(spark: SparkSession, base: str, column: str = "city", preferred: list[str] | None = None,
                 facets: dict | None = None) -> DataFrame:
    return explore.facet_values(_layers(spark, base).jobs, column, preferred, facets)


def location_total(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    return explore.location_total(_mart(_layers(spark, base), "location_demand"), names)


# ------------------------------------------------------------------ health

def latest_successful_batch(spark: SparkSession, base: str) -> DataFrame:
    return health.latest_successful_batch(_layers(spark, base).raw.load_batches)


def last_failure_per_feed(spark: SparkSession, base: str) -> DataFrame:
    return health.last_failure_per_feed(_layers(spark, base).raw.load_batches)


def batch_history(spark: SparkSession, base: str) -> DataFrame:
    return health.batch_history(_layers(spark, base).raw.load_batches)


def layer_counts(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base).without_texts()
    return health.layer_counts(L.current, L.snapshots)


def _freshness(L: Layers, current: DataFrame | None = None) -> DataFrame:
    return health.data_freshness(L.raw.load_batches, L.raw.api_requests, L.current if current is None else current, L.snapshots)


def data_freshness(spark: SparkSession, base: str) -> DataFrame:
    return _freshness(_layers(spark, base).without_texts())


def _feed_health(L: Layers) -> DataFrame:
    b = L.raw.load_batches
    return health.feed_health(_freshness(L), health.batch_history(b), health.last_failure_per_feed(b), L.as_of)


def feed_health(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return _feed_health(_layers(spark, base, as_of).without_texts())


def freshness_by_source(spark: SparkSession, base: str) -> DataFrame:
    return explore.freshness_by_source(_freshness(_layers(spark, base).without_texts()))


def freshness_totals(spark: SparkSession, base: str) -> DataFrame:
    return explore.freshness_totals(_freshness(_layers(spark, base).without_texts()))


def request_failures_by_scope(spark: SparkSession, base: str) -> DataFrame:
    return explore.request_failures_by_scope(_layers(spark, base).raw.api_requests)


def approx_request_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return explore.approx_request_latency_percentiles(_layers(spark, base).raw.api_requests)


def search_scope_coverage(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    return explore.search_scope_coverage(L.raw.api_requests, L.scope_batches, L.snapshots, L.current)


# ------------------------------------------------------------------ ingestion

def ingest_landed_pages(spark: SparkSession, base: str) -> DataFrame:
    return ingest.landed_records(_layers(spark, base).raw.landed_pages).drop("raw_payload_json")


def build_request_manifest(spark: SparkSession, base: str) -> DataFrame:
    return ingest.build_request_manifest(_layers(spark, base).raw.search_configs)


def expand_search_grid(spark: SparkSession, base: str) -> DataFrame:
    return ingest.expand_search_grid(_layers(spark, base).raw.search_configs)


def close_load_batches(spark: SparkSession, base: str) -> DataFrame:
    r = _layers(spark, base).raw
    return ingest.close_load_batches(r.load_batches, r.api_requests, r.ft_raw_postings, r.az_raw_postings)


def scope_key_audit(spark: SparkSession, base: str) -> DataFrame:
    return ingest.scope_key_audit(_layers(spark, base).raw.api_requests)


def request_paging_ranges(spark: SparkSession, base: str) -> DataFrame:
    return ingest.request_paging_ranges(_layers(spark, base).raw.api_requests)


def redact_request_headers(spark: SparkSession, base: str) -> DataFrame:
    return ingest.redact_request_headers(_layers(spark, base).raw.api_requests)


def payload_hash_audit(spark: SparkSession, base: str) -> DataFrame:
    r = _layers(spark, base).raw
    return ingest.payload_hash_audit(r.ft_raw_postings, r.az_raw_postings)


def quarantine_bad_raw_rows(spark: SparkSession, base: str) -> DataFrame:
    r = _layers(spark, base).raw
    return ingest.quarantine_bad_raw_rows(r.ft_raw_postings, r.az_raw_postings)


# ------------------------------------------------------------------ quality checks

def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    r = L.raw
    return quality.check_not_null(r.load_batches, r.api_requests, r.ft_raw_postings, r.az_raw_postings,
                                  L.snapshots, L.current)


def check_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    r = L.raw
    return quality.check_unique_keys(r.load_batches, r.api_requests, r.ft_raw_postings, r.az_raw_postings, L.current)


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    r = L.raw
    return quality.check_accepted_values(r.load_batches, r.api_requests, r.ft_raw_postings, r.az_raw_postings,
                                         L.staged)


def check_relationships(spark: SparkSession, base: str) -> DataFrame:
    r = _layers(spark, base).raw
    return quality.check_relationships(r.load_batches, r.api_requests, r.ft_raw_postings, r.az_raw_postings,
                                       r.landed_pages)


def check_raw_constraints(spark: SparkSession, base: str) -> DataFrame:
    r = _layers(spark, base).raw
    return quality.check_raw_constraints(r.load_batches, r.api_requests, r.ft_raw_postings, r.az_raw_postings)


def check_source_keys(spark: SparkSession, base: str) -> DataFrame:
    r = _layers(spark, base).raw
    return quality.check_source_keys(r.ft_raw_postings, r.az_raw_postings)


def check_latest_batch_loaded(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_latest_batch_loaded(_layers(spark, base).raw.load_batches)


def check_staging_lineage(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    return quality.check_staging_lineage(L.staged, L.raw.ft_raw_postings, L.raw.az_raw_postings)


def check_snapshot_lineage(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    return quality.check_snapshot_lineage(L.snapshots, L.staged)


def check_seen_order(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_seen_order(_layers(spark, base).current)


def check_no_stale_active(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    return quality.check_no_stale_active(L.scored, lifecycle.scope_latest_batch(L.scope_batches))


def check_relevance_ranges(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_relevance_ranges(_layers(spark, base).scored)


def check_fit_contract(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_fit_contract(_layers(spark, base).jobs)


def check_demand_bounds(spark: SparkSession, base: str) -> DataFrame:
    L = _shared(spark, base)
    return quality.check_demand_bounds(_mart(L, "skill_demand"), _mart(L, "location_demand"),
                                       _mart(L, "company_demand"), _mart(L, "missing_skills"))


def check_summary_counts(spark: SparkSession, base: str) -> DataFrame:
    L = _shared(spark, base)
    # The stored scored postings are the current ones, which needn't be built again to be counted.
    return quality.check_summary_counts(marts.market_overview(L.scored), _freshness(L, L.scored), _weekly(L))


def check_weekly_reconciles(spark: SparkSession, base: str) -> DataFrame:
    L = _shared(spark, base)
    return quality.check_weekly_reconciles(_weekly(L), marts.market_overview(L.scored))


# ------------------------------------------------------------------ gate and daily job

def quality_gate(spark: SparkSession, base: str) -> DataFrame:
    from jobpulse.plans.gate import quality_gate as gate
    return gate(_shared(spark, base, frozenset({"staged", "current", "scored"})))


def full_refresh(spark: SparkSession, base: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    import uuid

    from jobpulse.plans.refresh import full_refresh as run
    from jobpulse.session import checkpoint_root
    from jobpulse.sources.tables import RawTables
    out = out_dir or f"{checkpoint_root(spark)}/published-{uuid.uuid4().hex}"
    return run(spark, RawTables.load(spark, base), out, as_of)


def posting_lifetimes(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return history.posting_lifetimes(_layers(spark, base, as_of).current, as_of)


def suggest_new_skills(spark: SparkSession, base: str) -> DataFrame:
    L = _layers(spark, base)
    return discovery.suggest_new_skills(L.scored, L.skills)


def resolve_locations(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Where each current posting is; open postings per place are published under `out_dir`."""
    import uuid

    from jobpulse.session import checkpoint_root
    L = _shared(spark, base, frozenset({"current"}))
    resolved = cut_lineage(places.resolve_locations(L.current, L.raw.az_raw_postings), "resolved-locations")
    places.place_demand(L.current, resolved).write.parquet(f"{(out_dir or checkpoint_root(spark)).rstrip('/')}/place_demand-{uuid.uuid4().hex}")
    return resolved
