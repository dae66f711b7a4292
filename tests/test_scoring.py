import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobpulse import queries as Q
from jobpulse.functions.text import needed_words
from jobpulse.operators import fit, relevance
from jobpulse.operators.skills import load_skills
from jobpulse.sources.tables import read_table

AS_OF = dt.datetime(2026, 6, 30, 12, 0, tzinfo=dt.timezone.utc)
COLS = ("source_job_key string, source_name string, is_active boolean, job_title string, normalized_title string, "
        "description_text string, seniority_level string, work_mode string, published_at timestamp, "
        "first_seen_at timestamp, last_seen_at timestamp, company_name string, city string, region string, "
        "country string, location_raw string, source_url string, contract_type string")


def posting(key, title="Data Engineer", desc="", level="unknown", mode="unknown", published=None, company="Acme",
            city="Lyon", url="https://example.invalid/1", contract=None, seen=None, active=True):
    seen = seen or dt.datetime(2026, 6, 29)
    return (key, "adzuna", active, title, (title or "").lower(), desc, level, mode, published, seen, seen, company,
            city, None, "France", city, url, contract)


def score(spark, sf001, rows):
    skills = load_skills(read_table(spark, sf001, "skill_dictionary"))
    df = spark.createDataFrame(rows, COLS)
    return {r.source_job_key: r for r in relevance.score_postings(df, skills, AS_OF).collect()}, df, skills


def test_skill_tokens(spark, sf001):
    rows = [posting("a", desc="NoSQL stores"), posting("b", desc="t_sql and T-SQL"), posting("c", desc="Power  BI dwh"),
            posting("d", desc="amazon web services, data-warehouse, google cloud, big query"),
            posting("e", title="Pythonista", desc="sparkling")]
    got, _, _ = score(spark, sf001, rows)
    assert got["a"].detected_skills == []
    assert got["b"].detected_skills == ["sql"]
    assert got["c"].detected_skills == ["data warehouse", "power_bi"]
    assert got["d"].detected_skills == ["aws", "bigquery", "data warehouse", "gcp"]
    assert got["d"].matched_candidate_skills == ["aws", "data warehouse"]
    assert got["d"].missing_growth_skills == ["bigquery", "gcp"]
    assert got["e"].detected_skills == ["spark"]  # substring pattern, python needs a token edge


def test_recency_thresholds(spark, sf001):
    ages = [0, 7, 8, 14, 15, 30, 31]
    rows = [posting(f"r{a}", published=dt.datetime(2026, 6, 30) - dt.timedelta(days=a)) for a in ages]
    rows.append(posting("future", published=dt.datetime(2026, 7, 5)))
    got, _, _ = score(spark, sf001, rows)
    assert [got[f"r{a}"].recency_score for a in ages] == [10, 10, 7, 7, 4, 4, 0]
    assert got["future"].recency_score == 10


def test_components_and_quirks(spark, sf001):
    rows = [
        posting("onsite", mode="on_site"), posting("unknown_mode", mode="unknown"), posting("remote", mode="remote"),
        posting("senior", title="Senior Data Engineer", level="senior"),
        posting("sales", title="Commercial", desc="vente"), posting("leader", title="Team leader"),
        posting("quality", company=None, url=None), posting("nourl", url=None),
        posting("notitle", title=None, company=None),
        posting("blankcity", city="", company=""),
    ]
    got, _, _ = score(spark, sf001, rows)
    assert (got["onsite"].work_context_score, got["unknown_mode"].work_context_score,
            got["remote"].work_context_score) == (0, 3, 5)
    assert got["senior"].hard_penalty_score == 20 and got["senior"].seniority_fit_score == 0
    assert got["sales"].hard_penalty_score == 30
    assert got["leader"].hard_penalty_score == 20  # 'lead' inside 'leader'
    assert got["quality"].data_quality_score == 4 and got["nourl"].data_quality_score == 7
    assert got["notitle"].data_quality_score == 0 and got["remote"].data_quality_score == 10
    assert (got["blankcity"].company_name, got["blankcity"].city) == ("unknown", "unknown")
    assert got["senior"].relevance_reason.endswith("Seniority or domain penalty applied")


def test_junior_flag_and_reason(spark, sf001):
    rows = [posting("j1", title="Data Engineer Junior", desc="python sql airflow"),
            posting("j2", title="Data Engineer", level="junior", desc="lead the team"),
            posting("j3", title="Stage Data Manager")]
    got, _, _ = score(spark, sf001, rows)
    assert got["j1"].is_junior_friendly and not got["j2"].is_junior_friendly and got["j3"].is_junior_friendly
    assert got["j1"].relevance_reason == ("Matches candidate skills: python, sql, airflow; "
                                          "Junior-friendly signal found")
    assert got["j1"].title_domain_score == 25 and got["j1"].skill_match_score == 24


def test_bucket_and_clamp(spark, sf001):
    desc = "python sql postgres dbt airflow docker aws dwh etl elt power bi"
    got, _, _ = score(spark, sf001, [posting("top", title="Data Engineer Junior", level="junior", mode="remote",
                                             published=dt.datetime(2026, 6, 29), desc=desc)])
    assert got["top"].skill_match_score == 45
    assert got["top"].relevance_score == 100 and got["top"].relevance_bucket == "high_match"


def test_fit_penalty_becomes_seniority_risk(spark, sf001):
    got, df, skills = score(spark, sf001, [posting("p", title="Data Engineer", desc="manager python sql",
                                                   contract="CDI"),
                                           posting("f", title="Data Engineer", desc="python", contract="FREELANCE")])
    scored = relevance.score_postings(df, skills, AS_OF)
    jobs = {r.source_job_key: r for r in fit.build_relevant_jobs(scored).collect()}
    p, f = jobs["p"], jobs["f"]
    assert p.is_seniority_risk and p.fit_seniority_score == 0 and "seniority_risk" in p.negative_reason_codes
    assert p.is_strong_role and p.role_fit_score == 25 and p.is_friendly_contract and p.contract_fit_score == 10
    assert f.is_freelance_contract and f.contract_fit_score == 0
    assert "freelance_or_expert_contract" in f.negative_reason_codes
    assert p.candidate_fit_reason.endswith("Seniority risk detected")


def test_fit_bands_and_priority(spark, sf001):
    _, df, skills = score(spark, sf001, [posting(f"k{i}", title=t, desc=d, level=lv, contract=c)
                                          for i, (t, d, lv, c) in enumerate([
                                              ("Data Engineer", "python sql dbt airflow docker aws", "junior", "CDI"),
                                              ("Data Analyst", "sql", "unknown", None),
                                              ("Frontend developer", "react", "unknown", "CDI"),
                                          ])])
    jobs = {r.source_job_key: r for r in fit.build_relevant_jobs(relevance.score_postings(df, skills, AS_OF)).collect()}
    top = jobs["k0"]
    assert top.candidate_fit_score == 25 + 30 + 20 + 10 + 5 and top.candidate_fit_band == "strong_match"
    assert top.application_priority == "apply_now"
    assert jobs["k1"].is_adjacent_role and jobs["k1"].role_fit_score == 16
    low = jobs["k2"]
    assert low.is_low_role_fit and not low.is_strong_role and low.application_priority == "low_priority"
    for r in jobs.values():
        assert r.location_fit_score == 5 and "remote_or_france_location" in r.positive_reason_codes


def test_inactive_postings_leave_the_shortlist(spark, sf001):
    _, df, skills = score(spark, sf001, [posting("open"), posting("closed", active=False), posting("unk", active=None)])
    keys = {r.source_job_key for r in fit.build_relevant_jobs(relevance.score_postings(df, skills, AS_OF)).collect()}
    assert keys == {"open", "unk"}


@pytest.mark.parametrize(("pattern", "words"), [
    ("(^|[^a-z0-9])(aws|amazon web services)([^a-z0-9]|$)", ["aws", "amazon web services"]), ("postgres", ["postgres"]),
    ("(^|[^a-z0-9])(dwh)([^a-z0-9]|$)|data[ -]?warehouse", ["dwh", "warehouse"]), (r"power\s*bi", ["power"]),
    ("sparks?", []), ("a(^|[^a-z0-9])(b)([^a-z0-9]|$)", []), ("c\\+\\+", []), ("(?i)sql", []), ("sql|", []), ("", [])])
def test_words_that_a_match_needs(pattern, words):
    assert needed_words(pattern) == words
