import datetime as dt

import pytest

from jobpulse.operators import ingest
from jobpulse.operators.skills import Skill, with_skills
from tests.test_scoring import score


def at(day, month=6):
    return dt.datetime(2026, month, day, 8)


def test_search_grid_combines_the_values_of_a_job(spark):
    rows = [("france_travail", "p", "data", "69123", None, "", True), ("france_travail", "p", "sql", None, "CDI", None, True),
            ("france_travail", "p", "sql", "", "CDI", None, True), ("france_travail", "p", "off", None, None, None, False),
            ("adzuna", "q", "data", "Lyon", "CDI", "yes", True), ("adzuna", "q", "", "Lyon", None, None, True)]
    configs = spark.createDataFrame(rows, "source_name string, pipeline_name string, keywords string, location string, "
                                    "contract_type string, remote string, is_enabled boolean")
    configs = configs.selectExpr("*", "1 config_id", "1 max_pages", "50 page_size")
    got = ingest.expand_search_grid(configs).collect()
    ft, az = ([r for r in got if r.source_name == feed] for feed in ("france_travail", "adzuna"))
    assert {tuple(r)[2:6] for r in ft} == {(k, p, c, None) for k in ("data", "sql") for p in ("69123", None) for c in ("CDI", None)}
    assert {tuple(r)[2:6] for r in ft if r.is_configured} == {("data", "69123", None, None), ("sql", None, "CDI", None)}
    assert {tuple(r)[2:6] for r in az} == {("data", "Lyon", None, None), (None, "Lyon", None, None)} and all(r.is_configured for r in az)
    assert len(got) == 10 == len({r.search_scope_key for r in got})
    manifest = {r.search_scope_key for r in ingest.build_request_manifest(configs).collect()}
    assert manifest == {r.search_scope_key for r in got if r.is_configured}


def test_weekly_skills_join_the_text_once(spark):
    snapshots = spark.createDataFrame([("Python", "python", "SQL and spark")], "job_title string, normalized_title string, description_text string")
    known = [Skill(i, name, "c", "candidate", f"(^|[^a-z0-9])({name})([^a-z0-9]|$)") for i, name in enumerate(("python", "sql", "scala"))]
    found = with_skills(snapshots, known)
    assert found.first().detected_skills == ["python", "sql"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("concat_ws") == 1 and plan.count("RLIKE(") == 3
