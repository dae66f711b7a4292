import pandas as pd
import pytest

from jobpulse.operators import explore, marts
from jobpulse.plans.layers import Layers


@pytest.fixture(scope="module")
def layers(spark, sf01):
    return Layers.load(spark, sf01, shared=True)


@pytest.fixture(scope="module")
def scored(layers):
    return layers.scored.toPandas()


def _open(df):
    return df[df.is_active.isna() | df.is_active.eq(True)]


def test_market_overview(layers, scored):
    (o,) = marts.market_overview(layers.scored).collect()
    op = _open(scored)
    assert o.total_current_job_postings == len(scored)
    assert o.active_job_count == len(op) and o.inactive_job_count == int(scored.is_active.eq(False).sum())
    assert o.distinct_companies == scored[scored.company_name != "unknown"].company_name.nunique()
    assert o.distinct_locations == scored[scored.city != "unknown"].city.nunique()
    assert o.relevant_job_count == int((op.relevance_score >= 60).sum())
    assert o.high_match_job_count == int((op.relevance_score >= 80).sum())
    assert o.junior_friendly_job_count == int(op.is_junior_friendly.sum())
    assert o.avg_relevance_score == pytest.approx(op.relevance_score.mean())
    assert o.jobs_with_work_mode_present == int((scored.work_mode.notna() & (scored.work_mode != "unknown")).sum())


def test_location_and_company_demand(layers, scored):
    op = _open(scored)
    loc = {r.location_name: r for r in marts.location_demand(layers.scored).collect()}
    g = op.groupby("city")
    assert set(loc) == set(g.groups)
    for city, rows in g:
        r = loc[city]
        assert r.job_count == len(rows) and r.share_of_jobs == pytest.approx(len(rows) / len(op))
        assert r.distinct_companies == rows[rows.company_name != "unknown"].company_name.nunique()
        assert r.junior_friendly_job_count == int(rows.is_junior_friendly.sum())
        assert r.is_numeric_location_code == (city.isascii() and city.isdigit())
    comp = {r.company_name: r for r in marts.company_demand(layers.scored).collect()}
    for name, rows in op.groupby("company_name"):
        r = comp[name]
        assert r.job_count == len(rows) and r.distinct_locations == rows.city.nunique()
        assert r.relevant_job_count == int((rows.relevance_score >= 60).sum())


def test_skill_demand_has_every_skill(layers, scored):
    rows = marts.skill_demand(layers.scored, layers.raw.skill_dictionary).collect()
    assert len(rows) == 16
    op = _open(scored)
    for r in rows:
        n = sum(1 for s in op.detected_skills if r.skill_name in list(s))
        assert r.matching_job_count == n and r.total_job_count == len(op)


def test_missing_skills_and_top_lists(layers):
    jobs = layers.jobs.toPandas()
    rel = jobs[jobs.relevance_score >= 60]
    ms = {r.skill_name: r for r in marts.missing_skills(layers.jobs).collect()}
    counts = {}
    for skills in rel.missing_growth_skills:
        for s in skills:
            counts[s] = counts.get(s, 0) + 1
    assert {k: v.job_count for k, v in ms.items()} == counts
    for k, v in ms.items():
        assert v.priority_level == ("learn_next" if v.job_count >= 5 else "important" if v.job_count >= 2 else "monitor")
        assert v.share_of_relevant_jobs == pytest.approx(v.job_count / len(rel))
    sd = marts.skill_demand(layers.scored, layers.raw.skill_dictionary)
    loc = marts.location_demand(layers.scored)
    comp = marts.company_demand(layers.scored)
    (t,) = marts.top_lists(sd, marts.missing_skills(layers.jobs), loc, comp).collect()
    c = comp.toPandas()
    c = c[(c.company_name != "unknown") & (c.job_count > 0)].sort_values(["job_count", "company_name"],
                                                                         ascending=[False, True])
    assert t.top_companies == list(c.company_name[:5])
    assert len(t.top_skills) == 5


def test_weekly_summary_sentence(layers):
    import datetime as dt
    ov = marts.market_overview(layers.scored)
    tops = marts.top_lists(marts.skill_demand(layers.scored, layers.raw.skill_dictionary),
                           marts.missing_skills(layers.jobs), marts.location_demand(layers.scored),
                           marts.company_demand(layers.scored))
    (w,) = marts.weekly_summary(ov, tops, dt.datetime(2026, 7, 1, 9, tzinfo=dt.timezone.utc)).collect()
    (o,) = ov.collect()
    assert (w.week_start_date, w.week_end_date) == (dt.date(2026, 6, 29), dt.date(2026, 7, 5))
    assert w.summary_text == (f"Current market snapshot contains {o.active_job_count} active job postings, including "
                              f"{o.relevant_job_count} relevant jobs and {o.junior_friendly_job_count} junior-friendly "
                              "opportunities. Weekly comparison will become available after more history is collected.")
    assert w.total_active_jobs + w.closed_or_missing_jobs == o.total_current_job_postings


def test_positions_match_a_full_sort(layers):
    comp = marts.company_demand(layers.scored)
    got = [(r.position, r.company_name) for r in explore.ranked_companies(comp).orderBy("position").collect()]
    pdf = comp.toPandas().sort_values(["job_count", "relevant_job_count", "company_name"],
                                      ascending=[False, False, True])
    assert got == list(enumerate(pdf.company_name, start=1))


def test_sort_jobs_modes(layers):
    jobs = layers.jobs.toPandas()
    got = [r.source_job_key for r in explore.sort_jobs(layers.jobs, "company").orderBy("position").collect()]
    want = jobs.sort_values(["company_name", "source_job_key"], na_position="last").source_job_key.tolist()
    assert got == want
    got = explore.sort_jobs(layers.jobs, "fit").orderBy("position").toPandas()
    assert list(got.position) == list(range(1, len(jobs) + 1))
    assert got.candidate_fit_score.is_monotonic_decreasing
    assert explore.sort_jobs(layers.jobs, "nonsense").where("position is not null").count() == 0


def test_facets_and_filters(layers):
    jobs = layers.jobs
    pdf = jobs.toPandas()
    f = explore.job_facet_filter(jobs, {"application_priority": ["low_priority"], "city": []}, min_score=20)
    want = pdf[(pdf.application_priority == "low_priority") & (pdf.candidate_fit_score.fillna(0) >= 20)]
    assert f.count() == len(want)
    assert explore.job_facet_filter(jobs, junior_only=True).count() == int(pdf.is_junior_friendly.sum())
    vals = [r.value for r in explore.facet_values(jobs, "application_priority", ["low_priority", "apply_now"])
            .orderBy("position").collect()]
    present = set(pdf.application_priority)
    head = [v for v in ["low_priority", "apply_now"] if v in present]
    assert vals == head + sorted(present - set(head))
    hits = explore.job_skill_search(jobs, "SQL").count()
    assert hits == sum(1 for a, b in zip(pdf.matched_candidate_skills, pdf.missing_growth_skills)
                       if "sql" in " ".join(a).lower() or "sql" in " ".join(b).lower())
    assert explore.job_skill_search(jobs, "").count() == len(pdf)
    (m,) = explore.shortlist_metrics(jobs).collect()
    assert m.job_count == len(pdf) and m.apply_now_count == int((pdf.application_priority == "apply_now").sum())


def test_labels_and_small_reports(layers, spark):
    df = spark.createDataFrame([("a", "apply_now", "weak_match"), ("b", "new_code_x", None)],
                               "source_job_key string, application_priority string, candidate_fit_band string")
    got = {r.source_job_key: (r.application_priority_label, r.candidate_fit_band_label)
           for r in explore.enum_labels(df).collect()}
    assert got == {"a": ("Apply now", "Weak match"), "b": ("New Code X", "")}
    loc = marts.location_demand(layers.scored)
    total = loc.toPandas().job_count.sum()
    assert explore.location_total(loc).collect()[0][0] == total
    assert explore.location_total(loc, ["no such place"]).collect()[0][0] == 0
    mf = explore.mart_facet_filter(loc, "location_name", "region", ["x"])
    assert mf.count() == loc.count() and mf.where("facet_value is not null").count() == 0
    top = explore.top_n_by_metric(marts.company_demand(layers.scored), "company_name", "job_count", 10).collect()
    assert [r.position for r in top] == list(range(1, min(10, len(top)) + 1))
