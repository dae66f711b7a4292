import datetime as dt

from jobpulse import queries
from jobpulse.operators import health, quality
from jobpulse.sources.schemas import API_REQUESTS, LANDED_PAGES, LOAD_BATCHES
from tests.helpers import raw_df, raw_row

UTC = dt.timezone.utc
T = dt.datetime(2026, 6, 10, 8, 0, tzinfo=UTC)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LOAD_BATCHES)


def _batch(bid, status="success", feed="adzuna", start=T, finish=None, loaded=5, made=1, err=None):
    return (bid, feed, "j", start, finish if finish is not None else start + dt.timedelta(minutes=5), status, "t",
            loaded, made, err, start)


def _req(rid, batch, method="GET", page=1, size=50, code=200, latency=5, start=T, finish=None):
    return (rid, batch, "adzuna", "/x", method, None, "{}", "s", page, size, code, latency, "{}", start,
            finish if finish is not None else start, start, None)


def test_planted_faults_are_found(spark):
    ledger = _ledger(spark, [_batch("b1"), _batch("b1"), _batch("b2", status="done"),
                             _batch("b3", loaded=-1, finish=T - dt.timedelta(hours=1)),
                             (None, None, "j", T, None, "success", "t", None, 0, None, T)])
    reqs = spark.createDataFrame([_req("r1", "b1"), _req("r2", "nope", method="get", page=-1, size=0, code=700,
                                                           latency=-1, finish=T - dt.timedelta(seconds=1))],
                                 API_REQUESTS)
    rows = [raw_row("adzuna", "1", {"id": "1"}, batch="b1", request="r1"), raw_row("adzuna", "2", "[]", batch="b9",
                                                                                    request="r9")]
    bad = list(raw_row("adzuna", "3", {"id": "3"}, batch="b1", request="r1"))
    bad[5] = "adzuna:x"
    az = raw_df(spark, rows + [tuple(bad), tuple(bad)])
    ft = raw_df(spark, [raw_row("indeed", "1", {"id": "1"}, batch="b1", request="r1")])

    def found(df):
        return {(r.table_name, r.row_key, r.detail) for r in df.collect()}

    nn = found(quality.check_not_null(ledger, reqs, ft, az))
    assert ("load_batches", None, "batch_id") in nn and ("load_batches", None, "records_loaded") in nn
    uq = found(quality.check_unique_keys(ledger, reqs, ft, az))
    assert ("load_batches", "b1", "2") in uq and ("az_raw_postings", bad[0], "2") in uq
    rc = found(quality.check_raw_constraints(ledger, reqs, ft, az))
    for d in ("bad_status", "negative_counter", "finish_before_start"):
        assert any(x[2] == d and x[0] == "load_batches" for x in rc), d
    for d in ("bad_method", "bad_page", "bad_page_size", "negative_latency", "bad_status_code", "finish_before_start"):
        assert ("api_requests", "r2", d) in rc, d
    assert ("az_raw_postings", rows[1][0], "payload_not_object") in rc
    rel = found(quality.check_relationships(ledger, reqs, ft, az,
                                            spark.createDataFrame([("p1", "bX", "r1", "adzuna", "s", "/x", None, "{}",
                                                                    1, 50, 200, "{}", T, T, None)], LANDED_PAGES)))
    assert ("api_requests", "r2", "batch_id=nope") in rel
    assert ("az_raw_postings", rows[1][0], "batch_id=b9") in rel and ("az_raw_postings", rows[1][0], "request_id=r9") in rel
    assert ("landed_pages", "p1", "batch_id=bX") in rel
    sk = found(quality.check_source_keys(ft, az))
    assert sk == {("az_raw_postings", bad[0], "adzuna:x")}
    staged = spark.createDataFrame([("x", "adzuna", "flying", "mid")],
                                   "raw_job_posting_id string, source_name string, work_mode string, seniority_level string")
    av = found(quality.check_accepted_values(ledger, reqs, ft, az, staged))
    assert ("load_batches", "b2", "status=done") in av and ("api_requests", "r2", "http_method=get") in av
    assert ("ft_raw_postings", "france_travail-1-b1".replace("france_travail", "indeed"), "source_name=indeed") in av
    assert ("stage_postings", "x", "work_mode=flying") in av and ("stage_postings", "x", "seniority_level=mid") in av


def test_latest_batch_check(spark):
    empty = _ledger(spark, [_batch("a", status="failed")])
    assert [r.detail for r in quality.check_latest_batch_loaded(empty).collect()] == ["no_successful_batch"]
    zero = _ledger(spark, [_batch("a"), _batch("b", start=T + dt.timedelta(days=1), loaded=0)])
    assert [(r.row_key, r.detail) for r in quality.check_latest_batch_loaded(zero).collect()] == [("b", "latest_batch_empty")]
    ok = _ledger(spark, [_batch("a", start=T + dt.timedelta(days=1)), _batch("b", loaded=0)])
    assert quality.check_latest_batch_loaded(ok).count() == 0


def test_feed_health_states(spark):
    as_of = dt.datetime(2026, 6, 30, 12, 0, tzinfo=UTC)
    rows = [
        _batch("h", feed="healthy", finish=as_of - dt.timedelta(minutes=90, seconds=30)),
        _batch("a", feed="aging", finish=as_of - dt.timedelta(hours=48, minutes=1)),
        _batch("s", feed="stale", finish=as_of - dt.timedelta(days=7, hours=13)),
        _batch("f1", feed="failed_after", finish=as_of - dt.timedelta(hours=3)),
        _batch("f2", feed="failed_after", status="failed", finish=as_of - dt.timedelta(hours=1), err="x" * 600),
        _batch("n", feed="nodata", status="failed", finish=as_of - dt.timedelta(hours=1)),
        _batch("e", feed="edge", finish=as_of - dt.timedelta(hours=48)),
    ]
    ledger = _ledger(spark, rows)
    reqs = spark.createDataFrame([], API_REQUESTS)
    empty_cur = spark.createDataFrame([], "source_name string, is_active boolean, last_seen_at timestamp")
    empty_snap = spark.createDataFrame([], "source_name string, retrieved_at timestamp")
    fr = health.data_freshness(ledger, reqs, empty_cur, empty_snap)
    h = {r.source_name: r for r in health.feed_health(fr, health.batch_history(ledger),
                                                      health.last_failure_per_feed(ledger), as_of).collect()}
    assert (h["healthy"].source_health_status, h["healthy"].monitoring_message) == ("healthy", "healthy: OK, last loaded 91 min ago")
    assert h["healthy"].minutes_since_last_success == 90.5
    assert (h["aging"].source_health_status, h["aging"].monitoring_message) == ("warning", "aging: data is aging, last success 48 hours ago")
    assert (h["stale"].source_health_status, h["stale"].monitoring_message) == ("stale", "stale: stale data, last success 8 days ago")
    assert h["failed_after"].source_health_status == "warning"
    assert h["failed_after"].monitoring_message == "failed_after: latest pipeline attempt failed after last successful load"
    assert len(h["failed_after"].last_error_message) == 500
    assert (h["nodata"].source_health_status, h["nodata"].freshness_status) == ("no_data", "no_data")
    assert h["nodata"].monitoring_message == "nodata: no successful load recorded"
    assert h["nodata"].successful_batches_all_time == 0 and h["nodata"].failed_batches_all_time == 1
    assert h["edge"].source_health_status == "healthy"  # exactly 48 hours is not older than 48 hours


def test_batch_history_counts_partial_only_in_total(spark):
    ledger = _ledger(spark, [_batch("a"), _batch("b", status="partial_success"), _batch("c", status="running")])
    (r,) = health.batch_history(ledger).collect()
    assert (r.total_batches_all_time, r.successful_batches_all_time, r.failed_batches_all_time,
            r.running_batches_all_time, r.last_failed_at) == (3, 1, 0, 1, None)


def test_summary_counts_build_current_postings_once(spark, sf001):
    plan = queries.check_summary_counts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [raw_job_posting_id") == 2  # both feeds, only to count snapshots
