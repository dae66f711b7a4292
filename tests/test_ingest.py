import datetime as dt
import hashlib
import json

from jobpulse.operators import ingest
from jobpulse.sources.schemas import API_REQUESTS, LANDED_PAGES, LOAD_BATCHES, SEARCH_CONFIGS
from tests.helpers import raw_df, raw_row

T = dt.datetime(2026, 6, 30, 6, 0, tzinfo=dt.timezone.utc)


def page(rid, feed, body, status=200, batch="b1"):
    return (f"landing/{rid}.json", batch, rid, feed, "scope", "/search", None, "{}", 1, 50, status, "{}", T, T, body)


def records(spark, pages):
    return ingest.landed_records(spark.createDataFrame(pages, LANDED_PAGES))


def canonical(o):
    return hashlib.sha256(json.dumps(o, sort_keys=True, separators=(",", ":"), ensure_ascii=False).encode()).hexdigest()


def test_page_shapes(spark):
    rec = {"id": " 7 ", "title": "Ingénieur", "b": {"z": 1, "a": [1, 2]}}
    pages = [
        page("p-null", "adzuna", None, status=204),
        page("p-jsonnull", "adzuna", "null"),
        page("p-array", "adzuna", json.dumps([rec, None, 3, "x", {"id": 8}])),
        page("p-fallback", "france_travail", json.dumps({"resultats": None, "results": [], "offres": [{"id": "9"}]})),
        page("p-primary-empty", "france_travail", json.dumps({"resultats": [], "offres": [{"id": "10"}]})),
        page("p-scalar", "adzuna", '"oops"'),
        page("p-notarray", "adzuna", json.dumps({"results": {"id": 1}})),
        page("p-missing-id", "adzuna", json.dumps({"results": [{"id": "1"}, {"title": "no id"}]})),
        page("p-blank-id", "adzuna", json.dumps({"results": [{"id": "  ", "source_job_id": 11}]})),
        page("p-dupkey", "adzuna", '{"results": [{"id": "1"}], "results": []}'),
        page("p-truncated", "adzuna", '{"results": [{"id": "1"'),
        page("p-500", "adzuna", json.dumps({"results": [{"id": "1"}]}), status=500),
        page("p-az-fallback", "adzuna", json.dumps({"jobs": [], "data": [{"id": 12}]})),
    ]
    got = {(r.request_id, r.record_position): r for r in records(spark, pages).collect()}
    assert set(got) == {("p-array", 0), ("p-array", 4), ("p-fallback", 0), ("p-blank-id", 0), ("p-az-fallback", 0)}
    assert got[("p-array", 0)].source_job_id == "7" and got[("p-array", 0)].source_job_key == "adzuna:7"
    assert got[("p-array", 0)].payload_hash == canonical(rec)
    assert got[("p-blank-id", 0)].source_job_id == "11"
    assert got[("p-az-fallback", 0)].source_job_key == "adzuna:12"


def test_page_errors_are_logged(spark):
    pages = [page("ok", "adzuna", json.dumps({"results": [{"id": "1"}]})),
             page("bad", "adzuna", '"oops"'), page("down", "adzuna", None, status=503)]
    log = {r.request_id: r for r in ingest.landed_request_log(spark.createDataFrame(pages, LANDED_PAGES)).collect()}
    assert log["ok"].error_message is None
    assert log["bad"].error_message and log["down"].error_message
    assert {r.http_method for r in log.values()} == {"GET"}


def _manifest_configs(spark):
    rows = [
        (1, "france_travail", "ft_job", "data engineer", None, None, None, None, 2, 150, True, T),
        (2, "adzuna", "az_job", "data engineer", None, None, None, "fr", 1, 50, True, T),
        (3, "france_travail", "ft_wide", " Data  Engineer ", "69123", "CDI", "1", None, 8, 150, True, T),
        (4, "adzuna", "az_bad", "", "Lyon", None, None, "fr", 1, 60, True, T),
        (5, "adzuna", "az_off", "x", None, None, None, "fr", 1, 50, False, T),
    ]
    return spark.createDataFrame(rows, SEARCH_CONFIGS)


def test_scope_keys_and_paging(spark):
    m = {(r.config_id, r.page_number): r for r in ingest.build_request_manifest(_manifest_configs(spark)).collect()}
    assert m[(1, 1)].search_scope_key == "france_travail:data_engineer:any_location:a1963ca104ff"
    assert m[(2, 1)].search_scope_key == "adzuna:data_engineer:any_location:b92e0b522e21"
    assert (m[(1, 1)].range_param, m[(1, 2)].range_param) == ("0-149", "150-299")
    assert m[(1, 2)].search_scope_key == m[(1, 1)].search_scope_key  # paging is not part of the scope
    params = {"commune": "69123", "motsCles": " Data  Engineer ", "teletravail": "1", "typeContrat": "CDI"}
    digest = hashlib.sha256(json.dumps(params, ensure_ascii=False, sort_keys=True).encode()).hexdigest()[:12]
    assert m[(3, 1)].search_scope_key == f"france_travail:data_engineer:69123:{digest}"
    assert m[(3, 8)].range_param == "1050-1199"
    assert not any(r.is_valid for k, r in m.items() if k[0] == 3)  # one bad page fails the whole job
    assert all(r.is_valid for k, r in m.items() if k[0] in (1, 2))
    assert m[(4, 1)].search_scope_key.startswith("adzuna:any_keywords:lyon:") and not m[(4, 1)].is_valid
    assert not any(k[0] == 5 for k in m)


def _requests(spark, rows):
    full = [(rid, "b1", feed, "/x", "GET", None, params, scope, 1, 50, code, 5, headers, T, T, T, err)
            for rid, feed, params, scope, code, headers, err in rows]
    return spark.createDataFrame(full, API_REQUESTS)


def test_scope_key_audit(spark):
    reqs = _requests(spark, [
        ("r1", "france_travail", '{"motsCles": "data engineer", "range": "0-149"}',
         "france_travail:data_engineer:any_location:a1963ca104ff", 200, "{}", None),
        ("r2", "adzuna", '{"what": "data engineer", "results_per_page": 50}',
         "adzuna:data_engineer:any_location:b92e0b522e21", 200, "{}", None),
        ("r3", "adzuna", '{"what": "data engineer", "where": "Paris"}',
         "adzuna:data_engineer:any_location:b92e0b522e21", 200, "{}", None),
    ])
    got = {r.request_id: r.matches for r in ingest.scope_key_audit(reqs).collect()}
    assert got == {"r1": True, "r2": True, "r3": False}


def test_content_range_and_redaction(spark):
    reqs = _requests(spark, [
        ("a", "france_travail", "{}", "s", 206, '{"Content-Range": "offres 0-149/1234"}', None),
        ("b", "france_travail", "{}", "s", 206, '{"Content-Range": "offres  10 - 20 / *"}', None),
        ("c", "france_travail", "{}", "s", 206, '{"content-range": "0-1/2"}', None),
        ("d", "france_travail", "{}", "s", 206, '{"Content-Range": "none"}', None),
        # made-up credentials for the test
        ("e", "adzuna", "{}", "s", 200, '{"Authorization": "Bearer x", "SET-COOKIE": "a=b", "X-Id": "7", "Cookie": "c"}', None),
    ])
    rng = {r.request_id: (r.range_first, r.range_last, r.range_total) for r in ingest.request_paging_ranges(reqs).collect()}
    assert rng == {"a": (0, 149, 1234), "b": (10, 20, None), "c": (None, None, None), "d": (None, None, None),
                   "e": (None, None, None)}
    kept = {(r.request_id, r.header_name) for r in ingest.redact_request_headers(reqs).collect()}
    assert ("e", "X-Id") in kept and not any(k[0] == "e" and k[1] != "X-Id" for k in kept)


def test_payload_hash_audit_and_quarantine(spark):
    good = {"b": 1, "a": {"y": "é", "x": [1, 2]}}
    rows = [raw_row("adzuna", "1", good), raw_row("adzuna", "2", '{"a": 1}'), raw_row("adzuna", "3", "[]"),
            raw_row("adzuna", "4", '{"a": ')]
    rows[1] = rows[1][:8] + (canonical({"a": 1}),) + rows[1][9:]
    rows[0] = rows[0][:8] + (canonical(good),) + rows[0][9:]
    bad_key = list(raw_row("adzuna", "5", {"a": 1}))
    bad_key[5] = "adzuna:6"
    az = raw_df(spark, rows + [tuple(bad_key)])
    audit = {r.raw_job_posting_id: r.matches for r in ingest.payload_hash_audit(raw_df(spark, []), az).collect()}
    assert audit[rows[0][0]] and audit[rows[1][0]] and not audit[bad_key[0]]
    assert rows[2][0] not in audit and rows[3][0] not in audit
    q = {r.raw_job_posting_id: r.reason for r in ingest.quarantine_bad_raw_rows(raw_df(spark, []), az).collect()}
    assert q == {rows[2][0]: "payload_not_object", rows[3][0]: "payload_not_object", bad_key[0]: "bad_source_key"}
    q2 = {r.reason for r in ingest.quarantine_bad_raw_rows(az, raw_df(spark, [])).collect()}
    assert "bad_source_name" in q2


def test_close_load_batches(spark):
    ledger = spark.createDataFrame([(b, "adzuna", "j", T, None, "running", "t", 0, 0, None, T)
                                    for b in ("ok", "part", "fail", "idle")], LOAD_BATCHES)
    rows = [("r1", "ok", 200, None, 1), ("r2", "part", 200, None, 1), ("r3", "part", 500, "HTTP 500", 2),
            ("r4", "fail", None, "timeout", 1), ("r5", "fail", 429, "HTTP 429", 2)]
    reqs = spark.createDataFrame(
        [(rid, b, "adzuna", "/x", "GET", None, "{}", "s", 1, 50, code, 5, "{}", T + dt.timedelta(minutes=m), T, T, err)
         for rid, b, code, err, m in rows], API_REQUESTS)
    raw = raw_df(spark, [raw_row("adzuna", "1", {"id": "1"}, batch="ok"), raw_row("adzuna", "1", {"id": "1"}, batch="ok")])
    got = {r.batch_id: r for r in ingest.close_load_batches(ledger, reqs, raw_df(spark, []), raw).collect()}
    assert set(got) == {"ok", "part", "fail"}
    assert (got["ok"].status, got["ok"].records_loaded, got["ok"].error_message) == ("success", 1, None)
    assert (got["part"].status, got["part"].failed_requests, got["part"].error_message) == ("partial_success", 1, "HTTP 500")
    assert (got["fail"].status, got["fail"].error_message) == ("failed", "timeout; HTTP 429")
