import datetime as dt

from jobpulse import queries as Q
from jobpulse.operators import lifecycle, staging
from jobpulse.sources.schemas import API_REQUESTS, LOAD_BATCHES
from tests.helpers import raw_df, raw_row

UTC = dt.timezone.utc
FT = "france_travail"


def day(d, h=8):
    return dt.datetime(2026, 6, d, h, 0, tzinfo=UTC)


# Ledger of made-up batches: (batch, start day, status, scopes requested)
BATCHES = [
    ("B1", 1, "success", ["s1"]), ("B2", 2, "success", ["s1"]), ("B3", 3, "success", ["s1"]),
    ("C1", 1, "success", ["s2"]), ("C2", 2, "failed", ["s2"]), ("C3", 3, "failed", ["s2"]),
    ("D1", 1, "success", ["s3"]), ("D2", 2, "success", ["s4"]),
    ("E1", 1, "success", ["s5"]), ("E2", 2, "success", ["s5"]),
    ("P1", 1, "partial_success", ["s6"]),
    ("F1", 1, "success", ["s7"]), ("F2", 2, "partial_success", ["s7"]),
]

# Sightings: (job, batch, scope, raw id suffix, updated day)
SIGHTINGS = [
    ("all3", "B1", "s1", "", 1), ("all3", "B2", "s1", "", 1), ("all3", "B3", "s1", "", 1),
    ("only1", "B1", "s1", "", 1),
    ("gap", "B1", "s1", "", 1), ("gap", "B3", "s1", "", 1),
    ("failedlater", "C1", "s2", "", 1),
    ("otherscope", "D1", "s3", "", 1),
    ("emptypage", "E1", "s5", "", 1),
    ("partialonly", "P1", "s6", "", 1),
    ("k9", "F1", "s7", "", 1), ("k9", "F2", "s7", "", 2),
    ("k10", "B1", "s1", "", 5), ("k10", "B3", "s1", "", 1),
    ("twice", "B3", "s1", "a", 1), ("twice", "B3", "s1", "b", 1),
]


def _inputs(spark):
    starts = {b: d for b, d, _, _ in BATCHES}
    ledger = spark.createDataFrame(
        [(b, FT, "job", day(d), day(d, 9), st, "test", 1, 1, None, day(d)) for b, d, st, _ in BATCHES], LOAD_BATCHES)
    reqs = spark.createDataFrame(
        [(f"{b}-{s}", b, FT, "/search", "GET", None, "{}", s, 1, 150, 200, 10, "{}", day(d), day(d, 9), day(d), None)
         for b, d, _, scopes in BATCHES for s in scopes], API_REQUESTS)
    rows = [raw_row(FT, job, {"id": job, "intitule": "Data Engineer",
                              "dateActualisation": f"2026-05-{upd:02d}"},
                    raw_id=f"{job}-{batch}{suffix}", batch=batch, request=f"{batch}-{scope}", scope=scope,
                    ingested=day(starts[batch], 8) + dt.timedelta(minutes=1))
            for job, batch, scope, suffix, upd in SIGHTINGS]
    snaps = lifecycle.build_snapshots(staging.stage_postings(raw_df(spark, rows), raw_df(spark, [])))
    return snaps, ledger, reqs


def test_lifecycle_cases(spark):
    snaps, ledger, reqs = _inputs(spark)
    cur = {r.source_job_key.split(":")[1]: r for r in lifecycle.derive_current_postings(snaps, ledger, reqs).collect()}
    want = {
        "all3": (True, None), "only1": (False, "B2"), "gap": (True, None), "failedlater": (True, None),
        "otherscope": (True, None), "emptypage": (False, "E2"), "partialonly": (True, None),
        "k9": (False, None), "k10": (False, None), "twice": (True, None),
    }
    assert {k: (r.is_active, r.missing_since_batch_id) for k, r in cur.items()} == want
    assert cur["twice"].observation_count == 2
    assert cur["k10"].latest_batch_id == "B1"  # the older sighting wins on business time


def test_rollup_counts_distinct_raw_ids(spark):
    snaps, ledger, reqs = _inputs(spark)
    doubled = snaps.unionByName(snaps)  # copies of raw rows
    cur = {r.source_job_key: r.observation_count for r in lifecycle.derive_current_postings(doubled, ledger, reqs).collect()}
    assert cur[f"{FT}:all3"] == 3 and cur[f"{FT}:twice"] == 2


def test_scope_latest_batch_tie_breaks_on_batch_id(spark):
    rows = spark.createDataFrame([(FT, "s", "a", day(1)), (FT, "s", "b", day(1)), (FT, "s", "c", day(0 + 1, 7))],
                                 "source_name string, search_scope_key string, batch_id string, batch_started_at timestamp")
    (r,) = lifecycle.scope_latest_batch(rows).collect()
    assert r.latest_batch_id == "b"


def test_one_row_per_posting(spark, sf01):
    cur = Q.derive_current_postings(spark, sf01)
    assert cur.count() == cur.select("source_job_key").distinct().count()
