"""History reports against a replay in plain Python over the observation history."""

from collections import defaultdict

import pandas as pd
import pytest

from jobpulse import queries as Q
from jobpulse.plans.layers import Layers


@pytest.fixture(scope="module")
def history(spark, sf001):
    """Snapshots, batches and the scopes that each batch requested."""
    layers = Layers.load(spark, sf001)
    columns = ["source_job_key", "source_name", "raw_job_posting_id", "batch_id", "search_scope_key", "retrieved_at", "updated_at", "published_at", "payload_hash"]
    scopes = defaultdict(set)
    for r in layers.raw.api_requests.select("batch_id", "source_name", "search_scope_key").collect():
        scopes[r.batch_id].add((r.source_name, r.search_scope_key))
    return layers.snapshots.select(*columns).collect(), layers.raw.load_batches.collect(), scopes


def _replay(snapshots, batches, scopes):
    """Feed, openness and missing-since batch of each posting, as the batches leave them."""
    timeline = defaultdict(list)
    for b in sorted((b for b in batches if b.status == "success"), key=lambda b: (b.started_at, b.batch_id)):
        for scope in scopes[b.batch_id]:
            timeline[scope].append(b)
    seen = defaultdict(list)
    for s in snapshots:
        seen[s.source_job_key].append(s)
    out = {}
    for key, rows in seen.items():
        best = max(rows, key=lambda s: (s.updated_at or s.published_at or s.retrieved_at, s.retrieved_at, s.raw_job_posting_id))
        last = max(rows, key=lambda s: (s.retrieved_at, s.raw_job_posting_id))
        runs = timeline[best.source_name, best.search_scope_key]
        there = {s.batch_id for s in rows if s.search_scope_key == last.search_scope_key}
        missed = [b.batch_id for b in timeline[last.source_name, last.search_scope_key] if b.started_at > last.retrieved_at and b.batch_id not in there]
        out[key] = (best.source_name, not runs or runs[-1].batch_id == best.batch_id, missed[0] if missed else None)
    return out


def test_active_postings_by_batch_equals_replay(spark, sf001, history):
    """The state after a batch is the one over all batches started by then."""
    snapshots, batches, scopes = history
    want = {}
    for b in batches:
        if b.status == "success":
            known = [x for x in batches if x.started_at <= b.started_at]
            ids = {x.batch_id for x in known}
            state = [is_open for feed, is_open, _ in _replay([s for s in snapshots if s.batch_id in ids], known, scopes).values() if feed == b.source_name]
            want[b.batch_id] = (sum(state), len(state) - sum(state))
    got = {r.batch_id: (r.active_postings, r.closed_postings) for r in Q.active_postings_by_batch(spark, sf001).collect()}
    assert got == want


def test_payload_version_history_equals_replay(spark, sf001, history):
    rows, want = defaultdict(list), {}
    for s in sorted(history[0], key=lambda s: (s.retrieved_at, s.raw_job_posting_id)):
        rows[s.source_job_key].append(s)
    for key, each in rows.items():
        pairs = list(zip(each, each[1:], strict=False))
        changed = [b.retrieved_at for a, b in pairs if a.payload_hash != b.payload_hash]
        back = sum(1 for a, b in pairs if a.updated_at and b.updated_at and b.updated_at < a.updated_at)
        want[key] = (len({s.payload_hash for s in each}), len(changed), back, each[0].retrieved_at, changed[-1] if changed else each[0].retrieved_at)
    got = {r.source_job_key: (r.distinct_versions, r.version_changes, r.backward_updates, r.first_version_at, r.last_version_at)
           for r in Q.payload_version_history(spark, sf001).collect()}
    assert got == want


def test_posting_churn_equals_replay(spark, sf001, history):
    snapshots, batches, scopes = history
    closed = [missed for _, _, missed in _replay(snapshots, batches, scopes).values()]
    start, want = {b.batch_id: b.started_at for b in batches}, {}
    for b in batches:
        if b.status == "success":
            seen = {s.source_job_key for s in snapshots if s.batch_id == b.batch_id}
            earlier = {s.source_job_key for s in snapshots if s.batch_id in start and start[s.batch_id] < b.started_at}
            want[b.batch_id] = (len(seen), len(seen - earlier), closed.count(b.batch_id))
    got = {r.batch_id: (r.seen_postings, r.new_postings, r.closed_postings) for r in Q.posting_churn_by_batch(spark, sf001).collect()}
    assert got == want


def test_posting_lifetimes_brute_force(spark, sf001):
    import datetime as dt

    cur = Layers.load(spark, sf001).current.toPandas()
    got = {(r.source_name, r.search_scope_key): r for r in Q.posting_lifetimes(spark, sf001).collect()}
    now = pd.Timestamp(dt.datetime(2026, 6, 30, 12))
    for (feed, scope), g in cur.groupby(["source_name", "latest_search_scope_key"]):
        r = got[(feed, scope)]
        closed = g[g.missing_since_batch_id.notna()]
        lived = (closed.missing_since_started_at - closed.first_seen_at).dt.total_seconds() / 86400
        opened = g[g.is_active.isna() | g.is_active.eq(True)]
        assert r.closed_postings == len(closed) and r.open_postings == len(opened)
        if len(closed):
            assert abs(r.avg_days_open - lived.mean()) < 1e-6 and abs(r.max_days_open - lived.max()) < 1e-6
            assert lived.quantile(0.0) <= r.median_days_open <= lived.max()
        age = (now - opened.first_seen_at.dt.tz_localize(None)).dt.total_seconds() / 86400 if len(opened) else None
        if len(opened):
            assert abs(r.avg_open_age_days - age.mean()) < 1e-6
