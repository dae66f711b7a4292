import glob
import json
import os
import tempfile
from dataclasses import replace
from jobpulse.plans.refresh import PUBLISHED, full_refresh
from jobpulse.sources.tables import RawTables


def _hashable(v):
    return tuple(_hashable(x) for x in v) if isinstance(v, list) else v


def _table(spark, out, name):
    (run,) = glob.glob(f"{out}/run=*")
    return {tuple(_hashable(x) for x in r) for r in spark.read.parquet(f"{run}/{name}").collect()}, run


def test_rerun_publishes_the_same_tables(spark, sf001):
    outs = [tempfile.mkdtemp(prefix="refresh-") for _ in range(2)]
    counts = [{r.table_name: r.row_count for r in full_refresh(spark, RawTables.load(spark, sf001), o).collect()}
              for o in outs]
    assert counts[0] == counts[1] and list(counts[0]) == PUBLISHED
    for name in ("current_postings", "scored_postings", "relevant_jobs", "skill_demand", "feed_health"):
        a, run_a = _table(spark, outs[0], name)
        b, _ = _table(spark, outs[1], name)
        assert a == b, name
    (status,) = [json.loads(r.value) for r in spark.read.text(f"{run_a}/_run_status.json").collect()]
    violations = spark.read.parquet(f"{run_a}/quality_violations").count()
    assert status == {"status": "passed" if violations == 0 else "failed", "violations": violations, "feeds_not_loaded": {}}
