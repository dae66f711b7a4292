"""Whole payloads stay out of shuffles, and texts are read once."""

import re

import pytest

from jobpulse.operators import ingest, staging


@pytest.mark.parametrize("job", [staging.stage_postings, staging.classify_work_mode, staging.classify_seniority, ingest.payload_hash_audit, ingest.quarantine_bad_raw_rows])
def test_no_exchange_carries_payloads(spark, sf001, job):
    feeds = [spark.read.parquet(f"{sf001}/{feed}_raw_postings.parquet") for feed in ("ft", "az")]
    plan = job(*feeds)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert exchanges and not any("raw_payload_json" in e for e in exchanges)


@pytest.mark.parametrize("job", [staging.classify_work_mode, staging.classify_seniority])
def test_a_description_is_read_once_for_all_rules(spark, sf001, job):
    feeds = [spark.read.parquet(f"{sf001}/{feed}_raw_postings.parquet") for feed in ("ft", "az")]
    assert job(*feeds)._jdf.queryExecution().optimizedPlan().toString().count("$.description") == 1


def test_staging_reads_all_fields_of_a_payload_at_once(spark, sf001):
    feeds = [spark.read.parquet(f"{sf001}/{feed}_raw_postings.parquet") for feed in ("ft", "az")]
    plan = staging.stage_postings(*feeds)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant_get") == len(feeds)


@pytest.mark.parametrize("job", [ingest.landed_records, ingest.landed_request_log])
def test_a_landed_page_is_parsed_once(spark, sf001, job):
    pages = spark.read.parquet(f"{sf001}/landed_pages.parquet")
    assert job(pages)._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1
