"""Declared schemas of the raw tables. JSON payloads stay text at rest."""

from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, I, L, B, TS = StringType(), IntegerType(), LongType(), BooleanType(), TimestampType()

SEARCH_CONFIGS = _schema(
    ("config_id", L), ("source_name", S), ("pipeline_name", S), ("keywords", S), ("location", S),
    ("contract_type", S), ("remote", S), ("country", S), ("max_pages", I), ("page_size", I),
    ("is_enabled", B), ("updated_at", TS),
)

SKILL_DICTIONARY = _schema(
    ("skill_order", I), ("skill_name", S), ("skill_category", S), ("skill_role", S), ("pattern", S),
)

LOAD_BATCHES = _schema(
    ("batch_id", S), ("source_name", S), ("pipeline_name", S), ("started_at", TS), ("finished_at", TS),
    ("status", S), ("triggered_by", S), ("records_loaded", I), ("requests_made", I),
    ("error_message", S), ("created_at", TS),
)

API_REQUESTS = _schema(
    ("request_id", S), ("batch_id", S), ("source_name", S), ("endpoint", S), ("http_method", S),
    ("request_url", S), ("request_params_json", S), ("search_scope_key", S), ("page_number", I),
    ("page_size", I), ("response_status_code", I), ("response_time_ms", I),
    ("response_headers_json", S), ("started_at", TS), ("finished_at", TS), ("created_at", TS),
    ("error_message", S),
)

RAW_POSTINGS = _schema(
    ("raw_job_posting_id", S), ("batch_id", S), ("request_id", S), ("source_name", S),
    ("source_job_id", S), ("source_job_key", S), ("search_scope_key", S), ("raw_payload_json", S),
    ("payload_hash", S), ("ingested_at", TS), ("created_at", TS),
)

LANDED_PAGES = _schema(
    ("page_path", S), ("batch_id", S), ("request_id", S), ("source_name", S),
    ("search_scope_key", S), ("endpoint", S), ("request_url", S), ("request_params_json", S),
    ("page_number", I), ("page_size", I), ("response_status_code", I),
    ("response_headers_json", S), ("requested_at", TS), ("received_at", TS), ("body", S),
)

TABLE_SCHEMAS = {
    "search_configs": SEARCH_CONFIGS,
    "skill_dictionary": SKILL_DICTIONARY,
    "load_batches": LOAD_BATCHES,
    "api_requests": API_REQUESTS,
    "ft_raw_postings": RAW_POSTINGS,
    "az_raw_postings": RAW_POSTINGS,
    "landed_pages": LANDED_PAGES,
}

# Raw posting table of each feed.
RAW_TABLE_OF_FEED = {"france_travail": "ft_raw_postings", "adzuna": "az_raw_postings"}
