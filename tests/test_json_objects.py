import datetime as dt

from jobpulse.operators import ingest, staging
from jobpulse.sources.schemas import TABLE_SCHEMAS
from tests.helpers import raw_df, raw_row

T = dt.datetime(2026, 6, 10, 8, 0, tzinfo=dt.timezone.utc)


def test_objects_after_any_white_space_are_staged(spark):
    payloads = {"plain": '{"id": "1"}', "newline": '\n{"id": "1"}', "tab": '\t \r\n{"id": "1"}', "list": "\n[1]", "text": '\n"{"', "cut": '\n{"id": '}
    rows = raw_df(spark, [raw_row("france_travail", k, v) for k, v in payloads.items()])
    assert {r.source_job_id for r in staging.parsed_objects(rows).collect()} == {"plain", "newline", "tab"}


def page(spark, body, headers="{}"):
    values = {"page_path": "p", "batch_id": "b", "request_id": "r", "source_name": "france_travail", "search_scope_key": "s", "endpoint": "e",
              "request_url": None, "request_params_json": "{}", "page_number": 0, "page_size": 150, "response_status_code": 200,
              "response_headers_json": headers, "requested_at": T, "received_at": T, "body": body}
    schema = TABLE_SCHEMAS["landed_pages"]
    return spark.createDataFrame([tuple(values[f.name] for f in schema)], schema)


def test_a_page_that_starts_with_a_newline_loads(spark):
    found = page(spark, '\n\t{"resultats": [{"id": "7"}]}')
    assert [r.source_job_id for r in ingest.landed_records(found).collect()] == ["7"]
    assert ingest.landed_request_log(found).first().error_message is None


def test_the_stored_log_has_no_credentials(spark):
    # The tokens are made up for this test.
    headers = '{"Authorization": "Bearer made-up", "COOKIE": "made=up", "set-cookie": "x", "Content-Range": "offres 0-1/2"}'
    stored = ingest.landed_request_log(page(spark, "[]", headers)).first().response_headers_json
    assert stored == '{"Content-Range":"offres 0-1/2"}'
