"""Import of saved response files, and alerts while pages arrive. All records are made up for the tests."""

import datetime as dt
import json
from jobpulse.sources.schemas import LANDED_PAGES
from jobpulse.streaming import state
from tests.helpers import T0, raw_df, raw_row

FILES = {
    "france_travail/2026/a b+c%20.json": {"resultats": [{"id": "known"}, {"id": "new-1"}, {"id": "new-1"}, None]},
    "france_travail/again.json": [{"id": "new-1"}, {"id": "new-2"}],
    "france_travail/none.json": {"resultats": []},
    "france_travail/null.json": None,
    "france_travail/no-id.json": {"resultats": [{"id": "new-3"}, {"intitule": "no id"}]},
    "france_travail/scalar.json": "text",
    "france_travail/cut.json": b'{"resultats": [{"id": "new-4"}',
    "france_travail/twice.json": b'{"resultats": [{"id": "new-5", "id": "new-6"}]}',
    "france_travail/empty.json": b"",
    "adzuna/page.json": {"results": [{"id": 7}]},
}


def _save(folder, files):
    for name, body in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body if isinstance(body, bytes) else json.dumps(body).encode())


def _page(minute, *records):
    at, values = T0 + dt.timedelta(minutes=minute), {"page_path": f"{minute}.json", "batch_id": "b", "request_id": f"r{minute}", "source_name": "france_travail",
                                                     "search_scope_key": "s", "response_status_code": 200}
    values |= {"requested_at": at, "received_at": at, "body": json.dumps({"resultats": list(records)})}
    return tuple(values.get(f.name) for f in LANDED_PAGES)


def _job(job_id, good=True):
    text = "Data engineer junior: Python, SQL, dbt, Airflow, Docker" if good else "Cook in a school"
    return {"id": job_id, "intitule": text, "description": text, "dateCreation": "2026-06-09T08:00:00Z", "entreprise": {"nom": "Acme"},
            "lieuTravail": {"libelle": "69 - Lyon"}, "url": "https://jobs.example/1", "experienceLibelle": "Débutant accepté"}


def test_small_files_share_a_micro_batch(spark, tmp_path):
    for i in range(3):
        raw_df(spark, [raw_row("france_travail", "a", {"id": "a"}, batch=f"b{i}")]).coalesce(1).write.parquet(f"{tmp_path}/ft/{i}")
    raw_df(spark, [raw_row("adzuna", "z", {"id": "z"})]).coalesce(1).write.parquet(f"{tmp_path}/az/0")
    state.start_state_stream(spark, f"{tmp_path}/ft/*", f"{tmp_path}/az/*", f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    (epoch,) = (tmp_path / "table").iterdir()
    assert {r.source_job_key: r.observation_count for r in spark.read.parquet(str(epoch)).collect()} == {"france_travail:a": 3, "adzuna:z": 1}
