import datetime as dt

from jobpulse.operators import staging
from tests.helpers import by_key, raw_df, raw_row

UTC = dt.timezone.utc


def _ft(spark, payloads):
    rows = [raw_row("france_travail", str(i), p) for i, p in enumerate(payloads)]
    return by_key(staging.stage_ft(raw_df(spark, rows)), "source_job_id")


def _az(spark, payloads):
    rows = [raw_row("adzuna", str(i), p) for i, p in enumerate(payloads)]
    return by_key(staging.stage_az(raw_df(spark, rows)), "source_job_id")


def test_ft_work_mode_ladder(spark):
    cases = ["Non", "Pas de télétravail", "Télétravail total", "100%", "Full remote", "Télétravail possible",
             "Partiel", "Hybride", "ponctuel", "occasionnel", None]
    want = ["on_site", "on_site", "remote", "remote", "remote", "hybrid", "hybrid", "hybrid", "hybrid",
            "unknown", "unknown"]
    got = _ft(spark, [{"id": str(i), "teletravail": c} for i, c in enumerate(cases)])
    assert [got[str(i)]["work_mode"] for i in range(len(cases))] == want


def test_ft_seniority_ladder_and_fallback(spark):
    payloads = [
        {"experienceLibelle": "Débutant accepté"},
        {"experienceLibelle": "10 ans"},          # '0 an' inside '10 ans': junior
        {"experienceLibelle": "Expérience exigée de 5 An(s)"},
        {"experienceLibelle": None, "experienceExige": "Junior"},
        {"experienceLibelle": "", "experienceExige": "senior"},   # blank does not fall back
        {"experienceLibelle": "3 ans"},
    ]
    got = _ft(spark, payloads)
    assert [got[str(i)]["seniority_level"] for i in range(6)] == ["junior", "junior", "senior", "junior",
                                                                  "unknown", "unknown"]


def test_az_work_mode_and_seniority(spark):
    payloads = [
        {"title": "Data Engineer", "description": "100 postes sans télétravail"},   # LIKE wildcard: remote
        {"title": "Senior remote engineer", "description": "x"},
        {"title": "Dev", "description": "Hybrid work: 2 days"},
        {"title": "Dev", "description": "Travail en présentiel"},
        {"title": "Lead Dev", "description": "nothing"},
        {"title": "Dev", "description": "Profil débutant accepté"},
        {"title": "Dev", "description": None},
    ]
    got = _az(spark, payloads)
    assert [got[str(i)]["work_mode"] for i in range(7)] == ["remote", "remote", "hybrid", "on_site", "unknown",
                                                            "unknown", "unknown"]
    assert [got[str(i)]["seniority_level"] for i in range(7)] == ["unknown", "senior", "unknown", "unknown",
                                                                  "senior", "junior", "unknown"]


def test_ft_location_parsing(spark):
    payloads = [
        {"lieuTravail": {"libelle": "69 - Lyon", "commune": "69123"}},
        {"lieuTravail": {"libelle": "69-Lyon"}},
        {"lieuTravail": {"libelle": "Paris 75", "commune": "75056"}},
        {"lieuTravail": {"libelle": "Lyon", "nomCommune": "  Lyon 3e  "}},
        {"lieuTravail": {"libelle": "  ", "commune": "33063", "pays": " "}},
        {"lieuTravail": {"libelle": "Bordeaux", "pays": "Belgique"}},
    ]
    got = _ft(spark, payloads)
    assert [got[str(i)]["city"] for i in range(6)] == ["Lyon", "Lyon", "75056", "Lyon 3e", "33063", None]
    # location_raw takes the first non-null value before cleaning, so a blank libelle blocks the fallback
    assert got["4"]["location_raw"] is None
    assert got["4"]["country"] == "France" and got["5"]["country"] == "Belgique"


def test_az_area_positions_and_contract(spark):
    payloads = [
        {"location": {"display_name": "Lyon, Rhône", "area": ["France", "Auvergne-Rhône-Alpes", "Rhône", "Lyon"]},
         "contract_type": " permanent "},
        {"location": {"area": ["Belgique"]}},
        {"location": {"area": []}, "contract_type": ""},
    ]
    got = _az(spark, payloads)
    assert (got["0"]["country"], got["0"]["region"], got["0"]["city"]) == ("France", "Auvergne-Rhône-Alpes", "Rhône")
    assert (got["1"]["country"], got["1"]["region"], got["1"]["city"]) == ("Belgique", None, None)
    assert got["2"]["country"] == "France" and got["2"]["contract_type"] is None
    assert got["0"]["contract_type"] == "PERMANENT"


def test_timestamps_guarded(spark):
    payloads = [
        {"dateCreation": "2026-05-07T21:23:54+02:00", "dateActualisation": "2026-06-17T01:49:38.000Z"},
        {"dateCreation": "2026-01-26"},
        {"dateCreation": "26/01/2026"},
        {"dateCreation": "2026-13-45"},
        {"dateCreation": None},
    ]
    got = _ft(spark, payloads)
    assert got["0"]["published_at"] == dt.datetime(2026, 5, 7, 19, 23, 54)
    assert got["0"]["updated_at"] == dt.datetime(2026, 6, 17, 1, 49, 38)
    assert got["1"]["published_at"] == dt.datetime(2026, 1, 26)
    assert got["2"]["published_at"] is None and got["3"]["published_at"] is None and got["4"]["published_at"] is None


def test_contract_first_choice_blocks_fallback(spark):
    got = _ft(spark, [{"typeContrat": "", "typeContratLibelle": "CDI"}, {"typeContratLibelle": "cdd"}])
    assert got["0"]["contract_type"] is None
    assert got["1"]["contract_type"] == "CDD"


def test_non_object_payloads_and_copies_are_dropped(spark):
    rows = [raw_row("adzuna", "1", {"title": "A"}), raw_row("adzuna", "1", {"title": "A"}),
            raw_row("adzuna", "2", "[]"), raw_row("adzuna", "3", "null"), raw_row("adzuna", "4", '"text"'),
            raw_row("adzuna", "5", '{"title": "trunc')]
    out = staging.stage_az(raw_df(spark, rows)).collect()
    assert [r.source_job_id for r in out] == ["1"]
