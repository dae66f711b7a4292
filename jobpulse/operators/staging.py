"""Staging: type each feed's raw JSON records into one shared 22-column shape.

One row in, one row out (less the copies of raw rows that retried appends
write). Each payload is parsed once into a variant and its fields are read
with `try_variant_get`, so malformed text yields nulls instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions import rules as R
from jobpulse.functions.jsonfn import opens_object, parse, text_at
from jobpulse.functions.text import clean, contains_any
from jobpulse.functions.timefn import guarded_timestamp

ENVELOPE = ["raw_job_posting_id", "source_name", "source_job_id", "source_job_key", "batch_id",
            "request_id", "search_scope_key", "payload_hash"]

STAGED_COLUMNS = [
    "raw_job_posting_id", "source_name", "source_job_id", "source_job_key", "batch_id", "request_id",
    "search_scope_key", "job_title", "company_name", "location_raw", "city", "region", "country",
    "contract_type", "work_mode", "seniority_level", "description_text", "published_at",
    "updated_at", "retrieved_at", "source_url", "payload_hash",
]

#: The payload fields that staging reads of each feed.
FT_FIELDS = """
    intitule string, entreprise struct<nom: string>, description string, typeContrat string, typeContratLibelle string,
    lieuTravail struct<libelle: string, commune: string, nomCommune: string, pays: string>,
    teletravail string, experienceLibelle string, experienceExige string, dateCreation string, dateActualisation string,
    origineOffre struct<urlOrigine: string>, urlOrigine string, url string"""
AZ_FIELDS = """
    title string, company struct<display_name: string>, location struct<display_name: string, area: array<string>>,
    contract_type string, description string, created string, redirect_url string"""


def distinct_raw(raw: DataFrame, together: bool = False) -> DataFrame:
    """Drop exact copies of raw rows; rows sharing a raw id are copies of each other.

    With `together`, rows of a posting end up next to each other. Stored like that, texts that
    repeat take little room, and a rollup by posting merges most rows before its shuffle.
    """
    if together:
        return raw.repartition("source_job_key").dropDuplicates(["source_job_key", "raw_job_posting_id"])
    return raw.dropDuplicates(["raw_job_posting_id"])


def parsed_objects(raw: DataFrame) -> DataFrame:
    """Raw rows whose payload is a JSON object, with the parsed payload in `v`.

    Copies of raw rows are still there. They are dropped (`distinct_raw`) from what
    a job reads out of the payloads, so that payloads never go through a shuffle.
    """
    return raw.select("*", object_payload(F.col("raw_payload_json")))


def object_payload(raw_json: Column) -> Column:
    """Generator of the parsed payload `v`: one row when the text is a JSON object, none otherwise.

    Rows are dropped by the generator rather than by a filter on the parsed
    value: a filter would be pushed below the parsing projection and parse
    every payload twice.
    """
    parsed = F.array(F.struct(parse(raw_json).alias("v")))
    return F.inline(F.when(opens_object(raw_json), F.filter(parsed, lambda x: x["v"].isNotNull())))


def _lower0(c: Column) -> Column:
    return F.lower(F.coalesce(c, F.lit("")))


def _payload_text(name: str) -> Column:
    """A field of the payload `v`, for jobs that read only one or two."""
    return text_at(F.col("v"), f"$.{name}")


def _field(name: str) -> Column:
    """A field that `with_fields` has read."""
    return F.col(f"_f.{name}")


def with_fields(parsed: DataFrame, fields: str) -> DataFrame:
    """Add the payload's `fields` (a struct type) as `_f`, read in one pass over each object.

    Reading them by path would search the object's keys again for every field. The values are the same.
    """
    return parsed.withColumn("_f", F.try_variant_get(F.col("v"), "$", f"struct<{fields}>"))


def with_ft_texts(parsed: DataFrame, text: Callable[[str], Column] = _payload_text) -> DataFrame:
    """Add what France Travail's rules look at, so that each text is read and lowercased once for all of them."""
    return parsed.withColumns({
        "_telework": _lower0(text("teletravail")),
        "_experience": F.lower(F.coalesce(text("experienceLibelle"), text("experienceExige"), F.lit("")))})


def with_az_texts(parsed: DataFrame, text: Callable[[str], Column] = _payload_text) -> DataFrame:
    """Add what Adzuna's rules look at, so that each text is read and lowercased once for all of them."""
    return parsed.withColumns({"_title": _lower0(text("title")), "_description": _lower0(text("description"))})


def work_mode_ft() -> Column:
    t = F.col("_telework")
    return (F.when(contains_any(t, R.FT_ON_SITE), "on_site")
            .when(contains_any(t, R.FT_REMOTE), "remote")
            .when(contains_any(t, R.FT_HYBRID), "hybrid")
            .otherwise("unknown"))


def work_mode_az() -> Column:
    t, d = F.col("_title"), F.col("_description")
    return (F.when(d.rlike(R.AZ_REMOTE_PATTERN) | contains_any(d, R.AZ_REMOTE_D)
                   | contains_any(t, R.AZ_REMOTE_T), "remote")
            .when(contains_any(d, R.AZ_HYBRID_D), "hybrid")
            .when(contains_any(d, R.AZ_ON_SITE_D), "on_site")
            .otherwise("unknown"))


def seniority_ft() -> Column:
    e = F.col("_experience")
    return (F.when(contains_any(e, R.FT_JUNIOR), "junior")
            .when(contains_any(e, R.FT_SENIOR), "senior")
            .otherwise("unknown"))


def seniority_az() -> Column:
    t, d = F.col("_title"), F.col("_description")
    return (F.when(contains_any(t, R.AZ_JUNIOR_T) | contains_any(d, R.AZ_JUNIOR_D), "junior")
            .when(contains_any(t, R.AZ_SENIOR_T) | contains_any(d, R.AZ_SENIOR_D), "senior")
            .otherwise("unknown"))


def _ft_city() -> Column:
    libelle = clean(_field("lieuTravail.libelle"))
    prefix = r"^[0-9]{2,3}\s*-\s*"
    return F.coalesce(
        clean(_field("lieuTravail.nomCommune")),
        F.when(libelle.rlike(prefix), F.regexp_replace(libelle, prefix, "")),
        clean(_field("lieuTravail.commune")),
    )


def stage_ft(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """France Travail records to the staged shape."""
    rows = stage_ft_parsed(parsed_objects(raw))
    return distinct_raw(rows) if distinct else rows


def stage_ft_parsed(parsed: DataFrame) -> DataFrame:
    """As `stage_ft`, for rows whose payload object is already parsed into `v`."""
    return with_ft_texts(with_fields(parsed, FT_FIELDS), _field).select(
        *ENVELOPE,
        clean(_field("intitule")).alias("job_title"),
        clean(_field("entreprise.nom")).alias("company_name"),
        clean(F.coalesce(_field("lieuTravail.libelle"), _field("lieuTravail.commune"),
                         _field("lieuTravail.nomCommune"))).alias("location_raw"),
        _ft_city().alias("city"),
        F.lit(None).cast("string").alias("region"),
        F.coalesce(clean(_field("lieuTravail.pays")), F.lit("France")).alias("country"),
        F.upper(clean(F.coalesce(_field("typeContrat"), _field("typeContratLibelle")))).alias("contract_type"),
        work_mode_ft().alias("work_mode"),
        seniority_ft().alias("seniority_level"),
        clean(_field("description")).alias("description_text"),
        guarded_timestamp(_field("dateCreation")).alias("published_at"),
        guarded_timestamp(_field("dateActualisation")).alias("updated_at"),
        F.col("ingested_at").alias("retrieved_at"),
        clean(F.coalesce(_field("origineOffre.urlOrigine"), _field("urlOrigine"),
                         _field("url"))).alias("source_url"),
    ).select(*STAGED_COLUMNS)


def stage_az(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Adzuna records to the staged shape."""
    rows = stage_az_parsed(parsed_objects(raw))
    return distinct_raw(rows) if distinct else rows


def stage_az_parsed(parsed: DataFrame) -> DataFrame:
    """As `stage_az`, for rows whose payload object is already parsed into `v`."""
    return with_az_texts(with_fields(parsed, AZ_FIELDS), _field).select(
        *ENVELOPE,
        clean(_field("title")).alias("job_title"),
        clean(_field("company.display_name")).alias("company_name"),
        clean(_field("location.display_name")).alias("location_raw"),
        clean(F.get(_field("location.area"), F.lit(2))).alias("city"),
        clean(F.get(_field("location.area"), F.lit(1))).alias("region"),
        F.coalesce(clean(F.get(_field("location.area"), F.lit(0))), F.lit("France")).alias("country"),
        F.upper(clean(_field("contract_type"))).alias("contract_type"),
        work_mode_az().alias("work_mode"),
        seniority_az().alias("seniority_level"),
        clean(_field("description")).alias("description_text"),
        guarded_timestamp(_field("created")).alias("published_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.col("ingested_at").alias("retrieved_at"),
        clean(_field("redirect_url")).alias("source_url"),
    ).select(*STAGED_COLUMNS)


def stage_postings(ft_raw: DataFrame, az_raw: DataFrame, distinct: bool = True, together: bool = False) -> DataFrame:
    """Both feeds in one staged table; duplicates of a posting across pages are kept.

    `distinct=False` keeps copies of raw rows, for jobs that count distinct raw ids.
    `together` puts the rows of a posting next to each other, for tables that are stored.
    """
    feeds = stage_ft(ft_raw, False), stage_az(az_raw, False)
    ft, az = (distinct_raw(rows, together) for rows in feeds) if distinct else feeds
    return ft.unionByName(az)


def classify_work_mode(ft_raw: DataFrame, az_raw: DataFrame) -> DataFrame:
    ft = with_ft_texts(parsed_objects(ft_raw)).select("raw_job_posting_id", "source_name", work_mode_ft().alias("work_mode"))
    az = with_az_texts(parsed_objects(az_raw)).select("raw_job_posting_id", "source_name", work_mode_az().alias("work_mode"))
    return distinct_raw(ft).unionByName(distinct_raw(az))


def classify_seniority(ft_raw: DataFrame, az_raw: DataFrame) -> DataFrame:
    ft = with_ft_texts(parsed_objects(ft_raw)).select("raw_job_posting_id", "source_name", seniority_ft().alias("seniority_level"))
    az = with_az_texts(parsed_objects(az_raw)).select("raw_job_posting_id", "source_name", seniority_az().alias("seniority_level"))
    return distinct_raw(ft).unionByName(distinct_raw(az))
