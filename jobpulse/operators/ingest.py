"""Ingestion: landed response pages to raw records and request-log rows, the
request manifest of configured searches, scope keys, paging headers, header
redaction, payload hash audits, raw-row quarantine and batch closing.

Every page is parsed once into a variant on the executors; records are split
with `posexplode`, and the per-page rules (reject the page when one record
lacks an id) run as array expressions before exploding, so no page is ever
gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions import rules as R
from jobpulse.functions.jsonfn import canonical_hash, is_object_text, opens_object, parse
from jobpulse.functions.text import scope_slug
from jobpulse.operators.staging import distinct_raw, parsed_objects

# ---------------------------------------------------------------- landed pages

_FALSY_JSON = ('""', "0", "0.0", "false", "{}", "[]", "null")


def _truthy(x: Column) -> Column:
    """Python truthiness of a variant value (missing and JSON null are false)."""
    return x.isNotNull() & ~F.to_json(x).isin(*_FALSY_JSON)


def _pick_container(v: Column, names: tuple[str, ...]) -> Column:
    """The record container: the primary field unless missing or null, else the first truthy fallback."""
    first = F.try_variant_get(v, f"$.{names[0]}", "variant")
    first_present = first.isNotNull() & ~F.is_variant_null(first)
    fallback = None
    for n in reversed(names[1:]):
        x = F.try_variant_get(v, f"$.{n}", "variant")
        fallback = F.when(_truthy(x), x) if fallback is None else F.when(_truthy(x), x).otherwise(fallback)
    return F.when(first_present, first).otherwise(fallback)


def _is_object(e: Column) -> Column:
    return F.try_variant_get(e, "$", "map<string,variant>").isNotNull()


def _record_id(e: Column, fields: tuple[str, ...]) -> Column:
    ids = [F.nullif(F.regexp_replace(F.try_variant_get(e, f"$.{f}", "string"), r"(?U)^\s+|\s+$", ""), F.lit(""))
           for f in fields]
    return F.coalesce(*ids)


def _with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that many expressions read. A generator makes it, since the optimizer would copy a projection's expression into each of them."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Per page: its record array (or null), whether it loads, and its error text.

    A page loads records when its status is 2xx and its body is valid JSON
    without duplicate keys. A null body or JSON null has no records. A scalar
    body, or a container that is not an array, is a page error; so is an object
    record without an id, which rejects the whole page.
    """
    feed = F.col("source_name")
    container = (F.when(feed == R.FT, _pick_container(F.col("_v"), R.RECORD_CONTAINERS[R.FT]))
                 .when(feed == R.AZ, _pick_container(F.col("_v"), R.RECORD_CONTAINERS[R.AZ])))
    status_ok = F.col("response_status_code").between(200, 299)
    df = _with_once(pages, "_v", parse(F.col("body")))
    is_null_body = F.col("body").isNull() | F.is_variant_null("_v")
    top_array = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    is_obj_body = opens_object(F.col("body"))
    cont_arr = F.try_variant_get(container, "$", "array<variant>")
    records = (F.when(is_null_body, F.array())
               .when(top_array.isNotNull(), top_array)
               .when(is_obj_body, F.when(container.isNull(), F.array()).otherwise(cont_arr)))
    df = _with_once(df, "_records", records)
    id_fields_ok = F.forall(
        F.filter("_records", _is_object),
        lambda e: F.when(feed == R.FT, _record_id(e, R.ID_FIELDS[R.FT]))
                   .otherwise(_record_id(e, R.ID_FIELDS[R.AZ])).isNotNull())
    error = (F.when(~status_ok | F.col("response_status_code").isNull(),
                    F.concat(F.lit("HTTP "), F.coalesce(F.col("response_status_code").cast("string"), F.lit("no status"))))
             .when(F.col("body").isNotNull() & F.col("_v").isNull(), F.lit("invalid JSON body"))
             .when(F.col("_records").isNull(), F.lit("unexpected response shape"))
             .when(~id_fields_ok, F.lit("record without a source job id")))
    return df.withColumn("page_error", error).withColumn("loads", F.col("page_error").isNull())


def landed_records(pages: DataFrame) -> DataFrame:
    """One row per loaded record of the landed pages, with key, hash and position."""
    p = parse_pages(pages).where("loads")
    ex = p.select("request_id", "batch_id", "source_name", "search_scope_key", "received_at",
                  F.posexplode("_records").alias("record_position", "rec"))
    ex = ex.where(_is_object(F.col("rec")))
    sid = F.when(F.col("source_name") == R.FT, _record_id(F.col("rec"), R.ID_FIELDS[R.FT])) \
        .otherwise(_record_id(F.col("rec"), R.ID_FIELDS[R.AZ]))
    return ex.select(
        "request_id", F.col("record_position").cast("int").alias("record_position"), "batch_id", "source_name",
        sid.alias("source_job_id"), F.concat(F.col("source_name"), F.lit(":"), sid).alias("source_job_key"),
        "search_scope_key", canonical_hash(F.col("rec")).alias("payload_hash"),
        F.col("received_at").alias("ingested_at"), F.to_json("rec").alias("raw_payload_json"))


def landed_request_log(pages: DataFrame) -> DataFrame:
    """One request-log row per landed page, failures included; headers with credentials are left out."""
    p = parse_pages(pages)
    return p.select(
        "request_id", "batch_id", "source_name", "endpoint", F.lit("GET").alias("http_method"), "request_url",
        F.coalesce("request_params_json", F.lit("{}")).alias("request_params_json"), "search_scope_key",
        "page_number", "page_size", "response_status_code", F.lit(None).cast("int").alias("response_time_ms"),
        F.coalesce(F.to_json(_without_credentials(F.col("response_headers_json"))), F.lit("{}")).alias("response_headers_json"),
        F.col("requested_at").alias("started_at"), F.col("received_at").alias("finished_at"),
        F.col("received_at").alias("created_at"), F.col("page_error").alias("error_message"))


def raw_rows_from_records(records: DataFrame) -> DataFrame:
    """Raw-table rows for loaded records. A row's id is its request and position,
    so a retried task or a rerun produces the same ids."""
    return records.select(
        F.concat_ws(":", "request_id", "record_position").alias("raw_job_posting_id"), "batch_id", "request_id", "source_name", "source_job_id",
        "source_job_key", "search_scope_key", "raw_payload_json", "payload_hash", "ingested_at",
        F.col("ingested_at").alias("created_at"), "record_position")


# ------------------------------------------------------------ request manifest

def _json_pairs(entries: Column) -> Column:
    """Key-sorted JSON object text with `, ` and `: ` separators from map entries of variants."""
    by_key = F.array_sort(entries, lambda a, b: F.when(a["key"] < b["key"], -1)
                          .when(a["key"] > b["key"], 1).otherwise(0))
    items = F.transform(by_key, lambda e: F.concat(
        F.to_json(e["key"].cast("variant")), F.lit(": "), F.to_json(e["value"])))
    return F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))


def scope_key(feed: Column, params: Column, keyword_param: Column, location: Column) -> Column:
    """`<feed>:<keyword slug>:<location slug>:<first 12 hex of SHA-256 of the params JSON>`."""
    digest = F.substring(F.sha2(_json_pairs(F.map_entries(params)), 256), 1, 12)
    kw = F.coalesce(scope_slug(keyword_param), F.lit("any_keywords"))
    loc = F.coalesce(scope_slug(location), F.lit("any_location"))
    return F.concat_ws(":", feed, kw, loc, digest)


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _config_scope_key() -> Column:
    """Scope key of a search configuration's values; only one feed searches by contract and remote work."""
    ft = F.col("source_name") == R.FT

    def entry(name: str, col: str) -> Column:
        return F.when(_present(F.col(col)), F.struct(F.lit(name).alias("key"), F.col(col).cast("variant").alias("value")))

    entries = F.when(ft, F.array_compact(F.array(entry("motsCles", "keywords"), entry("commune", "location"),
                                                 entry("typeContrat", "contract_type"), entry("teletravail", "remote")))) \
        .otherwise(F.array_compact(F.array(entry("what", "keywords"), entry("where", "location"))))
    kw, loc = (F.when(_present(F.col(c)), F.col(c)) for c in ("keywords", "location"))
    return F.when(F.size(entries) == 0, scope_key(F.col("source_name"), F.create_map().cast("map<string,variant>"), kw, loc)) \
        .otherwise(scope_key(F.col("source_name"), F.map_from_entries(entries), kw, loc))


def expand_search_grid(configs: DataFrame) -> DataFrame:
    """Every combination of the values that an ingestion job's enabled configurations use.

    Null and empty values both mean no restriction. `is_configured` tells whether
    the job searches the combination already. A job's values are configuration, so
    the size of its grid is what people have set up.
    """
    job, values = ["source_name", "pipeline_name"], ["keywords", "location", "contract_type", "remote"]
    used = [F.when(_present(F.col(c)) & (F.lit(c in values[:2]) | (F.col("source_name") == R.FT)), F.col(c)).alias(c) for c in values]
    set_up = configs.where(F.col("is_enabled")).select(*job, *used).distinct()
    # Sets skip nulls, so each value is wrapped.
    grid = set_up.groupBy(*job).agg(*(F.collect_set(F.struct(c)).alias(c) for c in values))
    for c in values:
        grid = grid.withColumn(c, F.explode(c)).withColumn(c, F.col(f"{c}.{c}"))
    grid, known = grid.alias("g"), set_up.withColumn("known", F.lit(True)).alias("s")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"s.{c}")) for c in (*job, *values)]
    return (grid.join(known, same, "left").select("g.*", F.col("known").isNotNull().alias("is_configured"))
            .select(*job, *values, _config_scope_key().alias("search_scope_key"), "is_configured"))


def build_request_manifest(configs: DataFrame) -> DataFrame:
    """One request per enabled configuration and page, with scope key and paging validity."""
    c, ft = configs.where(F.col("is_enabled")), F.col("source_name") == R.FT
    pages = F.when(F.col("max_pages") >= 1, F.sequence(F.lit(1), F.col("max_pages"))).otherwise(F.array())
    m = c.select("config_id", "source_name", "pipeline_name", "page_size", _config_scope_key().alias("search_scope_key"),
                 F.explode(pages).alias("page_number"))
    size, page = F.col("page_size"), F.col("page_number")
    start = (page - 1) * size
    end = start + size - 1
    ft_valid = size.between(1, R.FT_MAX_PAGE_SIZE) & (start <= R.FT_MAX_START) & (end <= R.FT_MAX_END)
    az_valid = size.between(1, R.AZ_MAX_PAGE_SIZE)
    m = m.select("config_id", F.col("page_number").cast("int").alias("page_number"), "source_name",
                 "pipeline_name", "search_scope_key",
                 F.when(ft, F.concat(start.cast("string"), F.lit("-"), end.cast("string"))).alias("range_param"),
                 "page_size", F.coalesce(F.when(ft, ft_valid).otherwise(az_valid), F.lit(False)).alias("_ok"))
    job_ok = F.min(F.col("_ok").cast("int")).over(Window.partitionBy("source_name", "pipeline_name")) == 1
    return m.withColumn("is_valid", job_ok).drop("_ok")


def scope_key_audit(requests: DataFrame) -> DataFrame:
    """Recompute each logged request's scope key from its parameters and compare."""
    params = F.try_variant_get(parse(F.col("request_params_json")), "$", "map<string,variant>")
    feed = F.col("source_name")
    paging_ft = F.array(*[F.lit(k) for k in R.PAGING_PARAMS[R.FT]])
    paging_az = F.array(*[F.lit(k) for k in R.PAGING_PARAMS[R.AZ]])
    paging = F.when(feed == R.FT, paging_ft).otherwise(paging_az)
    kept = F.map_filter(F.coalesce(params, F.create_map().cast("map<string,variant>")),
                        lambda k, v: ~F.array_contains(paging, k))

    def text(name: str) -> Column:
        t = F.try_variant_get(kept[name], "$", "string")
        return F.when(_present(t), t)

    kw = F.when(feed == R.FT, text("motsCles")).otherwise(text("what"))
    loc = F.when(feed == R.FT, F.coalesce(*[text(n) for n in R.LOCATION_PARAMS[R.FT]])).otherwise(text("where"))
    computed = scope_key(feed, kept, kw, loc)
    return requests.select("request_id", computed.alias("computed_scope_key"),
                           (computed == F.col("search_scope_key")).alias("matches"))


# ------------------------------------------------------------ request log views

def _header_map(c: Column) -> Column:
    return F.from_json(c, "map<string,string>")


def request_paging_ranges(requests: DataFrame) -> DataFrame:
    h = _header_map(F.col("response_headers_json"))["Content-Range"]
    pat = r"([0-9]+)\s*-\s*([0-9]+)\s*/\s*([0-9]+|\*)"
    hit = F.coalesce(h.rlike(pat), F.lit(False))
    return requests.select(
        "request_id",
        F.when(hit, F.regexp_extract(h, pat, 1).try_cast("bigint")).alias("range_first"),
        F.when(hit, F.regexp_extract(h, pat, 2).try_cast("bigint")).alias("range_last"),
        F.when(hit, F.regexp_extract(h, pat, 3).try_cast("bigint")).alias("range_total"))


def _without_credentials(headers_json: Column) -> Column:
    """The headers as a map, without those that carry credentials."""
    drop = F.array(*[F.lit(x) for x in R.REDACTED_HEADERS])
    return F.map_filter(_header_map(headers_json), lambda k, v: ~F.array_contains(drop, F.lower(k)))


def redact_request_headers(requests: DataFrame) -> DataFrame:
    kept = _without_credentials(F.col("response_headers_json"))
    return requests.select("request_id", F.explode(kept).alias("header_name", "header_value"))


# ------------------------------------------------------------ raw row audits

def payload_hash_audit(ft_raw: DataFrame, az_raw: DataFrame) -> DataFrame:
    h = canonical_hash(F.col("v"))
    each = [parsed_objects(raw).select("raw_job_posting_id", "source_name", h.alias("computed_hash"), (h == F.col("payload_hash")).alias("matches"))
            for raw in (ft_raw, az_raw)]
    return distinct_raw(each[0]).unionByName(distinct_raw(each[1]))


def quarantine_bad_raw_rows(ft_raw: DataFrame, az_raw: DataFrame) -> DataFrame:
    """Distinct raw rows that staging cannot use, with the first failing reason."""
    def reasons(raw: DataFrame, feed: str) -> DataFrame:
        obj = is_object_text(F.col("raw_payload_json"), parse(F.col("raw_payload_json")))
        key = F.concat(F.col("source_name"), F.lit(":"), F.col("source_job_id"))
        reason = (F.when(~F.coalesce(obj, F.lit(False)), "payload_not_object")
                  .when(~F.col("source_name").eqNullSafe(feed), "bad_source_name")
                  .when(~F.col("source_job_key").eqNullSafe(key), "bad_source_key"))
        return distinct_raw(raw.select("raw_job_posting_id", "source_name", reason.alias("reason")).where(F.col("reason").isNotNull()))
    return reasons(ft_raw, R.FT).unionByName(reasons(az_raw, R.AZ))


# ------------------------------------------------------------ batch closing

#: Parts of a batch whose failed requests are ranked on their own.
_PARTS = 64


def request_failed(requests: DataFrame | None = None) -> Column:
    code = F.col("response_status_code")
    return F.col("error_message").isNotNull() | code.isNull() | ~code.between(200, 299)


def close_load_batches(batches: DataFrame, requests: DataFrame, ft_raw: DataFrame, az_raw: DataFrame) -> DataFrame:
    """Final state of each batch that logged requests, from its request log and loaded rows."""
    failed = request_failed()
    per = requests.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("requests_made"),
        F.count_if(failed).alias("failed_requests"))
    # Each message adds at least its separator, so no more than the first ERROR_TEXT_LIMIT failed
    # requests with a message can show in a batch's text: the list gathered per batch stays
    # bounded however many requests one batch holds. The first ones of each part of a batch are
    # found by tasks of their own, and the batch's among these.
    errs = requests.where(failed & F.col("error_message").isNotNull()).select(
        "batch_id", "started_at", "request_id", "error_message", F.pmod(F.xxhash64("request_id"), F.lit(_PARTS)).alias("_part"))
    for group in (["batch_id", "_part"], ["batch_id"]):
        first = Window.partitionBy(*group).orderBy("started_at", "request_id")
        errs = errs.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= R.ERROR_TEXT_LIMIT).drop("_n")
    errs = (errs.groupBy("batch_id")
            .agg(F.array_sort(F.collect_list(F.struct("started_at", "request_id", "error_message"))).alias("_errs")))
    per = per.join(errs, "batch_id", "left")
    raw_ids = (ft_raw.select("batch_id", "raw_job_posting_id").unionByName(az_raw.select("batch_id", "raw_job_posting_id"))
               .groupBy("batch_id").agg(F.count_distinct("raw_job_posting_id").alias("records_loaded")))
    j = (batches.select("batch_id").distinct().join(per, "batch_id").join(raw_ids, "batch_id", "left"))
    loaded = F.coalesce("records_loaded", F.lit(0))
    status = (F.when(F.col("failed_requests") == 0, "success")
              .when((F.col("requests_made") > F.col("failed_requests")) | (loaded > 0), "partial_success")
              .otherwise("failed"))
    messages = F.coalesce(F.col("_errs.error_message"), F.array().cast("array<string>"))
    text = F.substring(F.array_join(messages, "; "), 1, R.ERROR_TEXT_LIMIT)
    return j.select("batch_id", F.col("requests_made").cast("int"), F.col("failed_requests").cast("int"),
                    loaded.cast("int").alias("records_loaded"), status.alias("status"),
                    F.when(F.col("failed_requests") > 0, text).alias("error_message"))
