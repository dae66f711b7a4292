"""One region, department and city for each posting, whichever feed it comes from.

One feed states places as a list from country to city; the other as free text or a
commune code. The lists make a gazetteer, and the free texts are looked up in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.operators.staging import distinct_raw, parsed_objects

LEVELS = ["region", "department", "city"]
#: A department's number before a name, and the code of a commune.
NUMBER = r"^[0-9][0-9ABab][0-9]?\s*-\s*"
COMMUNE = r"^[0-9][0-9ABab][0-9]{3}$"


def _name(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def known_places(az_raw: DataFrame) -> DataFrame:
    """(region, department, city, records) from records that name a country and all three."""
    area = F.try_variant_get("v", "$.location.area", "array<variant>")
    texts = F.transform(area, lambda x: F.when(F.schema_of_variant(x) == "STRING", _name(F.try_variant_get(x, "$", "string"))))
    rows = distinct_raw(parsed_objects(az_raw).select("raw_job_posting_id", texts.alias("a")))
    full = rows.where((F.size("a") == 4) & F.forall("a", lambda x: F.coalesce(x != "", F.lit(False))))
    return full.groupBy(*[F.get("a", F.lit(i + 1)).alias(c) for i, c in enumerate(LEVELS)]).agg(F.count("*").alias("records"))


def _number(text: Column) -> Column:
    """The department that a code or a location starts with; overseas ones have three characters."""
    return F.upper(F.when(text.startswith("97"), F.substring(text, 1, 3)).otherwise(F.substring(text, 1, 2)))


def resolve_locations(current: DataFrame, az_raw: DataFrame) -> DataFrame:
    """Level, region, department and city of each current posting.

    A name is taken as a city, else a department, else a region; where several places fit,
    the one with most records counts, then the first in order. Commune codes give the
    department that cities with the same number mostly lie in.
    """
    places = known_places(az_raw)
    found = current.select("source_job_key", "location_raw", _name(F.substring_index(F.regexp_replace(F.coalesce("location_raw", "city"), NUMBER, ""), ",", 1)).alias("name"))
    for depth in (3, 2, 1):
        level = LEVELS[depth - 1]
        best = F.min(F.struct((-F.col("records")).alias("few"), *LEVELS)).alias(f"as_{level}")
        found = found.join(places.groupBy(F.col(level).alias("name")).agg(best), "name", "left")
    is_code = F.coalesce(F.col("name").rlike(COMMUNE), F.lit(False))
    number = F.when(is_code, _number(F.col("name"))).otherwise(_number(F.col("location_raw")))
    found = found.withColumn("number", number).withColumn("is_code", is_code)
    by_number = (found.where(~F.col("is_code") & F.col("as_city").isNotNull() & F.col("number").isNotNull())
                 .groupBy("number", F.col("as_city.department").alias("department"), F.col("as_city.region").alias("region")).agg(F.count("*").alias("n"))
                 .groupBy("number").agg(F.min(F.struct((-F.col("n")).alias("few"), "department", "region")).alias("by_number")))
    found = found.join(by_number, "number", "left")
    named = lambda level: F.col(f"as_{level}").isNotNull()
    level = (F.when(F.col("is_code"), F.when(F.col("by_number").isNotNull(), "department"))
             .when(named("city"), "city").when(named("department"), "department").when(named("region"), "region"))
    none = F.lit(None).cast("string")

    def parts(level: str) -> Column:
        """The place that fits at a level, without its finer parts."""
        down_to = LEVELS.index(level)
        return F.when(named(level), F.struct(*[(F.col(f"as_{level}")[c] if i <= down_to else none).alias(c) for i, c in enumerate(LEVELS)]))

    place = (F.when(F.col("is_code"), F.struct("by_number.region", "by_number.department", none.alias("city")))
             .otherwise(F.coalesce(*[parts(c) for c in reversed(LEVELS)])))
    return found.select("source_job_key", F.coalesce(level, F.lit("unknown")).alias("level"), place.alias("p")).select("source_job_key", "level", *[F.col(f"p.{c}").alias(c) for c in LEVELS])


def place_demand(current: DataFrame, resolved: DataFrame) -> DataFrame:
    """Open postings per region, department and city, with subtotals.

    summed_over is 0 for single places, 1 for departments, 3 for regions and 7 for all postings.
    """
    open_rows = resolved.join(current.where("is_active").select("source_job_key"), "source_job_key", "left_semi")
    return open_rows.rollup(*LEVELS).agg(F.grouping_id().alias("summed_over"), F.count("*").alias("open_postings"))
