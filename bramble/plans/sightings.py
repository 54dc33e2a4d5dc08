"""Ingest and maintenance jobs for the delivered sightings table.

* :func:`load_sightings` -- clean current table plus a quarantine of invalid rows.
* :func:`sightings_upsert` -- merge daily deliveries into a target keyed by id.
* :func:`purge_person_sightings` -- remove one member's rows on request.
* :func:`key_violations` -- duplicate keys and dangling references.
* :func:`approx_distinct_sighters` -- sketch-based distinct people per flower-year.
* :func:`sighting_history` -- every version of a sighting and when it was valid.
* :func:`repair_flower_names` -- misspelt names corrected from the catalogue.
* :func:`sightings_exchange_file` -- hand-over as text, loaded back without loss.
* :func:`unrecorded_flowers_per_map`, :func:`flowering_season` -- field reports.

Tables written by these jobs go to fresh folders under the session's shared
checkpoint folder unless the caller names an output folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.operators.geo import nearest_other, packed_degrees
from bramble.operators.iterate import materialize
from bramble.operators.relational import dangling_references, key_duplicates, missing_pairs, name_repairs
from bramble.operators.versions import latest_per_key, version_history
from bramble.session import work_dir
from bramble.sources.exchange import read_exchange, write_exchange
from bramble.sources.sinks import write_table
from bramble.sources.tables import read_table

log = logging.getLogger(__name__)

SIGHTING_COLUMNS = ["sight_id", "name", "person", "location", "sighted", "recorded"]


def _flag(keys: DataFrame, col: str, flag: str) -> DataFrame:
    return keys.select(F.col(col).alias(col)).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))


def validate_sightings(current: DataFrame, flowers: DataFrame, people: DataFrame, features: DataFrame) -> DataFrame:
    """Current sightings with a ``reason`` column: NULL when the row is valid.

    A row is valid when its name, person and place exist in the catalogue,
    the member list and the gazetteer (exact comparison) and ``sighted`` is
    set. Reasons of all failed checks are joined with ``"; "``.
    """
    checked = (
        current.join(_flag(flowers.select(F.col("comname").alias("name")), "name", "_fl"), "name", "left")
        .join(_flag(people.select("person"), "person", "_pe"), "person", "left")
        .join(_flag(features.select("location"), "location", "_pl"), "location", "left")
    )
    reason = F.concat_ws(
        "; ",
        F.when(F.col("sighted").isNull(), F.lit("missing sighted date")),
        F.when(F.col("name").isNull(), F.lit("missing flower")).when(F.col("_fl").isNull(), F.lit("unknown flower")),
        F.when(F.col("person").isNull(), F.lit("missing person")).when(F.col("_pe").isNull(), F.lit("unknown person")),
        F.when(F.col("location").isNull(), F.lit("missing place")).when(F.col("_pl").isNull(), F.lit("unknown place")),
    )
    return checked.select(*SIGHTING_COLUMNS, F.when(reason != "", reason).alias("reason"))


def load_sightings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean current sightings; invalid current rows go to a quarantine table.

    The latest version per id is chosen first, which also collapses identical
    re-deliveries; an older valid version never replaces an invalid current one. Writes ``clean`` and
    ``quarantine`` (with ``reason``) under ``out_dir`` and returns the clean
    table as written.
    """
    out = out_dir or work_dir(spark, "sightings-load")
    delivered = read_table(spark, tables_dir, "sightings")
    current = latest_per_key(delivered, "sight_id", "recorded")
    checked = validate_sightings(
        current,
        read_table(spark, tables_dir, "flowers"),
        read_table(spark, tables_dir, "people"),
        read_table(spark, tables_dir, "features"),
    )
    staged = f"{out}/checked"
    write_table(checked, staged)
    checked = spark.read.parquet(staged)
    write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    write_table(checked.where(F.col("reason").isNull()).select(*SIGHTING_COLUMNS), f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def sightings_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid current sightings with the reasons they were held back."""
    out = out_dir or work_dir(spark, "sightings-load")
    load_sightings(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/quarantine")


def upsert(target: DataFrame, batch: DataFrame, key: str = "sight_id", version: str = "recorded") -> DataFrame:
    """Merge ``batch`` into ``target`` by ``key``: the greater ``version`` wins.

    Incoming rows with an equal or smaller version change nothing, so merging
    the same batch twice is a no-op, and the result does not depend on how
    batches are grouped.
    """
    return latest_per_key(target.unionByName(batch), key, version)


def sightings_upsert(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_unit: str = "year"
) -> DataFrame:
    """Merge deliveries, grouped by the date of ``recorded``, into a target table.

    Daily batches are applied in date order in runs of one ``run_unit``
    (``"year"`` or ``"month"``); since the merge is associative, a run of days
    gives the same target as applying the days one by one. Each run writes a
    new version of the target, which also cuts the plan's lineage.
    """
    out = out_dir or work_dir(spark, "sightings-upsert")
    delivered = read_table(spark, tables_dir, "sightings")
    run_of = F.date_trunc(run_unit, "recorded")
    runs = [r[0] for r in delivered.select(run_of.alias("r")).distinct().orderBy("r").collect()]
    empty = spark.createDataFrame([], delivered.schema)
    target = empty
    for i, run in enumerate(runs):
        batch = delivered.where(run_of == F.lit(run))
        path = f"{out}/target_v{i:05d}"
        write_table(upsert(target, batch), path)
        target = spark.read.parquet(path)
    return target


def purge_person_sightings(
    spark: SparkSession, tables_dir: str, person: str = "Tobin Wray", out_dir: str | None = None
) -> DataFrame:
    """Rewrite the sightings without any row of one member.

    Names are compared after trimming, collapsing runs of white space and
    lower-casing; NULL persons are kept. Writes the purged table and a
    one-row report of the number of removed rows; returns the kept rows.
    """
    out = out_dir or work_dir(spark, "sightings-purge")
    rows = read_table(spark, tables_dir, "sightings")
    target = " ".join(person.split()).lower()
    norm = F.lower(F.trim(F.regexp_replace("person", r"(?U)\s+", " ")))
    hit = F.coalesce(norm == F.lit(target), F.lit(False))
    tagged = rows.withColumn("_purge", hit)
    write_table(tagged.where(~F.col("_purge")).drop("_purge"), f"{out}/sightings")
    report = tagged.where(F.col("_purge")).agg(F.count(F.lit(1)).alias("purged_rows"))
    write_table(report.withColumn("person", F.lit(person)), f"{out}/report")
    n = spark.read.parquet(f"{out}/report").first()["purged_rows"]
    log.info("purged %d sightings of %s", n, person)
    return spark.read.parquet(f"{out}/sightings")


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate key values and dangling references of the club tables."""
    flowers = read_table(spark, tables_dir, "flowers")
    features = read_table(spark, tables_dir, "features")
    people = read_table(spark, tables_dir, "people")
    sightings = read_table(spark, tables_dir, "sightings")
    parts = [
        key_duplicates(flowers, "flow_id", "flowers.flow_id"),
        key_duplicates(flowers, "comname", "flowers.comname"),
        key_duplicates(features, "loc_id", "features.loc_id"),
        key_duplicates(features, "location", "features.location"),
        key_duplicates(people, "person_id", "people.person_id"),
        key_duplicates(people, "person", "people.person"),
        key_duplicates(sightings, "sight_id", "sightings.sight_id"),
        dangling_references(sightings, "name", flowers, "comname", "sightings.name"),
        dangling_references(sightings, "person", people, "person", "sightings.person"),
        dangling_references(sightings, "location", features, "location", "sightings.location"),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def approx_distinct_sighters(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people per (year, flower) with a HyperLogLog++ sketch.

    Sketches merge map-side, so a flower holding a large share of all rows
    costs one small sketch per partition, not a shuffle of its rows.
    """
    rows = read_table(spark, tables_dir, "sightings").where(
        F.col("name").isNotNull() & F.col("person").isNotNull() & F.col("sighted").isNotNull()
    )
    return rows.groupBy(F.year("sighted").alias("year"), "name").agg(
        F.approx_count_distinct("person", rsd).cast("long").alias("approx_people")
    )


def current_sightings(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The latest version of every sighting."""
    return latest_per_key(read_table(spark, tables_dir, "sightings"), "sight_id", "recorded", columns)


def sighting_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every sighting with its time span; written as ``history``."""
    out = out_dir or work_dir(spark, "sightings-history")
    rows = read_table(spark, tables_dir, "sightings")
    history = version_history(rows, "sight_id", "recorded", ["name", "person", "location", "sighted"])
    write_table(history, f"{out}/history")
    return spark.read.schema(history.schema).parquet(f"{out}/history")


def repair_flower_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All sightings with misspelt flower names corrected from the catalogue.

    Writes ``sightings`` and ``report``, the number of rows repaired by each
    correction.
    """
    out = out_dir or work_dir(spark, "sightings-repair")
    rows = read_table(spark, tables_dir, "sightings")
    catalogue = read_table(spark, tables_dir, "flowers").select(F.col("comname").alias("name"))
    repairs = materialize(name_repairs(rows, catalogue), "name-repairs")
    checked = rows.join(repairs, "name", "left")
    report = rows.join(repairs, "name").groupBy("name", "repaired").agg(F.count(F.lit(1)).alias("rows"))
    write_table(report, f"{out}/report")
    fixed = F.coalesce("repaired", "name").alias("name")
    write_table(checked.select("sight_id", fixed, *SIGHTING_COLUMNS[2:]), f"{out}/sightings")
    n = spark.read.schema(report.schema).parquet(f"{out}/report").agg(F.sum("rows")).first()[0] or 0
    log.info("repaired the flower name of %d sightings", n)
    return spark.read.schema(rows.schema).parquet(f"{out}/sightings")


def sightings_exchange_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand the current sightings over as separated text; returns them as loaded back."""
    out = out_dir or work_dir(spark, "sightings-exchange")
    current = current_sightings(spark, tables_dir).select(*SIGHTING_COLUMNS)
    write_exchange(current, f"{out}/sightings")
    return read_exchange(spark, f"{out}/sightings", current.schema)


def unrecorded_flowers_per_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every map sheet, the catalogue flowers never yet recorded on it."""
    flowers = read_table(spark, tables_dir, "flowers").select(F.col("comname").alias("name")).distinct()
    features = read_table(spark, tables_dir, "features")
    seen = current_sightings(spark, tables_dir, ["name", "location"]).select("name", "location").distinct()
    recorded = seen.join(flowers, "name", "left_semi").join(features.select("location", "map").distinct(), "location")
    found = missing_pairs(
        features.select(F.col("map").alias("group")), flowers.select(F.col("name").alias("member")),
        recorded.select(F.col("map").alias("group"), F.col("name").alias("member")),
    )
    return found.select(F.col("group").alias("map"), F.col("member").alias("comname"))


def flowering_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, middle and last day each flower was seen in a year, and the shift against the year before."""
    flowers = read_table(spark, tables_dir, "flowers").select(F.col("comname").alias("name"))
    seen = current_sightings(spark, tables_dir, ["name", "sighted"]).where(F.col("sighted").isNotNull()).join(flowers, "name", "left_semi")
    # The median keeps one count for each day of the year.
    seasons = seen.groupBy(F.col("name").alias("comname"), F.year("sighted").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.min("sighted").alias("first_seen"), F.max("sighted").alias("last_seen"),
        F.median(F.dayofyear("sighted")).alias("median_day"),
    )
    year_before = Window.partitionBy("comname").orderBy("year").rangeBetween(-1, -1)
    return seasons.withColumn("shift_days", F.col("median_day") - F.max("median_day").over(year_before))


def isolated_flower_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each place of a flower lies from the nearest other place where it was recorded.

    A record far from all others may be a wrong identification.
    """
    flowers = read_table(spark, tables_dir, "flowers").select(F.col("comname").alias("name"))
    degrees = [packed_degrees(F.col(c)).alias(c) for c in ("latitude", "longitude")]
    places = read_table(spark, tables_dir, "features").select("loc_id", "location", *degrees).distinct()
    seen = current_sightings(spark, tables_dir, ["name", "location"]).join(flowers, "name", "left_semi")
    counted = seen.groupBy("name", "location").agg(F.count(F.lit(1)).alias("n"))
    records = counted.join(places, "location").select(F.col("name").alias("group"), F.col("loc_id").alias("id"), "latitude", "longitude", "n")
    records = materialize(records, "flower-places")
    sizes = records.groupBy("group", "id").agg(F.sum("n").alias("n"))
    return sizes.join(nearest_other(records.drop("n")).hint("merge"), ["group", "id"]).select(
        F.col("group").alias("comname"), F.col("id").alias("loc_id"), "n", "nearest_km"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LOAD_SIGHTINGS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM sightings)
  QUALIFY row_number() OVER (PARTITION BY sight_id ORDER BY recorded DESC) = 1
)
SELECT c.* FROM cur c
WHERE c.sighted IS NOT NULL
  AND c.name IN (SELECT comname FROM flowers)
  AND c.person IN (SELECT person FROM people)
  AND c.location IN (SELECT location FROM features)
"""

SIGHTINGS_UPSERT_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM sightings)
QUALIFY row_number() OVER (PARTITION BY sight_id ORDER BY recorded DESC) = 1
"""

PURGE_PERSON_SIGHTINGS_SQL = """
SELECT * FROM sightings
WHERE person IS NULL
   OR lower(trim(regexp_replace(person, '\\s+', ' ', 'g'))) <> 'tobin wray'
"""

KEY_VIOLATIONS_SQL = """
SELECT 'flowers.flow_id' AS "check", CAST(flow_id AS VARCHAR) AS value, count(*) AS n FROM flowers
  WHERE flow_id IS NOT NULL GROUP BY flow_id HAVING count(*) > 1
UNION ALL SELECT 'flowers.comname', comname, count(*) FROM flowers
  WHERE comname IS NOT NULL GROUP BY comname HAVING count(*) > 1
UNION ALL SELECT 'features.loc_id', CAST(loc_id AS VARCHAR), count(*) FROM features
  WHERE loc_id IS NOT NULL GROUP BY loc_id HAVING count(*) > 1
UNION ALL SELECT 'features.location', location, count(*) FROM features
  WHERE location IS NOT NULL GROUP BY location HAVING count(*) > 1
UNION ALL SELECT 'people.person_id', CAST(person_id AS VARCHAR), count(*) FROM people
  WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1
UNION ALL SELECT 'people.person', person, count(*) FROM people
  WHERE person IS NOT NULL GROUP BY person HAVING count(*) > 1
UNION ALL SELECT 'sightings.sight_id', CAST(sight_id AS VARCHAR), count(*) FROM sightings
  WHERE sight_id IS NOT NULL GROUP BY sight_id HAVING count(*) > 1
UNION ALL SELECT 'sightings.name', name, count(*) FROM sightings
  WHERE name IS NOT NULL AND name NOT IN (SELECT comname FROM flowers WHERE comname IS NOT NULL) GROUP BY name
UNION ALL SELECT 'sightings.person', person, count(*) FROM sightings
  WHERE person IS NOT NULL AND person NOT IN (SELECT person FROM people WHERE person IS NOT NULL) GROUP BY person
UNION ALL SELECT 'sightings.location', location, count(*) FROM sightings
  WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM features WHERE location IS NOT NULL)
  GROUP BY location
"""

SIGHTING_HISTORY_SQL = """
WITH v AS (
  SELECT *, row_number() OVER w AS version, lead(recorded) OVER w AS valid_to, lag(name) OVER w AS n0, lag(person) OVER w AS p0,
         lag(location) OVER w AS l0, lag(sighted) OVER w AS s0
  FROM (SELECT DISTINCT * FROM sightings) WINDOW w AS (PARTITION BY sight_id ORDER BY recorded)
)
SELECT sight_id, version, name, person, location, sighted, recorded AS valid_from, valid_to,
       CASE WHEN version > 1 THEN concat_ws(',', CASE WHEN name IS DISTINCT FROM n0 THEN 'name' END,
         CASE WHEN person IS DISTINCT FROM p0 THEN 'person' END, CASE WHEN location IS DISTINCT FROM l0 THEN 'location' END,
         CASE WHEN sighted IS DISTINCT FROM s0 THEN 'sighted' END) END AS changed
FROM v
"""

_PLAIN_SQL = "lower(trim(regexp_replace({}, '[\\s\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g')))"
REPAIR_FLOWER_NAMES_SQL = f"""
WITH f AS (SELECT DISTINCT comname, {_PLAIN_SQL.format("comname")} AS form FROM flowers),
u AS (SELECT DISTINCT name, {_PLAIN_SQL.format("name")} AS form FROM sightings WHERE name NOT IN (SELECT comname FROM f)),
r AS (
  SELECT name, CASE (SELECT count(*) FROM f WHERE f.form = u.form)
    WHEN 1 THEN (SELECT min(comname) FROM f WHERE f.form = u.form)
    WHEN 0 THEN (SELECT CASE count(*) WHEN 1 THEN min(comname) END FROM f WHERE f.form || 's' = u.form) END AS fixed
  FROM u
)
SELECT sight_id, coalesce(fixed, name) AS name, person, location, sighted, recorded FROM sightings LEFT JOIN r USING (name)
"""

UNRECORDED_FLOWERS_PER_MAP_SQL = f"""
WITH c AS ({SIGHTINGS_UPSERT_SQL}), m AS (SELECT DISTINCT map FROM features WHERE map IS NOT NULL), f AS (SELECT DISTINCT comname FROM flowers)
SELECT map, comname FROM m CROSS JOIN f
EXCEPT SELECT p.map, c.name FROM c JOIN features p ON p.location = c.location
"""

FLOWERING_SEASON_SQL = f"""
WITH s AS (
  SELECT name AS comname, year(sighted) AS year, count(*) AS n, min(sighted) AS first_seen, max(sighted) AS last_seen,
         median(dayofyear(sighted)) AS median_day
  FROM ({SIGHTINGS_UPSERT_SQL}) WHERE sighted IS NOT NULL AND name IN (SELECT comname FROM flowers) GROUP BY ALL
)
SELECT a.*, a.median_day - b.median_day AS shift_days FROM s a LEFT JOIN s b ON b.comname = a.comname AND b.year = a.year - 1
"""

ISOLATED_FLOWER_RECORDS_SQL = f"""
WITH p AS (
  SELECT loc_id, location,
    radians(sign(latitude) * (abs(latitude) // 10000 + abs(latitude) // 100 % 100 / 60.0::double + abs(latitude) % 100 / 3600.0::double)) AS lat,
    radians(sign(longitude) * (abs(longitude) // 10000 + abs(longitude) // 100 % 100 / 60.0::double + abs(longitude) % 100 / 3600.0::double)) AS lon
  FROM features
), r AS (
  SELECT c.name AS comname, p.loc_id, p.lat, p.lon, count(*) AS n FROM ({SIGHTINGS_UPSERT_SQL}) c JOIN p USING (location)
  WHERE c.name IN (SELECT comname FROM flowers) GROUP BY ALL
)
SELECT a.comname, a.loc_id, a.n,
       min(2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS nearest_km
FROM r a LEFT JOIN r b ON b.comname = a.comname AND b.loc_id <> a.loc_id GROUP BY ALL
"""
