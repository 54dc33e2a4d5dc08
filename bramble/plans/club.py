"""The field-botany club's questions over sightings, flowers, places and people.

All questions read *current* sightings: for each ``sight_id`` the delivered
row with the greatest ``recorded`` (a later delivery is a correction). Names,
people and places are compared exactly as delivered.

Dimension tables (flowers, features, people) are small but not bounded by
construction, so joins to them carry no broadcast hint: adaptive execution
measures them at run time and broadcasts them when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators.relational import densest_range, divide
from bramble.operators.topk import top_k
from bramble.operators.versions import latest_per_key
from bramble.sources.tables import read_table


def current_sightings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The id and the given columns of every sighting, as last delivered."""
    return latest_per_key(read_table(spark, tables_dir, "sightings"), "sight_id", "recorded", columns)


def sighters_at_location(spark: SparkSession, tables_dir: str, location: str = "Pika Flat") -> DataFrame:
    """People with a current sighting at one named place."""
    cur = current_sightings(spark, tables_dir, "location", "person")
    return cur.where((F.col("location") == location) & F.col("person").isNotNull()).select("person").distinct()


def same_flower_two_places(
    spark: SparkSession, tables_dir: str, first: str = "Quarry Mill", second: str = "Hollis Spring"
) -> DataFrame:
    """People who saw the same flower at both places (one grouped pass)."""
    cur = current_sightings(spark, tables_dir, "person", "name", "location").where(
        F.col("person").isNotNull() & F.col("name").isNotNull() & F.col("location").isin(first, second)
    )
    both = (
        cur.groupBy("person", "name")
        .agg(
            F.max((F.col("location") == first).cast("int")).alias("_a"),
            F.max((F.col("location") == second).cast("int")).alias("_b"),
        )
        .where((F.col("_a") == 1) & (F.col("_b") == 1))
    )
    return both.select("person").distinct()


def high_species_by_people(
    spark: SparkSession,
    tables_dir: str,
    persons: tuple[str, ...] = ("Avery Quill", "Rowan Pike"),
    min_elev: int = 8250,
) -> DataFrame:
    """Scientific names of flowers the given people saw above an elevation."""
    cur = current_sightings(spark, tables_dir, "person", "location", "name").where(F.col("person").isin(*persons))
    high = read_table(spark, tables_dir, "features").where(F.col("elev") > min_elev).select("location")
    flowers = read_table(spark, tables_dir, "flowers").select(F.col("comname").alias("name"), "genus", "species")
    return cur.join(high, "location").join(flowers, "name").select("genus", "species").distinct()


def maps_with_flower_in_month(
    spark: SparkSession, tables_dir: str, flower: str = "Golden fairybell", month: int = 8
) -> DataFrame:
    """The map of every place where the flower was seen in the month, per sighting."""
    cur = current_sightings(spark, tables_dir, "name", "sighted", "location").where(
        (F.col("name") == flower) & (F.month("sighted") == month)
    )
    feats = read_table(spark, tables_dir, "features").where(F.col("map").isNotNull()).select("location", "map")
    return cur.join(feats, "location").select("map")


def genera_with_several_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genera with more than one species in the catalogue."""
    return (
        read_table(spark, tables_dir, "flowers")
        .groupBy("genus")
        .agg(F.count_distinct("species").alias("n_species"))
        .where(F.col("n_species") > 1)
    )


def most_sighted_flower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue flower with the most current sightings."""
    flowers = read_table(spark, tables_dir, "flowers").select(F.col("comname").alias("name")).distinct()
    counts = (
        current_sightings(spark, tables_dir, "name")
        .join(flowers, "name")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(counts, [F.desc("n"), F.asc("name")], 1).select(F.col("name").alias("comname"), "n")


def people_never_at_class(spark: SparkSession, tables_dir: str, feature_class: str = "Tower") -> DataFrame:
    """Members with no current sighting at any place of the class."""
    places = read_table(spark, tables_dir, "features").where(F.col("class") == feature_class).select("location")
    seen = current_sightings(spark, tables_dir, "location", "person").join(places, "location").select("person")
    return read_table(spark, tables_dir, "people").join(seen, "person", "left_anti").select("person_id", "person")


def sightings_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sightings per feature class, classes without sightings omitted."""
    feats = read_table(spark, tables_dir, "features").select("location", "class")
    return (
        current_sightings(spark, tables_dir, "location")
        .join(feats, "location")
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_species_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of catalogue flowers seen in each calendar month, years pooled.

    The fraction is rounded half up to 2 decimals in exact integer arithmetic.
    """
    flowers = read_table(spark, tables_dir, "flowers")
    n_flowers = flowers.select(F.count(F.lit(1))).scalar()
    names = flowers.select(F.col("comname").alias("name")).distinct()
    seen = (
        current_sightings(spark, tables_dir, "sighted", "name")
        .where(F.col("sighted").isNotNull())
        .join(names, "name")
        .groupBy(F.month("sighted").alias("month"))
        .agg(F.count_distinct("name").alias("_c"))
    )
    hundredths = F.floor((F.col("_c") * 200 + n_flowers) / (n_flowers * 2))
    return seen.select(
        F.col("month").cast("int"),
        F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMMM").alias("month_name"),
        (hundredths / F.lit(100.0)).alias("fraction"),
    )


def seen_every_summit_on_map(
    spark: SparkSession,
    tables_dir: str,
    map_name: str = "Tamarack Ridge",
    feature_class: str = "Summit",
    excluded: str = "Condor Knob",
) -> DataFrame:
    """People who saw a flower at every summit of the map but one (division)."""
    cur = current_sightings(spark, tables_dir, "person", "location").where(F.col("person").isNotNull())
    required = (
        read_table(spark, tables_dir, "features")
        .where((F.col("map") == map_name) & (F.col("class") == feature_class) & (F.col("location") != excluded))
        .select("location")
    )
    return divide(cur.select("person"), cur.select("person", "location"), required, "person", "location")


def completion_date_all_flowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For people who saw every catalogue flower, the date they completed it."""
    names = read_table(spark, tables_dir, "flowers").select(F.col("comname").alias("name")).distinct()
    n_names = names.select(F.count(F.lit(1))).scalar()
    first_seen = (
        current_sightings(spark, tables_dir, "person", "sighted", "name")
        .where(F.col("person").isNotNull() & F.col("sighted").isNotNull())
        .join(names, "name")
        .groupBy("person", "name")
        .agg(F.min("sighted").alias("first"))
    )
    return (
        first_seen.groupBy("person")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("first").alias("completed"))
        .where(F.col("_n") == n_names)
        .select("person", "completed")
    )


def densest_latitude_range(spark: SparkSession, tables_dir: str, max_places: int = 20) -> DataFrame:
    """Latitude ranges of at most ``max_places`` places with the most sightings."""
    per_place = current_sightings(spark, tables_dir, "location").groupBy("location").agg(F.count(F.lit(1)).alias("_w"))
    places = (
        read_table(spark, tables_dir, "features")
        .select("location", "latitude")
        .join(per_place, "location", "left")
        .select("latitude", F.coalesce("_w", F.lit(0)).alias("n_sightings"))
    )
    return densest_range(places, "latitude", "n_sightings", max_places).select(
        F.col("lo").cast("int"), F.col("hi").cast("int"), F.col("n_sightings").cast("long")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CURRENT_SIGHTINGS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM sightings)
QUALIFY row_number() OVER (PARTITION BY sight_id ORDER BY recorded DESC) = 1
"""

SIGHTERS_AT_LOCATION_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL})
SELECT DISTINCT person FROM cur WHERE location = 'Pika Flat' AND person IS NOT NULL
"""

SAME_FLOWER_TWO_PLACES_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL})
SELECT DISTINCT a.person FROM cur a JOIN cur b ON a.person = b.person AND a.name = b.name
WHERE a.location = 'Quarry Mill' AND b.location = 'Hollis Spring'
"""

HIGH_SPECIES_BY_PEOPLE_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL})
SELECT DISTINCT f.genus, f.species
FROM cur s JOIN features p ON s.location = p.location JOIN flowers f ON s.name = f.comname
WHERE s.person IN ('Avery Quill', 'Rowan Pike') AND p.elev > 8250
"""

MAPS_WITH_FLOWER_IN_MONTH_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL})
SELECT p.map FROM cur s JOIN features p ON s.location = p.location
WHERE s.name = 'Golden fairybell' AND month(s.sighted) = 8 AND p.map IS NOT NULL
"""

GENERA_WITH_SEVERAL_SPECIES_SQL = """
SELECT genus, count(DISTINCT species) AS n_species FROM flowers GROUP BY genus HAVING count(DISTINCT species) > 1
"""

MOST_SIGHTED_FLOWER_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL})
SELECT comname, count(*) AS n FROM cur JOIN (SELECT DISTINCT comname FROM flowers) f ON cur.name = f.comname
GROUP BY comname ORDER BY n DESC, comname LIMIT 1
"""

PEOPLE_NEVER_AT_CLASS_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL})
SELECT person_id, person FROM people p
WHERE NOT EXISTS (
  SELECT 1 FROM cur s JOIN features f ON s.location = f.location
  WHERE f.class = 'Tower' AND s.person = p.person
)
"""

SIGHTINGS_PER_CLASS_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL})
SELECT f.class, count(*) AS n FROM cur s JOIN features f ON s.location = f.location GROUP BY f.class
"""

MONTHLY_SPECIES_COVERAGE_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL}),
m AS (
  SELECT month(sighted) AS month, count(DISTINCT name) AS c
  FROM cur JOIN (SELECT DISTINCT comname FROM flowers) f ON cur.name = f.comname
  WHERE sighted IS NOT NULL GROUP BY 1
),
n AS (SELECT count(*) AS n FROM flowers)
SELECT CAST(month AS INTEGER) AS month, monthname(make_date(2000, month, 1)) AS month_name,
       ((c * 200 + n) // (2 * n)) / 100.0 AS fraction
FROM m, n
"""

SEEN_EVERY_SUMMIT_ON_MAP_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL}),
req AS (
  SELECT DISTINCT location FROM features
  WHERE map = 'Tamarack Ridge' AND class = 'Summit' AND location <> 'Condor Knob'
),
cand AS (SELECT DISTINCT person FROM cur WHERE person IS NOT NULL)
SELECT person FROM cand c
WHERE NOT EXISTS (
  SELECT 1 FROM req r WHERE NOT EXISTS (
    SELECT 1 FROM cur s WHERE s.person = c.person AND s.location = r.location
  )
)
"""

COMPLETION_DATE_ALL_FLOWERS_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL}),
names AS (SELECT DISTINCT comname FROM flowers),
firsts AS (
  SELECT person, name, min(sighted) AS first FROM cur JOIN names ON cur.name = names.comname
  WHERE person IS NOT NULL AND sighted IS NOT NULL GROUP BY person, name
)
SELECT person, max(first) AS completed FROM firsts GROUP BY person
HAVING count(*) = (SELECT count(*) FROM names)
"""

DENSEST_LATITUDE_RANGE_SQL = f"""
WITH cur AS ({CURRENT_SIGHTINGS_SQL}),
w AS (SELECT location, count(*) AS w FROM cur GROUP BY location),
places AS (SELECT f.latitude, coalesce(w.w, 0) AS w FROM features f LEFT JOIN w ON f.location = w.location),
lats AS (SELECT DISTINCT latitude FROM features),
ranges AS (
  SELECT lo.latitude AS lo, hi.latitude AS hi,
         (SELECT count(*) FROM places p WHERE p.latitude BETWEEN lo.latitude AND hi.latitude) AS cnt,
         (SELECT sum(w) FROM places p WHERE p.latitude BETWEEN lo.latitude AND hi.latitude) AS n
  FROM lats lo JOIN lats hi ON lo.latitude <= hi.latitude
),
valid AS (SELECT * FROM ranges WHERE cnt <= 20)
SELECT CAST(lo AS INTEGER) AS lo, CAST(hi AS INTEGER) AS hi, CAST(n AS BIGINT) AS n_sightings
FROM valid WHERE n = (SELECT max(n) FROM valid)
"""
