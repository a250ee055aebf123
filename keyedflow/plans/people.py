"""Jobs over persons (``people``) and where they are (``locations``): the inner equi-join, its losses, and
distinct persons per place, and persons entered several times. All but the last pass names and places through exactly."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.groups import chained_groups
from keyedflow.operators.joins import STRATEGIES, equi_join
from keyedflow.session import fresh_dir
from keyedflow.sinks.text import delimited_line, write_lines
from keyedflow.sources.tables import read_table


def person_locations(people: DataFrame, locations: DataFrame, strategy: str | None = None) -> DataFrame:
    """One row per (person row, location row) pair with equal person_id: person_id, name, location."""
    return equi_join(people, locations, "person_id", strategy=strategy).select("person_id", "name", "location")


def person_location_join_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None, strategy: str | None = None
) -> DataFrame:
    """Join persons to their locations and write ``id name location`` lines to ``output_path`` (one space,
    unquoted, a null written empty; replacing earlier output; a new folder under the checkpoint root when not
    given). Both inputs are read with explicit schemas."""
    out = person_locations(read_table(spark, data_dir, "people"), read_table(spark, data_dir, "locations"), strategy)
    path = output_path or fresh_dir(spark, "person_locations")
    write_lines(out, delimited_line(["person_id", "name", "location"], " "), path)
    return out


PERSON_LOCATION_JOIN_SQL = """
SELECT p.person_id, p.name, l.location FROM people p JOIN locations l ON p.person_id = l.person_id
"""


def persons_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons joined to each (non-null, exact) location."""
    joined = person_locations(read_table(spark, data_dir, "people"), read_table(spark, data_dir, "locations"))
    return (
        joined.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count_distinct("person_id").alias("persons"))
    )


PERSONS_PER_LOCATION_SQL = """
SELECT l.location, count(DISTINCT p.person_id) AS persons
FROM people p JOIN locations l ON p.person_id = l.person_id WHERE l.location IS NOT NULL GROUP BY l.location
"""


def location_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location person ids that match no person, with how many location rows carry each."""
    locations = read_table(spark, data_dir, "locations")
    orphans = locations.join(read_table(spark, data_dir, "people").select("person_id"), "person_id", "left_anti")
    return orphans.groupBy("person_id").agg(F.count(F.lit(1)).alias("rows"))


LOCATION_ORPHANS_SQL = """
SELECT person_id, count(*) AS rows FROM locations WHERE person_id NOT IN (SELECT person_id FROM people)
GROUP BY person_id
"""


def join_hints(spark: SparkSession, data_dir: str, strategies: list[str | None] | None = None) -> DataFrame:
    """The person-location join under each requested strategy (None: the planner's choice), tagged with the
    strategy name; every strategy gives the same rows."""
    names = strategies if strategies is not None else [None, *STRATEGIES]
    people, locations = read_table(spark, data_dir, "people"), read_table(spark, data_dir, "locations")
    out = None
    for name in names:
        part = person_locations(people, locations, name).withColumn("strategy", F.lit(name or "auto"))
        out = part if out is None else out.unionByName(part)
    return out


def comparable(text: str) -> Column:
    """A text without spaces at its ends and with A to Z in lower case; null if nothing is left."""
    plain = F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain != "", plain)


def duplicate_persons(people: DataFrame, locations: DataFrame) -> DataFrame:
    """Persons probably entered several times: entries with equal names tied by shared locations, chains included."""
    names = people.select("person_id", comparable("name").alias("name"))
    places = locations.select("person_id", comparable("location").alias("location")).distinct()
    groups = chained_groups(names.join(places.hint("merge"), "person_id"), "person_id", ["name", "location"])
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("persons"))
    return groups.join(sizes.hint("merge"), "group_id").select("person_id", "group_id", "persons")


def duplicate_persons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of person entries with equal names at shared locations: person_id, group_id (smallest id), persons."""
    return duplicate_persons(read_table(spark, data_dir, "people"), read_table(spark, data_dir, "locations"))


DUPLICATE_PERSONS_SQL = f"""
WITH RECURSIVE k AS (
    SELECT DISTINCT person_id, translate(trim(name, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS n,
           translate(trim(location, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS l
    FROM people JOIN locations USING (person_id)),
e AS (SELECT DISTINCT x.person_id AS p, y.person_id AS q FROM k x JOIN k y USING (n, l) WHERE n <> '' AND l <> ''),
r AS (SELECT p, q FROM e UNION SELECT r.p, e.q FROM r JOIN e ON r.q = e.p)
SELECT p AS person_id, min(q) AS group_id, count(*) AS persons FROM r GROUP BY p HAVING count(*) > 1
"""
