"""Persons entered several times and notices of resignations, on small rows made up for the tests and against SQL."""

import datetime as dt

import pytest

from keyedflow.operators.groups import chained_groups
from keyedflow.plans import people
from keyedflow.sources.tables import stream_table
from keyedflow.streaming import notices
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_duplicate_persons_match_sql(spark, data):
    found = people.duplicate_persons_job(spark, sf_dir(data)).toPandas()
    assert_same_rows(found, duck(sf_dir(data), people.DUPLICATE_PERSONS_SQL))


def test_long_chains_and_busy_keys_form_one_group_each(spark):
    chain = [(k, f"c{j}") for k in range(100, 140) for j in (k, k + 1)]
    star = [(k, "star") for k in range(500, 560)]
    rows = spark.createDataFrame(chain + star + star[:5] + [(7, "alone"), (8, None), (9, None)], "id long, place string")
    found = {r["id"]: r["group_id"] for r in chained_groups(rows, "id", ["place"]).collect()}
    assert found == {k: 100 for k in range(100, 140)} | {k: 500 for k in range(500, 560)}


def test_names_and_places_compare_without_case_and_outer_spaces(spark):
    names = [(1, " Ann Lee"), (2, "ann lee "), (3, "ANN LEE"), (4, "Ann  Lee"), (5, None), (6, None), (7, " "), (8, ""), (9, "Änn"), (10, "änn")]
    places = [(1, "Rome"), (2, "rome "), (2, "Oslo"), (3, "OSLO"), (4, "Rome"), *((k, "Rome") for k in range(5, 11)), (99, "Rome"), (1, None)]
    found = people.duplicate_persons(spark.createDataFrame(names, "person_id long, name string"), spark.createDataFrame(places, "person_id long, location string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_no_table_of_persons_is_sent_to_every_task(spark):
    names = spark.createDataFrame([(k, "Ann") for k in range(9)], "person_id long, name string")
    places = spark.createDataFrame([(k, "Rome") for k in range(9)], "person_id long, location string")
    found = people.duplicate_persons(names, places)
    assert found.count() == 9
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def at(second):
    return dt.datetime(2024, 5, 1, 9, 0, second)


# Made up: a record before and after the resignation, one at the same time, one long after, and none at all.
RECORDS = [(1, "a,Ann,dev,x"), (2, "a,Ann,lead,x"), (4, "a,Ann,head,y"), (3, "b,Bob,dev,x\r"), (9, "c,Cid,dev,z"), (10, "c,Cid,lead,z"), (5, "d,Dan,dev")]
RESIGNATIONS = [(3, "a,bye"), (8, "a"), (3, "b"), (2, "c"), (4, "d"), (5, "e"), (6, "")]


@pytest.mark.parametrize("cuts", [[20], [3, 20], [4, 5, 10, 20], list(range(1, 12))])
def test_notices_are_the_same_however_the_feeds_are_split(spark, tmp_path, cuts):
    low = 0
    for high in cuts:
        for name, rows in (("employee_records", RECORDS), ("resignations", RESIGNATIONS)):
            part = [(k, at(s), text) for k, (s, text) in enumerate(rows) if low <= s < high]
            spark.createDataFrame(part, "seq long, arrived_at timestamp, record string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        feeds = [stream_table(spark, f"{tmp_path}/{name}", name) for name in ("employee_records", "resignations")]
        notices.resignation_notice_job(*feeds, f"{tmp_path}/out", f"{tmp_path}/state", f"{tmp_path}/ck", availableNow=True).awaitTermination()
        low = high
    found = sorted(map(tuple, notices.resignation_notices(spark, f"{tmp_path}/out").collect()))
    assert found == [("a", "Ann", "lead", "x", at(3), at(3)), ("b", "Bob", "dev", "x", at(3), at(3)), ("c", "Cid", "dev", "z", at(2), at(9))]
