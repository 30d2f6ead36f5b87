"""Reports over a few made-up rows whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from retailscope.plans import churn
from retailscope.sources.sinks import recreate_table, replace_table
from retailscope.sources.tables import CHURN_CUSTOMERS


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def item(id, order, user, product, price, when):
    return id, order, user, product, "Complete", at(when), None if price is None else D(price)


def order(id, user, when, status="Complete", n=1):
    return id, user, status, "F", at(when), None, None, None, n


def product(id, category, cost, price):
    return id, f"p{id}", "b", category, "Women", "s", D(cost), D(price)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def customers(spark, people):
    given = spark.createDataFrame(people, "gender string, age long, estimated_salary double, exited int")
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in CHURN_CUSTOMERS.fields])


def test_churn_and_salary_per_age_band(spark):
    people = customers(spark, [("Male", 30, 10.0, 0), ("Male", 20, 20.0, 1), ("Female", 31, 30.0, 1), (None, 40, 40.0, 1),
                               ("Male", None, 50.0, 1), ("Male", 0, 60.0, 1), ("Female", 61, float("nan"), 0)])
    assert rows(churn.churn_by_gender_and_age_group(people)) == [
        ("Female", 2, "30-40", 0, 1, 1.0), ("Female", 5, ">60", 1, 0, 0.0), ("Male", 1, "<30", 1, 1, 0.5)]
    assert rows(churn.salary_by_age_group(people)) == [
        (1, "<30", 0, 1, 10.0, 10.0, 10.0, 10.0, 10.0, 0), (1, "<30", 1, 1, 20.0, 20.0, 20.0, 20.0, 20.0, 0),
        (2, "30-40", 1, 2, 32.5, 35.0, 37.5, 30.0, 40.0, 0)]


def test_tables_are_replaced_as_a_whole(spark):
    old = replace_table(spark.range(3), "worked_numbers")
    failing = spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    try:
        replace_table(failing, "worked_numbers")
    except Exception:
        assert spark.table("worked_numbers").count() == 3
    new = recreate_table(spark.range(5).selectExpr("id", "id"), "worked_numbers", spark.createDataFrame([], "a int, b string").schema)
    assert (old.count(), new.count(), spark.table("worked_numbers").count()) == (3, 5, 5)
    assert new.dtypes == spark.table("worked_numbers").dtypes == [("a", "int"), ("b", "string")]
