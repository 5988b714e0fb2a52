"""Rating tables in several buckets of users: the same results, and no shuffle by user."""

import re

import pytest
from pyspark.sql import functions as F

from halfstar.operators import splits
from halfstar.plans.context import RatingData


def shuffles_of_ratings(df, capsys) -> list[str]:
    """The shuffles by user in the plan of ``df``."""
    capsys.readouterr()
    df.explain()
    return re.findall(r"Exchange hashpartitioning\(user_id.*", capsys.readouterr().out)


def test_opened_tables_leave_no_names_in_the_catalog(spark, small):
    RatingData(spark, small).valid().count()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("halfstar_")]


def test_fold_plans_sort_few_rows_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(splits, "TASK_ROWS", 100)
    rows = spark.range(1000).select((F.col("id") % 50).alias("user_id"), F.col("id").alias("item_id"))
    assert splits.assign_folds(rows).rdd.getNumPartitions() == 10
