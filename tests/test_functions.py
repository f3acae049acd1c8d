"""Column functions on hand-picked values."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from helpers import D, make_root, proj, svc
from nodestar.functions.dates import date_key, period_label
from nodestar.functions.text import contains_pattern, email_local
from nodestar.plans import calendar
from nodestar.session import checkpoint_dir


def test_mailbox_names_keep_every_space_as_a_dot(spark):
    # made-up staff names for the test
    df = spark.createDataFrame([(" Ana  Bo", 7), ("ÉLODIE Ngʼang", 12)], "name string, id bigint")
    got = [r.m for r in df.select(email_local("name", "id").alias("m")).collect()]
    assert got == [".ana..bo7", "élodie.ngʼang12"]


def test_date_keys_and_labels(spark):
    df = spark.createDataFrame([(D(2023, 7, 4),), (D(1900, 1, 1),), (None,)], "d date")
    assert [r.k for r in df.select(date_key("d").alias("k")).collect()] == [20230704, 19000101, None]
    months = spark.createDataFrame([("September", 2021)], "m string, y int")
    assert months.select(period_label("m", "y").alias("p")).first().p == "Sep 2021"


def test_project_durations_and_planned_end(spark):
    root = make_root(spark, {"projects": [proj("hq", 1, start=D(2022, 3, 1), end=D(2022, 2, 1)),
                                          proj("hq", 2, start=None, end=D(2022, 2, 1)),
                                          proj("hq", 3, start=D(2024, 1, 1), end=None)]})
    got = {r.project_id: (r.duration_days, r.planned_end)
           for r in calendar.date_arithmetic(spark, root).collect()}
    assert got == {1: (-28, D(2023, 3, 1)), 2: (None, None), 3: (None, D(2024, 12, 31))}


def test_contains_pattern_escapes_backslash_only():
    assert contains_pattern("a\\b_%") == "%a\\\\b_%%"


def test_date_parts_skip_null_dates(spark):
    root = make_root(spark, {"services": [svc("hq", 1, sdate=D(2021, 12, 31)),
                                          svc("hq", 2, sdate=None)]})
    rows = [tuple(r) for r in calendar.date_parts(spark, root).collect()]
    assert rows == [(D(2021, 12, 31), 2021, 4, 12)]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    def session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, getConf=dict)
        return SimpleNamespace(sparkContext=context, conf={})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session("spark://somewhere:7077"))
