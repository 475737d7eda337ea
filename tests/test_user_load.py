"""Exports that read back exactly, and the nightly user run."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coinlake.plans import staging, user_load
from coinlake.sinks.tables import overwrite_table
from tests.oracle import assert_same_rows

# Made-up usernames that text formats tend to change.
ODD_NAMES = ["", " ", " a ", "a\nb", "a\r\nb", "\n", "\r", "\\", "\\N", "\\n", "\\\\n", "\\\n", '"', '""', '"a,b"', "a,b", "null", "NULL", "NaN", "#x", "\0x", "é", "é", "🙂", "﻿x", " ", "\t", "A", "a", "x" * 5000]


def round_trip(spark, names, folder):
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "username string, n int").coalesce(2)
    staging.write_export(rows, folder)
    return {r.n: r.username for r in staging.read_export_files(spark, f"{folder}/*.csv", {"n": "int", "username": "string"}).collect()}


def test_odd_names_read_back_exactly(spark, scratch_dir):
    names = [*ODD_NAMES, None]
    assert round_trip(spark, names, f"{scratch_dir}/x") == dict(enumerate(names))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("ab\\nNr0\n\r\0\", \t"), max_size=8)), min_size=200, max_size=200))
def test_any_text_reads_back_exactly(spark, scratch_dir, names):
    assert round_trip(spark, names, f"{scratch_dir}/{uuid.uuid4().hex}") == dict(enumerate(names))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_nightly_run_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same_rows(user_load.signins_to_ods_users(spark, root), user_load.SIGNINS_TO_ODS_USERS_SQL, root)


def test_usernames_survive_the_whole_run(spark, scratch_dir):
    users, ods = f"users_{uuid.uuid4().hex}", f"ods_{uuid.uuid4().hex}"
    overwrite_table(spark, spark.createDataFrame([(n, None) for n in ODD_NAMES[::2]], "username string, portfolio_id string"), users, scratch_dir)
    old = [(n, n, None) for n in (*ODD_NAMES[:9], "gone", None, "")]
    overwrite_table(spark, spark.createDataFrame(old, "user_id string, user_name string, updated_date date"), ods, scratch_dir)
    requests = spark.createDataFrame([(n,) for n in [*ODD_NAMES, None, ""]], "username string")
    day = dt.date(2026, 3, 1)
    found = user_load.run_signins_to_ods_users(spark, requests, users, ods, f"{scratch_dir}/export", scratch_dir, day).collect()
    assert sorted((r.user_id, r.user_name, r.updated_date) for r in found if r.updated_date) == sorted((n, n, day) for n in ODD_NAMES[:9])
    assert sorted(r.user_id for r in found if not r.updated_date) == sorted(ODD_NAMES[9:])
    assert "username,portfolio_id" in {r.value for r in spark.read.text(f"{scratch_dir}/export").collect()}
    assert spark.table(users).count() == len(ODD_NAMES)
