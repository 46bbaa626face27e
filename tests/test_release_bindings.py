"""Written files that name what they belong to, and jobs that refuse inputs which don't fit together."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile

import pytest

from tests.builders import price, price_df
from welltide import config as C
from welltide.operators import revisions as RV
from welltide.sources import release as RL
from welltide.sources import tables as T

JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def _new_folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")


def test_price_export_names_its_release_and_needs_one(spark):
    # Made-up prices: January has one valid row, February has two and so none.
    export = RL.price_export(price_df(spark, [price("oil", JANUARY, 70.0), price("oil", FEBRUARY, 71.0), price("oil", FEBRUARY, 72.0)]))
    release, folder = _new_folder(), _new_folder()
    RL._write_manifest(spark, release, {"sha256": "made-up-digest"})
    assert RL.write_price_export(export, folder, release)["rows"] == 1
    assert RL.read_manifest(spark, folder)["release_sha256"] == "made-up-digest"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        RL.write_price_export(export, _new_folder(), _new_folder())


def _gas_rows(spark, repeated: bool = False):
    entities = [("basin", C.BASIN_ID), ("company", "OP1"), ("area", "A1"), *([("basin", C.BASIN_ID)] if repeated else [])]
    rows = [(d, e, m, 10.0, n, 2) for d, e in entities for m, n in ((JANUARY, 31), (FEBRUARY, 29))]
    return spark.createDataFrame(rows, "dimension string, entity_id string, periodo date, volume double, days_in_month int, "
                                       "positive_producing_wells long")


def test_membership_revision_gains_what_was_reviewed_or_nothing(spark):
    schema = "well_id long, company_id string, area_id string, periodo date, gas_delta_million_m3 double"
    records = spark.createDataFrame([(1, "OP1", "A1", JANUARY, 1.0)], schema)
    got = {(r["dimension"], r["periodo"]): (r["volume"], r["positive_producing_wells"])
           for r in RV.apply_membership_revision(_gas_rows(spark), records).collect()}
    assert got == {(d, m): (11.0, 3) if m == JANUARY else (10.0, 2) for d in ("basin", "company", "area") for m in (JANUARY, FEBRUARY)}
    # A basin given twice would gain twice what was reviewed.
    assert RV.apply_membership_revision(_gas_rows(spark, repeated=True), records).count() == 0


def test_a_replaced_table_changes_the_state_of_its_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copyfile(T.table_path(sf0001, "operator_groups"), T.table_path(folder, "operator_groups"))
    before = T.folder_state(spark, folder)
    assert T.folder_state(spark, folder + "/") == before
    shutil.copyfile(T.table_path(sf0001, "monitor_runs"), T.table_path(folder, "operator_groups"))
    assert T.folder_state(spark, folder) != before
