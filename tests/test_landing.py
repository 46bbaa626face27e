"""Landing keeps valid rows unchanged, rejects contract breaks, and NDJSON round-trips exactly."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from tests.builders import decl, decl_df
from welltide.plans import jobs
from welltide.sources import landing as LD
from welltide.sources import tables as T


def test_ndjson_round_trip_is_exact_on_odd_rows(spark, odd_dir):
    landed, _ = LD.validate_declarations(T.declarations(spark, odd_dir))
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ndjson")
    checksum = LD.write_ndjson(landed, folder)
    back = LD.read_ndjson(spark, folder)
    assert checksum["files"] >= 1 and len(checksum["sha256"]) == 64
    assert back.count() == landed.count()
    assert back.exceptAll(landed).count() == 0 and landed.exceptAll(back).count() == 0


def test_ndjson_checksum_needs_no_whole_file_and_no_order(spark):
    rows = decl_df(spark, [decl(idpozo=i, proyecto="a\nb\r\u2028") for i in range(1, 40)])
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 100)
    try:
        one = LD.write_ndjson(rows.coalesce(1), os.path.join(base, "one"))
        many = LD.write_ndjson(rows.repartition(5), os.path.join(base, "many"))
        less = LD.write_ndjson(rows.where("idpozo > 1"), os.path.join(base, "less"))
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    files = [os.path.join(base, "one", n) for n in os.listdir(os.path.join(base, "one")) if n.endswith(".json")]
    assert one["files"] == 1 and one["bytes"] == sum(map(os.path.getsize, files))
    assert one["sha256"] == many["sha256"] != less["sha256"]
    assert json.loads(spark.read.text(os.path.join(base, "one", "_checksum")).first()[0]) == one
    assert LD.read_ndjson(spark, os.path.join(base, "one")).count() == 39


def test_ndjson_job_writes_compressed_files_with_the_same_checksum(spark, sf0001, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    monkeypatch.setattr(jobs, "new_folder", lambda _, name: os.path.join(base, name))
    back = jobs.ndjson_roundtrip(spark, sf0001)
    checksum = json.loads(spark.read.text(os.path.join(base, "declarations-ndjson", "_checksum")).first()[0])
    assert LD.write_ndjson(back, os.path.join(base, "plain"))["sha256"] == checksum["sha256"]
    stored = sum(os.path.getsize(os.path.join(base, "declarations-ndjson", n)) for n in os.listdir(os.path.join(base, "declarations-ndjson")) if n.startswith("part-"))
    assert 0 < stored < checksum["bytes"] / 5


def test_validation_rejects_contract_breaks_and_keeps_the_rest(spark):
    rows = [decl(idpozo=1, proyecto="", observaciones=None), decl(idpozo=2, mes=13),
            decl(idpozo=0), decl(idpozo=3, anio=2023, periodo=dt.date(2024, 1, 1)), decl(idpozo=4, prod_gas=float("inf")),
            decl(idpozo=5, tef=float("nan")), decl(idpozo=6, formacion="otra", prod_pet=-1.0)]
    landed, rejected = LD.validate_declarations(decl_df(spark, rows))
    assert sorted(r["idpozo"] for r in landed.collect()) == [1, 6]
    kept = {r["idpozo"]: r for r in landed.collect()}
    assert kept[1]["proyecto"] == "" and kept[1]["observaciones"] is None
    reasons = {r["idpozo"]: r["reasons"] for r in rejected.collect()}
    assert reasons == {2: ["month_out_of_range"], 0: ["well_id_not_positive"], 3: ["year_mismatch"],
                       4: ["non_finite_prod_gas"], 5: ["non_finite_tef"]}


def test_landing_writes_a_version_and_receipt(spark, sf0001):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landed")
    raw = T.declarations(spark, sf0001)
    receipt = LD.land_declarations(raw, table)
    back = LD.read_landed(spark, table, receipt["version"])
    assert receipt["rows"] == back.count() == raw.count() - receipt["rejected"]
    assert any(n.startswith("_receipt-") for n in os.listdir(table))


def test_the_newest_landing_is_current_and_lists_its_rejects(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landed")
    LD.land_declarations(decl_df(spark, [decl(idpozo=1)]), table)
    LD.land_declarations(decl_df(spark, [decl(idpozo=2), decl(idpozo=0, mes=13)]), table)
    assert [r["idpozo"] for r in LD.read_landed(spark, table).collect()] == [2]
    assert [(r["idpozo"], r["reasons"]) for r in LD.read_rejected(spark, table).collect()] == [(0, ["month_out_of_range", "well_id_not_positive"])]
    LD.land_declarations(decl_df(spark, []), table)
    assert LD.read_landed(spark, table).count() == LD.read_rejected(spark, table).count() == 0
