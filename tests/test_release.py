"""Release files: shards verify against their manifest, and a changed shard does not."""

from __future__ import annotations

import gzip
import os
import tempfile

from welltide.plans import jobs as J
from welltide.sources import release as RL


def test_shards_verify_and_a_tampered_shard_fails(spark, sf0001):
    mart = J.dashboard_mart(spark, sf0001)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "delivery")
    manifest = RL.delivery_shards(mart, folder)
    shards = {r["shard"]: r for r in manifest.collect()}
    assert "overview" in shards and len(shards) == 5
    _, check = RL.verified_shard_scan(spark, folder, manifest, mart.schema)
    got = {r["shard"]: r for r in check.collect()}
    assert all(r["verified"] for r in got.values()) and got["overview"]["overview_in_detail"]
    # A made-up extra record file placed in one detail shard must break that shard only.
    target = os.path.join(folder, "detail", "fluid=oil", "dimension=area")
    with gzip.open(os.path.join(target, "part-99999-extra.json.gz"), "wt") as fh:
        fh.write('{"entity_id": "XX"}\n')
    _, check2 = RL.verified_shard_scan(spark, folder, manifest, mart.schema)
    got2 = {r["shard"]: r["verified"] for r in check2.collect()}
    assert got2["detail/fluid=oil/dimension=area/"] is False
    assert sum(1 for v in got2.values() if v) == 4


def test_release_rows_relabel_unvalued_and_clear_area_provenance(spark, sf0001):
    basin, entities = RL.release_rows(J.dashboard_mart(spark, sf0001))
    assert "volume_rank" not in basin.columns
    assert entities.filter("dimension = 'area' AND legal_operator_provenance IS NOT NULL").count() == 0
    both = basin.select("valuation_method", "estimated_value_usd").unionByName(
        entities.select("valuation_method", "estimated_value_usd"))
    assert both.filter("estimated_value_usd IS NULL AND valuation_method <> 'unavailable'").count() == 0
