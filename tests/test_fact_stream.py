"""The streamed fact against the batch fact, over restarts, late rows and repeated loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tests.builders import T0, decl, decl_df
from welltide.operators.fact import build_well_month_fact
from welltide.streaming import fact_stream as FS


def loaded(days, **values):
    at = T0 + dt.timedelta(days=days)
    return decl(_sdc_batched_at=at, _sdc_extracted_at=at, _sdc_received_at=at, **values)


def test_stream_equals_the_batch_job_after_each_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loads, checkpoint = os.path.join(root, "loads"), os.path.join(root, "checkpoint")
    arrivals = [
        [loaded(0, idpozo=w, mes=m) for w in range(1, 20) for m in (1, 2)],
        # An amended value stays against a later plain one; a month moves out of the window; another formation is ignored.
        [loaded(1, idpozo=1, prod_pet=7.0, rectificado="T"), loaded(1, idpozo=2, periodo=dt.date(2021, 1, 1)), loaded(1, idpozo=3, formacion="otra")],
        [loaded(2, idpozo=1, prod_pet=8.0), loaded(2, idpozo=4, prod_pet=float("nan")), loaded(0, idpozo=5, prod_pet=99.0), loaded(2, idpozo=50, mes=13)],
        [loaded(1, idpozo=1, prod_pet=7.0, rectificado="T"), loaded(3, idpozo=6, prod_pet=None, idempresa=None)],
    ]
    for n in range(1, len(arrivals) + 1):
        decl_df(spark, arrivals[n - 1]).coalesce(2).write.mode("append").parquet(loads)
        FS.start_fact_stream(spark, loads, checkpoint).awaitTermination()
        streamed = FS.current_fact(spark, checkpoint)
        batch = build_well_month_fact(decl_df(spark, [r for a in arrivals[:n] for r in a])).select(*FS.STREAM_COLUMNS)
        assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect())), n
