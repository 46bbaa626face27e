"""The monitor stream refuses other content at a time it has already observed."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.builders import decl, decl_df
from welltide.streaming import monitor_stream as MS


@pytest.mark.parametrize("second", [[dict(idpozo=1), dict(idpozo=2)], [dict(idpozo=1, prod_pet=11.0)]], ids=["new well", "other volume"])
def test_other_content_at_a_stored_time_is_an_error(spark, second):
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    MS.process_batch(decl_df(spark, [decl(idpozo=1)]), 0, state)
    MS.process_batch(decl_df(spark, [decl(idpozo=1)]), 1, state)  # the same load again changes nothing
    with pytest.raises(MS.MonitorInputError, match="different content"):
        MS.process_batch(decl_df(spark, [decl(**r) for r in second]), 2, state)
    assert [(r["rows"], r["observations"]) for r in MS.monitor_state(spark, state).collect()] == [(1, 1)]
