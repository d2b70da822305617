"""The de-duplicating departure scoring stream across deliveries and restarts."""

from __future__ import annotations

import os

from flightlab import spec
from flightlab.streaming import flights as ST

FEATURES = [c for c in spec.FEATURE_TABLE_COLUMNS if c != spec.LABEL]


def test_a_chosen_state_store_is_kept(spark):
    key = ST.STATE_STORE_PROVIDER
    before = spark.conf.get(key, None)
    chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(key, chosen)
    try:
        assert ST.prefer_disk_state(spark) == chosen
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
