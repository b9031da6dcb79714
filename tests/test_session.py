"""Scratch data goes when nothing needs it any more."""

from __future__ import annotations

import gc
import os
import time

from lakewatch.operators.sizing import broadcast_if_small
from lakewatch.session import checkpoint_root


def checkpoints(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {name for name in os.listdir(folder) if name.startswith("rdd-")}


def test_checkpoints_are_removed_with_their_frames(spark):
    checkpoint_root(spark)
    before = checkpoints(spark)
    small = broadcast_if_small(spark.range(100))
    made = checkpoints(spark) - before
    assert made and small.count() == 100
    del small
    for _ in range(40):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        if not made & checkpoints(spark):
            return
        time.sleep(0.5)
    raise AssertionError("checkpoint files are left")
