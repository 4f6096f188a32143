"""Tests for freezing worker GC, which avoids rescanning loaded modules after each short training pass."""

import gc
import weakref

from spendsort.session import freeze_worker_gc


def test_worker_gc_scans_only_new_objects_and_still_collects_cycles(spark):
    def get_gc_stats(_):
        freeze_worker_gc()
        cycle_ref = weakref.ref(type("EveryClassIsACycle", (), {}))
        gc.collect()
        return len(gc.get_objects()), gc.get_freeze_count(), cycle_ref() is None

    ((n_tracked, n_frozen, is_collected),) = (
        spark.sparkContext.parallelize([0], 1).map(get_gc_stats).collect()
    )
    assert n_tracked < n_frozen and is_collected


def test_freeze_worker_gc_is_noop_outside_task():
    n_frozen = gc.get_freeze_count()
    freeze_worker_gc()
    assert gc.get_freeze_count() == n_frozen
