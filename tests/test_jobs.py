"""Jobs: missing sources, reruns, versioned publishing and incremental runs."""

import os
import tempfile

import pytest

from crustline.operators.calendar import daily_revenue
from crustline.plans import  store


def test_open_readers_keep_their_rows_when_a_dataset_is_replaced(spark):
    dataset = tempfile.mkdtemp(prefix="store-") + "/ds"
    before = store.publish_and_read(spark.range(3), dataset)
    after = store.publish_and_read(spark.range(10, 14), dataset)
    assert sorted(r.id for r in before.collect()) == [0, 1, 2]
    assert sorted(r.id for r in after.collect()) == [10, 11, 12, 13]
    # A dataset can be replaced by rows made from itself.
    store.publish(store.read_current(spark, dataset).where("id > 11"), dataset)
    assert sorted(r.id for r in store.read_current(spark, dataset).collect()) == [12, 13]


def test_a_stop_at_any_point_leaves_one_current_version(spark):
    dataset = tempfile.mkdtemp(prefix="store-") + "/ds"
    assert store.current_version(spark, dataset) is None
    first = store.publish(spark.range(3), dataset)
    second = store.publish(spark.range(4), dataset)
    files = sorted(f for f in os.listdir(second) if not f.startswith("."))
    assert files[0] == "_SUCCESS" and len(files) > 1
    # Without its marker, the state until Spark's last step, the new version does not count.
    os.rename(f"{second}/_SUCCESS", f"{second}/_other")
    assert store.current_version(spark, dataset) == first and store.read_current(spark, dataset).count() == 3
    os.rename(f"{second}/_other", f"{second}/_SUCCESS")
    assert store.current_version(spark, dataset) == second
