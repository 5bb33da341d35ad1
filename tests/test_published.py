"""Jobs that change a table leave the whole new table in the shared folder."""

import glob

import pytest

from brickyard.plans import catalog, intake, order_events, profiles, staff
from brickyard.session import checkpoint_root, discard, new_run_dir
from brickyard.sources import publish as pub
from brickyard.sources.tables import SCHEMAS


@pytest.mark.parametrize("run, job, table, key", [
    (catalog.maintain_catalog, "catalog", "materials", "id"),
    (staff.maintain_staff, "staff", "staff_users", "id"),
    (order_events.apply_order_events, "order-events", "shop_orders", "id"),
    (profiles.update_profiles, "profiles", "customers", "id"),
    (intake.allocate_stock, "allocation", "decisions", "seq"),
])
def test_the_returned_rows_are_published(spark, sf0001, run, job, table, key):
    folder = f"{checkpoint_root(spark).removeprefix('file:')}/brickyard/{job}/*/v=0"
    before = set(glob.glob(folder))
    returned = {r[key] for r in run(spark, sf0001).collect()}
    (version,) = set(glob.glob(folder)) - before
    assert glob.glob(f"{version}/_PUBLISHED")
    written = spark.read.parquet(f"{version}/{table}")
    assert {r[key] for r in written.collect()} == returned != set()
    if table in SCHEMAS:
        assert set(written.columns) == set(spark.createDataFrame([], SCHEMAS[table]).columns)


def test_a_retry_keeps_complete_versions_and_passes_by_broken_ones(spark):
    root = new_run_dir(spark, "retries")
    spark.range(5).write.parquet(f"{root}/v=3/rows")  # a writer that died before the marker
    assert pub.published_versions(spark, root) == []
    for size in (2, 7):
        pub.publish(spark, {"rows": spark.range(size)}, root, 3)
        assert pub.read_published(spark, root, 3, "rows").count() == 2
    pub.publish(spark, {"rows": spark.range(4)}, root, 11)
    assert pub.published_versions(spark, root) == ["3", "11"]
    assert spark.read.parquet(f"{root}/v=3/rows").count() == 5


def test_only_stage_folders_of_this_run_are_discarded(spark):
    path = new_run_dir(spark, "kept")
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        discard(spark, path)
    assert spark.read.parquet(path).count() == 3
