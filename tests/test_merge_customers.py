import datetime as dt

from pyspark.sql import functions as F

from brickyard.operators.customers import merge_duplicates
from brickyard.sources.tables import SCHEMAS

T = [dt.datetime(2025, 1, day) for day in range(1, 9)]


def test_spellings_of_one_number_become_one_person(spark):
    # Made-up customers and orders for the test.
    customers = spark.createDataFrame([
        (5, "New Name", "98765 43210", "b@x.io", None, None, None, T[5]), (2, "Old", "9876543210", "a@x.io", "1 St", None, None, T[1]),
        (9, "Undated", "+919876543210", "", "9 St", None, None, None), (3, "No Number", "none", "", "", None, None, T[1]),
        (4, "No Number", "none", "", "", None, None, T[1])], SCHEMAS["customers"])

    def order(i, customer, phone):
        return (i, f"O{i}", customer, "n", phone, *[None] * 5, "pending", "kept", T[0], None)

    orders = spark.createDataFrame([
        order(1, 9, "1"), order(2, None, "09876543210"), order(3, 77, "91-9876543210"), order(4, 77, "none"),
        order(5, None, None), order(6, 4, "9876543210"), order(7, 2, None)], SCHEMAS["shop_orders"])
    persons, routed = merge_duplicates(customers, orders)
    assert sorted(map(tuple, persons.collect())) == [
        (2, "New Name", "9876543210", "a@x.io", None, None, None, T[1], [5, 9]),
        (3, "No Number", "none", "", "", None, None, T[1], []), (4, "No Number", "none", "", "", None, None, T[1], [])]
    assert {r.id: r.customer_id for r in routed.collect()} == {1: 2, 2: None, 3: 2, 4: 77, 5: None, 6: 4, 7: 2}
    assert routed.drop("customer_id").exceptAll(orders.drop("customer_id")).isEmpty()

    again, unmoved = merge_duplicates(persons.drop("merged_ids"), routed)
    assert sorted(map(tuple, again.drop("merged_ids").collect())) == sorted(map(tuple, persons.drop("merged_ids").collect()))
    assert all(not r.merged_ids for r in again.collect()) and unmoved.exceptAll(routed).isEmpty()


def test_orders_that_seek_nobody_do_not_meet_in_one_task(spark):
    # Made-up customer and orders for the test.
    customers = spark.createDataFrame([(1, "Name", "9876543210", "", None, None, None, T[1])], SCHEMAS["customers"])
    orders = spark.createDataFrame([(i, f"O{i}", 1, "Name", "9876543210", *[None] * 5, "pending", "", T[0], None)
                                    for i in range(4000)], SCHEMAS["shop_orders"])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        routed = merge_duplicates(customers, orders)[1]
        per_task = [r[1] for r in routed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(per_task) == 4000 and max(per_task) < 2000
