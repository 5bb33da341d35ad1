"""Sales analysis over order lines: materials ordered together, sales with subtotals, a purchase plan
and an audit of prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.text import billable
from brickyard.operators.catalog import price_changes
from brickyard.operators.running import carry_last
from brickyard.session import materialize

BLOCK = 500  # materials of a basket that are paired in one go


def bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of materials that share an order, with how often they do and how often each is
    ordered; ``lift`` is how much more often than chance.

    A basket is the distinct materials of one order.  A basket of more than ``block`` materials is
    cut into blocks, and every two blocks meet under a key of their own, so that a huge order is
    paired by many tasks and loses no pair."""
    lines = materialize(items.filter("order_id is not null and material_id is not null")
                        .select("order_id", "material_id").distinct(), "baskets")
    baskets = lines.agg(F.count_distinct("order_id")).first()[0]
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / block)
    cut = lines.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("material_id"), F.col("_blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))
    dealt = cut.select("order_id", "material_id", "_own", other.alias("_other")).select(
        "order_id", "material_id", "_own", F.least("_own", "_other").alias("_low"),
        F.greatest("_own", "_other").alias("_high"))
    first = dealt.withColumnsRenamed({"material_id": "material_a", "_own": "_own_a"})
    second = dealt.withColumnsRenamed({"material_id": "material_b", "_own": "_own_b"})
    # Two materials of one block meet where that block meets itself, and nowhere else.
    once = (F.col("_low") == F.col("_high")) | (F.col("_own_a") != F.col("_own_b"))
    pairs = (first.join(second, ["order_id", "_low", "_high"]).filter((F.col("material_a") < F.col("material_b")) & once)
             .groupBy("material_a", "material_b").agg(F.count(F.lit(1)).alias("orders_both")))
    ordered = materialize(lines.groupBy("material_id").agg(F.count(F.lit(1)).alias("orders")), "material-orders")
    for side in "ab":
        pairs = pairs.join(ordered.withColumnsRenamed({"material_id": f"material_{side}", "orders": f"orders_{side}"}),
                           f"material_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("material_a", "material_b", "orders_both", "orders_a", "orders_b",
                        (F.col("orders_both").cast("double") * baskets / chance).alias("lift"))


def material_sales(orders: DataFrame, items: DataFrame, materials: DataFrame) -> DataFrame:
    """Quantity, sales value and orders of billable orders per month, category and material, with
    subtotals per category and month and a total, ranked by sales within the next higher subtotal.

    Lines are added up per order before the levels are formed, so that each level counts orders over
    few rows.  Lines without a known material or category form groups of their own; ``level`` tells
    them from subtotals."""
    placed = orders.filter(billable(F.col("status")) & F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), F.trunc("created_at", "month").alias("month"))
    of_material = materials.select(F.col("id").alias("material_id"), "category")
    amount = F.col("quantity") * F.coalesce("price", F.lit(0))
    sold = (items.join(placed, "order_id").groupBy("order_id", "month", "material_id")
            .agg(F.sum("quantity").alias("quantity"), F.sum(amount).alias("sales"))
            .join(of_material, "material_id", "left"))
    keys = [F.col(c) for c in ("month", "category", "material_id")]
    grouped = sold.groupingSets([keys, keys[:2], keys[:1], []], *keys).agg(
        F.grouping_id().alias("_set"), F.sum("quantity").alias("quantity"),
        F.sum("sales").cast("decimal(38,2)").alias("sales"), F.count_distinct("order_id").alias("orders"))
    levels = {0: "material", 1: "category", 3: "month", 7: "total"}
    level = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.col("_set").cast("int"))
    # The next higher subtotal of a material is its category, of a category its month.
    within = Window.partitionBy("level", F.when(F.col("_set") < 3, F.col("month")),
                                F.when(F.col("_set") == 0, F.col("category")))
    return grouped.filter("orders > 0").withColumn("level", level).select(
        "level", "month", "category", "material_id", "quantity", "sales", "orders",
        F.rank().over(within.orderBy(F.desc("sales"))).alias("rank"))


PERIOD, PERIODS = 28, 13  # days of a period, and periods looked back on


def restock_plan(materials: DataFrame, orders: DataFrame, items: DataFrame, as_of: Column) -> DataFrame:
    """(material_id, stock, forecast, buy) of every listed material for the 28 days from ``as_of``.

    The forecast is the mean of the 13 periods of 28 days before, a year in all: single orders are
    large and rare, so one period alone says little.  Later orders play no part."""
    start = as_of - F.make_dt_interval(F.lit(PERIOD * PERIODS))
    recent = orders.filter(billable(F.col("status")) & (F.col("created_at") >= start) & (F.col("created_at") < as_of))
    sold = (items.join(recent.select(F.col("id").alias("order_id")), "order_id", "left_semi")
            .groupBy("material_id").agg(F.sum("quantity").alias("_sold")))
    listed = materials.filter("active = 1").select(F.col("id").alias("material_id"), "stock")
    forecast = F.greatest(F.lit(0.0), F.coalesce(F.col("_sold") / PERIODS, F.lit(0.0)))
    buy = F.greatest(F.lit(0), F.ceil(F.col("forecast") - F.coalesce("stock", F.lit(0))))
    return (listed.join(sold, "material_id", "left").withColumn("forecast", forecast)
            .select("material_id", "stock", "forecast", buy.cast("bigint").alias("buy")))


def underpriced_sales(items: DataFrame, orders: DataFrame, materials: DataFrame, changes: DataFrame) -> DataFrame:
    """Order lines sold below the catalog price of the moment of their order, and the money lost.

    The catalog price is that of the last change in the log whose time had come, else that of the
    materials table.  Lines and prices of a material are laid on one time line and prices carried
    forward, in blocks, so that neither a material of very many lines nor one of many prices is a
    hot key."""
    def instant(ts: str, after: int) -> Column:
        return F.unix_micros(F.col(ts).cast("timestamp")) * 2 + after

    priced = (price_changes(materials, changes).groupBy("material_id", "ts")
              .agg(F.max(F.struct("seq", "price")).alias("_last")))
    so_far = F.max("_last").over(Window.partitionBy("material_id").orderBy("ts"))
    steps = priced.select("material_id", instant("ts", 0).alias("_at"), so_far.alias("_price"))
    placed = orders.filter("created_at is not null").select(F.col("id").alias("order_id"), "created_at")
    lines = items.filter("price is not null and material_id is not null").join(placed, "order_id").select(
        "material_id", instant("created_at", 1).alias("_at"),
        F.struct(F.col("id").alias("line_id"), "order_id", "quantity", "price").alias("_line"))
    line = materialize(lines.unionByName(steps, allowMissingColumns=True), "priced-lines")
    carried = carry_last(line, "material_id", "_at", "_price", "_then").filter("_line is not null")
    listed = materials.select(F.col("id").alias("material_id"), F.col("price").alias("_listed"))
    compared = carried.join(listed, "material_id", "left").select(
        "_line.line_id", "_line.order_id", "material_id", "_line.quantity", "_line.price",
        F.coalesce("_then.price", "_listed").alias("catalog_price"))
    loss = (F.col("catalog_price") - F.col("price")) * F.col("quantity")
    return compared.filter("price < catalog_price").withColumn("loss", loss.cast("decimal(22,2)"))
