"""Analyses of single products: price history, recommendations and stock.

Every function takes the sale lines of ``tillroll.operators.sales`` and works on
purchases: lines that are not cancelled and have a quantity above 0. Product
codes and customers are case-sensitive text.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.sales import purchases
from tillroll.plans.sales import products_bought_together, staged


def price_history_by_product(sales: DataFrame) -> DataFrame:
    """Every product's price as periods of days, without gaps or overlaps.

    The price of a day is the one on most of the product's purchase lines of that
    day (on ties the lowest). A period lasts until the day before the next price
    starts; the last one has no end. ``sale_days`` counts its days with a purchase.

    Lines are reduced to one row per product, day and price before anything is
    ordered, so a product's window never holds more rows than there are days.
    """
    lines = purchases(sales).groupBy("stock_code", F.to_date("invoiced_at").alias("day"), "unit_price").agg(F.count("*").alias("lines"))
    usual = F.min(F.struct((-F.col("lines")).alias("fewer"), F.col("unit_price")))["unit_price"]
    days = lines.groupBy("stock_code", "day").agg(usual.alias("unit_price"))
    in_time = Window.partitionBy("stock_code").orderBy("day")
    placed = days.select(
        "*",
        F.lag("unit_price").over(in_time).alias("before"),
        F.row_number().over(in_time).alias("place"),
        F.count("*").over(Window.partitionBy("stock_code")).alias("days"),
    )
    changes = placed.where("before is null or before != unit_price")
    return changes.select(
        "stock_code",
        "unit_price",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(in_time), 1).alias("valid_to"),
        (F.coalesce(F.lead("place").over(in_time), F.col("days") + 1) - F.col("place")).cast("bigint").alias("sale_days"),
    )


FIRST_PARTNERS = 40  # of every product, from which the lowest confidence that can matter to a customer is found
OWNED = 2.0  # stands for a confidence, above all real ones, where the customer has the product


def product_recommendations_by_customer(spark: SparkSession, sales: DataFrame, most: int = 10, per_thousand: int = 1) -> DataFrame:
    """Up to ``most`` products for every customer that they never bought, best first.

    A product is recommended because of one they did buy: the one whose invoices
    most often hold the other product too (``confidence``), among the pairs of
    ``products_bought_together``. Ties go to the lower codes.

    Every customer is reduced to their different products, and a product has a
    bounded number of partners, so many invoices of one customer do no harm.
    The first partners of these products come first: if they hold ``most`` new
    products, no pair of lower confidence than the last of them matters to that
    customer. So nearly all pairs are dropped as they are looked up.
    """
    bought = staged(spark, purchases(sales).select("invoice_no", "stock_code", "customer_id", "quantity", "cancelled"), "purchases")
    pairs = products_bought_together(spark, bought, per_thousand)
    columns = ("because_of", "stock_code", "confidence")
    both_ways = [("stock_code_a", "stock_code_b", "confidence_a_to_b"), ("stock_code_b", "stock_code_a", "confidence_b_to_a")]
    directed = pairs.select(F.inline(F.array(*[F.struct(*[F.col(old).alias(new) for old, new in zip(way, columns)]) for way in both_ways])))
    place = F.row_number().over(Window.partitionBy("because_of").orderBy(F.desc("confidence"), "stock_code"))
    partners = staged(spark, directed.withColumn("place", place), "product-partners")
    # Every product is also its own partner, which marks what a customer has without another join.
    itself = partners.where("place = 1").select("because_of", F.col("because_of").alias("stock_code"), F.lit(OWNED).alias("confidence"), F.lit(0).alias("place"))
    partners = partners.union(itself)

    owned = staged(spark, bought.where("customer_id is not null").select("customer_id", F.col("stock_code").alias("because_of")).distinct(), "customer-products")
    # All that follows stays within a customer's partition.
    owned = owned.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "customer_id")
    by_confidence = Window.partitionBy("customer_id").orderBy(F.desc("confidence"))
    first = owned.join(partners.where(F.col("place") <= FIRST_PARTNERS), "because_of").groupBy("customer_id", "stock_code").agg(F.max("confidence").alias("confidence"))
    lowest = (
        first.where(F.col("confidence") < OWNED)
        .withColumn("rank", F.row_number().over(by_confidence))
        .where(F.col("rank") == most)
        .select("customer_id", F.col("confidence").alias("lowest"))
    )
    useful = F.col("confidence") >= F.coalesce("lowest", F.lit(0.0))
    suggested = owned.join(lowest, "customer_id", "left").join(partners, "because_of").where(useful)
    best = F.min(F.struct((-F.col("confidence")).alias("less"), F.col("because_of"))).alias("best")
    new = suggested.groupBy("customer_id", "stock_code").agg(best).where(F.col("best.less") > -OWNED)
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("best.less", "stock_code"))
    ranked = new.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select("customer_id", "rank", "stock_code", "best.because_of", (-F.col("best.less")).alias("confidence"))


TEST_WEEKS = 8
SHORT_COST, LEFT_COST = 9, 1  # of a unit that is missing, and of one that is left over


class StockLevels(NamedTuple):
    tested: DataFrame  # stock_code, week, stock_level, units_sold
    costs: DataFrame  # learned, nothing, average: what each policy costs over the test weeks
    advised: DataFrame  # stock_code, stock_level for the week after the latest purchase


def _levels(weekly: DataFrame, weeks: int) -> DataFrame:
    """The number of units per product that covered its demand in enough of the past ``weeks``.

    Stocking one more unit pays as long as it is missing in more than one in
    ``1 + SHORT_COST / LEFT_COST`` weeks. Weeks without a purchase count as 0, so
    a product has at most ``weeks`` values to sort.
    """
    enough = -(-weeks * SHORT_COST // (SHORT_COST + LEFT_COST))  # rounded up
    sold = F.array_sort(F.collect_list("units"))
    level = F.coalesce(F.get(sold, F.lit(enough - 1 - weeks) + F.count("*").cast("int")), F.lit(0))
    return weekly.groupBy("stock_code").agg(level.cast("double").alias("stock_level"))


def stock_levels_by_product(spark: SparkSession, sales: DataFrame, path: str) -> StockLevels:
    """Units of every product to stock for a week, tested on the latest ``TEST_WEEKS`` weeks.

    Weeks are seven-day spans that end with the latest purchase day. The tested
    levels are learned from the weeks before the test, and only for products sold
    by then. Their cost stands beside that of stocking nothing and of stocking the
    average. The levels advised for the next week are learned from all weeks. The
    three tables are written to new folders in ``path``.

    Without any purchase all tables are empty, and costs are null.
    """
    bought = purchases(sales)
    days = staged(spark, bought.groupBy("stock_code", F.to_date("invoiced_at").alias("day")).agg(F.sum("quantity").alias("units")), "units-by-day")
    earliest, latest = days.agg(F.min("day"), F.max("day")).first()
    ago = F.floor(F.date_diff(F.lit(latest).cast("date"), "day") / 7).cast("int")  # 0 for the latest week
    weekly = staged(spark, days.groupBy("stock_code", ago.alias("ago")).agg(F.sum("units").alias("units")), "units-by-week")
    all_weeks = (latest - earliest).days // 7 + 1 if latest else 0
    known_days = max((latest - timedelta(days=7 * TEST_WEEKS) - earliest).days + 1, 1) if latest else 1

    before = weekly.where(F.col("ago") >= TEST_WEEKS)
    average = before.groupBy("stock_code").agg((F.sum("units") * 7 / known_days).alias("average"))
    weeks = _levels(before, all_weeks - TEST_WEEKS).join(average, "stock_code").withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(TEST_WEEKS))))
    sold = weekly.where(F.col("ago") < TEST_WEEKS).select("stock_code", (TEST_WEEKS - F.col("ago")).alias("week"), "units")
    compared = staged(spark, weeks.join(sold, ["stock_code", "week"], "left").withColumn("units_sold", F.coalesce("units", F.lit(0)).cast("bigint")), "stock-test")

    def cost(level):
        missing = F.col("units_sold") - level
        return F.sum(F.when(missing > 0, missing * SHORT_COST).otherwise(-missing * LEFT_COST)).cast("double")

    tables = {
        "tested": compared.select("stock_code", "week", "stock_level", "units_sold"),
        "costs": compared.agg(
            cost(F.col("stock_level")).alias("learned"), cost(F.lit(0)).alias("nothing"), cost(F.col("average")).alias("average")
        ),
        "advised": _levels(weekly, all_weeks),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    return StockLevels(**{name: spark.read.schema(table.schema).parquet(f"{path}/{name}") for name, table in tables.items()})
