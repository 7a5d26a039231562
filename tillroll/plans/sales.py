"""Analyses of typed sale lines: money, products, customers and cancellations.

Every function takes the sale lines of ``tillroll.operators.sales`` (a stored
sales table or the lazy result of ``sale_lines``) and returns the result as a
DataFrame.  Text is compared case-sensitively, byte for byte, and repeated
lines stay separate lines throughout.

An analysis that reads an intermediate result several times writes it to a work
folder first, so that no text is parsed twice and a lost executor costs only the
tasks it was running.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.ranks import values_at_shares
from tillroll.operators.sales import SALE_SCHEMA, purchases, sale_lines, unusable_lines
from tillroll.session import work_folder
from tillroll.sources.text_lines import path_exists

MONTH = "yyyy-MM"


def staged(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new work folder and read it back, which cuts its lineage."""
    folder = work_folder(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


# The stored sales table


def write_sales_table(lines: DataFrame, sales_path: str, quarantine_path: str, key: str = "line_id") -> None:
    """Store the sale lines of ``lines`` by invoice month, and the unusable lines apart.

    ``sales_path`` gets one folder per month, so reading a month reads only its
    files; ``quarantine_path`` gets ``key`` and the unchanged line.  Neither may
    exist.  Lines are gathered by month before they are written, with large
    months split, so the number of files follows the amount of data and not the
    number of tasks.
    """
    by_month = sale_lines(lines, (key,)).withColumn("invoice_month", F.date_format("invoiced_at", MONTH))
    by_month.hint("rebalance", "invoice_month").write.partitionBy("invoice_month").parquet(sales_path)
    unusable_lines(lines, (key,)).write.parquet(quarantine_path)


def read_sales_table(spark: SparkSession, path: str, key: str = "line_id") -> DataFrame:
    """A stored sales table, with its ``invoice_month`` (``YYYY-MM``) to filter by."""
    return spark.read.schema(f"{key} bigint, {SALE_SCHEMA}, invoice_month string").parquet(path)


# What makes two sale lines the same sale; the amount and the cancellation follow from these.
IDENTITY = ("invoice_no", "stock_code", "description", "quantity", "invoiced_at", "unit_price", "customer_id", "country")


def start_merged_sales(spark: SparkSession, sales_path: str, merged_path: str) -> None:
    """Store a sales table of export lines as the start of a merged one at ``merged_path``, which may not exist.

    The files of the sales table are already gathered by month, so they are copied without a shuffle.
    """
    exported = read_sales_table(spark, sales_path).withColumnRenamed("line_id", "source_id")
    exported.select(F.lit("export").alias("source"), "*").write.partitionBy("invoice_month").parquet(merged_path)


def read_merged_sales(spark: SparkSession, path: str) -> DataFrame:
    """Sale lines of exports and feed: ``source``, ``source_id``, the sale and its ``invoice_month``."""
    return spark.read.schema(f"source string, source_id bigint, {SALE_SCHEMA}, invoice_month string").parquet(path)


def stored_alike(spark: SparkSession, stored: DataFrame, new: DataFrame) -> DataFrame:
    """The ``stored`` sales that may equal a ``new`` one, because a hash of ``IDENTITY`` does.

    Only the hashes of all stored sales are shuffled, not the sales.
    """
    identity = F.xxhash64(*IDENTITY)
    hashes, stored_hashes = (sales.select(identity.alias("hash")) for sales in (new, stored))
    met = staged(spark, hashes.join(stored_hashes, "hash", "left_semi").distinct(), "hashes-met")
    return stored.join(met, identity == met["hash"], "left_semi")


def merge_feed_lines(spark: SparkSession, feed_lines: DataFrame, merged_path: str, quarantine_path: str) -> None:
    """Add the sales of newly arrived ``feed_lines`` (``feed_offset``, ``line``) that the merged table lacks.

    A sale that the table or an earlier feed line already has (equal in all of
    ``IDENTITY``, nulls included) is not added. Unusable lines go to the
    quarantine table. Merging lines again changes neither table.

    The table only gains files, in the months of the new sales, and only those
    months are read. So it stays readable if a run fails, and the next run adds
    what is missing.
    """
    arrived = sale_lines(feed_lines, ("feed_offset",)).withColumn("invoice_month", F.date_format("invoiced_at", MONTH))
    keys = ["invoice_month", *IDENTITY]
    first = arrived.groupBy(*keys).agg(F.min("feed_offset").alias("source_id"), F.first("amount").alias("amount"), F.first("cancelled").alias("cancelled"))
    new = staged(spark, first, "feed-sales")
    months = [row[0] for row in new.select("invoice_month").distinct().collect()]
    stored = read_merged_sales(spark, merged_path).where(F.col("invoice_month").isin(months))
    known = stored_alike(spark, stored, new).select(*[F.col(key).alias(f"_{key}") for key in keys])
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    added = new.join(known, same, "left_anti").withColumn("source", F.lit("feed"))
    columns = read_merged_sales(spark, merged_path).columns
    added.select(*columns).hint("rebalance", "invoice_month").write.mode("append").partitionBy("invoice_month").parquet(merged_path)

    unusable = unusable_lines(feed_lines, ("feed_offset",))
    if path_exists(spark, quarantine_path):
        unusable = unusable.join(spark.read.schema(unusable.schema).parquet(quarantine_path), "feed_offset", "left_anti")
    unusable.write.mode("append").parquet(quarantine_path)


# Sales over countries, months and customers


def sales_by_country_and_month(sales: DataFrame) -> DataFrame:
    """Sales, cancellations, invoices and customers per country and month, with all totals.

    A total over all countries or all months has a null there.  Lines are first
    added up per invoice and customer, so the four levels and the distinct
    counts work on that smaller table, and the lines are read once.
    """
    invoices = sales.groupBy("country", F.date_format("invoiced_at", MONTH).alias("invoice_month"), "invoice_no", "customer_id").agg(
        F.sum("amount").alias("net"), F.sum(F.when(F.col("cancelled"), F.col("amount"))).alias("cancelled")
    )
    return invoices.cube("country", "invoice_month").agg(
        F.sum("net").cast("decimal(38,2)").alias("net_sales"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).cast("decimal(38,2)").alias("cancelled_amount"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def customer_retention_by_cohort(sales: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month bought again in later months.

    Every customer is reduced to the set of months with a purchase, so neither
    many invoices nor many lines of one customer reach the shuffle.
    """
    months = F.year("invoiced_at") * 12 + F.month("invoiced_at") - 1
    customers = purchases(sales).where("customer_id is not null").groupBy("customer_id").agg(F.collect_set(months).alias("months"))
    active = customers.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("active_customers"))
    # All customers of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    first_day = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counts.select(
        F.date_format(first_day, MONTH).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / size).alias("retention"),
    )


SCORES = 5


def customer_rfm_scores(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every customer with a purchase, each scored 1 to 5.

    A score is one plus the fifths of all customers that are strictly worse.  It
    follows from four exact cut values per measure, so scoring needs no global
    ranking: a customer is past a cut when the value there is worse than theirs.
    """
    bought = ~F.col("cancelled") & (F.col("quantity") > 0)
    day = F.to_date("invoiced_at")
    customers = staged(
        spark,
        sales.groupBy("customer_id").agg(
            F.max(day).alias("last_day"),
            F.max(F.when(bought, day)).alias("last_purchase"),
            F.count_distinct(F.when(bought, F.col("invoice_no"))).alias("frequency"),
            F.sum("amount").cast("decimal(38,2)").alias("monetary"),
        ),
        "customers",
    )
    latest = customers.agg(F.max("last_day")).first()[0]
    buyers = customers.where("customer_id is not null and last_purchase is not null").select(
        "customer_id", F.date_diff(F.lit(latest).cast("date"), "last_purchase").alias("recency_days"), "frequency", "monetary"
    )
    # A greater value is better in every measure.
    value = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    values = [F.struct(F.lit(name).alias("measure"), column.cast("decimal(38,2)").alias("value")) for name, column in value.items()]
    cuts = values_at_shares(spark, buyers.select(F.inline(F.array(*values))), SCORES)

    def score(name: str):
        passed = [(F.lit(cut) < value[name].cast("decimal(38,2)")).cast("int") for cut in cuts.get(name, [])]
        return sum(passed, F.lit(1)).alias(f"{name}_score")

    return buyers.select("*", *map(score, value))


# Products


def products_bought_together(spark: SparkSession, sales: DataFrame, per_thousand: int = 1) -> DataFrame:
    """Pairs of products that share at least ``per_thousand`` in 1,000 invoices.

    A pair is never more frequent than its products, so products below the
    minimum are dropped before any pair is formed.  At most the average number
    of products on an invoice times 1,000 remain, which also bounds the pairs of
    the largest invoice.  Pairs are counted within each task first.
    """
    items = staged(spark, purchases(sales).select("invoice_no", "stock_code").distinct(), "invoice-products")
    baskets = items.select("invoice_no").distinct().count()
    counts = items.groupBy("stock_code").agg(F.count("*").alias("baskets"))
    frequent = staged(spark, counts.where(F.col("baskets") * 1000 >= per_thousand * baskets), "frequent-products")

    kept = items.join(frequent, "stock_code", "left_semi").groupBy("invoice_no").agg(F.array_sort(F.collect_list("stock_code")).alias("codes"))
    firsts = kept.select("codes", F.posexplode("codes").alias("place", "stock_code_a"))
    pairs = firsts.select("stock_code_a", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("stock_code_b"))
    shared = pairs.groupBy("stock_code_a", "stock_code_b").agg(F.count("*").alias("basket_count"))
    together = F.col("basket_count").cast("double")
    return (
        shared.where(F.col("basket_count") * 1000 >= per_thousand * baskets)
        .join(frequent.toDF("stock_code_a", "with_a"), "stock_code_a")
        .join(frequent.toDF("stock_code_b", "with_b"), "stock_code_b")
        .select(
            "stock_code_a",
            "stock_code_b",
            "basket_count",
            (together / F.lit(baskets)).alias("support"),
            (together / F.col("with_a")).alias("confidence_a_to_b"),
            (together / F.col("with_b")).alias("confidence_b_to_a"),
            (together * F.lit(baskets) / (F.col("with_a") * F.col("with_b"))).alias("lift"),
        )
    )


def unusual_unit_prices(spark: SparkSession, sales: DataFrame, factor: int = 10) -> DataFrame:
    """Sale lines priced more than ``factor`` times above or below their product's median price.

    The median (the lower one of two) comes from the lines per product and
    price, so no product's lines are brought together.  Only the unusual prices
    are then looked up among the lines.
    """
    prices = staged(spark, sales.select("line_id", "stock_code", "unit_price"), "product-prices")
    counts = prices.groupBy("stock_code", "unit_price").agg(F.count("*").alias("lines"))
    product = Window.partitionBy("stock_code")
    ranked = counts.select(
        "stock_code",
        "unit_price",
        F.sum("lines").over(product.orderBy("unit_price")).alias("up_to"),
        F.sum("lines").over(product.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    median = F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("unit_price"))).over(
        product.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    usual = F.col("usual_price")
    unusual = ranked.select("stock_code", "unit_price", median.alias("usual_price")).where(
        (F.col("unit_price") > usual * factor) | (F.col("unit_price") * factor < usual)
    )
    return prices.join(unusual, ["stock_code", "unit_price"]).select("line_id", "stock_code", "unit_price", "usual_price")


# Cancellations

_TRACED = "customer_id string, stock_code string, cancelled_at timestamp, units int, sale_line_id bigint, sold_at timestamp"


def _latest_sales(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every cancellation in rows sorted by customer, product and time, the latest sale that fits.

    Of the sales so far, only those matter that no later one equals or exceeds
    in quantity. They are kept with falling quantities, so their number never
    exceeds that of the product's different quantities.
    """
    group, sold = None, []
    for batch in batches:
        found = []
        for customer, product, at, cancels, units, line_id in zip(*(column.to_pylist() for column in batch.columns)):
            if (customer, product) != group:
                group, sold = (customer, product), []
            if not cancels:
                while sold and sold[-1][0] <= units:
                    sold.pop()
                sold.append((units, line_id, at))
                continue
            # The last sale with enough units: quantities fall along the list.
            low, high = 0, len(sold)
            while low < high:
                middle = (low + high) // 2
                low, high = (middle + 1, high) if sold[middle][0] >= units else (low, middle)
            _, sale, sold_at = sold[low - 1] if low else (None, None, None)
            found.append((customer, product, at, units, sale, sold_at))
        columns = list(zip(*found)) or [()] * 6
        time = batch.schema.field(2).type
        types = [pa.string(), pa.string(), time, pa.int32(), pa.int64(), time]
        names = [part.split()[0] for part in _TRACED.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types)], names)


def cancellations_traced_to_sales(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """For every cancelled line, the latest earlier sale of that product to that customer it can reverse.

    The sale has at least the cancelled quantity.  ``sale_line_id`` and
    ``days_after_sale`` are null where none fits or the customer is unknown.

    Sales and cancellations of a customer and product are merged in time order
    and passed once; pairs of them are never formed.  Lines of the same minute
    and quantity have the same answer and are reduced to one row first, which
    bounds what a very frequent pair of customer and product sends to its task.
    """
    lines = staged(
        spark,
        sales.where("cancelled or quantity > 0").select("line_id", "customer_id", "stock_code", "invoiced_at", "quantity", "cancelled"),
        "sales-and-cancellations",
    )
    cancelled = lines.where("cancelled").withColumn("units", F.abs("quantity"))
    known = cancelled.where("customer_id is not null")
    keys = ["customer_id", "stock_code", "invoiced_at"]
    questions = known.select(*keys, F.lit(True).alias("cancels"), "units", F.lit(None).cast("bigint").alias("line_id")).distinct()
    # Only products that the customer has cancelled matter.
    sold = (
        lines.where("not cancelled and customer_id is not null")
        .join(known.select("customer_id", "stock_code").distinct(), ["customer_id", "stock_code"], "left_semi")
        .groupBy(*keys, F.lit(False).alias("cancels"), F.col("quantity").alias("units"))
        .agg(F.max("line_id").alias("line_id"))
    )
    # At the same time, cancellations come before sales: a sale must be strictly earlier.
    in_order = [F.col("customer_id"), F.col("stock_code"), F.col("invoiced_at"), F.col("cancels").desc(), F.col("line_id")]
    answers = (
        questions.union(sold).repartition("customer_id", "stock_code").sortWithinPartitions(*in_order).mapInArrow(_latest_sales, _TRACED)
    )
    days = F.date_diff(F.to_date("sold_at"), F.to_date("invoiced_at"))
    return cancelled.join(
        answers.withColumnRenamed("cancelled_at", "invoiced_at"), [*keys, "units"], "left"
    ).select("line_id", "customer_id", "stock_code", "sale_line_id", (-days).cast("int").alias("days_after_sale"))
