"""Reports over product sales, and their load into a clean table by date."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.operators.ranking import running_totals
from telemark.plans.sales import product_revenue_totals, products, sales
from telemark.sources.storage import new_run_folder
from telemark.streaming.sinks import path_exists

LOG = logging.getLogger(__name__)
TOP_PRODUCTS = 10


def sales_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales, distinct products, pieces and revenue by date and seller, with subtotals by date and a grand total.

    Each level is summed from the one below it, with the product still in the key, so that
    distinct products are a plain count and no level reads the sales again.
    """
    sums = [F.sum(c).alias(c) for c in ("sales", "pieces")]
    by_seller = sales(spark, root).groupBy("sale_date", "seller_id", "product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("num_pieces_sold").alias("pieces")
    )
    by_date = by_seller.groupBy("sale_date", "product_id").agg(*sums)
    overall = by_date.groupBy("product_id").agg(*sums)
    prices = products(spark, root).select("product_id", "price")
    levels = []
    for rows, keys in ((by_seller, ["sale_date", "seller_id"]), (by_date, ["sale_date"]), (overall, [])):
        report = rows.join(prices, "product_id", "left").groupBy(*keys).agg(
            F.sum("sales").alias("sales"),
            F.count("product_id").alias("products"),
            F.sum("pieces").alias("pieces"),
            F.sum(F.col("price") * F.col("pieces")).cast("decimal(38,2)").alias("revenue"),
        )
        levels.append(report)
    report = levels[0].unionByName(levels[1], allowMissingColumns=True).unionByName(levels[2], allowMissingColumns=True)
    return report.where("sales is not null")


SALES_DAILY_REPORT_SQL = """
SELECT sale_date, seller_id, count(*) AS sales, count(DISTINCT s.product_id) AS products,
       sum(num_pieces_sold)::BIGINT AS pieces, sum(price * num_pieces_sold)::DECIMAL(38,2) AS revenue
FROM product_sales s LEFT JOIN products p ON s.product_id = p.product_id
GROUP BY GROUPING SETS ((sale_date, seller_id), (sale_date), ())
"""


def product_sales_daily_top(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the most pieces sold on each date.

    Spark cuts each task's rows to ten a date before they meet.
    """
    pieces = sales(spark, root).where(F.col("product_id").isNotNull()).groupBy("sale_date", "product_id").agg(
        F.sum("num_pieces_sold").alias("pieces")
    )
    order = Window.partitionBy("sale_date").orderBy(F.desc("pieces"), "product_id")
    ranked = pieces.where("pieces is not null").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= TOP_PRODUCTS).select("sale_date", "rank", "product_id", "pieces")


PRODUCT_SALES_DAILY_TOP_SQL = """
SELECT sale_date, row_number() OVER (PARTITION BY sale_date ORDER BY pieces DESC, product_id)::INTEGER AS rank, product_id, pieces
FROM (SELECT sale_date, product_id, sum(num_pieces_sold)::BIGINT AS pieces FROM product_sales
      WHERE product_id IS NOT NULL GROUP BY ALL HAVING pieces IS NOT NULL)
QUALIFY rank <= 10
"""


def product_best_worst_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Each product's best, second and worst seller by pieces.

    First, last and their number come from one aggregate; the second is the first without the
    best. Both combine in the map tasks, so a product with very many sellers is no burden.
    """
    pieces = sales(spark, root).where(F.col("product_id").isNotNull()).groupBy("product_id", "seller_id").agg(
        F.sum("num_pieces_sold").alias("pieces")
    )
    ranked = pieces.where("pieces is not null").select("product_id", F.struct((-F.col("pieces")).alias("less"), "seller_id").alias("s"))
    ends = ranked.groupBy("product_id").agg(F.count(F.lit(1)).alias("sellers"), F.min("s").alias("best"), F.max("s").alias("worst"))
    others = ranked.join(ends.select("product_id", "best"), "product_id").where("s != best")
    second = others.groupBy("product_id").agg(F.min("s").alias("second"))
    found = ends.join(second, "product_id", "left")
    named = [c for x in ("best", "second", "worst") for c in (F.col(f"{x}.seller_id").alias(f"{x}_seller"), (-F.col(f"{x}.less")).alias(f"{x}_pieces"))]
    return found.select("product_id", "sellers", *named)


PRODUCT_BEST_WORST_SELLERS_SQL = """
WITH s AS (SELECT product_id, seller_id, sum(num_pieces_sold)::BIGINT AS n FROM product_sales
           WHERE product_id IS NOT NULL GROUP BY ALL HAVING n IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, seller_id) AS i,
             count(*) OVER (PARTITION BY product_id) AS sellers FROM s)
SELECT product_id, sellers, max(seller_id) FILTER (i = 1) AS best_seller, max(n) FILTER (i = 1) AS best_pieces,
       max(seller_id) FILTER (i = 2) AS second_seller, max(n) FILTER (i = 2) AS second_pieces,
       max(seller_id) FILTER (i = sellers) AS worst_seller, max(n) FILTER (i = sellers) AS worst_pieces
FROM r GROUP BY product_id, sellers
"""

LOADED_COLUMNS = ["order_id", "product_id", "seller_id", "sale_date", "num_pieces_sold", "price", "revenue"]


@dataclass(frozen=True)
class SalesLoad:
    """The tables after a load, and how many orders it added to each."""

    orders: DataFrame
    quarantine: DataFrame
    loaded: int
    quarantined: int


def load_sales(sale_rows: DataFrame, product_rows: DataFrame, folder: str) -> SalesLoad:
    """Add orders to the clean table under ``folder``, by date, and unusable ones to its quarantine.

    An order counts once, however often its row is there, and is skipped if an earlier load has it.
    An unusable order has an unknown product, or a missing or negative number of pieces.
    """
    spark = sale_rows.sparkSession
    path = f"{folder.rstrip('/')}/orders"
    prices = product_rows.select("product_id", "price", F.lit(True).alias("listed"))
    reason = (
        F.when(F.col("listed").isNull(), "unknown product")
        .when(F.col("num_pieces_sold").isNull(), "no number of pieces")
        .when(F.col("num_pieces_sold") < 0, "negative number of pieces")
    )
    orders = sale_rows.select("order_id", "product_id", "seller_id", "sale_date", "num_pieces_sold").dropDuplicates(["order_id"])
    orders = orders.join(prices, "product_id", "left").withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())
    revenue = (F.col("price") * F.col("num_pieces_sold")).cast("decimal(33,2)")
    orders = orders.withColumn("revenue", revenue).select(*LOADED_COLUMNS, "reason", "usable")

    def stored() -> DataFrame:
        return spark.read.schema(orders.schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], orders.schema)

    before = {row.usable: row["count"] for row in stored().groupBy("usable").count().collect()}
    new = orders.join(stored().select("order_id"), "order_id", "left_anti").select(orders.columns)
    # Rows of one date meet in a few tasks, so that a date has few files; a busy date is split.
    new.repartition("usable", "sale_date", F.pmod("order_id", F.lit(4))).write.mode("append").partitionBy("usable", "sale_date").parquet(path)
    table = stored()
    after = {row.usable: row["count"] for row in table.groupBy("usable").count().collect()}
    loaded, quarantined = (after.get(x, 0) - before.get(x, 0) for x in (True, False))
    LOG.info("loaded %d orders and quarantined %d into %s", loaded, quarantined, path)
    return SalesLoad(table.where("usable").select(LOADED_COLUMNS), table.where("not usable").drop("usable"), loaded, quarantined)


def sales_clean_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each usable order once, priced from the catalogue, from a table by date that can be loaded again."""
    return load_sales(sales(spark, root), products(spark, root), folder or new_run_folder(spark, "sales_clean_load")).orders


SALES_CLEAN_LOAD_SQL = """
SELECT DISTINCT order_id, s.product_id, seller_id, sale_date, num_pieces_sold, price,
       (price * num_pieces_sold)::DECIMAL(33,2) AS revenue
FROM product_sales s JOIN products p ON s.product_id = p.product_id WHERE num_pieces_sold >= 0
"""


def abc_classes(revenues: DataFrame) -> DataFrame:
    """Rank ``revenues(product_id, revenue)`` and class products by the share of all revenue that ranks before them.

    Class A has less than 80 % before it, B less than 95 %, C the rest. Products without revenue above 0 are left out.
    """
    ranked = running_totals(revenues.where("revenue > 0"), "revenue", "product_id")
    share = (F.col("before") + F.col("revenue")).cast("double") / F.col("total").cast("double")
    below = lambda percent: F.col("before") * 100 < F.col("total") * percent
    label = F.when(below(80), "A").when(below(95), "B").otherwise("C")
    return ranked.select("product_id", "rank", "revenue", share.alias("cumulative_share"), label.alias("class"))


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by revenue, in classes that show how few of them bring in most of the money."""
    totals = product_revenue_totals(spark, root).groupBy("product_id").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    return abc_classes(totals)


PRODUCT_ABC_CLASSES_SQL = """
WITH r AS (SELECT s.product_id, sum(price * num_pieces_sold)::DECIMAL(38,2) AS revenue
           FROM product_sales s JOIN products p ON s.product_id = p.product_id GROUP BY ALL HAVING revenue > 0),
c AS (SELECT *, row_number() OVER w AS rank, sum(revenue) OVER w AS up_to, sum(revenue) OVER () AS total
      FROM r WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, rank, revenue, up_to::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (up_to - revenue) * 100 < total * 80 THEN 'A' WHEN (up_to - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM c
"""
