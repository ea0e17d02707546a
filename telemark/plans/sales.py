"""Product sales joined to products, where one product holds a large share of sales.

The fact table is skewed: product ``"0"`` alone carries about a tenth of all
sales and a few hundred more ids share another quarter. Three strategies
appear here, each where it fits:

- aggregate before joining when the result is per product, so map-side
  partial aggregation collapses the hot key before any shuffle;
- salt the hot keys when the join itself must produce every matched pair;
- a per-sale lookup is a plain left join: Spark broadcasts a small catalogue, and adaptive
  execution splits the hot products of a large one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.operators.skew import (
    SALT,
    hot_key_list,
    largest_group,
    replicate_hot_rows,
    replicate_labelled,
    salt_facts,
    top_keys,
)
from telemark.operators.sketches import heavy_hitters
from telemark.sources.tables import read_table

LOG = logging.getLogger(__name__)

HOT_KEYS = 100
SALTS = 100
# The one product known in advance to be hot, and the salts spread over it.
KNOWN_HOT_PRODUCT = "0"
KNOWN_HOT_SALTS = 5
# Hash buckets in which that product's sales are numbered; one broadcast row each.
NUMBERING_BUCKETS = 1 << 14

# Sale rows equal in order_id are copies of one sale, so order_id alone
# identifies a row for hashing its salt; hashing it instead of every column
# keeps the long bill text out of the scan.
SALT_HASH_COLUMNS = ["order_id"]


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_sales")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


@dataclass
class SaltedRevenue:
    """Mean revenue from a salted join, with what the salting did."""

    result: DataFrame
    hot_keys: list
    salted_sales: DataFrame

    def largest_join_group(self) -> int:
        """Rows in the largest (product, salt) group of the salted sales."""
        return largest_group(self.salted_sales, ["product_id", SALT])


def salted_avg_revenue(
    sale_rows: DataFrame, product_rows: DataFrame, hot_keys: int = HOT_KEYS, salts: int = SALTS
) -> SaltedRevenue:
    """Mean of ``price * num_pieces_sold`` over matched sales, hot keys salted.

    The ``hot_keys`` most frequent product ids are salted: each of their
    product rows is copied once per salt and each of their sales gets one salt
    hashed from its ``order_id``, so a rerun gives it the same salt. The sum
    is exact in decimals and divided by the count as a double, so the result
    does not depend on row order.
    """
    sale_cols = sale_rows.select("order_id", "product_id", "num_pieces_sold")
    hot = hot_key_list(sale_cols, "product_id", hot_keys)
    facts = salt_facts(sale_cols, "product_id", hot, salts, SALT_HASH_COLUMNS).select(
        "product_id", SALT, "num_pieces_sold"
    )
    dims = replicate_hot_rows(product_rows.select("product_id", "price"), "product_id", hot, salts)
    pairs = facts.join(dims, on=["product_id", SALT], how="inner")
    revenue = F.col("price") * F.col("num_pieces_sold")
    result = pairs.agg(
        F.try_divide(F.sum(revenue).cast("double"), F.count(revenue)).alias("avg_revenue")
    )
    return SaltedRevenue(result=result, hot_keys=hot, salted_sales=facts)


def skewed_avg_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Mean revenue per matched sale, computed through a salted join whose largest join group is logged."""
    revenue = salted_avg_revenue(sales(spark, root), products(spark, root))
    LOG.info("largest (product, salt) group of the join: %d sales", revenue.largest_join_group())
    return revenue.result


SKEWED_AVG_REVENUE_SQL = (
    "SELECT CAST(sum(p.price * s.num_pieces_sold) AS DOUBLE) / count(p.price * s.num_pieces_sold) "
    "AS avg_revenue FROM product_sales s JOIN products p ON s.product_id = p.product_id"
)


def label_hot_sales(sale_rows: DataFrame, hot_value: str = KNOWN_HOT_PRODUCT, salts: int = KNOWN_HOT_SALTS) -> DataFrame:
    """Add ``product_id_salted``: the id itself, or ``hot_value_k`` for the hot product.

    The hot product's sales are numbered, and ``k`` is the number modulo ``salts``, so all
    labels get an equal share, even of exact copies. Numbering runs within hash buckets of
    ``order_id``; each bucket starts after the sales of the buckets before it.
    """
    is_hot = F.coalesce(F.col("product_id") == F.lit(hot_value), F.lit(False))
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(NUMBERING_BUCKETS))
    hot = sale_rows.where(is_hot).withColumn("_bucket", bucket)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = hot.groupBy("_bucket").count().select("_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*sale_rows.columns))
    number = F.col("_start") + F.col("_place") - 1
    label = F.concat("product_id", F.lit("_"), F.pmod(number, F.lit(salts)).cast("string"))
    numbered = hot.withColumn("_place", place).join(F.broadcast(starts), "_bucket").withColumn("product_id_salted", label)
    cold = sale_rows.where(~is_hot).withColumn("product_id_salted", F.col("product_id"))
    return cold.unionByName(numbered.select(cold.columns))


def salted_hot_product_join(sale_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Sales joined to products with product ``"0"`` spread over labels ``0_0``..``0_4``.

    The product row of ``"0"`` is copied once per label and each of its sales
    takes one label (see :func:`label_hot_sales`); other products join on
    their own id as label.
    """
    facts = label_hot_sales(
        sale_rows.select("order_id", "product_id", "num_pieces_sold").where(F.col("product_id").isNotNull())
    )
    dims = replicate_labelled(
        product_rows.select("product_id", "price"),
        "product_id",
        KNOWN_HOT_PRODUCT,
        KNOWN_HOT_SALTS,
        "product_id_salted",
    )
    # A product may really be called 0_1, so the label alone doesn't tell products apart.
    return facts.join(dims, on=["product_id", "product_id_salted"], how="inner").select(
        "order_id", "product_id", "num_pieces_sold", "price", "product_id_salted"
    )


def sales_join_salted_hot_product(spark: SparkSession, root: str) -> DataFrame:
    """Sales joined to products with the known hot product spread over five salted labels."""
    return salted_hot_product_join(sales(spark, root), products(spark, root))


def hot_products_top100(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent non-null product ids with their sale counts."""
    return top_keys(sales(spark, root), "product_id", HOT_KEYS, count_col="sales")


HOT_PRODUCTS_TOP_HUNDRED_SQL = (
    "SELECT product_id, count(*)::BIGINT AS sales FROM product_sales WHERE product_id IS NOT NULL "
    "GROUP BY product_id ORDER BY sales DESC, product_id ASC LIMIT 100"
)


def product_sale_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows and pieces sold per exact product id; null ids form one group."""
    return (
        sales(spark, root)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("num_pieces_sold").alias("pieces"))
    )


PRODUCT_SALE_COUNTS_SQL = (
    "SELECT product_id, count(*)::BIGINT AS sales, sum(num_pieces_sold)::BIGINT AS pieces "
    "FROM product_sales GROUP BY product_id"
)


def hot_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter product ids (1 % of sales or more) from one bounded-memory pass."""
    return heavy_hitters(sales(spark, root), "product_id", support=0.01, error=0.005)


def sales_with_price(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its product's price and exact revenue; unknown products kept."""
    s = sales(spark, root).select("order_id", "product_id", "num_pieces_sold")
    p = products(spark, root).select("product_id", "price")
    return s.join(p, "product_id", "left").select(
        "order_id",
        "product_id",
        "num_pieces_sold",
        "price",
        (F.col("price") * F.col("num_pieces_sold")).alias("revenue"),
    )


SALES_WITH_PRICE_SQL = (
    "SELECT s.order_id, s.product_id, s.num_pieces_sold, p.price, "
    "CAST(p.price * s.num_pieces_sold AS DECIMAL(33,2)) AS revenue "
    "FROM product_sales s LEFT JOIN products p ON s.product_id = p.product_id"
)


def product_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Matched sales, pieces and exact revenue per product.

    Sales are aggregated per product id before the join: the price is fixed
    per product, so revenue is the price times the summed pieces, and the hot
    product collapses to one row per map task before anything shuffles.
    """
    per_product = (
        sales(spark, root)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("num_pieces_sold").alias("pieces"))
    )
    p = products(spark, root).select("product_id", "price")
    return per_product.join(p, on="product_id", how="inner").select(
        "product_id",
        "sales",
        "pieces",
        (F.col("price") * F.col("pieces")).cast("decimal(38,2)").alias("revenue"),
    )


PRODUCT_REVENUE_TOTALS_SQL = (
    "SELECT s.product_id, count(*)::BIGINT AS sales, sum(s.num_pieces_sold)::BIGINT AS pieces, "
    "CAST(sum(p.price * s.num_pieces_sold) AS DECIMAL(38,2)) AS revenue "
    "FROM product_sales s JOIN products p ON s.product_id = p.product_id GROUP BY s.product_id"
)


def salting_report(
    sale_rows: DataFrame, product_rows: DataFrame, hot_keys: int = HOT_KEYS, salts: int = SALTS
) -> DataFrame:
    """One row describing what salting does to the sales-to-products join.

    ``largest_group_plain`` is the largest number of sales sharing one join
    key, the input of the biggest join task without salting;
    ``largest_group_salted`` the same for (key, salt) after salting.
    ``matched_pairs`` counts the salted join's rows, which equal the plain
    join's. All figures are Spark aggregates; only the hot keys reach the driver.
    """
    run = salted_avg_revenue(sale_rows, product_rows, hot_keys, salts)
    plain = (
        sale_rows.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.max("rows").alias("largest_group_plain"))
    )
    salted = (
        run.salted_sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id", SALT)
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.max("rows").alias("largest_group_salted"))
    )
    dims = replicate_hot_rows(product_rows.select("product_id"), "product_id", run.hot_keys, salts)
    pairs = run.salted_sales.join(dims, on=["product_id", SALT], how="inner").agg(
        F.count(F.lit(1)).alias("matched_pairs")
    )
    one = F.lit(1).alias("_one")
    return (
        plain.select(one, "*")
        .join(salted.select(one, "*"), on="_one")
        .join(pairs.select(one, "*"), on="_one")
        .select(
            F.lit(len(run.hot_keys)).cast("long").alias("hot_keys"),
            F.lit(salts).cast("int").alias("salts"),
            "largest_group_plain",
            "largest_group_salted",
            "matched_pairs",
        )
    )


def skewed_join_report(spark: SparkSession, root: str) -> DataFrame:
    """Largest join task input with and without salting, and the matched pairs."""
    return salting_report(sales(spark, root), products(spark, root))
