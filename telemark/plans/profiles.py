"""Nested profile columns: lists and maps flattened to rows, and a pushed-down lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.udfs import equals_pandas_udf
from telemark.sources.tables import read_table

# The name looked up by ``profile_name_lookup``.
LOOKUP_NAME = "Marento"


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profiles")


def language_rows(df: DataFrame, outer: bool = False) -> DataFrame:
    """One row per element of ``languages`` with its 0-based position.

    Null elements and empty strings are kept. A null or empty list gives no
    row, or with ``outer`` one row whose position and element are null.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return df.select("profile_id", "name", explode("languages").alias("pos", "language"))


def property_rows(df: DataFrame, outer: bool = False) -> DataFrame:
    """One row per entry of ``properties``; null values are kept.

    A null or empty map gives no row, or with ``outer`` one all-null row.
    """
    explode = F.explode_outer if outer else F.explode
    return df.select("profile_id", explode("properties").alias("prop_key", "prop_value"))


def profile_languages(spark: SparkSession, root: str) -> DataFrame:
    """One row per list element with its 0-based position; null and empty lists give none."""
    return language_rows(profiles(spark, root))


PROFILE_LANGUAGES_SQL = (
    "SELECT profile_id, name, (generate_subscripts(languages, 1) - 1)::INTEGER AS pos, "
    "unnest(languages) AS language FROM profiles"
)


def profile_languages_outer(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`profile_languages`, plus one all-null row for a null or empty list."""
    return language_rows(profiles(spark, root), outer=True)


PROFILE_LANGUAGES_OUTER_SQL = (
    PROFILE_LANGUAGES_SQL
    + " UNION ALL SELECT profile_id, name, NULL::INTEGER AS pos, NULL::VARCHAR AS language "
    "FROM profiles WHERE languages IS NULL OR len(languages) = 0"
)


def profile_properties(spark: SparkSession, root: str) -> DataFrame:
    """One row per map entry; null and empty maps give none, null values are kept."""
    return property_rows(profiles(spark, root))


PROFILE_PROPERTIES_SQL = (
    "SELECT profile_id, unnest(map_keys(properties)) AS prop_key, "
    "unnest(map_values(properties)) AS prop_value FROM profiles"
)


def profile_properties_outer(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`profile_properties`, plus one all-null row for a null or empty map."""
    return property_rows(profiles(spark, root), outer=True)


PROFILE_PROPERTIES_OUTER_SQL = (
    PROFILE_PROPERTIES_SQL
    + " UNION ALL SELECT profile_id, NULL::VARCHAR AS prop_key, NULL::VARCHAR AS prop_value "
    "FROM profiles WHERE properties IS NULL OR cardinality(properties) = 0"
)


def profiles_named(df: DataFrame, name: str) -> DataFrame:
    """Rows whose name equals ``name`` exactly, as a column predicate.

    A plain equality on a stored column reaches the Parquet scan as
    ``IsNotNull(name)`` and ``EqualTo(name, ...)``, so row groups whose
    statistics exclude the name are skipped. A user-function predicate with
    the same meaning would be evaluated after a full scan.
    """
    return df.where(F.col("name") == F.lit(name))


def profile_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Profiles named exactly ``Marento``, filtered at the file scan."""
    return profiles_named(profiles(spark, root), LOOKUP_NAME).select("profile_id", "name")


PROFILE_NAME_LOOKUP_SQL = "SELECT profile_id, name FROM profiles WHERE name = 'Marento'"


def profile_name_lookup_udf(spark: SparkSession, root: str) -> DataFrame:
    """The same lookup through a user-function predicate.

    The result equals :func:`profile_name_lookup`, but Spark cannot see inside
    the function: no filter reaches the scan, every row group is read and each
    name crosses into a Python worker. It exists to measure that difference.
    """
    matches = equals_pandas_udf(LOOKUP_NAME)
    return profiles(spark, root).where(matches(F.col("name"))).select("profile_id", "name")


PROFILE_NAME_LOOKUP_UDF_SQL = PROFILE_NAME_LOOKUP_SQL


def language_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How many profiles list both languages of each pair, and how that compares with chance.

    Repeats within a list are removed before it is paired, so a pair counts once a profile.
    """
    known = F.array_sort(F.array_distinct(F.filter("languages", lambda x: x.isNotNull() & (x != ""))))
    lists = read_table(spark, root, "profiles").select(known.alias("own")).where(F.size("own") > 0)
    total = lists.agg(F.count(F.lit(1)).alias("total"))
    single = lists.select(F.explode("own").alias("language")).groupBy("language").agg(F.count(F.lit(1)).alias("n"))
    later = lambda a, i: F.transform(F.slice("own", i + 2, F.size("own")), lambda b: F.struct(a.alias("language_a"), b.alias("language_b")))
    pairs = lists.select(F.explode(F.flatten(F.transform("own", later))).alias("p")).groupBy("p").agg(F.count(F.lit(1)).alias("profiles"))
    pairs = pairs.select("p.*", "profiles")
    for side in "ab":
        pairs = pairs.join(single.select(F.col("language").alias(f"language_{side}"), F.col("n").alias(f"n_{side}")), f"language_{side}")
    lift = F.col("profiles") * total.scalar() / (F.col("n_a") * F.col("n_b"))
    return pairs.select("language_a", "language_b", "profiles", lift.alias("lift"))


LANGUAGE_PAIRS_SQL = """
WITH p AS (SELECT row_number() OVER () AS profile, languages FROM profiles),
l AS (SELECT DISTINCT profile, unnest(languages) AS x FROM p), k AS (SELECT * FROM l WHERE x <> ''),
c AS (SELECT x, count(*) AS n FROM k GROUP BY x)
SELECT a.x AS language_a, b.x AS language_b, count(*) AS profiles,
       count(*)::DOUBLE * (SELECT count(DISTINCT profile) FROM k) / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM k a JOIN k b ON a.profile = b.profile AND a.x < b.x JOIN c ca ON ca.x = a.x JOIN c cb ON cb.x = b.x
GROUP BY a.x, b.x
"""
