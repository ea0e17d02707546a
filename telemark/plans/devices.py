"""Device telemetry: counts, filters, projections, sorts, group averages and top-k.

All of these are single DataFrame or SQL plans: filters and projections reach
the Parquet scan (``PushedFilters``, ``ReadSchema``), aggregates combine
map-side before their shuffle, and ``orderBy`` beside ``limit`` runs as a
top-k rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.functions.udfs import celsius_to_fahrenheit
from telemark.operators.sequence import sequence_numbers
from telemark.sources.tables import DEVICE_READING_SCHEMA, read_table

READING_COLUMNS = [f.name for f in DEVICE_READING_SCHEMA.fields]


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_readings")


def device_reading_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of device readings; repeated rows and rows with nulls all count."""
    return readings(spark, root).agg(F.count(F.lit(1)).alias("readings"))


DEVICE_READING_COUNT_SQL = "SELECT count(*)::BIGINT AS readings FROM device_readings"


def readings_take_ten(spark: SparkSession, root: str) -> DataFrame:
    """Any ten readings, all columns, for a quick look; no sort is paid for."""
    return readings(spark, root).limit(10)


def hot_humid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with temperature above 30 and humidity above 70."""
    return readings(spark, root).where((F.col("temp") > 30) & (F.col("humidity") > 70))


HOT_HUMID_READINGS_SQL = "SELECT * FROM device_readings WHERE temp > 30 AND humidity > 70"


def hot_reading_projection(spark: SparkSession, root: str) -> DataFrame:
    """Temperature, device name, id and country code of readings above 25 degrees."""
    return (
        readings(spark, root)
        .where(F.col("temp") > 25)
        .select("temp", "device_name", "device_id", "cca3")
    )


HOT_READING_PROJECTION_SQL = (
    "SELECT temp, device_name, device_id, cca3 FROM device_readings WHERE temp > 25"
)


def spread_ties(*columns: str):
    """A secondary sort key hashed from the row, for sorts whose tie order is free.

    A global sort range-partitions on its keys, and rows with equal keys
    cannot be split between ranges; when one value (or null) holds a large
    share of the rows, that range becomes one huge task. Hashing the row into
    the sort key lets the partitioner cut through such a run.
    """
    return F.xxhash64(*[F.col(c) for c in columns])


def charged_devices_by_co2(spark: SparkSession, root: str) -> DataFrame:
    """Readings with battery level above 6, by CO2 level ascending, nulls first."""
    cols = ["battery_level", "c02_level", "device_name"]
    return (
        readings(spark, root)
        .where(F.col("battery_level") > 6)
        .select(*cols)
        .orderBy(F.col("c02_level").asc_nulls_first(), spread_ties(*cols))
    )


CHARGED_DEVICES_BY_CO2_SQL = (
    "SELECT battery_level, c02_level, device_name FROM device_readings "
    "WHERE battery_level > 6 ORDER BY c02_level ASC NULLS FIRST"
)


def country_hot_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and humidity per exact country code, readings above 25 degrees."""
    return (
        readings(spark, root)
        .where(F.col("temp") > 25)
        .groupBy("cca3")
        .agg(F.avg("temp").alias("avg_temp"), F.avg("humidity").alias("avg_humidity"))
    )


COUNTRY_HOT_AVERAGES_SQL = (
    "SELECT cca3, avg(temp)::DOUBLE AS avg_temp, avg(humidity)::DOUBLE AS avg_humidity "
    "FROM device_readings WHERE temp > 25 GROUP BY cca3"
)

# Spark SQL run over the ``device_readings`` view: distinct devices per country,
# the 100 largest, ties by country code with the null group first.
COUNTRY_DEVICE_TOP_HUNDRED_SPARK_SQL = """
SELECT cca3, count(DISTINCT device_id) AS device_count
FROM device_readings
GROUP BY cca3
ORDER BY device_count DESC, cca3 ASC NULLS FIRST
LIMIT 100
"""


def country_device_top100(spark: SparkSession, root: str) -> DataFrame:
    """The 100 country codes with the most distinct devices, in SQL over a named view."""
    readings(spark, root).createOrReplaceTempView("device_readings")
    return spark.sql(COUNTRY_DEVICE_TOP_HUNDRED_SPARK_SQL)


COUNTRY_DEVICE_TOP_HUNDRED_SQL = (
    "SELECT cca3, count(DISTINCT device_id)::BIGINT AS device_count FROM device_readings "
    "GROUP BY cca3 ORDER BY device_count DESC, cca3 ASC NULLS FIRST LIMIT 100"
)


def high_co2_readings(spark: SparkSession, root: str) -> DataFrame:
    """Country code and CO2 level of readings above 1400, highest first."""
    return (
        readings(spark, root)
        .where(F.col("c02_level") > 1400)
        .select("cca3", "c02_level")
        .orderBy(F.desc("c02_level"), spread_ties("cca3", "c02_level"))
    )


HIGH_CO2_READINGS_SQL = (
    "SELECT cca3, c02_level FROM device_readings WHERE c02_level > 1400 ORDER BY c02_level DESC"
)


def high_co2_take_ten(spark: SparkSession, root: str) -> DataFrame:
    """Any ten (device name, country code, CO2 level) rows above 1300 CO2."""
    return (
        readings(spark, root)
        .where(F.col("c02_level") > 1300)
        .select("device_name", "cca3", "c02_level")
        .limit(10)
    )


def chatty_devices_top100(spark: SparkSession, root: str) -> DataFrame:
    """The 100 devices with the most readings, ties by device id; null ids ignored."""
    return (
        readings(spark, root)
        .where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("readings"))
        .orderBy(F.desc("readings"), F.asc("device_id"))
        .limit(100)
    )


CHATTY_DEVICES_TOP_HUNDRED_SQL = (
    "SELECT device_id, count(*)::BIGINT AS readings FROM device_readings "
    "WHERE device_id IS NOT NULL GROUP BY device_id ORDER BY readings DESC, device_id ASC LIMIT 100"
)


def reading_temp_fahrenheit(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's temperature in Fahrenheit, converted by a vectorized user function."""
    return readings(spark, root).select(
        "device_id", "timestamp", "temp", celsius_to_fahrenheit("temp").alias("temp_f")
    )


READING_TEMP_FAHRENHEIT_SQL = (
    "SELECT device_id, timestamp, temp, CAST(temp * 9 AS DOUBLE) / 5 + 32 AS temp_f "
    "FROM device_readings"
)


def country_distinct_devices_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per country code with a HyperLogLog sketch (2 % error).

    The sketch's memory is fixed per group, so it suits tables far too large
    for an exact distinct count; a group with only null devices estimates 0.
    """
    return (
        readings(spark, root)
        .groupBy("cca3")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("device_id", 12)).cast("double").alias("device_estimate"))
    )


def country_temp_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile temperature per country code.

    ``percentile_approx`` keeps a Greenwald-Khanna summary whose rank error is
    at most ``n / accuracy``; 1000 keeps it within 0.1 % of the group size.
    """
    quantiles = F.percentile_approx("temp", [0.5, 0.9], 1000)
    return (
        readings(spark, root)
        .where(F.col("temp").isNotNull())
        .groupBy("cca3")
        .agg(quantiles.alias("q"))
        .select("cca3", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def country_co2_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Mean and maximum CO2 level per country code and UTC hour of the reading.

    The hour is the reading's epoch-millisecond timestamp truncated to whole
    hours, computed in integer milliseconds so no time zone is involved.
    Readings with a null timestamp or CO2 level are left out.
    """
    hour_ms = F.lit(3_600_000)
    ts = F.col("timestamp")
    hour = F.timestamp_millis(ts - F.pmod(ts, hour_ms))
    return (
        readings(spark, root)
        .where(F.col("timestamp").isNotNull() & F.col("c02_level").isNotNull())
        .groupBy("cca3", hour.alias("hour"))
        .agg(
            F.avg("c02_level").alias("avg_co2"),
            F.max("c02_level").alias("max_co2"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


COUNTRY_CO2_HOURLY_SQL = (
    "SELECT cca3, make_timestamp((\"timestamp\" - (\"timestamp\" % 3600000)) * 1000) AS hour, "
    "avg(c02_level)::DOUBLE AS avg_co2, max(c02_level) AS max_co2, count(*)::BIGINT AS readings "
    "FROM device_readings WHERE \"timestamp\" IS NOT NULL AND c02_level IS NOT NULL GROUP BY 1, 2"
)


DAY_MS = 86_400_000


def device_battery_drain(spark: SparkSession, root: str) -> DataFrame:
    """Per device, the least-squares slope of battery level over time, in levels per day.

    ``regr_slope`` is an algebraic aggregate (counts, sums and co-moments),
    so it combines map-side and a device with a large share of the readings
    costs no more than any other. Readings with a null device, battery level
    or timestamp are left out; a device needs two distinct times for a slope.
    """
    days = F.col("timestamp") / F.lit(float(DAY_MS))
    return (
        readings(spark, root)
        .where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.regr_slope(F.col("battery_level").cast("double"), days).alias("level_per_day"),
            F.regr_count(F.col("battery_level").cast("double"), days).alias("readings"),
        )
    )


DEVICE_BATTERY_DRAIN_SQL = (
    "SELECT device_id, regr_slope(CAST(battery_level AS DOUBLE), \"timestamp\" / 86400000.0) AS level_per_day, "
    "regr_count(CAST(battery_level AS DOUBLE), \"timestamp\" / 86400000.0)::BIGINT AS readings "
    "FROM device_readings WHERE device_id IS NOT NULL GROUP BY device_id"
)


SILENT_GAP_SECONDS = 3600


def silent_gaps(readings_df: DataFrame, min_gap_seconds: int = SILENT_GAP_SECONDS) -> DataFrame:
    """Gaps of more than ``min_gap_seconds`` between consecutive readings of a device.

    Readings are grouped into stretches whose consecutive times are at most
    the gap apart, with :func:`telemark.operators.sequence.sequence_numbers`,
    so a device with a large share of the readings is ordered in time
    buckets, not in one task. A gap runs from the end of one stretch to the
    start of the next; a device has at most one stretch per gap length of
    history, so the final per-device window is small.
    """
    rows = readings_df.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "device_id", F.timestamp_millis("timestamp").alias("t")
    )
    gap = min_gap_seconds * 1_000_000
    numbered = sequence_numbers(
        rows,
        keys=["device_id"],
        order=["t"],
        time_col="t",
        carried=["t"],
        starts_new=lambda cur, prev: (F.unix_micros(cur["t"]) - F.unix_micros(prev["t"])) > gap,
        out_col="stretch",
    )
    stretches = numbered.groupBy("device_id", "stretch").agg(
        F.min("t").alias("first"), F.max("t").alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("stretch"))
    return (
        stretches.withColumn("gap_end", following)
        .where(F.col("gap_end").isNotNull())
        .select(
            "device_id",
            F.col("last").alias("gap_start"),
            "gap_end",
            ((F.unix_micros("gap_end") - F.unix_micros("last")) / F.lit(1_000_000.0)).alias("seconds"),
        )
    )


def device_silent_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every gap of more than an hour between consecutive readings of a device."""
    return silent_gaps(readings(spark, root), SILENT_GAP_SECONDS)


DEVICE_SILENT_GAPS_SQL = (
    "WITH r AS (SELECT device_id, make_timestamp(\"timestamp\" * 1000) AS t FROM device_readings "
    "WHERE device_id IS NOT NULL AND \"timestamp\" IS NOT NULL), "
    "l AS (SELECT device_id, lag(t) OVER (PARTITION BY device_id ORDER BY t) AS prev, t FROM r) "
    "SELECT device_id, prev AS gap_start, t AS gap_end, (epoch_us(t) - epoch_us(prev)) / 1000000.0 AS seconds "
    "FROM l WHERE epoch_us(t) - epoch_us(prev) > 3600000000"
)
