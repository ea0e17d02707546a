"""Device readings over time and place: rolling alerts, neighbours and a profile of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.operators.nearest import nearest_neighbours
from telemark.sources.storage import new_run_folder
from telemark.sources.tables import DEVICE_READING_SCHEMA, read_table

ALERT_CO2 = 1400
ALERT_MILLIS = 24 * 60 * 60 * 1000


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_readings")


def rolling_means(readings: DataFrame, value: str, millis: int) -> DataFrame:
    """Mean of ``value`` over each device's last ``millis``, at every time it has a reading.

    Readings at one time are summed first. Time is cut into buckets as long as the range, and each
    sum is sent to its own bucket and to the next one, so that a device's rows spread over as many
    tasks as there are buckets. Returns device_id, timestamp, mean and readings.
    """
    kept = readings.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull() & F.col(value).isNotNull())
    sums = kept.groupBy("device_id", "timestamp").agg(F.sum(value).alias("total"), F.count(value).alias("n"))
    own = F.floor(F.col("timestamp") / F.lit(millis)).alias("own")
    spread = sums.select("*", own).withColumn("bucket", F.explode(F.array("own", F.col("own") + 1)))
    last = Window.partitionBy("device_id", "bucket").orderBy("timestamp").rangeBetween(-(millis - 1), 0)
    rolled = spread.withColumn("sum_total", F.sum("total").over(last)).withColumn("readings", F.sum("n").over(last))
    return rolled.where("bucket = own").select("device_id", "timestamp", (F.col("sum_total") / F.col("readings")).alias("mean"), "readings")


def device_co2_rolling_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every time a device's mean CO2 level over the last 24 hours is above 1400."""
    means = rolling_means(_readings(spark, root), "c02_level", ALERT_MILLIS).where(F.col("mean") > ALERT_CO2)
    return means.select("device_id", F.timestamp_millis("timestamp").alias("at"), F.col("mean").alias("mean_co2"), "readings")


DEVICE_CO2_ROLLING_ALERTS_SQL = f"""
WITH r AS (SELECT device_id, "timestamp" AS t, c02_level AS v FROM device_readings
           WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND c02_level IS NOT NULL)
SELECT a.device_id, make_timestamptz(a.t * 1000) AS at, avg(b.v) AS mean_co2, count(*) AS readings
FROM (SELECT DISTINCT device_id, t FROM r) a
JOIN r b ON a.device_id = b.device_id AND b.t > a.t - {ALERT_MILLIS} AND b.t <= a.t
GROUP BY a.device_id, a.t HAVING avg(b.v) > {ALERT_CO2}
"""


def device_positions(readings: DataFrame) -> DataFrame:
    """Each device's commonest valid position; ties go to the lowest latitude, then longitude."""
    valid = F.col("device_id").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    counts = readings.where(valid).groupBy("device_id", "latitude", "longitude").count()
    best = F.min(F.struct((-F.col("count")).alias("n"), "latitude", "longitude")).alias("p")
    return counts.groupBy("device_id").agg(best).select("device_id", "p.latitude", "p.longitude")


def device_nearest_neighbour(spark: SparkSession, root: str) -> DataFrame:
    """Each device's nearest other device and its distance along the great circle."""
    return nearest_neighbours(device_positions(_readings(spark, root)))


def column_profile(rows: DataFrame) -> DataFrame:
    """One row for each text and number column: nulls, exact distinct values, range, mean and text length.

    Distinct values of all columns are counted in one pass, as (column, value) pairs that the map
    tasks reduce before they travel.
    """
    is_text = {f.name: isinstance(f.dataType, T.StringType) for f in rows.schema}
    # Adding 0.0 makes a negative zero equal to zero, as numbers are.
    as_text = lambda f: F.col(f.name) if is_text[f.name] else (F.col(f.name) + F.lit(0).cast(f.dataType)).cast("string")
    pairs = F.array(*(F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("value")) for f in rows.schema))
    values = rows.select(F.explode(pairs).alias("p")).select("p.*").where("value is not null").distinct()
    distinct = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))

    none, no_length = F.lit(None).cast("double"), F.lit(None).cast("long")
    def measures(name: str) -> list:
        c = F.col(name)
        range_ = [none] * 3 if is_text[name] else [F.min(c).cast("double"), F.max(c).cast("double"), F.avg(c)]
        return [F.count_if(c.isNull()), *range_, F.max(F.length(c)).cast("long") if is_text[name] else no_length]

    fields = ["nulls", "min_value", "max_value", "mean_value", "max_length"]
    found = rows.agg(*(F.struct(*(m.alias(f) for m, f in zip(measures(n), fields))).alias(n) for n in rows.columns))
    found = found.select(F.explode(F.array(*(F.struct(F.lit(n).alias("column_name"), f"{n}.*") for n in rows.columns))).alias("p")).select("p.*")
    counted = found.join(distinct, "column_name", "left").fillna(0, ["distinct_values"])
    return counted.select("column_name", "nulls", "distinct_values", *fields[1:])


def device_readings_profile(spark: SparkSession, root: str) -> DataFrame:
    """A first look at every column of the readings table."""
    return column_profile(_readings(spark, root))


def _profile_sql() -> str:
    def one(f: T.StructField) -> str:
        c = f'"{f.name}"'
        text = isinstance(f.dataType, T.StringType)
        range_ = "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE" if text else f"min({c})::DOUBLE, max({c})::DOUBLE, avg({c})"
        return (
            f"SELECT '{f.name}' AS column_name, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
            f"{range_}, {f'max(length({c}))' if text else 'NULL::BIGINT'} FROM device_readings"
        )

    names = "column_name, nulls, distinct_values, min_value, max_value, mean_value, max_length"
    return f"SELECT * FROM ({' UNION ALL '.join(map(one, DEVICE_READING_SCHEMA))}) AS t({names})"


DEVICE_READINGS_PROFILE_SQL = _profile_sql()


MASTER_COLUMNS = ["device_name", "ip", "cca2", "cca3", "cn"]
MEASURES = ["temp", "humidity", "c02_level"]
#: How many times a device's usual spread a value may lie from its median.
OUTLIER_SPREADS = 5


def device_master(readings: DataFrame) -> DataFrame:
    """One row a device: its commonest name, address, country and position, and when it was seen.

    Each text is the commonest non-null one, ties by code point; the position is the commonest valid pair.
    Equal descriptions of a device are counted in the map tasks first, so a busy device is a few rows from there on.
    """
    described = readings.where("device_id is not null").groupBy("device_id", *MASTER_COLUMNS, "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    parts = F.array(*(F.struct(F.lit(c).alias("part"), F.col(c).alias("value")) for c in MASTER_COLUMNS))
    values = described.select("device_id", "n", F.explode(parts).alias("p")).where("p.value is not null")
    values = values.groupBy("device_id", "p.part", "p.value").agg((-F.sum("n")).alias("less"))
    usual = values.groupBy("device_id").agg(
        *(F.min(F.when(F.col("part") == c, F.struct("less", "value"))).getField("value").alias(c) for c in MASTER_COLUMNS)
    )
    seen = described.groupBy("device_id").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("n").alias("readings"))
    found = seen.join(usual, "device_id", "left").join(device_positions(readings), "device_id", "left")
    return found.select("device_id", *MASTER_COLUMNS, "latitude", "longitude", "first_seen", "last_seen", "readings")


def device_registry(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The device master table, written under ``folder`` (a new one if not given) and read back."""
    path = f"{folder or new_run_folder(spark, 'device_registry')}/devices"
    registry = device_master(_readings(spark, root))
    registry.write.mode("errorifexists").parquet(path)
    return spark.read.schema(registry.schema).parquet(path)


def _registry_sql() -> str:
    def usual(c: str) -> str:
        return f"""(SELECT device_id, {c} FROM device_readings WHERE {c} IS NOT NULL GROUP BY device_id, {c}
            QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, {c}) = 1) USING (device_id)"""

    texts = " ".join(f"LEFT JOIN {usual(c)}" for c in MASTER_COLUMNS)
    return f"""
SELECT device_id, {", ".join(MASTER_COLUMNS)}, latitude, longitude, first_seen, last_seen, readings
FROM (SELECT device_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS readings
      FROM device_readings WHERE device_id IS NOT NULL GROUP BY device_id) {texts}
LEFT JOIN (SELECT device_id, latitude, longitude FROM device_readings
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY device_id, latitude, longitude
           QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, latitude, longitude) = 1) USING (device_id)
"""


DEVICE_REGISTRY_SQL = _registry_sql()


def reading_outliers(readings: DataFrame, measures: list[str], spreads: int = OUTLIER_SPREADS) -> DataFrame:
    """Readings with a value further from their device's median than ``spreads`` times its usual spread.

    The spread is the median distance from the median. Both are exact and come from the counts of distinct
    values, which the map tasks reduce, so a busy device costs no more than its distinct values.
    """
    values = readings.where("device_id is not null").unpivot(["device_id", "timestamp"], measures, "measure", "value").where("value is not null")
    counts = values.groupBy("device_id", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    medians = counts.groupBy("device_id", "measure").agg(F.percentile("value", F.lit(0.5), F.col("n")).alias("median"))
    away = counts.join(medians, ["device_id", "measure"]).withColumn("away", F.abs(F.col("value") - F.col("median")))
    usual = away.groupBy("device_id", "measure").agg(F.percentile("away", F.lit(0.5), F.col("n")).alias("spread"))
    far = away.join(usual, ["device_id", "measure"]).where(F.col("away") > spreads * F.col("spread"))
    found = values.join(far.select("device_id", "measure", "value", "median", "spread"), ["device_id", "measure", "value"])
    return found.select("device_id", "timestamp", "measure", "value", "median", "spread")


def device_reading_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Temperatures, humidities and CO2 levels far outside what is normal for their device."""
    return reading_outliers(_readings(spark, root), MEASURES)


DEVICE_READING_OUTLIERS_SQL = f"""
WITH v AS (UNPIVOT (SELECT device_id, "timestamp", {", ".join(MEASURES)} FROM device_readings WHERE device_id IS NOT NULL)
           ON {", ".join(MEASURES)} INTO NAME measure VALUE value),
m AS (SELECT *, median(value) OVER (PARTITION BY device_id, measure) AS median FROM v),
s AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY device_id, measure) AS spread FROM m)
SELECT device_id, "timestamp", measure, value, median, spread FROM s WHERE abs(value - median) > {OUTLIER_SPREADS} * spread
"""
