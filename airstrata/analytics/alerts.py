"""PM2.5 alerts with hysteresis: raised at dangerous levels, cleared only at moderate or lower."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.labels import DANGEROUS_PM25, HARMFUL_PM25
from airstrata.functions.numbers import finite_or_null
from airstrata.schemas import DOUBLE, LONG, STRING, schema

LEVELS = schema(city=STRING, batch_id=LONG, pm2_5_level=DOUBLE)
ALERTS = schema(
    city=STRING,
    raised_batch_id=LONG,
    cleared_batch_id=LONG,
    batches=LONG,
    peak_pm2_5=DOUBLE,
)


def get_peak_pm25_per_batch(df: DataFrame) -> DataFrame:
    """Return the maximum finite PM2.5 per city and batch, omitting groups that have none."""
    valid = df.filter(finite_or_null("pm2_5_level").isNotNull())
    return valid.groupBy("city", "batch_id").agg(
        F.max("pm2_5_level").alias("pm2_5_level")
    )


def find_alerts(
    levels: DataFrame,
    raise_threshold: float = DANGEROUS_PM25,
    clear_threshold: float = HARMFUL_PM25,
) -> DataFrame:
    """Return one row per alert. Open alerts have a null `cleared_batch_id`.

    Batches at or below `clear_threshold` split a city's history into segments. Each segment has at
    most one alert, from its first batch above `raise_threshold` to the end of the segment.

    Cities are assumed to start with no open alert. To carry one over, use the optional `batches`
    column, which lets a single row represent several batches.
    """
    weight = F.col("batches") if "batches" in levels.columns else F.lit(1)
    level = F.col("pm2_5_level")
    batch_id = F.col("batch_id")
    desc_window = Window.partitionBy("city").orderBy(batch_id.desc())
    segment_window = Window.partitionBy("city", "cleared_batch_id")
    return (
        levels.withColumn(
            "cleared_batch_id",
            F.min(F.when(level <= clear_threshold, batch_id)).over(desc_window),
        )
        .filter(level > clear_threshold)
        .withColumn(
            "raised_batch_id",
            F.min(F.when(level > raise_threshold, batch_id)).over(segment_window),
        )
        .filter(batch_id >= F.col("raised_batch_id"))
        .groupBy("city", "raised_batch_id", "cleared_batch_id")
        .agg(F.sum(weight).alias("batches"), F.max(level).alias("peak_pm2_5"))
    )
