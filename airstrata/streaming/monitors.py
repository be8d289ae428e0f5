"""Streaming queries that maintain small tables: latest conditions, moving means and alerts."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.analytics.alerts import (
    ALERTS,
    LEVELS,
    get_peak_pm25_per_batch,
    find_alerts,
)
from airstrata.functions.clock import to_epoch_hour, hour_start
from airstrata.functions.numbers import finite_or_null
from airstrata.operators.batches import filter_by_batches, collect_partitions
from airstrata.operators.reports import with_labels
from airstrata.operators.rows import drop_missing_country
from airstrata.schemas import (
    DATE,
    DOUBLE,
    LONG,
    OBSERVATION_FIELDS,
    SILVER_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from airstrata.session import materialize
from airstrata.sources.silver import SilverStore
from airstrata.streaming.deliveries import MicroBatchStore, UpsertTable, start

CONDITIONS_SCHEMA = schema(
    record_id=LONG,
    batch_id=LONG,
    batch_date=DATE,
    **OBSERVATION_FIELDS,
    pm25_label=STRING,
    weather_label=STRING,
)
MOVING_MEANS_SCHEMA = schema(
    country=STRING,
    period_start=TIMESTAMP_NTZ,
    period_end=TIMESTAMP_NTZ,
    row_count=LONG,
    mean_pm2_5=DOUBLE,
    peak_pm2_5=DOUBLE,
    mean_temperature_c=DOUBLE,
)
MEASUREMENTS_SCHEMA = schema(
    record_id=LONG,
    batch_id=LONG,
    country=STRING,
    processed_timestamp=TIMESTAMP_NTZ,
    pm2_5_level=DOUBLE,
    temperature_c=DOUBLE,
)
HOURLY_SUMS_SCHEMA = schema(
    batch_id=LONG,
    country=STRING,
    hour=LONG,
    **dict.fromkeys(("row_count", "levels", "temperatures"), LONG),
    **dict.fromkeys(("level_sum", "degree_sum", "peak_pm2_5"), DOUBLE),
)
CITY_STATE_SCHEMA = schema(
    city=STRING,
    newest_batch_id=LONG,
    raised_batch_id=LONG,
    batches=LONG,
    peak_pm2_5=DOUBLE,
)
MEANS_KEY = ["country", "period_start"]
SUMS_KEY = ["batch_id", "country", "hour"]
ALERT_KEY = ["city", "raised_batch_id"]


class LatestConditions:
    """Track the first row of each city's latest batch. Streaming state is one row per city."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._table = UpsertTable(spark, f"{folder}/table", CONDITIONS_SCHEMA, ["city"])

    def follow(
        self, silver_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the table from a stream of silver rows."""
        # Bitwise NOT reverses the order, so `max_by` picks the lowest record ID within a batch.
        sort_key = F.struct("batch_id", F.bitwise_not("record_id"))
        latest_df = silver_df.groupBy("city").agg(
            F.max_by(F.struct(*SILVER_SCHEMA.names), sort_key).alias("row")
        )
        labelled_df = with_labels(
            latest_df.select("row.*"), ["pm2_5_level", "temperature_c"]
        )
        return start(labelled_df, self._table.upsert, self._folder, trigger_interval)

    def read(self) -> DataFrame:
        """Return the latest conditions, one row per city."""
        return self._table.read()


class MovingMeans:
    """Track per-country means over sliding windows that start every hour.

    Partial aggregates are stored per batch, country and hour, and replaced when a batch changes.
    Rows count once however often a batch is appended to or rewritten; late rows are never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 6) -> None:
        self._folder = folder
        self._hours = hours
        self._inbox = MicroBatchStore(spark, f"{folder}/inbox", MEASUREMENTS_SCHEMA)
        self._sums = UpsertTable(spark, f"{folder}/sums", HOURLY_SUMS_SCHEMA, SUMS_KEY)
        self._table = UpsertTable(
            spark, f"{folder}/table", MOVING_MEANS_SCHEMA, MEANS_KEY
        )

    def follow(
        self, silver_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the table from a silver stream, which may redeliver rows."""

        def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
            batch_ids = self._inbox.add(df, micro_batch_id)
            self.revise(self._inbox.read_records(batch_ids), batch_ids, micro_batch_id)

        return start(
            silver_df.select(MEASUREMENTS_SCHEMA.names),
            process_micro_batch,
            self._folder,
            trigger_interval,
        )

    def follow_store(
        self, silver_store: SilverStore, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Like `follow`, but read the silver store, so rows deleted by a rewrite are retracted."""

        def process_micro_batch(changes_df: DataFrame, micro_batch_id: int) -> None:
            partitions = collect_partitions(changes_df)
            self.revise(
                silver_store.read(partitions),
                {batch_id for _, batch_id in partitions},
                micro_batch_id,
            )

        return start(
            silver_store.stream_changes(),
            process_micro_batch,
            self._folder,
            trigger_interval,
        )

    def revise(
        self, df: DataFrame, batch_ids: Collection[int], micro_batch_id: int
    ) -> None:
        """Recompute the affected windows, treating `df` as a full snapshot of the given batches."""
        pm25 = finite_or_null("pm2_5_level")
        temperature = finite_or_null("temperature_c")
        hourly_df = drop_missing_country(df).withColumn(
            "hour", to_epoch_hour("processed_timestamp")
        )

        # Keep hours that are no longer in a batch with a count of 0, so their windows are updated.
        existing_keys_df = filter_by_batches(self._sums.read(), batch_ids).select(
            SUMS_KEY
        )
        sums_df = (
            hourly_df.unionByName(existing_keys_df, allowMissingColumns=True)
            .groupBy(SUMS_KEY)
            .agg(
                F.count("processed_timestamp").alias("row_count"),
                F.count(pm25).alias("levels"),
                F.count(temperature).alias("temperatures"),
                F.sum(pm25).alias("level_sum"),
                F.sum(temperature).alias("degree_sum"),
                F.max(pm25).alias("peak_pm2_5"),
            )
        )
        self._sums.upsert(sums_df, micro_batch_id)

        window_start_hour = F.explode(
            F.sequence(F.col("hour") - self._hours + 1, "hour")
        )
        windows_df = self._sums.read().withColumn("first_hour", window_start_hour)
        means_df = windows_df.groupBy("country", "first_hour").agg(
            hour_start("first_hour").alias("period_start"),
            hour_start(F.col("first_hour") + self._hours).alias("period_end"),
            F.sum("row_count").alias("row_count"),
            F.try_divide(F.sum("level_sum"), F.sum("levels")).alias("mean_pm2_5"),
            F.max("peak_pm2_5").alias("peak_pm2_5"),
            F.try_divide(F.sum("degree_sum"), F.sum("temperatures")).alias(
                "mean_temperature_c"
            ),
            F.bool_or(F.col("batch_id").isin(list(batch_ids))).alias("touched"),
        )
        self._table.upsert(means_df.filter("touched"), micro_batch_id)

    def read(self) -> DataFrame:
        """Return one row per country and non-empty window."""
        return self._table.read().filter(F.col("row_count") > 0)


class DangerAlerts:
    """Track all raised alerts, both open and cleared.

    Each city's latest batch and open alert are kept as state across micro-batches, so in-order
    batches need no historical readings. A late batch can raise, split or merge past alerts. Only
    the affected city is then recomputed, starting from the alert that was open at that batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._levels = MicroBatchStore(spark, f"{folder}/levels", LEVELS)
        self._cities = UpsertTable(
            spark, f"{folder}/cities", CITY_STATE_SCHEMA, ["city"]
        )
        self._table = UpsertTable(spark, f"{folder}/table", ALERTS, ALERT_KEY)

    def follow(
        self, silver_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the table from a stream of silver rows."""
        return start(
            silver_df.select(LEVELS.names).dropna(),
            self._revise,
            self._folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return one row per alert."""
        return self._table.read().filter(F.col("batches").isNotNull())

    def _revise(self, readings_df: DataFrame, micro_batch_id: int) -> None:
        """Update alerts. City state is written last; a retry after that is handled as late data."""
        levels_df = materialize(get_peak_pm25_per_batch(readings_df))
        if not self._levels.add(levels_df, micro_batch_id):
            return
        batch_ranges_df = levels_df.groupBy("city").agg(
            F.min("batch_id"), F.max("batch_id")
        )
        batch_ranges_df = batch_ranges_df.toDF("city", "first_new", "last_new")
        cities_df = materialize(
            batch_ranges_df.join(self._cities.read(), "city", "left")
        )
        is_late = F.coalesce(
            F.col("first_new") <= F.col("newest_batch_id"), F.lit(False)
        )

        on_time_df = cities_df.filter(~is_late)
        prior_alerts_df = on_time_df.dropna().select(
            "city", "raised_batch_id", "peak_pm2_5", "batches"
        )
        new_levels_df = levels_df.join(on_time_df, "city", "left_semi").withColumn(
            "batches", F.lit(1)
        )
        alerts_df = find_alerts(new_levels_df.union(prior_alerts_df))
        if not cities_df.filter(is_late).isEmpty():
            alerts_df = alerts_df.unionByName(self._reopened(cities_df.filter(is_late)))
        alerts_df = materialize(alerts_df)
        self._table.upsert(alerts_df, micro_batch_id)

        open_alerts_df = alerts_df.filter(
            F.col("cleared_batch_id").isNull() & F.col("batches").isNotNull()
        )
        newest_batch_id = F.greatest("last_new", "newest_batch_id").alias(
            "newest_batch_id"
        )
        city_state_df = cities_df.select("city", newest_batch_id).join(
            open_alerts_df, "city", "left"
        )
        self._cities.upsert(city_state_df, micro_batch_id)

    def _reopened(self, late_df: DataFrame) -> DataFrame:
        """Recompute alerts for cities with late data. Removed alerts become key-only tombstones."""
        late_df = late_df.select("city", "first_new")
        first_new = F.col("first_new")
        is_unaffected = F.coalesce(F.col("cleared_batch_id") < first_new, F.lit(False))
        affected_keys_df = (
            self.read().join(late_df, "city").filter(~is_unaffected).select(ALERT_KEY)
        )
        replay_start_df = (
            late_df.union(affected_keys_df)
            .groupBy("city")
            .agg(F.min(first_new).alias("since"))
        )
        replay_start_df = materialize(replay_start_df)
        levels_df = self._levels.read_from(
            replay_start_df.agg(F.min("since")).first()[0]
        ).join(replay_start_df, "city")
        alerts_df = find_alerts(
            get_peak_pm25_per_batch(
                levels_df.filter(F.col("batch_id") >= F.col("since"))
            )
        )
        return alerts_df.join(affected_keys_df, ALERT_KEY, "full")
