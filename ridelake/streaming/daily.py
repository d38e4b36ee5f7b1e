"""Daily trip metrics kept current while raw trip files stream in, each trip counted once however late.

Trips are accepted however late they arrive, so a watermark cannot bound the dedup state. Instead the stream keeps
three small tables next to its checkpoint:

* ``seen``: the keys of trips already counted, with the micro-batch that first counted them, partitioned by pickup
  date, so a micro-batch reads only the keys of the days it touches (two columns, never whole trips);
* ``partials``: per micro-batch and pickup date, the count and exact sums of the trips that batch counted first,
  partitioned by stream and micro-batch;
* ``daily``: the metrics per pickup date, rewritten for the days a micro-batch touched (dynamic partition overwrite).

A micro-batch's new trips are those not seen by any *earlier* micro-batch. That set does not change when Spark
re-runs a batch after a stop, so the re-run rewrites exactly the same partials (its partition is overwritten, not
appended to) and adds no key twice. Per batch the work is the batch itself, the touched days' keys and a few
partial rows per day, however large the history grows.
"""

from __future__ import annotations

import uuid
from collections import deque
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators import cleaning
from ridelake.plans.loading import pickup_dates
from ridelake.sources.fs import make_dirs
from ridelake.sources.tables import insert_into, overwrite_partitions
from ridelake.streaming.incremental import raw_stream, trip_files

DAILY_COLUMNS = ("pickup_date", "trips", "avg_duration_min", "avg_driver_pay", "avg_tip")

_SEEN_DDL = "trip_key bigint, epoch bigint, stream string, pickup_date date"
_PARTIALS_DDL = (
    "pickup_date date, trips bigint, s_duration decimal(38,2), c_duration bigint, s_pay decimal(38,2), "
    "c_pay bigint, s_tip decimal(38,2), c_tip bigint, stream string, epoch bigint"
)
_DAILY_DDL = "trips bigint, avg_duration_min double, avg_driver_pay double, avg_tip double, pickup_date date"


def _mean(s: str, c: str):
    return F.try_divide(F.col(s).cast("double"), F.col(c).cast("double"))


@dataclass
class DailyMetricsStream:
    """The stream's tables live in ``database`` at ``location``; ``checkpoint`` holds the stream's progress."""

    location: str
    checkpoint: str
    database: str = "trip_daily_stream"
    # The most recent micro-batches and how many days each updated.
    emitted: deque = field(default_factory=lambda: deque(maxlen=1000))

    @property
    def stream(self) -> str:
        """Names the checkpoint that numbers the micro-batches: a new one starts at 0 again over the same tables."""
        return uuid.uuid5(uuid.NAMESPACE_URL, self.checkpoint.rstrip("/")).hex

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def ensure(self, spark: SparkSession) -> None:
        db_path = f"{self.location.rstrip('/')}/_databases/{self.database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{db_path}'")
        for table, ddl, part in (
            ("seen", _SEEN_DDL, "pickup_date"),
            ("partials", _PARTIALS_DDL, "stream, epoch"),
            ("daily", _DAILY_DDL, "pickup_date"),
        ):
            path = f"{self.location.rstrip('/')}/{table}"
            had_data = make_dirs(spark, path)
            if not spark.catalog.tableExists(f"{self.database}.{table}"):
                spark.sql(
                    f"CREATE TABLE {self.name(table)} ({ddl}) USING parquet PARTITIONED BY ({part}) "
                    f"LOCATION '{path}'"
                )
                if had_data:
                    spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark, trips = batch.sparkSession, trip_files(batch)
        if trips is None:
            return
        cleaned = (
            cleaning.clean_trips(trips)
            .select("pickup_date", "trip_key", "trip_duration_minutes", "driver_pay", "tips")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            touched = pickup_dates(cleaned)
            self._count_new_trips(spark, cleaned, touched, epoch_id)
        finally:
            cleaned.unpersist()
        if touched:
            overwrite_partitions(self.daily_rows(spark, touched), self.name("daily"))
        self.emitted.append((epoch_id, len(touched)))

    def _count_new_trips(self, spark: SparkSession, cleaned: DataFrame, touched: list, epoch_id: int) -> None:
        seen = spark.table(self.name("seen")).where(F.col("pickup_date").isin(touched))
        trip = [*cleaning.TRIP_IDENTITY]
        earlier = seen.where((F.col("stream") != self.stream) | (F.col("epoch") < F.lit(epoch_id))).select(*trip)
        new = cleaning.dedup_trips(cleaned, cleaning.TRIP_IDENTITY).join(earlier, trip, "left_anti")
        partials = new.groupBy("pickup_date").agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_duration_minutes").cast("decimal(38,2)").alias("s_duration"),
            F.count("trip_duration_minutes").alias("c_duration"),
            F.sum("driver_pay").cast("decimal(38,2)").alias("s_pay"),
            F.count("driver_pay").alias("c_pay"),
            F.sum("tips").cast("decimal(38,2)").alias("s_tip"),
            F.count("tips").alias("c_tip"),
        )
        # Replace this micro-batch's partials (static partition overwrite), also when it counted nothing new.
        view = f"partials_{uuid.uuid4().hex}"
        partials.createOrReplaceTempView(view)
        cols = "pickup_date, trips, s_duration, c_duration, s_pay, c_pay, s_tip, c_tip"
        spark.sql(
            f"INSERT OVERWRITE TABLE {self.name('partials')} PARTITION (stream = '{self.stream}', epoch = {int(epoch_id)}) "
            f"SELECT {cols} FROM {view}"
        )
        spark.catalog.dropTempView(view)
        keys = new.select(*trip).join(seen.select(*trip), trip, "left_anti")
        keys = keys.withColumns({"epoch": F.lit(int(epoch_id)).cast("bigint"), "stream": F.lit(self.stream)})
        # Whole days per task: otherwise every task would write a file for every day.
        insert_into(keys.hint("rebalance", "pickup_date").sortWithinPartitions("pickup_date"), self.name("seen"))

    def daily_rows(self, spark: SparkSession, dates: list | None = None) -> DataFrame:
        """Daily metrics from the partials, for the given pickup dates or all of them."""
        partials = spark.table(self.name("partials"))
        if dates is not None:
            partials = partials.where(F.col("pickup_date").isin(dates))
        sums = partials.groupBy("pickup_date").agg(
            *[F.sum(c).alias(c) for c in ("trips", "s_duration", "c_duration", "s_pay", "c_pay", "s_tip", "c_tip")]
        )
        return sums.where(F.col("trips") > 0).select(
            F.col("trips").cast("bigint").alias("trips"),
            _mean("s_duration", "c_duration").alias("avg_duration_min"),
            _mean("s_pay", "c_pay").alias("avg_driver_pay"),
            _mean("s_tip", "c_tip").alias("avg_tip"),
            "pickup_date",
        )

    def start(self, spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        self.ensure(spark)
        return (
            raw_stream(spark, source, max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name("daily")).select(*DAILY_COLUMNS).orderBy("pickup_date")


def stream_daily_metrics(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    database: str = "trip_daily_stream",
    max_files_per_trigger: int | None = None,
) -> DailyMetricsStream:
    """Run the stream over the files available under ``source`` and wait until they are processed."""
    job = DailyMetricsStream(location, checkpoint, database)
    job.start(spark, source, max_files_per_trigger).awaitTermination()
    return job
