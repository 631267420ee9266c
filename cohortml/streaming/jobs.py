"""Structured Streaming versions of the ingest and counting jobs.

Every job writes through ``foreachBatch`` into ``<out_dir>/<table>/batch_id=<n>``, and
each micro-batch overwrites only its own folder. With the checkpoint location this gives
exactly-once output: a batch replayed after a stop rewrites the same folder with the
same rows, and progress in the checkpoint means no batch is lost or counted twice.

Inputs are streaming DataFrames with the raw extract columns (read with
``spark.readStream`` from wherever extracts land); the jobs do all parsing themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortml.sources import extracts as X
from cohortml.sources.repair import repair_records


def _batch_path(out_dir: str, table: str, batch_id: int) -> str:
    return f"{out_dir}/{table}/batch_id={batch_id}"


def _write(df: DataFrame, out_dir: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(out_dir, table, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Everything written so far to one output table (with its ``batch_id``)."""
    return spark.read.parquet(f"{out_dir}/{table}")


# -- lab results -------------------------------------------------------------------------

def _first_deliveries(rows: DataFrame, *keys: str, among: Column | None = None) -> DataFrame:
    """One row for each key, its earliest delivery; they are sorted by key within each partition.

    With the condition ``among``, rows that don't meet it are all kept; one of the keys has to tell them apart.
    Rows are shuffled and sorted once. An aggregate that keeps whole rows would sort them before the shuffle as well.
    """
    arrival = Window.partitionBy(*keys).orderBy(F.col("received_at").asc_nulls_last())
    first = F.col("_earlier").isNull()
    found = rows.withColumn("_earlier", F.lag(F.lit(True)).over(arrival)).where(first if among is None else first | ~among)
    return found.drop("_earlier")


def _written_before(spark: SparkSession, out_dir: str, ids: DataFrame, batch_id: int) -> DataFrame:
    """Those of a batch's result ids that earlier batches have written, with their ``status``.

    The batch is the small side, so Spark can broadcast it and leave the written ids where they are.
    Written files are sorted by id: those outside the batch's range of ids are skipped by their statistics.
    """
    low, high = ids.agg(F.min("result_id"), F.max("result_id")).first()
    written = read_table(spark, out_dir, "results").filter((F.col("batch_id") < batch_id) & (F.col("status") == X.LOADED))
    return written.filter(F.col("result_id").between(low, high)).select("status", "result_id").join(ids, "result_id", "left_semi")


def start_lab_ingest(raw_labs: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Typed lab results in arrival order, each result_id once, from its earliest delivery.

    Within a micro-batch the earliest delivery of each result_id is kept; results already
    written by earlier batches are dropped however late the re-delivery comes. Rows with
    an invalid time go to the ``quarantine`` table with their raw values. Late rows (long
    after their result time) are kept.

    A batch is read, parsed and shuffled once, and written once: the ``results`` table has a folder
    for typed rows and one for those set aside (see ``Loaded.stored``).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        loaded = X.load_labs(batch, "zero", with_received_at=True)
        new = _first_deliveries(loaded.table, "status", "result_id", among=F.col("status") == X.LOADED)
        if _exists(spark, f"{out_dir}/results"):
            repeated = _written_before(spark, out_dir, batch.select(X.at(batch, 0).alias("result_id")), batch_id)
            new = new.join(repeated, ["status", "result_id"], "left_anti")
        new = new.sortWithinPartitions("status", "result_id")
        stored = X.Loaded(new, loaded.columns).stored(_batch_path(out_dir, "results", batch_id))
        _write(stored.quarantine, out_dir, "quarantine", batch_id)

    return _start(raw_labs, handle, checkpoint, available_now)


def lab_ingest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed lab results written so far."""
    columns = ["result_id", "patient_id", "ts", "lab_name", "loinc_code", "value", "received_at"]
    return read_table(spark, out_dir, "results").where(F.col("status") == X.LOADED).select(columns)


ARRIVALS = "result_id bigint, lab_name string, received_at timestamp, day int, batch_id bigint"


def _utc_day(time: str):
    """Days since 1 January 1970 in UTC, whatever the session's time zone is."""
    return F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")


def _clock(spark: SparkSession, out_dir: str, before: int | None = None):
    """Day of the latest arrival in all batches, or in those before one; null if there is none."""
    seen = spark.read.schema("latest int, batch_id bigint").parquet(f"{out_dir}/clock")
    return (seen if before is None else seen.filter(F.col("batch_id") < before)).agg(F.max("latest")).first()[0]


def _day_counts(arrivals: DataFrame) -> DataFrame:
    """Counts per day and lab name, each result once, under the name of its earliest delivery."""
    counts = _first_deliveries(arrivals, "day", "result_id").groupBy("day", "lab_name").agg(F.count("*").alias("n"))
    return counts.select(F.timestamp_seconds(F.col("day").cast("bigint") * 86_400).alias("window_start"), "lab_name", "n")


def start_lab_window_counts(
    raw_labs: DataFrame, out_dir: str, checkpoint: str, lateness_days: int = 30, available_now: bool = False
) -> StreamingQuery:
    """Daily result counts per lab name by event time, emitted once a day is final.

    A delivery counts only if it arrived at most ``lateness_days`` after its result time;
    each result_id counts once. The clock is the arrival time, not the event time, so a
    result dated in the future closes no other day. Countable rows wait in a table
    sorted by day within its files, so that final days are skipped without a folder for each day. When the clock has passed a day's end by ``lateness_days``, nothing can
    be added to it any more, and the batch that moved the clock emits its counts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = X.load_labs(batch, "zero", with_received_at=True).rows
        on_time = typed.filter(F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness_days} DAYS"))
        arrivals = on_time.select("result_id", "lab_name", "received_at", _utc_day("ts").alias("day"))
        _write(arrivals.sortWithinPartitions("day"), out_dir, "arrivals", batch_id)
        _write(batch.agg(F.max(_utc_day("received_at")).alias("latest")), out_dir, "clock", batch_id)
        closed = open_arrivals(spark, out_dir, lateness_days, before=batch_id).filter(
            (F.col("batch_id") <= batch_id) & ~_is_open(_clock(spark, out_dir, batch_id + 1), lateness_days)
        )
        _write(_day_counts(closed), out_dir, "windows", batch_id)

    return _start(raw_labs, handle, checkpoint, available_now)


def _is_open(clock, lateness_days: int):
    """Whether a day can still get countable rows when the latest arrival is at ``clock``."""
    if clock is None:
        return F.lit(True)
    return F.col("day") > clock - lateness_days - 1


def open_arrivals(spark: SparkSession, out_dir: str, lateness_days: int = 30, before: int | None = None) -> DataFrame:
    """Countable rows of the days that are not final yet, or were not before one batch."""
    arrivals = spark.read.schema(ARRIVALS).parquet(f"{out_dir}/arrivals")
    return arrivals.filter(_is_open(_clock(spark, out_dir, before), lateness_days))


def window_counts_at_end(spark: SparkSession, out_dir: str, lateness_days: int = 30) -> DataFrame:
    """Final counts once all input has arrived: emitted days plus days still open."""
    emitted = read_table(spark, out_dir, "windows").select("window_start", "lab_name", "n")
    return emitted.unionByName(_day_counts(open_arrivals(spark, out_dir, lateness_days)))


# -- medications -------------------------------------------------------------------------

def start_medication_counts(
    raw_meds: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Running fulfilment count per patient and medicine (valid times, named medicines).

    Each micro-batch writes the keys it changed with their new totals (update mode) as a
    change log; the current table is the latest row per key (``medication_counts``).
    """
    typed = X.load_medications(raw_meds).rows.filter(
        F.col("medicine").isNotNull() & (F.col("medicine") != "")
    )
    counts = typed.groupBy("patient_id", "medicine").agg(F.count("*").alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write(batch, out_dir, "changes", batch_id)

    return _start(counts, handle, checkpoint, available_now, "update")


def medication_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts: for each key, the total from the latest batch that changed it."""
    changes = read_table(spark, out_dir, "changes")
    return changes.groupBy("patient_id", "medicine").agg(F.max_by("n", "batch_id").cast("bigint").alias("n"))


# -- outpatient files --------------------------------------------------------------------

def start_outpatient_files(
    raw_lines: DataFrame, out_dir: str, checkpoint: str, marker: str = "Exact", available_now: bool = False
) -> StreamingQuery:
    """Typed outpatient encounters from whole files of raw lines as they arrive.

    Each file arrives complete within one micro-batch, so records are repaired inside the
    batch. Malformed records and invalid times go to ``quarantine``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        loaded = X.load_outpatient(repair_records(batch, marker)).stored(_batch_path(out_dir, "typed", batch_id))
        _write(loaded.rows, out_dir, "encounters", batch_id)
        _write(loaded.quarantine, out_dir, "quarantine", batch_id)

    return _start(raw_lines, handle, checkpoint, available_now)


def outpatient_encounters(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, out_dir, "encounters").drop("batch_id")
