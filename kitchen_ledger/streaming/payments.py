"""Streaming jobs over the payment change log.

Each micro-batch is merged into small keyed tables (:mod:`kitchen_ledger.streaming.sinks`):
the documents that are live, one row each, and the last ``seq`` that was
taken.  A batch reads only the live documents that it names, puts them before its own
rows as the INSERTs that opened them, and then works on that short log just as the
batch jobs do on the whole one (:mod:`kitchen_ledger.plans.payments`).  So state grows with
the live documents and not with the log.

The log must arrive in ``seq`` order across micro-batches, as a partition of
an ordered log does; inside a batch rows are sorted.  A row that isn't above the last
``seq`` is therefore a replay.  Daily counts alone take rows in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.operators.scan import running, seq_bucket
from kitchen_ledger.plans.payments import event_copies, judged_events, late_events, live_documents, with_acts
from kitchen_ledger.streaming.sinks import last_commit, read_latest, row_schema, write_changes
from kitchen_ledger.streaming.sources import read_stream, run_to_end

DOC = "payment_document_id"

PAYMENT_SCHEMA = row_schema(f"{DOC} long, registration_id long, inserted_seq long")
_CLOCK_SCHEMA = row_schema("clock int, last_seq long, latest timestamp")


def _run(
    spark: SparkSession, log_path: str, max_files: int | None, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    log = read_stream(spark, log_path, "payment_log", max_files)
    query = log.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)


def _merge(
    batch: DataFrame, batch_id: int, root: str, use: Callable[[DataFrame, tuple | None], None], by_registration: bool = False
) -> None:
    """Merge a batch of log rows into the live documents under ``root``.

    ``use(events, clock)`` gets the batch's events after the live documents they name, all with
    :func:`with_acts` applied, and the last ``seq`` and greatest ``logged_at`` before the batch.  With
    ``by_registration`` all live documents of the registrations that are named come first too.
    """
    spark = batch.sparkSession
    clock = read_latest(spark, f"{root}/clock", ["clock"], _CLOCK_SCHEMA, batch_id).first()
    events = event_copies(batch.where(F.col("seq") > clock.last_seq) if clock else batch).withColumn("is_new", F.lit(True))
    stored = read_latest(spark, f"{root}/documents", [DOC], PAYMENT_SCHEMA, batch_id)
    known = stored.join(events, DOC, "left_semi")
    if by_registration:
        known = known.union(stored.join(events, "registration_id", "left_semi").select(*stored.columns)).distinct()
    opened = known.select(F.col("inserted_seq").alias("seq"), F.lit("INSERT").alias("op"), DOC, "registration_id", F.lit(False).alias("is_new"))
    events = with_acts(events.unionByName(opened, allowMissingColumns=True)).persist()
    use(events, clock)
    live = events.where("is_new").select(DOC).distinct().join(live_documents(events), DOC, "left")
    write_changes(live.withColumn("_deleted", F.col("inserted_seq").isNull()), f"{root}/documents", batch_id, [DOC], PAYMENT_SCHEMA)
    now = events.where("is_new").agg(F.lit(0).alias("clock"), F.max("seq").alias("last_seq"), F.max("logged_at").alias("latest"))
    if clock:
        now = now.select("clock", F.greatest("last_seq", F.lit(clock.last_seq)).alias("last_seq"), F.greatest("latest", F.lit(clock.latest)).alias("latest"))
    write_changes(now.where("last_seq is not null"), f"{root}/clock", batch_id, ["clock"], _CLOCK_SCHEMA)
    events.unpersist()


# Current payments --------------------------------------------------------------


def stream_current_payments(
    spark: SparkSession, log_path: str, work: str, max_files: int | None = None
) -> DataFrame:
    """The live payment table maintained from the streamed log."""
    root = f"{work}/current_payments"
    _run(
        spark, log_path, max_files,
        lambda batch, batch_id: _merge(batch, batch_id, root, lambda events, clock: None),
        f"{work}/checkpoints/current_payments",
    )
    return read_latest(spark, f"{root}/documents", [DOC], PAYMENT_SCHEMA)


# Member counts -----------------------------------------------------------------

COUNT_SCHEMA = row_schema("course_id long, paid_count long, members long, last_seq long")


def _member_changes(root: str, ds: dict[str, DataFrame]) -> Callable[[DataFrame, int], None]:
    regs = ds["enrolments"].select(F.col("registration_id").alias("of_registration"), "course_id")
    studios = ds["studios"].select("place_id", "capacity", F.lit(True).alias("studio_exists"))
    courses = ds["courses"].select("course_id", "place_id", "number_of_members").join(studios, "place_id", "left")

    def apply(batch: DataFrame, batch_id: int) -> None:
        def count(events: DataFrame, clock: tuple | None) -> None:
            counts = f"{root}/courses"
            moves = events.where("is_new").join(regs, "of_registration").join(courses, "course_id")
            before = read_latest(batch.sparkSession, counts, ["course_id"], COUNT_SCHEMA, batch_id).drop("last_seq")
            moves = running(moves.join(before, "course_id", "left"), ["course_id"], ["seq"], seq_bucket(F.col("seq")), {"run": ("sum", "delta")})
            paid = F.coalesce("paid_count", F.lit(0)) + F.col("run")
            fits = F.col("place_id").isNull() | (F.col("studio_exists") & (paid <= F.col("capacity")))
            follows = (F.col("delta") != 0) & F.coalesce(fits, F.lit(False))
            out = moves.groupBy("course_id").agg(
                F.max_by(paid, "seq").alias("paid_count"),
                F.coalesce(
                    F.max_by(F.when(follows, paid), F.when(follows, F.col("seq"))),
                    F.first(F.coalesce(F.col("members"), F.col("number_of_members").cast("long"))),
                ).alias("members"),
                F.max("seq").alias("last_seq"),
            )
            write_changes(out, counts, batch_id, ["course_id"], COUNT_SCHEMA)

        _merge(batch, batch_id, root, count)

    return apply


def stream_member_counts(
    spark: SparkSession,
    log_path: str,
    ds: dict[str, DataFrame],
    work: str,
    max_files: int | None = None,
) -> DataFrame:
    """Course member counts kept current one payment change at a time.

    After each change of a course's paid count the published count follows
    it when the course has no studio or the studio holds it; otherwise the
    published count stays.  ``ds`` supplies the static enrolments, courses
    and studios.
    """
    root = f"{work}/course_members"
    _run(spark, log_path, max_files, _member_changes(root, ds), f"{work}/checkpoints/course_members")
    return read_latest(spark, f"{root}/courses", ["course_id"], COUNT_SCHEMA)


# Anomalies -----------------------------------------------------------------------

ANOMALY_SCHEMA = row_schema("seq long, anomaly string")
_COPIES_SCHEMA = row_schema("seq long, count long")


def _anomaly_changes(root: str) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        def flag(events: DataFrame, clock: tuple | None) -> None:
            spark = batch.sparkSession
            copies = batch.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
            logged = events.where("is_new").select("seq", "logged_at")
            if clock:
                stored = read_latest(spark, f"{root}/copies", ["seq"], _COPIES_SCHEMA, batch_id)
                # a row that was taken in an earlier batch has been stored once, or as often as noted
                earlier = F.when(F.col("seq") <= clock.last_seq, F.coalesce("count", F.lit(1))).otherwise(F.lit(0))
                copies = copies.join(stored, "seq", "left").select("seq", (F.col("n") + earlier).alias("n"))
                logged = logged.unionByName(spark.createDataFrame([(clock.last_seq, clock.latest)], "seq long, logged_at timestamp_ntz"))
            found = judged_events(events).unionByName(late_events(logged))
            new = found.where(F.col("seq") > clock.last_seq) if clock else found
            write_changes(new, f"{root}/anomalies", batch_id, ["seq", "anomaly"], ANOMALY_SCHEMA)
            write_changes(copies.where("n > 1").withColumnRenamed("n", "count"), f"{root}/copies", batch_id, ["seq"], _COPIES_SCHEMA)

        _merge(batch, batch_id, root, flag, by_registration=True)

    return apply


def stream_payment_anomalies(
    spark: SparkSession, log_path: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Anomalies flagged as the log streams in, with the copies of each seq."""
    root = f"{work}/log_anomalies"
    _run(spark, log_path, max_files, _anomaly_changes(root), f"{work}/checkpoints/log_anomalies")
    copies = read_latest(spark, f"{root}/copies", ["seq"], _COPIES_SCHEMA)
    flagged = read_latest(spark, f"{root}/anomalies", ["seq", "anomaly"], ANOMALY_SCHEMA)
    replays = copies.select("seq", F.lit("replay").alias("anomaly"))
    return flagged.unionByName(replays).join(copies, "seq", "left").select(
        "seq", "anomaly", F.coalesce("count", F.lit(1)).alias("count")
    )


# Daily counts ---------------------------------------------------------------------

DAY_SCHEMA = row_schema("day date, inserts long, deletes long, final boolean")
_SEEN_SCHEMA = row_schema("block long, seen long")
_NEWEST_SCHEMA = row_schema("clock int, latest timestamp")
LATE_DAYS = 3


def _daily_changes(root: str) -> Callable[[DataFrame, int], None]:
    days_root, seen_root, newest_root = f"{root}/days", f"{root}/seen", f"{root}/newest"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, step = batch.sparkSession, 2 * batch_id + 1
        seen = read_latest(spark, seen_root, ["block"], _SEEN_SCHEMA, step)
        bit = F.pmod("seq", F.lit(64)).cast("int")
        rows = (
            batch.select("seq", "op", "logged_at").dropDuplicates(["seq"])
            .withColumn("block", F.floor(F.col("seq") / 64)).join(seen, "block", "left")
            .withColumn("seen", F.coalesce("seen", F.lit(0)))
            .where(F.getbit("seen", bit) == 0)
            .persist()
        )
        taken = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        blocks = rows.groupBy("block").agg(taken.bitwiseOR(F.first("seen")).alias("seen"))
        write_changes(blocks, seen_root, step, ["block"], _SEEN_SCHEMA)
        newest = read_latest(spark, newest_root, ["clock"], _NEWEST_SCHEMA, step).unionByName(rows.select(F.lit(0).alias("clock"), F.col("logged_at").alias("latest")))
        latest = newest.agg(F.max("latest")).first()[0]
        if latest is not None:
            write_changes(spark.createDataFrame([(0, latest)], _NEWEST_SCHEMA), newest_root, step, ["clock"], _NEWEST_SCHEMA)
        counted = rows.select(
            F.to_date("logged_at").alias("day"), *[(F.col("op") == op).cast("long").alias(c) for op, c in (("INSERT", "inserts"), ("DELETE", "deletes"))],
            F.lit(False).alias("final"),
        )
        stored = read_latest(spark, days_root, ["day"], DAY_SCHEMA, step)
        days = stored.unionByName(counted).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("inserts", "deletes")], F.max("final").alias("final"))
        over = F.date_add("day", 1 + LATE_DAYS).cast("timestamp_ntz") <= F.lit(latest)
        # one row per day that has changed, be it only by becoming final
        days = days.withColumn("final", F.col("final") | over).exceptAll(stored.select(*days.columns))
        write_changes(days, days_root, step, ["day"], DAY_SCHEMA)
        rows.unpersist()

    return apply


def stream_daily_payments(
    spark: SparkSession,
    log_path: str,
    work: str,
    max_files: int | None = None,
    close_input: bool = True,
) -> DataFrame:
    """Inserts and deletes per calendar day of logging, for the days that are final.

    A day is final when the greatest ``logged_at`` seen has passed its end by 72 hours, or
    when the feed is complete (``close_input``).  Rows may arrive in any order.  A row for a day that
    is already final corrects it, in this run or a later one.  Which rows were counted is remembered as
    one bit each, so replays never count again.
    """
    root = f"{work}/payments_by_day"
    _run(spark, log_path, max_files, _daily_changes(root), f"{work}/checkpoints/payments_by_day")
    days_root = f"{root}/days"
    days = read_latest(spark, days_root, ["day"], DAY_SCHEMA)
    last = last_commit(spark, days_root)
    # batches have odd numbers; the one that follows closes the days that are still open
    if close_input and last is not None and last % 2:
        write_changes(days.where("not final").withColumn("final", F.lit(True)), days_root, last + 1)
        days = read_latest(spark, days_root, ["day"], DAY_SCHEMA)
    return days.where("final and inserts + deletes > 0").drop("final")
