"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads its source folder as a file stream (new files are picked up
in modification-time order, ``files_per_trigger`` per micro-batch), keeps its
progress and state under ``<output>/_checkpoint`` and runs until the files
present have been processed (``availableNow``).  Stopping and restarting a
job continues from the checkpoint: no file is skipped and none is counted
twice.  Each job returns its final table as read back from storage.

Only ``user_sessions_stream`` keeps event-time state.  It is bounded by a
watermark whose delay is a parameter; the delay must exceed the lateness of the
input, since rows later than the watermark are dropped by Spark.  The other jobs
drop no row for being late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text as T
from tidewater.functions.times import utc_floor
from tidewater.plans.logs import dated_errors
from tidewater.plans.retail import order_rules
from tidewater.streaming.sinks import BatchFolderSink, NewRowsSink, read_batches

VISIT_COLUMNS = ["visit_id", "user_id", "ts", "received_at", "page", "amount", "device"]


def _stream(spark: SparkSession, source_dir: str, files_per_trigger: int) -> DataFrame:
    schema = spark.read.parquet(source_dir).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


def _run(writer, output_dir: str) -> None:
    query = writer.option("checkpointLocation", f"{output_dir}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def _visits_once(path: str, lateness: str) -> NewRowsSink:
    """Writes each visit once.  Copies of a visit are at most ``lateness`` apart in ``ts``."""

    def near(batch: DataFrame) -> Column:
        ts = F.unix_micros("ts")
        low, high = (F.timestamp_micros(F.lit(t)) for t in batch.agg(F.min(ts), F.max(ts)).first())
        reach = F.expr(f"INTERVAL {lateness}")
        return F.col("ts").isNull() | F.col("ts").between(low - reach, high + reach)

    return NewRowsSink(path, ["visit_id"], near)


def dedup_visits_stream(
    spark: SparkSession, source_dir: str, output_dir: str, lateness: str = "3 days", files_per_trigger: int = 1
) -> DataFrame:
    """Append each visit once to a Parquet table.

    Repeated deliveries are found by comparing each micro-batch with the visits
    already in the table, as far as their ``ts`` is within ``lateness`` of the
    batch's.  No visit is ever too late."""
    visits = _stream(spark, source_dir, files_per_trigger).select(*VISIT_COLUMNS)
    sink = _visits_once(f"{output_dir}/table", lateness)
    _run(visits.writeStream.foreachBatch(sink), output_dir)
    return read_batches(spark, sink.path).select(*VISIT_COLUMNS)


def page_views_hourly_stream(
    spark: SparkSession, source_dir: str, output_dir: str, lateness: str = "3 days", files_per_trigger: int = 1
) -> DataFrame:
    """Distinct visits per page and UTC hour of ``ts``.

    Each micro-batch first writes the visits that no earlier one had (copies are at
    most ``lateness`` apart in ``ts``), then counts these per page and hour.  The
    result adds up the counts, so no visit is ever too late and reading it doesn't
    touch the visits again."""
    visits = _stream(spark, source_dir, files_per_trigger).select("visit_id", "page", "ts")
    once = _visits_once(f"{output_dir}/visits", lateness)
    counts = BatchFolderSink(f"{output_dir}/counts")

    def count(batch: DataFrame, batch_id: int) -> None:
        once(batch, batch_id)
        new = batch.sparkSession.read.schema(batch.schema).parquet(once.folder(batch_id)).where("ts is not null")
        hours = new.groupBy("page", utc_floor("ts", 3600).alias("window_start"))
        counts(hours.agg(F.count(F.lit(1)).alias("views")), batch_id)

    _run(visits.writeStream.foreachBatch(count), output_dir)
    return read_batches(spark, counts.path).groupBy("page", "window_start").agg(F.sum("views").alias("views"))


def trending_hashtags_stream(spark: SparkSession, source_dir: str, output_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Posts per case-folded hashtag and UTC hour of ``posted_at``; a post
    delivered twice or repeating a tag counts once.

    The stream keeps no state: each micro-batch writes its distinct (post, tag,
    hour) rows, and the result counts distinct posts over all of them.  So no
    post is ever too late, in whatever order the files arrive."""
    posts = _stream(spark, source_dir, files_per_trigger)
    tags = posts.select(
        "post_id",
        utc_floor("posted_at", 3600).alias("window_start"),
        F.explode(F.array_distinct(F.transform(T.hashtags("text"), F.lower))).alias("hashtag"),
    )
    sink = BatchFolderSink(f"{output_dir}/batches", lambda batch: batch.distinct())
    _run(tags.where("window_start is not null").writeStream.foreachBatch(sink), output_dir)
    once = read_batches(spark, sink.path).select("post_id", "hashtag", "window_start").distinct()
    return once.groupBy("hashtag", "window_start").agg(F.count(F.lit(1)).alias("posts"))


def error_counts_stream(spark: SparkSession, source_dir: str, output_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """ERROR and FATAL lines (level token upper-cased) per 5-minute window.

    The stream keeps no state: each micro-batch writes its own counts and the
    result adds them up, so no line is ever too late."""
    errors = dated_errors(_stream(spark, source_dir, files_per_trigger))
    placed = errors.select("level", F.window("ts", "5 minutes")["start"].alias("window_start"))

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy("level", "window_start").agg(F.count(F.lit(1)).alias("lines"))

    sink = BatchFolderSink(f"{output_dir}/batches", count)
    _run(placed.writeStream.foreachBatch(sink), output_dir)
    return read_batches(spark, sink.path).groupBy("level", "window_start").agg(F.sum("lines").alias("lines"))


def orders_ingest_stream(spark: SparkSession, source_dir: str, output_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Curate each arriving order file and append records not written before.

    A record repeated in a later file is found by comparing each micro-batch with the
    records already in the table that have its order dates."""
    rules = order_rules()
    names = [n for n, _ in rules]

    def curate(batch: DataFrame) -> DataFrame:
        cleaned = batch.select(*[expr.alias(n) for n, expr in rules])
        return cleaned.where(F.greatest(*[F.col(n).isNull().cast("int") for n in names]) == 0)

    def near(batch: DataFrame) -> Column:
        low, high = batch.agg(F.min("order_date"), F.max("order_date")).first()
        return F.col("order_date").between(low, high)

    sink = NewRowsSink(f"{output_dir}/table", names, near, curate)
    _run(_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(sink), output_dir)
    return read_batches(spark, sink.path).select(*names)


SESSION_OUTPUT = "user_id LONG, kind STRING, start_us LONG, end_us LONG, views LONG"
SESSION_STATE = "users ARRAY<LONG>, starts ARRAY<LONG>, ends ARRAY<LONG>, views ARRAY<LONG>"
USER_GROUPS = 1024  # a call of the state function costs far more than a user's few views


def merge_sessions(sessions: list[tuple[int, int, int]], gap_seconds: int) -> list[tuple[int, int, int]]:
    """Merge (start_us, end_us, views) intervals into sessions.

    Intervals sorted by start join the previous session when their start, in
    whole seconds, is at most ``gap_seconds`` after its end (or inside it).
    A single view is the interval (t, t, 1); merging the views of a user
    this way gives exactly the sessions of its ordered views."""
    merged: list[list[int]] = []
    for start, end, views in sorted(sessions):
        if merged and start // 1_000_000 - merged[-1][1] // 1_000_000 <= gap_seconds:
            last = merged[-1]
            last[1] = max(last[1], end)
            last[2] += views
        else:
            merged.append([start, end, views])
    return [tuple(m) for m in merged]


def _session_updater(gap_seconds: int):
    """State function of ``user_sessions_stream`` for one group of users.

    State: the open sessions of these users.  New views are merged in; a session is
    closed once no view at or after the watermark can reach it (its end is
    more than the gap before the watermark, in whole seconds).  For each user with new
    views or closed sessions it emits the closed ones (kind 'closed', once), the open
    ones (kind 'open', a snapshot that replaces the user's previous one) and one 'mark'
    row so the snapshot is replaced even when nothing is left open.  An event-time
    timeout closes the sessions of users who send no more views."""

    def update(key, batches, state):
        import pandas as pd

        sessions: dict[int | None, list[tuple[int, int, int]]] = {}
        if state.exists:
            for user, *session in zip(*state.get):
                sessions.setdefault(user, []).append(tuple(session))
        changed = set()
        for batch in batches:
            users = [None] * len(batch) if key[0] is None else batch["user_id"].tolist()
            for user, t in zip(users, batch["ts_us"].tolist()):
                sessions.setdefault(user, []).append((t, t, 1))
            changed.update(users)
        horizon = state.getCurrentWatermarkMs() // 1000
        rows, still_open = [], []
        for user, found in sessions.items():
            merged = merge_sessions(found, gap_seconds) if user in changed else found
            closed = [m for m in merged if m[1] // 1_000_000 + gap_seconds < horizon]
            kept = [m for m in merged if m[1] // 1_000_000 + gap_seconds >= horizon]
            still_open += [(user, *m) for m in kept]
            if closed or user in changed:
                rows += [(user, "closed", *m) for m in closed] + [(user, "open", *m) for m in kept]
                rows.append((user, "mark", None, None, None))
        if still_open:
            state.update(tuple(list(column) for column in zip(*still_open)))
            first_end = min(s[2] for s in still_open) // 1_000_000
            state.setTimeoutTimestamp((first_end + gap_seconds + 1) * 1000)
        else:
            state.remove()
        numbers = dict.fromkeys(["user_id", "start_us", "end_us", "views"], "Int64")
        yield pd.DataFrame(rows, columns=["user_id", "kind", "start_us", "end_us", "views"]).astype({"kind": "object", **numbers})

    return update


def user_sessions_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    gap_minutes: int = 30,
    lateness: str = "3 days",
    files_per_trigger: int = 1,
) -> DataFrame:
    """Sessions per user (closed after more than ``gap_minutes`` without a
    view); late views join or merge the sessions they belong to.

    Repeated deliveries are dropped by visit id within the watermark; the
    remaining views go to a state function (``applyInPandasWithState``), called
    for a group of users at a time, whose state is their open sessions
    only, so state grows with active sessions, not with history.  Each
    micro-batch's output is written to its own folder (idempotent on
    re-run); the result is every closed session plus each user's latest
    open snapshot."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    visits = _stream(spark, source_dir, files_per_trigger)
    clean = visits.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["visit_id"])
    group = F.when(F.col("user_id").isNotNull(), F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)))
    views = clean.select(group.alias("user_group"), "user_id", "ts", F.unix_micros("ts").alias("ts_us"))
    sessions = views.groupBy("user_group").applyInPandasWithState(
        _session_updater(gap_minutes * 60),
        SESSION_OUTPUT,
        SESSION_STATE,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    sink = BatchFolderSink(f"{output_dir}/sessions")
    _run(sessions.writeStream.outputMode("update").foreachBatch(sink), output_dir)
    rows = read_batches(spark, sink.path)
    latest = rows.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    snapshot = rows.where(F.col("kind") == "open").join(latest, ["user_id", "batch_id"], "left_semi")
    final = rows.where(F.col("kind") == "closed").unionByName(snapshot)
    return final.select(
        "user_id",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        "views",
    )


__all__ = [
    "dedup_visits_stream",
    "page_views_hourly_stream",
    "trending_hashtags_stream",
    "error_counts_stream",
    "orders_ingest_stream",
    "user_sessions_stream",
]
