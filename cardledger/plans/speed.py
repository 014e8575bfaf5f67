"""The speed layer: one topic subscription, its ledger and seven outputs, restartable.

Micro-batches are the 5-second windows of the broker timestamp, so a window's
messages may reach Spark in more than one trigger, and a topic partition may lag
behind the others by any time.  Each trigger therefore takes two steps:

1. *stage* -- its raw messages are written under
   ``state/staged/width=<w>/slot=<s>/trigger=<id>``, by the time of their window.
   Slots are a few minutes wide; a trigger that catches up on a long time takes
   hours or days, so that it never writes many small files;
2. *emit*  -- two kinds of windows are decoded and numbered once for all outputs:
   those that the watermark (largest timestamp seen minus ``lateness_seconds``) has
   newly closed, and those emitted before that got more messages in this trigger.
   The latter are read back whole from the slots that hold them.

Every emission has a *revision*, a number that grows with the triggers.  Its rows
are written to ``outputs/<name>/revision=<n>`` and from there to topics and text
folders.  A window's rows of its newest revision replace all earlier ones: the text
folders, named by batch, are overwritten; messages already sent to a topic cannot
be, so they carry their revision (see ``sinks.topics``).

Progress (largest timestamp seen, end of the windows emitted, staged folders still
holding open windows) is one small row per trigger in a versioned table.  Offsets
live in the query checkpoint: a restart resumes where the last committed trigger
ended, and a replayed trigger writes the same revision again.  ``flush`` emits the
windows still open when a bounded run ends; the stream may go on afterwards.

Staged messages stay unless ``keep_staged_seconds`` says for how long a window may get
late ones.  Messages that come later still are kept apart, in ``too_late``.

``TopicLedger`` writes the ledger and the rejected messages; ``SpeedLayer`` adds the
seven outputs.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.schema import MESSAGES_SCHEMA, MICRO_BATCH_SECONDS
from cardledger.sinks.files import write_text_folders
from cardledger.sinks.tables import VersionedTable, remove_made
from cardledger.sinks.topics import FolderPublisher, newest_revision
from cardledger.sources.tables import stream_payment_messages
from cardledger.storage import folder_names, new_work_path, path_exists
from cardledger.streaming.decode import check_messages, stream_ledger, stream_rejects, with_batches
from cardledger.streaming.metrics import TEXT_OUTPUTS, TOPIC_OUTPUTS, stream_customers

_LOG = logging.getLogger(__name__)

# Window bounds and watermarks are kept as epoch microseconds (UTC), so no
# Python-side time zone is involved.
_MICROS = 1_000_000

#: Seconds of time that one slot of staged messages may cover, and how many slots a trigger writes.
SLOT_SECONDS = (300, 3_600, 86_400)
MAX_SLOTS = 50
#: Up to so many windows that were emitted again are sent to every task that reads the ledger.
BROADCAST_WINDOWS = 1_000_000


class TopicLedger:
    """The numbered ledger of a topic, kept under ``root`` while the topic grows."""

    def __init__(self, spark: SparkSession, root: str, *, lateness_seconds: int = 10,
                 batch_seconds: int = MICRO_BATCH_SECONDS, keep_staged_seconds: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lateness = lateness_seconds * _MICROS
        self.batch_seconds = batch_seconds
        self.keep_staged = None if keep_staged_seconds is None else keep_staged_seconds * _MICROS
        self._progress = VersionedTable(spark, f"{self.root}/state/progress")
        self._own_slots: dict[str, int] = {}  # staged folders written by this object, and when their time ends

    # ------------------------------------------------------------ paths
    @property
    def checkpoint(self) -> str:
        return f"{self.root}/state/checkpoint"

    @property
    def staged(self) -> str:
        return f"{self.root}/state/staged"

    # ------------------------------------------------------------ helpers
    def _progress_before(self, revision: int) -> tuple[int | None, int | None, list[str]]:
        """(largest timestamp seen, end of emitted windows, folders with open windows)."""
        version = self._progress.latest_version(below=revision)
        if version is None:
            return None, None, []
        row = self._progress.read(version).first()
        return row.max_timestamp, row.emitted_until, list(row.pending)

    def _write_progress(self, revision: int, max_ts: int | None, emitted_until: int | None, pending: list[str]) -> None:
        columns = "max_timestamp bigint, emitted_until bigint, pending array<string>"
        self._progress.write(self.spark.createDataFrame([(max_ts, emitted_until, pending)], columns), revision)

    def _window_floor(self, micros: int) -> int:
        width = self.batch_seconds * _MICROS
        return micros - micros % width

    def _staged_rows(self, folders: list[str]) -> DataFrame:
        paths = [f"{self.staged}/{folder}" for folder in folders]
        return self.spark.read.option("basePath", self.staged).parquet(*paths)

    # ------------------------------------------------------------ steps
    def _oldest(self, max_ts: int | None) -> int | None:
        """Start of the first window that may still get messages (None: any window may)."""
        if self.keep_staged is None or max_ts is None:
            return None
        return self._window_floor(max_ts - self.lateness - self.keep_staged)

    def _stage(self, batch: DataFrame, trigger: int, oldest: int | None) -> tuple[int | None, list[str]]:
        """Writes a trigger's messages; returns their largest timestamp and the folders."""
        window = F.unix_micros("batch_start")
        rows = with_batches(batch.select(*MESSAGES_SCHEMA.names), self.batch_seconds)
        if oldest is not None:
            rows.where(window < oldest).write.mode("overwrite").parquet(f"{self.root}/too_late/trigger={trigger}")
            rows = rows.where(window >= oldest)
        slots = {width: F.floor(window / F.lit(width * _MICROS)) for width in SLOT_SECONDS}
        counts = [F.count_distinct(slots[width]).alias(str(width)) for width in SLOT_SECONDS[:-1]]
        seen = rows.agg(F.max(F.unix_micros("timestamp")).alias("seen"), *counts).first()
        if seen.seen is None:
            return None, []
        width = next((w for w in SLOT_SECONDS[:-1] if seen[str(w)] <= MAX_SLOTS), SLOT_SECONDS[-1])
        (
            rows.withColumns({"width": F.lit(width), "slot": slots[width], "trigger": F.lit(trigger)})
            # Few files per slot, while a busy one is still split.
            .hint("rebalance", F.col("slot"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("width", "slot", "trigger")
            .parquet(self.staged)
        )
        found = [r[0] for r in rows.select(slots[width]).distinct().collect()]
        folders = {f"width={width}/slot={slot}/trigger={trigger}": (slot + 1) * width * _MICROS for slot in found}
        self._own_slots |= folders
        return seen.seen, sorted(folders)

    def _folders_of(self, windows: DataFrame) -> list[str]:
        """The staged folders that may hold messages of the windows: those of their own slots."""
        times = [F.floor(F.unix_micros("batch_start") / F.lit(width * _MICROS)).alias(str(width)) for width in SLOT_SECONDS]
        needed = windows.select(*times).distinct().collect()
        folders = {f"width={width}/slot={row[str(width)]}" for row in needed for width in SLOT_SECONDS}
        held = {f"width={width}/{slot}" for width in SLOT_SECONDS for slot in folder_names(self.spark, f"{self.staged}/width={width}")}
        return sorted(folders & held)

    def _forget(self, oldest: int | None, pending: list[str]) -> None:
        """Removes this object's staged folders that no window needs any more, as of the last trigger."""
        done = [f for f, end in self._own_slots.items() if oldest is not None and end <= oldest and f not in pending]
        for folder in done:
            remove_made(self.spark, f"{self.staged}/{folder}")
            del self._own_slots[folder]

    def handle(self, batch: DataFrame, trigger: int) -> None:
        """``foreachBatch`` callback: stage the trigger, emit the windows that are due."""
        revision = 2 * trigger  # odd ones are for flushes in between
        max_before, emitted_until, pending = self._progress_before(revision)
        oldest = self._oldest(max_before)
        # Not before this trigger: had the last one been replayed, it would have needed them.
        self._forget(oldest, pending)
        seen, folders = self._stage(batch, trigger, oldest)
        if seen is None:
            self._write_progress(revision, max_before, emitted_until, pending)
            return
        max_ts = max(seen, max_before) if max_before is not None else seen
        close = self._window_floor(max_ts - self.lateness)
        if emitted_until is not None:
            close = max(close, emitted_until)
        self._emit_due(revision, emitted_until, close, pending, folders, max_ts)

    def flush(self) -> None:
        """Emit every window not emitted yet (end of a bounded run)."""
        last = self._progress.latest_version()
        if last is None:
            return
        revision = last | 1
        max_ts, emitted_until, pending = self._progress_before(revision)
        if pending:
            end = self._window_floor(max_ts) + self.batch_seconds * _MICROS
            self._emit_due(revision, emitted_until, end, pending, [], max_ts)

    def _emit_due(self, revision: int, start: int | None, end: int, pending: list[str], new: list[str], max_ts: int) -> None:
        """Emits the windows of ``[start, end)``, and those before that ``new`` folders add to."""
        window = F.unix_micros("batch_start")
        open_folders = sorted({*pending, *new})
        rows = self._staged_rows(open_folders)
        due = [rows.where((window < end) & (window >= start) if start is not None else window < end)]
        if start is not None and new:
            late = self._staged_rows(new).where(window < start).select("batch_start").distinct()
            late_folders = self._folders_of(late)
            if late_folders:
                due.append(self._staged_rows(late_folders).join(late, "batch_start", "left_semi"))
        still_open = rows.where(window >= end).select("width", "slot", "trigger").distinct().collect()
        messages = reduce(DataFrame.unionByName, [part.select(*MESSAGES_SCHEMA.names) for part in due])
        self.emit(messages, revision)
        pending = sorted(f"width={r.width}/slot={r.slot}/trigger={r.trigger}" for r in still_open)
        self._write_progress(revision, max_ts, end, pending)

    def emit(self, messages: DataFrame, revision: int) -> None:
        """Decode, number and publish whole windows of messages."""
        # A message read twice from the topic is staged twice; numbering keeps
        # one row per (partition, offset).
        checked_path = f"{self.root}/ledger/revision={revision}"
        check_messages(messages, self.batch_seconds).write.mode("overwrite").parquet(checked_path)
        checked = self.spark.read.parquet(checked_path)
        if checked.isEmpty():
            return
        stream_rejects(checked).write.mode("overwrite").parquet(f"{self.root}/rejects/revision={revision}")
        self.publish(stream_ledger(checked), revision)

    def publish(self, ledger: DataFrame, revision: int) -> None:
        """What is to happen with the ledger rows of an emission, besides being written."""

    # ------------------------------------------------------------ running
    def start(self, messages: DataFrame, *, available_now: bool = True, processing_seconds: int = MICRO_BATCH_SECONDS):
        writer = messages.writeStream.foreachBatch(self.handle).option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{processing_seconds} seconds")
        return writer.start()

    def run_to_end(self, messages: DataFrame) -> None:
        """Takes in a bounded stream and emits all its windows."""
        query = self.start(messages, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        self.flush()

    def checked(self) -> DataFrame:
        """Every numbered message as it stands, accepted or rejected: each window's newest revision."""
        if not path_exists(self.spark, f"{self.root}/ledger"):
            return check_messages(self.spark.createDataFrame([], MESSAGES_SCHEMA), self.batch_seconds)
        return self._standing(f"{self.root}/ledger")

    def _standing(self, path: str) -> DataFrame:
        """The rows of each window's newest revision; only windows emitted again are looked up."""
        rows = self.spark.read.parquet(path)
        if len([name for name in folder_names(self.spark, path) if name.startswith("revision=")]) > 1:
            revisions = rows.groupBy("batch_start").agg(F.max("revision").alias("_newest"), F.min("revision").alias("_oldest"))
            again = revisions.where("_oldest < _newest").drop("_oldest")
            windows = again.count()
            if windows > BROADCAST_WINDOWS:
                rows = newest_revision(rows)
            elif windows:
                rows = rows.join(F.broadcast(again), "batch_start", "left").where("_newest is null or revision = _newest").drop("_newest")
        return rows.drop("revision")


class SpeedLayer(TopicLedger):
    """State and outputs of one speed-layer deployment rooted at ``root``.

    ``topics`` names the topic of an output (its own name if not given), and
    ``parameters`` holds keyword arguments of its metric, such as
    ``{"stream_high_value_payments": {"limit": Decimal(9000)}}``.
    """

    def __init__(self, spark: SparkSession, root: str, *, publisher=None, preview_rows: int = 0,
                 topics: Mapping[str, str] | None = None, parameters: Mapping[str, Mapping] | None = None, **ledger):
        super().__init__(spark, root, **ledger)
        self.publisher = publisher or FolderPublisher(f"{self.root}/topics")
        self.topics = dict(topics or {})
        self.parameters = dict(parameters or {})
        unknown = (self.topics.keys() - TOPIC_OUTPUTS.keys()) | (self.parameters.keys() - {*TOPIC_OUTPUTS, *TEXT_OUTPUTS})
        if unknown:
            raise ValueError(f"no such outputs: {sorted(unknown)}")
        # Number of customer rows of each emission to log for inspection (0: none).
        self.preview_rows = preview_rows

    def text_path(self, name: str) -> str:
        return f"{self.root}/text/{name}"

    def _output_path(self, name: str) -> str:
        return f"{self.root}/outputs/{name}"

    def publish(self, ledger: DataFrame, revision: int) -> None:
        if self.preview_rows:
            first = stream_customers(ledger).orderBy("batch_start", "txn_id").limit(self.preview_rows)
            for row in first.collect():
                _LOG.info("revision %s customer %s", revision, row.asDict())

        for name, metric in {**TOPIC_OUTPUTS, **TEXT_OUTPUTS}.items():
            path = f"{self._output_path(name)}/revision={revision}"
            metric(ledger, **self.parameters.get(name, {})).write.mode("overwrite").parquet(path)
            rows = self.spark.read.parquet(path)
            if name in TOPIC_OUTPUTS:
                self.publisher.publish(rows, self.topics.get(name, name), revision)
            else:
                self._write_batches(rows, name)

    def _write_batches(self, rows: DataFrame, name: str) -> None:
        """One text folder per batch; a batch written before is replaced."""
        value = F.to_json(F.struct(*[c for c in rows.columns if c != "batch_start"]))
        lines = rows.select(value.alias("value"), _utc_label(F.col("batch_start")).alias("batch"))
        write_text_folders(lines, self.text_path(name), "batch")

    def output(self, name: str) -> DataFrame:
        """The rows of an output as they stand: each window's newest revision."""
        return self._standing(self._output_path(name))

    def output_rows(self) -> DataFrame:
        """``(output, rows)``: rows that stand in each of the seven outputs."""
        names = [*TOPIC_OUTPUTS, *TEXT_OUTPUTS]
        every = self.spark.createDataFrame([(n, 0) for n in names], "output string, rows bigint")
        if self._progress.latest_version() is None or not path_exists(self.spark, f"{self.root}/outputs"):
            return every
        for name in names:
            written = self.spark.read.parquet(self._output_path(name)).groupBy("batch_start", "revision").count()
            newest = written.groupBy("batch_start").agg(F.max(F.struct("revision", "count")).alias("newest"))
            every = every.unionByName(newest.select(F.lit(name).alias("output"), F.col("newest.count").alias("rows")))
        return every.groupBy("output").agg(F.sum("rows").alias("rows"))


def _utc_label(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` of a timestamp in UTC, whatever the session zone."""
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc_wall_clock, "yyyyMMddHHmmss")


def run_speed_layer(spark: SparkSession, messages: DataFrame, root: str, **kwargs) -> DataFrame:
    """Run the speed layer over a bounded stream to its end and flush it."""
    layer = SpeedLayer(spark, root, **kwargs)
    layer.run_to_end(messages)
    return layer.output_rows()


def speed_layer_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed layer over the landed topic of ``tables_dir``; rows per output."""
    root = new_work_path(spark, "speed-layer")
    return run_speed_layer(spark, stream_payment_messages(spark, tables_dir), root)
