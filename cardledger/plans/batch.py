"""The batch layer: ingest delivered files once, then write the five reports.

Ingest writes one *intake* table in a single pass over the lines, partitioned
by ``outcome``: accepted rows form the ledger (``intake/outcome=accepted``),
rejected rows the quarantine (``intake/outcome=rejected``); each of the two
sibling folders is a Parquet table of its own.
Reports then read the written ledger (column pruning and filter pushdown
apply), so the files are decoded once for all reports and a lost executor
never forces a re-decode of the input.

Loading is idempotent per file: files listed in the intake's manifest of
loaded files are skipped.  Ids run in the order of file names, whatever the order in
which files are loaded.  Rows are written with ids that go on after the largest one so
far.  When a file comes after one that its name precedes, a small table says by how much
the ids of each file are to move, and readers add that; no row is written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import reports
from cardledger.operators.ingest import REJECT_COLUMNS, check_records, record_ids
from cardledger.operators.running import running_totals
from cardledger.schema import HEADER_TEXT, INTAKE_SCHEMA, LEDGER_COLUMNS
from cardledger.sinks.files import write_csv, write_json, write_parquet
from cardledger.sinks.tables import VersionedTable

ACCEPTED = "accepted"
REJECTED = "rejected"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _manifest(spark: SparkSession, intake_path: str) -> VersionedTable:
    # Spark ignores folders starting with "_" when reading the intake itself.
    return VersionedTable(spark, f"{intake_path}/_loads")


def _moves(spark: SparkSession, intake_path: str) -> VersionedTable:
    """By how much the written ids of a file differ from those that readers see."""
    return VersionedTable(spark, f"{intake_path}/_moves")


def _order_by_file(spark: SparkSession, intake_path: str, version: int) -> None:
    """Brings the moves up to date after the files of manifest ``version`` came in."""
    files = _manifest(spark, intake_path).read_all().select("file_name", "first_txn_id", "last_txn_id")
    before = files.join(_manifest(spark, intake_path).read(version).select("file_name"), "file_name", "left_anti")
    newest = _manifest(spark, intake_path).read(version).agg(F.min("file_name")).first()[0]
    moves = _moves(spark, intake_path)
    in_order = newest is None or newest > (before.agg(F.max("file_name")).first()[0] or "")
    if in_order and moves.latest_version() is None:
        return
    records = F.col("last_txn_id") - F.col("first_txn_id") + 1
    placed = running_totals(files, [F.col("file_name")], {"up_to": records})
    move = (F.col("up_to") - F.col("last_txn_id")).cast("bigint")
    moves.write(placed.select("file_name", move.alias("move")).filter("move != 0"), version)


def _record_loaded_files(spark: SparkSession, intake_path: str, *, just_loaded: bool = False) -> int:
    """Bring the manifest of loaded files up to date; returns the largest id.

    Rows with ids above the manifest's largest id belong to a load whose
    manifest entry is missing (written rows, then a failure); they are added.
    Only those rows are read, and the filter on ``txn_id`` skips older row
    groups by their statistics.
    """
    manifest = _manifest(spark, intake_path)
    latest = manifest.latest_version()
    last = 0
    if latest is not None:
        last = manifest.read_all().agg(F.max("last_txn_id")).first()[0] or 0
    if not _path_exists(spark, intake_path):
        return last
    newer = (
        _written_intake(spark, intake_path)
        .filter(F.col("txn_id") > F.lit(last))
        .groupBy("file_name")
        .agg(F.min("txn_id").alias("first_txn_id"), F.max("txn_id").alias("last_txn_id"))
    )
    version = 0 if latest is None else latest + 1
    if just_loaded:
        # Rows were just appended, so there are new files: write them and take
        # the new largest id from the same pass.
        top = Observation("manifest")
        manifest.write(newer.observe(top, F.max("last_txn_id").alias("top")), version)
        if version:
            _order_by_file(spark, intake_path, version)
        return int(top.get.get("top") or last)
    if newer.count():
        manifest.write(newer, version)
        if version:
            _order_by_file(spark, intake_path, version)
        last = manifest.read_all().agg(F.max("last_txn_id")).first()[0] or last
    return last


def load_intake(spark: SparkSession, lines: DataFrame, intake_path: str, header: str = HEADER_TEXT,
                on_error: str = "quarantine") -> int:
    """Append the not yet loaded files of ``lines`` to the intake table.

    A record that fails its checks goes to the rejects; with ``on_error="fail"`` it stops
    the load, which then adds nothing.

    Returns the number of numbered lines added (0 when every file was loaded).
    Loaded files are listed in a small manifest (one row per file, under
    ``_loads``), so a new load never scans the intake to find them.
    """
    offset = _record_loaded_files(spark, intake_path)
    if offset:
        loaded = _manifest(spark, intake_path).read_all().select("file_name")
        lines = lines.join(loaded, on="file_name", how="left_anti")

    numbered = record_ids(lines, header)
    if offset:
        numbered = numbered.withColumn("txn_id", F.col("txn_id") + F.lit(offset))
    checked = check_records(numbered, on_error)
    outcome = F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    staged = checked.withColumn("outcome", outcome).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
    added = Observation("intake")
    staged = staged.observe(added, F.count(F.lit(1)).alias("rows"))
    staged.write.mode("append").partitionBy("outcome").parquet(intake_path)
    rows = int(added.get.get("rows", 0))
    if rows:
        _record_loaded_files(spark, intake_path, just_loaded=True)
    return rows


def _written_intake(spark: SparkSession, intake_path: str) -> DataFrame:
    """The intake as written; the schema is given, as a delivery without any record leaves no file to take it from."""
    if not _path_exists(spark, intake_path):
        raise FileNotFoundError(intake_path)
    return spark.read.schema(INTAKE_SCHEMA).parquet(intake_path)


def _read_intake(spark: SparkSession, intake_path: str) -> DataFrame:
    """The intake with its ids in the order of file names."""
    intake, moves = _written_intake(spark, intake_path), _moves(spark, intake_path)
    if moves.latest_version() is None:
        return intake
    moved = F.col("txn_id") + F.coalesce("move", F.lit(0))
    return intake.join(moves.read(), "file_name", "left").withColumn("txn_id", moved).drop("move")


def read_ledger(spark: SparkSession, intake_path: str) -> DataFrame:
    """The typed ledger of an intake table."""
    return _read_intake(spark, intake_path).filter(F.col("outcome") == ACCEPTED).select(*LEDGER_COLUMNS)


def read_sourced_ledger(spark: SparkSession, intake_path: str) -> DataFrame:
    """The ledger with the delivered file and line each row came from."""
    return (
        _read_intake(spark, intake_path)
        .filter(F.col("outcome") == ACCEPTED)
        .select(*LEDGER_COLUMNS, "file_name", "line_no")
    )


def read_rejects(spark: SparkSession, intake_path: str) -> DataFrame:
    """The quarantined lines of an intake table with their reason."""
    return _read_intake(spark, intake_path).filter(F.col("outcome") == REJECTED).select(*REJECT_COLUMNS)


# Report name -> (query over the ledger, writer).  Task 1 and 4 go to CSV,
# 2 and 5 to Parquet, 3 to JSON lines.
BATCH_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame, str], None]]] = {
    "city_payment_counts": (reports.city_payment_counts, write_csv),
    "high_value_customers": (reports.high_value_customers, write_parquet),
    "customer_city_payment_counts": (reports.customer_city_payment_counts, write_json),
    "leisure_payments": (reports.leisure_payments, write_csv),
    "recent_payments": (reports.recent_payments, write_parquet),
}


def run_batch_layer(spark: SparkSession, lines: DataFrame, out_root: str, on_error: str = "quarantine") -> DataFrame:
    """Ingest ``lines`` into ``out_root/intake`` and write the five reports.

    Returns ``(report, rows)``: the number of rows written for each report,
    counted while writing (no second pass over the output).
    """
    out_root = out_root.rstrip("/")
    intake_path = f"{out_root}/intake"
    load_intake(spark, lines, intake_path, on_error=on_error)
    ledger = read_ledger(spark, intake_path)

    written = []
    for name, (query, writer) in BATCH_REPORTS.items():
        observed = Observation(name)
        result = query(ledger).observe(observed, F.count(F.lit(1)).alias("rows"))
        writer(result, f"{out_root}/{name}")
        written.append((name, int(observed.get.get("rows", 0))))
    return spark.createDataFrame(written, "report string, rows bigint")
