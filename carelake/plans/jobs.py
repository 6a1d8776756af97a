"""Table-writing jobs: bronze loads, silver and gold publication, full refresh.

Every job raises on failure; nothing is logged and swallowed.  Table names are
parameters (see :class:`TableNames`) and are only ever passed to the catalog
API, never spliced into SQL text.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.functions.keys import patient_id_from_path
from carelake.operators.clinical import extract_medications, extract_observations, extract_problems
from carelake.operators.merge import claim_line_history, merge_medical_lines, merge_medical_moments, merge_rx_claims
from carelake.operators.profile import PROFILE_COLUMNS, patient_profile
from carelake.plans.erasure import inputs_without_erased, without_erased
from carelake.sources.claims import (
    MALFORMED,
    MEDICAL,
    RX,
    bronze_columns,
    further_columns,
    quarantine_columns,
    read_claims_csv,
    with_validation,
)
from carelake.sources.documents import bad_documents, parse_documents, read_document_files
from carelake.sources.tables import (
    EmptyResultError,
    SplitTarget,
    replace_table,
    replace_tables_split,
    save_table,
    table_exists,
)


@dataclass(frozen=True)
class TableNames:
    bronze_documents: str = "bronze_documents"
    bronze_medical_claims: str = "bronze_medical_claims"
    bronze_rx_claims: str = "bronze_rx_claims"
    quarantine_medical_claims: str = "quarantine_medical_claims"
    quarantine_rx_claims: str = "quarantine_rx_claims"
    quarantine_documents: str = "quarantine_documents"
    silver_medications: str = "silver_medications"
    silver_problems: str = "silver_problems"
    gold_patient_master: str = "gold_patient_master"
    current_medical_claims: str = "current_medical_claims"
    current_rx_claims: str = "current_rx_claims"
    medical_line_moments: str = "medical_line_moments"
    medical_line_history: str = "medical_line_history"
    silver_observations: str = "silver_observations"
    erased_patients: str = "erased_patients"
    monthly_patient_sketches: str = "monthly_patient_sketches"
    monthly_paid_sketches: str = "monthly_paid_sketches"


@dataclass
class LoadOutcome:
    load: str
    status: str
    row_count: int | None = None
    quarantined: int | None = None
    error: str | None = None


class NoInputError(RuntimeError):
    """A load found no input file."""


def ingest_documents(files: DataFrame, table: str = "bronze_documents", fmt: str = "parquet") -> LoadOutcome:
    """Parse every landed file in one scan and replace the bronze document table.

    Returns the rows written and the number of unparsed (malformed) files.
    Fails when no file is given or no document row results.
    """
    obs = Observation()
    unparsed_obs = Observation()
    docs = parse_documents(files.observe(obs, F.count(F.lit(1)).alias("files")))
    docs = docs.observe(unparsed_obs, F.count_if(~F.col("parsed")).alias("unparsed"))
    try:
        result = replace_table(docs, table, fmt)
    except EmptyResultError:
        if int(obs.get.get("files", 0)) == 0:
            raise NoInputError("no document file to load") from None
        raise
    return LoadOutcome("bronze_documents", "success", result.rows_written, int(unparsed_obs.get["unparsed"]))


def quarantine_documents(files: DataFrame, table: str = "quarantine_documents", fmt: str = "parquet") -> int:
    """Write the files that do not become parsed documents, with the reason; returns their number."""
    return replace_table(bad_documents(files), table, fmt, allow_empty=True).rows_written


def ingest_claims(
    raw: DataFrame,
    kind: str,
    table: str,
    quarantine_table: str,
    fmt: str = "parquet",
) -> LoadOutcome:
    """Validate claim rows and publish bronze and quarantine tables from one pass over the input."""
    validated = with_validation(raw, kind)
    further = further_columns(raw, kind)
    malformed = [c for c in raw.columns if c == MALFORMED]
    counts = replace_tables_split(
        validated,
        "status",
        [
            SplitTarget("ok", table, bronze_columns(kind) + further, must_not_be_empty=True),
            SplitTarget("rejected", quarantine_table, quarantine_columns(kind) + further + malformed, must_not_be_empty=False),
        ],
        fmt,
    )
    name = "bronze_medical_claims" if kind == MEDICAL else "bronze_rx_claims"
    return LoadOutcome(name, "success", counts[table], counts[quarantine_table])


def _attempt(load: str, fn, *args, **kwargs) -> LoadOutcome:
    try:
        outcome = fn(*args, **kwargs)
        outcome.load = load
        return outcome
    except Exception as exc:  # a failed load is reported, and the other loads still run
        return LoadOutcome(load, "failed", None, None, f"{type(exc).__name__}: {exc}")


def ingest_all(
    documents: DataFrame,
    medical: DataFrame,
    rx: DataFrame,
    names: TableNames = TableNames(),
    fmt: str = "parquet",
) -> list[LoadOutcome]:
    """Attempt all three bronze loads; a failure in one never stops the others.  Erased patients are left out."""
    documents, medical, rx = inputs_without_erased(documents, medical, rx, names.erased_patients)
    return [
        _attempt("bronze_documents", ingest_documents, documents, names.bronze_documents, fmt),
        _attempt(
            "bronze_medical_claims",
            ingest_claims,
            medical,
            MEDICAL,
            names.bronze_medical_claims,
            names.quarantine_medical_claims,
            fmt,
        ),
        _attempt(
            "bronze_rx_claims", ingest_claims, rx, RX, names.bronze_rx_claims, names.quarantine_rx_claims, fmt
        ),
    ]


def merge_claims(arriving: DataFrame, kind: str, table: str, rebuild: bool = False, fmt: str = "parquet") -> int:
    """Upsert validated claim rows into the current-state table; returns the rows it then holds.

    Files may arrive one by one, together or twice: the table ends up the same.
    ``rebuild`` starts from ``arriving`` alone instead of the table's rows.
    """
    spark = arriving.sparkSession
    current = None if rebuild or not table_exists(spark, table) else spark.table(table)
    merge = merge_medical_lines if kind == MEDICAL else merge_rx_claims
    return replace_table(merge(current, arriving), table, fmt, allow_empty=True).rows_written


def merge_claim_history(
    arriving: DataFrame, moments_table: str, history_table: str, rebuild: bool = False, fmt: str = "parquet"
) -> int:
    """Add validated medical claim rows to the claim-line history; returns the versions it then holds.

    ``moments_table`` keeps what each file said, so files may arrive one by one,
    together, twice or out of order: the history ends up the same.
    """
    spark = arriving.sparkSession
    current = None if rebuild or not table_exists(spark, moments_table) else spark.table(moments_table)
    replace_table(merge_medical_moments(current, arriving), moments_table, fmt, allow_empty=True)
    return replace_table(claim_line_history(spark.table(moments_table)), history_table, fmt, allow_empty=True).rows_written


def publish_observations(
    spark: SparkSession,
    source_table: str = "bronze_documents",
    target_table: str = "silver_observations",
    allow_empty: bool = False,
    fmt: str = "parquet",
) -> int:
    """Build the silver observations table from the bronze document table; returns rows written."""
    return replace_table(extract_observations(spark.table(source_table)), target_table, fmt, allow_empty).rows_written


def publish_medications(
    spark: SparkSession,
    source_table: str = "bronze_documents",
    target_table: str = "silver_medications",
    allow_empty: bool = False,
    fmt: str = "parquet",
) -> int:
    """Build the silver medications table from the bronze document table; returns rows written."""
    return replace_table(extract_medications(spark.table(source_table)), target_table, fmt, allow_empty).rows_written


def publish_problems(
    spark: SparkSession,
    source_table: str = "bronze_documents",
    target_table: str = "silver_problems",
    allow_empty: bool = False,
    fmt: str = "parquet",
) -> int:
    """Build the silver problems table from the bronze document table; returns rows written."""
    return replace_table(extract_problems(spark.table(source_table)), target_table, fmt, allow_empty).rows_written


def publish_profile(
    spark: SparkSession,
    claims_table: str = "bronze_medical_claims",
    rx_claims_table: str = "bronze_rx_claims",
    problems_table: str = "silver_problems",
    medications_table: str = "silver_medications",
    target_table: str = "gold_patient_master",
    allow_empty: bool = False,
    fmt: str = "parquet",
) -> int:
    """Build the gold patient master table from the four source tables; returns rows written."""
    profile = patient_profile(
        spark.table(claims_table),
        spark.table(rx_claims_table),
        spark.table(problems_table),
        spark.table(medications_table),
    ).select(*PROFILE_COLUMNS)
    return replace_table(profile, target_table, fmt, allow_empty).rows_written


def save_result(df: DataFrame, target_table: str, mode: str = "overwrite", fmt: str = "parquet") -> int:
    """Save a silver or gold result under a save mode; raises on any failure."""
    return save_table(df, target_table, mode, fmt, allow_empty=True).rows_written


# ----------------------------------------------------------------------------------------------
# Full refresh
# ----------------------------------------------------------------------------------------------

STAGES = [
    ("bronze_documents", "bronze", ()),
    ("bronze_medical_claims", "bronze", ()),
    ("bronze_rx_claims", "bronze", ()),
    ("silver_medications", "silver", ("bronze_documents",)),
    ("silver_problems", "silver", ("bronze_documents",)),
    ("gold_patient_master", "gold", ("bronze_medical_claims", "bronze_rx_claims", "silver_medications", "silver_problems")),
]


@dataclass
class TableReport:
    table_name: str
    stage: str
    status: str
    row_count: int | None = None
    error: str | None = None


class RefreshInterrupted(RuntimeError):
    """Raised by a refresh asked to stop after a given table (used to rehearse restarts)."""


@dataclass
class StageLedger:
    """Durable record of tables a refresh has completed, one small JSON file per table.

    Kept in a shared folder, so a restarted refresh (on any machine) skips
    tables that are already complete.  A table is recorded only after its
    atomic replacement succeeded, so a stop during a write simply redoes it.
    """

    spark: SparkSession
    folder: str
    run_key: str
    _cache: dict = field(default_factory=dict)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{self.run_key}/{table}.json"

    def read(self, table: str) -> dict | None:
        from carelake.sources.tables import _hadoop_fs

        fs, path = _hadoop_fs(self.spark, self._path(table))
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def record(self, table: str, info: dict) -> None:
        from carelake.sources.tables import _hadoop_fs

        fs, path = _hadoop_fs(self.spark, self._path(table) + ".tmp")
        out = fs.create(path, True)
        try:
            out.write(bytearray(json.dumps(info).encode("utf-8")))
        finally:
            out.close()
        final_fs, final_path = _hadoop_fs(self.spark, self._path(table))
        if final_fs.exists(final_path):
            final_fs.delete(final_path, False)
        fs.rename(path, final_path)


def refresh_all(
    spark: SparkSession,
    documents: DataFrame,
    medical: DataFrame,
    rx: DataFrame,
    names: TableNames = TableNames(),
    stop_on_error: bool = False,
    fmt: str = "parquet",
    ledger: StageLedger | None = None,
    interrupt_after: str | None = None,
) -> list[TableReport]:
    """Rebuild the six tables in dependency order and report each one.

    status is 'success', 'failed', 'skipped' (a table it depends on failed, or
    any earlier table failed under ``stop_on_error``) or, with a ``ledger``
    from an interrupted run, 'reused' for tables completed before the stop.
    ``interrupt_after`` stops the run once the named table's level is built.
    Erased patients are left out.
    """
    documents, medical, rx = inputs_without_erased(documents, medical, rx, names.erased_patients)
    table_of = {
        "bronze_documents": names.bronze_documents,
        "bronze_medical_claims": names.bronze_medical_claims,
        "bronze_rx_claims": names.bronze_rx_claims,
        "silver_medications": names.silver_medications,
        "silver_problems": names.silver_problems,
        "gold_patient_master": names.gold_patient_master,
    }
    builders = {
        "bronze_documents": lambda: ingest_documents(documents, names.bronze_documents, fmt).row_count,
        "bronze_medical_claims": lambda: ingest_claims(
            medical, MEDICAL, names.bronze_medical_claims, names.quarantine_medical_claims, fmt
        ).row_count,
        "bronze_rx_claims": lambda: ingest_claims(
            rx, RX, names.bronze_rx_claims, names.quarantine_rx_claims, fmt
        ).row_count,
        "silver_medications": lambda: publish_medications(
            spark, names.bronze_documents, names.silver_medications, fmt=fmt
        ),
        "silver_problems": lambda: publish_problems(spark, names.bronze_documents, names.silver_problems, fmt=fmt),
        "gold_patient_master": lambda: publish_profile(
            spark,
            names.bronze_medical_claims,
            names.bronze_rx_claims,
            names.silver_problems,
            names.silver_medications,
            names.gold_patient_master,
            fmt=fmt,
        ),
    }
    reports: dict[str, TableReport] = {}
    failed_any = False

    def build(key: str, stage: str) -> TableReport:
        done = ledger.read(key) if ledger else None
        if done is not None and done.get("table") == table_of[key]:
            return TableReport(key, stage, "reused", int(done["row_count"]))
        try:
            rows = builders[key]()
        except Exception as exc:  # reported as failed; dependants are skipped
            return TableReport(key, stage, "failed", None, f"{type(exc).__name__}: {exc}")
        if ledger:
            ledger.record(key, {"table": table_of[key], "row_count": int(rows)})
        return TableReport(key, stage, "success", int(rows))

    # Without stop-on-error, tables of one dependency level are built concurrently: Spark runs
    # jobs submitted from several threads side by side, filling cores that a single job leaves idle.
    # With stop-on-error the order of STAGES is kept, since it defines which tables come later.
    levels = [[s for s in STAGES if s[1] == stage] for stage in ("bronze", "silver", "gold")]
    waves = [[s] for s in STAGES] if stop_on_error else levels
    for wave in waves:
        runnable = []
        for key, stage, deps in wave:
            if stop_on_error and failed_any:
                reports[key] = TableReport(key, stage, "skipped")
            elif any(reports[d].status not in ("success", "reused") for d in deps):
                reports[key] = TableReport(key, stage, "skipped")
            else:
                runnable.append((key, stage))
        if len(runnable) > 1:
            with ThreadPoolExecutor(max_workers=len(runnable)) as pool:
                done = list(pool.map(lambda ks: build(*ks), runnable))
        else:
            done = [build(key, stage) for key, stage in runnable]
        for report in done:
            reports[report.table_name] = report
            failed_any = failed_any or report.status == "failed"
        if interrupt_after is not None and any(key == interrupt_after for key, _, _ in wave):
            raise RefreshInterrupted(f"stopped after {interrupt_after}")
    return [reports[k] for k, _, _ in STAGES]


def refresh_from_files(
    spark: SparkSession,
    documents_path: str,
    medical_path: str,
    rx_path: str,
    names: TableNames = TableNames(),
    stop_on_error: bool = False,
    fmt: str = "parquet",
) -> list[TableReport]:
    """Rebuild the six tables from landed XML and claim CSV files, and list the XML files that are bad.

    Each path is a file, folder or glob.  Rejected claim rows and bad documents
    go to the quarantine tables with a reason.
    """
    files = read_document_files(spark, documents_path, empty_files=False)
    medical, rx = read_claims_csv(spark, medical_path, MEDICAL), read_claims_csv(spark, rx_path, RX)
    listed = without_erased(read_document_files(spark, documents_path), patient_id_from_path("path"), names.erased_patients)
    quarantine_documents(listed, names.quarantine_documents, fmt)
    return refresh_all(spark, files, medical, rx, names, stop_on_error, fmt)


def report_frame(spark: SparkSession, reports: list) -> DataFrame:
    """A small DataFrame of job outcomes (one row per table or load)."""
    rows = [asdict(r) for r in reports]
    for r in rows:
        r.pop("error", None)
    if rows and "load" in rows[0]:
        return spark.createDataFrame(rows, "load string, status string, row_count bigint, quarantined bigint")
    return spark.createDataFrame(rows, "table_name string, stage string, status string, row_count bigint")
