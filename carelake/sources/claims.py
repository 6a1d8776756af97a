"""Claim extracts: CSV reading by header name, validation and typing.

Medical and pharmacy claim files are CSV with a header.  Columns are bound by
header *name* (never by position) and read as text; typing happens here, with
strict rules, so that an amount such as ``$88.10`` or ``1,204.50`` is set
aside with a reason instead of being silently dropped from a total.

``source_file`` and ``received_at`` come from the file's metadata, so a batch
of files is one distributed scan.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.functions.parsing import parse_amount, parse_iso_date
from carelake.schemas import FILE_COLUMNS, MEDICAL_CSV_COLUMNS, RX_CSV_COLUMNS

MEDICAL = "medical"
RX = "rx"

CSV_COLUMNS = {MEDICAL: MEDICAL_CSV_COLUMNS, RX: RX_CSV_COLUMNS}
#: Columns that every claim file must have: without them a claim has no identity, day or amount.
REQUIRED_COLUMNS = {
    MEDICAL: ["MemberID", "ClaimID", "ClaimLine", "FromDate", "ProviderID", "Allowed", "Paid"],
    RX: ["MemberID", "ClaimID", "FromDate", "NDC", "Allowed", "Paid"],
}
#: Holds the text of a CSV row whose number of fields differs from the header's.
MALFORMED = "malformed_row"


def _file_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per distinct header line, with the files that start with it."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place")
    )
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return first.groupBy(F.regexp_replace("header", "^\ufeff|\r$", "").alias("header")).agg(
        F.collect_list("file").alias("files")
    )


def read_claims_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read claim CSV files (a file, folder or glob) as text columns bound by header name.

    Files may differ in the order and number of their columns: every column of
    any file is kept, and is NULL for files without it.  A row with too few or
    too many fields keeps its text in ``malformed_row``, which sends it to
    quarantine.  Quoted fields may hold line breaks, so each file is read by
    one task.  An empty field is NULL.
    """
    layouts = _file_headers(spark, path).collect()  # a few layouts; their files are those Spark lists anyway
    if not layouts:
        raise ValueError(f"{path}: no CSV file with a header")
    loaded = None
    for layout in layouts:
        names = next(csv.reader([layout["header"]]))
        missing = [c for c in REQUIRED_COLUMNS[kind] if c not in names]
        if missing or len({n.lower() for n in names}) < len(names):
            raise ValueError(f"{layout['files'][0]}: CSV header lacks columns {missing} or repeats one: {names}")
        schema = StructType([StructField(n, StringType()) for n in [*names, MALFORMED]])
        rows = (
            spark.read.schema(schema)
            .options(header=True, enforceSchema=False, multiLine=True, escape='"', mode="PERMISSIVE")
            .option("columnNameOfCorruptRecord", MALFORMED)
            .csv(path)
        )
        if len(layouts) > 1:
            rows = rows.where(F.col("_metadata.file_path").isin(layout["files"]))
        rows = rows.select(
            "*",
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
        loaded = rows if loaded is None else loaded.unionByName(rows, allowMissingColumns=True)
    absent = [F.lit(None).cast("string").alias(c) for c in CSV_COLUMNS[kind] if c not in loaded.columns]
    return loaded.select("*", *absent)


def further_columns(raw: DataFrame, kind: str) -> list[str]:
    """Columns that a file brought beside the known ones; they stay text."""
    return [c for c in raw.columns if c not in (*CSV_COLUMNS[kind], *FILE_COLUMNS, MALFORMED)]


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """Comma-separated names of the failed checks, NULL when every check passes."""
    joined = F.concat_ws(",", *[F.when(~ok, F.lit(name)) for ok, name in checks])
    return F.when(joined != "", joined)


def typed_fields(kind: str) -> list[str]:
    """Fields that bronze types: the amounts, and the fill date of pharmacy claims."""
    return ["FromDate", "Allowed", "Paid"] if kind == RX else ["Allowed", "Paid"]


def typed_columns(kind: str) -> list[Column]:
    """Bronze column list: text columns as given, FromDate a date for pharmacy claims, money decimal(18,2)."""
    cols = []
    for c in CSV_COLUMNS[kind]:
        if c in ("Allowed", "Paid"):
            cols.append(parse_amount(c).alias(c))
        elif kind == RX and c == "FromDate":
            cols.append(parse_iso_date(c).alias(c))
        else:
            cols.append(F.col(c))
    return cols + [F.col(c) for c in FILE_COLUMNS]


def bronze_columns(kind: str) -> list[str]:
    return CSV_COLUMNS[kind] + FILE_COLUMNS


def quarantine_columns(kind: str) -> list[str]:
    """Quarantine keeps the raw row as text; fields bronze would type keep their text as ``<name>_text``."""
    typed = typed_fields(kind)
    return [c + "_text" if c in typed else c for c in CSV_COLUMNS[kind]] + FILE_COLUMNS + ["reason"]


def with_validation(raw: DataFrame, kind: str) -> DataFrame:
    """Every raw row once, ready for a single-pass split into bronze and quarantine.

    Columns: the bronze columns (typed) and any further ones of the input,
    ``<name>_text`` with the text of every typed field (rejected rows only),
    ``reason`` (NULL when the row passes) and ``status`` ('ok' or 'rejected').
    Each field is parsed once; a field fails when its text is present but its
    parsed value is not.
    """
    typed_names = typed_fields(kind)
    texts = [F.col(c).alias(c + "_text") for c in typed_names]
    malformed = [MALFORMED] if MALFORMED in raw.columns else []
    parsed = raw.select(*typed_columns(kind), *further_columns(raw, kind), *malformed, *texts)
    checks = [(~(F.col(c + "_text").isNotNull() & F.col(c).isNull()), CHECK_NAMES[c]) for c in typed_names]
    checks += [(F.col(c).isNull(), c) for c in malformed]
    rejected = F.col("reason").isNotNull()
    return (
        parsed.withColumn("reason", _reason(checks))
        .withColumns({c + "_text": F.when(rejected, F.col(c + "_text")) for c in typed_names})
        .withColumn("status", F.when(rejected, F.lit("rejected")).otherwise(F.lit("ok")))
    )


CHECK_NAMES = {"Allowed": "bad_allowed", "Paid": "bad_paid", "FromDate": "bad_from_date"}


def bronze_claims(raw: DataFrame, kind: str) -> DataFrame:
    """Validated, typed claim rows: one per raw row whose amounts (and rx fill date) parse."""
    return with_validation(raw, kind).where(F.col("status") == "ok").select(*bronze_columns(kind), *further_columns(raw, kind))


def rejected_claims(raw: DataFrame, kind: str) -> DataFrame:
    """Raw rows failing validation, as text, with the comma-separated failed checks in ``reason``."""
    return with_validation(raw, kind).where(F.col("status") == "rejected").select(
        *quarantine_columns(kind), *[c for c in raw.columns if c in (*further_columns(raw, kind), MALFORMED)]
    )


# Expected-result SQL (DuckDB dialect, over views named after the raw tables) stating what the
# bronze loads return; tests compare the Spark jobs with it.
AMOUNT_OK_SQL = r"regexp_full_match({c}, '-?[0-9]+(\.[0-9]{{1,2}})?')"
DATE_OK_SQL = r"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"

BRONZE_MEDICAL_CLAIMS_SQL = f"""
SELECT MemberID, ClaimID, ClaimLine, FromDate, ToDate, DiagCode, ProcCode, ProviderID,
       TRY_CAST(Allowed AS DECIMAL(18,2)) AS Allowed, TRY_CAST(Paid AS DECIMAL(18,2)) AS Paid,
       source_file, received_at
FROM medical_claims
WHERE (Allowed IS NULL OR {AMOUNT_OK_SQL.format(c="Allowed")})
  AND (Paid IS NULL OR {AMOUNT_OK_SQL.format(c="Paid")})
"""

BRONZE_RX_CLAIMS_SQL = f"""
SELECT MemberID, ClaimID, CAST(try_strptime(FromDate, '%Y-%m-%d') AS DATE) AS FromDate, NDC, DrugName,
       Quantity, DaysSupply, PharmacyID,
       TRY_CAST(Allowed AS DECIMAL(18,2)) AS Allowed, TRY_CAST(Paid AS DECIMAL(18,2)) AS Paid,
       source_file, received_at
FROM rx_claims
WHERE (Allowed IS NULL OR {AMOUNT_OK_SQL.format(c="Allowed")})
  AND (Paid IS NULL OR {AMOUNT_OK_SQL.format(c="Paid")})
  AND (FromDate IS NULL OR {DATE_OK_SQL.format(c="FromDate")})
"""
