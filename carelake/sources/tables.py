"""Catalog tables: save modes, atomic replacement and the empty-result gate.

Plain Parquet has no transactions, so a table is replaced by writing the new
rows to a fresh version folder and only then pointing the catalog table at it
(``ALTER TABLE ... SET LOCATION``, a single metadata update).  Readers see the
old table or the new one, never a half-written folder, and a job that dies
mid-write leaves the table untouched.  Rows are counted while they are written
(``DataFrame.observe``), so no result is computed twice to be counted.

Old version folders are not deleted here: the job did not create them in this
run, and removing data is left to the table owner's retention policy.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")


class EmptyResultError(RuntimeError):
    """A job produced no rows and empty output was not allowed; the table was left as it was."""


class TableExistsError(RuntimeError):
    """Save mode ``errorifexists`` met an existing table; the table was left as it was."""


@dataclass(frozen=True)
class SaveResult:
    table: str
    mode: str
    rows_written: int
    location: str | None


def quote_name(name: str) -> str:
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


def table_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.sql.warehouse.dir")
    return (root[:-1] if root.endswith("/") else root) + "/carelake_tables"


def new_version_location(spark: SparkSession, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{table_root(spark)}/{name.replace('`', '')}/v_{stamp}_{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _hadoop_fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def _make_dirs(spark: SparkSession, location: str) -> None:
    fs, path = _hadoop_fs(spark, location)
    fs.mkdirs(path)


def _remove_own_output(spark: SparkSession, location: str) -> None:
    """Delete a version folder this process wrote in this run and never published."""
    fs, path = _hadoop_fs(spark, location)
    if fs.exists(path):
        fs.delete(path, True)


def table_format(spark: SparkSession, name: str) -> str:
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    return next((r["data_type"].lower() for r in facts if r["col_name"] == "Provider"), "")


def point_table(spark: SparkSession, name: str, location: str, schema: StructType, fmt: str = "parquet") -> None:
    """Make ``name`` read ``location``: one metadata update when the table exists with the same columns and format.

    Otherwise a table with the new columns is made beside the old one first, and
    then takes its name, so a stop in between loses no rows.
    """
    if not table_exists(spark, name):
        spark.catalog.createTable(name, path=location, source=fmt, schema=schema)
        return
    columns = lambda s: [(f.name, f.dataType.simpleString()) for f in s.fields]
    if columns(spark.table(name).schema) == columns(schema) and table_format(spark, name) == fmt.lower():
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return
    successor = f"{name.replace('`', '')}_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(successor, path=location, source=fmt, schema=schema)
    spark.sql(f"DROP TABLE {quote_name(name)}")
    spark.sql(f"ALTER TABLE {quote_name(successor)} RENAME TO {quote_name(name)}")


def _count_observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def replace_table(
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    allow_empty: bool = False,
) -> SaveResult:
    """Atomically replace (or create) table ``name`` with the rows of ``df``.

    With ``allow_empty=False`` an empty result raises :class:`EmptyResultError`
    and the previous table stays as it was.
    """
    spark = df.sparkSession
    location = new_version_location(spark, name)
    counted, obs = _count_observed(df)
    counted.write.format(fmt).mode("errorifexists").save(location)
    rows = int(obs.get["rows"])
    if rows == 0 and not allow_empty:
        _remove_own_output(spark, location)
        raise EmptyResultError(f"refusing to publish an empty result to {name}")
    point_table(spark, name, location, df.schema, fmt)
    return SaveResult(name, "overwrite", rows, location)


def save_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    allow_empty: bool = False,
) -> SaveResult:
    """Save ``df`` as table ``name`` under a save mode.

    * ``overwrite``: the table afterwards holds exactly ``df`` (atomic replace);
    * ``append``: the old rows plus ``df`` (bag union, repeats kept);
    * ``ignore``: unchanged when the table exists, else ``df``;
    * ``errorifexists``: raises :class:`TableExistsError` when the table exists, else ``df``.

    A failed save always raises; it never reports success.
    """
    mode = mode.lower().replace("_", "")
    if mode in ("error", "default"):
        mode = "errorifexists"
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    spark = df.sparkSession
    exists = table_exists(spark, name)
    if mode == "overwrite" or not exists:
        if mode == "errorifexists" and exists:
            raise TableExistsError(name)
        result = replace_table(df, name, fmt, allow_empty)
        return SaveResult(name, mode, result.rows_written, result.location)
    if mode == "ignore":
        return SaveResult(name, mode, 0, None)
    if mode == "errorifexists":
        raise TableExistsError(f"table {name} already exists")
    counted, obs = _count_observed(df.select(*spark.table(name).columns))
    counted.write.format(fmt).mode("append").saveAsTable(name)
    rows = int(obs.get["rows"])
    spark.catalog.refreshTable(name)
    if rows == 0 and not allow_empty:
        raise EmptyResultError(f"appended no rows to {name}")
    return SaveResult(name, mode, rows, None)


@dataclass(frozen=True)
class SplitTarget:
    """One table fed by the rows of a split write whose split column equals ``value``."""

    value: str
    table: str
    columns: list[str]
    must_not_be_empty: bool = True


def replace_tables_split(
    df: DataFrame,
    split_column: str,
    targets: list[SplitTarget],
    fmt: str = "parquet",
) -> dict[str, int]:
    """Write several tables from one pass over ``df``.

    Rows are written once, partitioned by ``split_column``; each target table
    is then pointed at its own partition folder.  Used to publish validated
    rows and their quarantine in a single scan of the input.  Returns the rows
    written per table.  If a target that must not be empty got no rows, no
    table is changed and :class:`EmptyResultError` is raised.
    """
    spark = df.sparkSession
    location = new_version_location(spark, "_split_" + "_".join(t.table for t in targets))
    obs = Observation()
    counted = df.observe(
        obs,
        *[F.count_if(F.col(split_column) == F.lit(t.value)).alias(f"n{i}") for i, t in enumerate(targets)],
    )
    counted.write.format(fmt).partitionBy(split_column).mode("errorifexists").save(location)
    counts = {t.table: int(obs.get[f"n{i}"]) for i, t in enumerate(targets)}
    empty = [t.table for t in targets if t.must_not_be_empty and counts[t.table] == 0]
    if empty:
        _remove_own_output(spark, location)
        raise EmptyResultError(f"refusing to publish empty tables {empty}")
    for t in targets:
        part = f"{location}/{split_column}={t.value}"
        _make_dirs(spark, part)
        schema = StructType([df.schema[c] for c in t.columns])
        point_table(spark, t.table, part, schema, fmt)
    return counts
