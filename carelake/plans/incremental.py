"""Incremental jobs: add only new files, and refresh the gold profile per arriving batch.

State lives in a folder on shared storage.  Every batch writes its own
``batch_id=<id>`` sub-folder with mode overwrite, so re-running a batch (after a
crash, or by mistake) rewrites the same rows instead of adding them twice, and
a small ledger file per batch records completion so a restarted run resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from carelake.operators.clinical import extract_medications, extract_problems
from carelake.operators.profile import PROFILE_COLUMNS, patient_profile
from carelake.plans.jobs import StageLedger
from carelake.sources.claims import MEDICAL, RX, bronze_claims
from carelake.sources.documents import has_document_tag, parse_documents
from carelake.sources.tables import _hadoop_fs, replace_table, save_table, table_exists


def _exists(spark: SparkSession, location: str) -> bool:
    fs, path = _hadoop_fs(spark, location)
    return fs.exists(path)


def ingest_new_documents(spark: SparkSession, files: DataFrame, table: str) -> int:
    """Append to the bronze document table the files whose path it does not hold yet; returns rows added.

    The table's own ``path`` column is the record of what was loaded, and an
    append commits atomically, so a stopped run is resumed by running again;
    with nothing new the table is left untouched.  Only new files are parsed.
    """
    if not table_exists(spark, table):
        return replace_table(parse_documents(files).dropDuplicates(["path"]), table, allow_empty=True).rows_written
    # paths alone are compared with the table, so the texts of known files are not shuffled
    new = files.where(has_document_tag("content")).select("path").join(spark.table(table).select("path"), "path", "left_anti")
    if new.isEmpty():
        return 0
    docs = parse_documents(files.join(new, "path", "left_semi")).dropDuplicates(["path"])
    return save_table(docs.select(*spark.table(table).columns), table, "append", allow_empty=True).rows_written


class ProfileUpserter:
    """Keeps the gold profile current as claim rows and files arrive in batches.

    Per batch: validated claim rows and parsed documents are stored in the
    batch's own folder; the patients the batch touches are recomputed from
    everything stored for them; their gold rows are replaced and all others
    kept.  The result after any sequence of batches equals a full rebuild.

    The gold table is replaced as a whole with each batch: readers see it before
    or after a batch, never half of one.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, gold_table: str = "gold_patient_master", key_buckets: int = 256
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.gold_table = gold_table
        self.key_buckets = key_buckets
        self.ledger = StageLedger(spark, self.state_dir + "/ledger", "batches")

    def _bucket(self, key: str):
        """Hash bucket of a patient key (NULL keys share the bucket of the empty text)."""
        return F.pmod(F.xxhash64(F.coalesce(F.col(key), F.lit(""))), F.lit(self.key_buckets)).cast("int")

    def _store(self, name: str, df: DataFrame, key: str, batch_id: str) -> None:
        """Write a batch's rows under ``batch_id=<id>`` (overwrite: replays are harmless).

        Each task writes one file in bucket order, so their number grows with the
        rows, not with the buckets, and readers skip pages of other buckets.
        """
        df.withColumn("key_bucket", self._bucket(key)).sortWithinPartitions("key_bucket").write.mode("overwrite").parquet(
            f"{self.state_dir}/{name}/batch_id={batch_id}"
        )

    def _stored(self, name: str, schema_from: DataFrame, buckets: list[int]) -> DataFrame:
        """Stored rows of the given key buckets only."""
        location = f"{self.state_dir}/{name}"
        if not _exists(self.spark, location):
            return schema_from.limit(0)
        schema = StructType(
            [*schema_from.schema.fields, StructField("key_bucket", IntegerType()), StructField("batch_id", StringType())]
        )
        rows = self.spark.read.schema(schema).parquet(location)
        if len(buckets) < self.key_buckets:
            rows = rows.where(F.col("key_bucket").isin(buckets))
        return rows.drop("batch_id", "key_bucket")

    def _merge_into_gold(self, fresh: DataFrame, keys: DataFrame, null_touched: bool) -> int:
        """Replace the rows of the touched patients, and keep all others; returns the rows the table then holds.

        One write of a few files: a batch of some thousand patients touches every
        part of the table anyway.  Replaying a batch gives the same rows.
        """
        merged = fresh
        if table_exists(self.spark, self.gold_table):
            old = self.spark.table(self.gold_table).select(*PROFILE_COLUMNS)
            kept = old.join(keys, "patient_id", "left_anti")
            if null_touched:
                kept = kept.where(F.col("patient_id").isNotNull())
            merged = kept.unionByName(fresh)
        return replace_table(merged.hint("rebalance"), self.gold_table, allow_empty=True).rows_written

    def apply(self, batch_id: str, medical: DataFrame, rx: DataFrame, files: DataFrame) -> str:
        """Apply one batch (raw medical rows, raw rx rows, landed files); 'applied' or 'already applied'."""
        if self.ledger.read(batch_id) is not None:
            return "already applied"
        med = bronze_claims(medical, MEDICAL)
        rxb = bronze_claims(rx, RX)
        docs = parse_documents(files).drop("content")
        self._store("medical", med, "MemberID", batch_id)
        self._store("rx", rxb, "MemberID", batch_id)
        self._store("documents", docs, "patient_id", batch_id)

        frames = {"medical": med, "rx": rxb, "documents": docs}

        def batch_rows(name: str):
            schema = StructType([*frames[name].schema.fields, StructField("key_bucket", IntegerType())])
            return self.spark.read.schema(schema).parquet(f"{self.state_dir}/{name}/batch_id={batch_id}")

        touched = (
            batch_rows("medical").select(F.col("MemberID").alias("patient_id"), "key_bucket")
            .unionByName(batch_rows("rx").select(F.col("MemberID").alias("patient_id"), "key_bucket"))
            .unionByName(batch_rows("documents").select("patient_id", "key_bucket"))
            .distinct()
        )
        # at most key_buckets small rows reach the driver
        found = touched.groupBy("key_bucket").agg(F.bool_or(F.col("patient_id").isNull()).alias("no_key")).collect()
        buckets, null_touched = [r.key_bucket for r in found], any(r.no_key for r in found)
        touched = touched.drop("key_bucket")
        stored_med = self._stored("medical", med, buckets)
        stored_rx = self._stored("rx", rxb, buckets)
        stored_docs = self._stored("documents", docs, buckets).dropDuplicates(["path"])
        keys = touched.where(F.col("patient_id").isNotNull())

        def only_touched(df: DataFrame, key: str) -> DataFrame:
            picked = df.join(keys.withColumnRenamed("patient_id", key), key, "left_semi")
            if null_touched:
                picked = picked.unionByName(df.where(F.col(key).isNull()))
            return picked

        docs_t = only_touched(stored_docs, "patient_id")
        fresh = patient_profile(
            only_touched(stored_med, "MemberID"),
            only_touched(stored_rx, "MemberID"),
            extract_problems(docs_t),
            extract_medications(docs_t),
        ).select(*PROFILE_COLUMNS)
        rows = self._merge_into_gold(fresh, keys, null_touched)
        self.ledger.record(batch_id, {"table": self.gold_table, "row_count": rows})
        return "applied"
