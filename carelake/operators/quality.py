"""Feed-quality reports over raw claim rows and landed files.

All of them are single aggregations (with map-side partial aggregation) over
the raw inputs, so a very busy member or a large number of copies never puts
all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.keys import file_name, file_stem, patient_id_from_path, stem_has_underscore
from carelake.functions.parsing import amount_is_valid, iso_date_is_valid
from carelake.functions.text import normal_key, row_digest

MEDICAL_RULES = ["null_member", "member_not_clean", "null_claim", "bad_allowed", "bad_paid", "exact_repeat"]
RX_RULES = ["null_member", "member_not_clean", "null_claim", "bad_allowed", "bad_paid", "bad_date", "exact_repeat"]


def exact_repeat_count(raw: DataFrame) -> DataFrame:
    """One row: rows beyond the first of every group of rows equal in all columns (NULLs equal)."""
    return (
        raw.groupBy(F.unhex(row_digest(raw.columns)).alias("digest"))
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("exact_repeat"))
    )


def _rule_checks() -> dict:
    member = F.col("MemberID")
    return {
        "null_member": member.isNull(),
        "member_not_clean": member.rlike(r"^\s|\s$") | (member != F.lower(member)),
        "null_claim": F.col("ClaimID").isNull(),
        "bad_allowed": ~amount_is_valid("Allowed"),
        "bad_paid": ~amount_is_valid("Paid"),
        "bad_date": ~iso_date_is_valid("FromDate"),
    }


def _validation_long(raw: DataFrame, source: str, rules: list[str]) -> DataFrame:
    """Rule failures of one source from a single pipeline.

    Rows are first collapsed to distinct rows (by a digest of all columns)
    with their multiplicity ``n``; every rule depends only on a row's values,
    so failures are ``sum(n)`` over failing distinct rows and repeats are
    ``sum(n - 1)``.  Rule flags are computed before the shuffle, which moves
    only the digest and the flags.
    """
    checks = _rule_checks()
    row_rules = [r for r in rules if r != "exact_repeat"]
    flagged = raw.select(
        row_digest(raw.columns).alias("digest"),
        *[F.coalesce(checks[r], F.lit(False)).cast("int").alias(r) for r in row_rules],
    )
    distinct_rows = flagged.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(r).alias(r) for r in row_rules]
    )
    counts = distinct_rows.agg(
        F.sum("n").alias("total"),
        F.sum(F.col("n") - 1).alias("exact_repeat"),
        *[F.sum(F.col(r) * F.col("n")).alias(r) for r in row_rules],
    )
    return counts.select(
        F.lit(source).alias("source"),
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).alias("failing")) for r in rules])
        ).alias("x"),
        F.coalesce(F.col("total"), F.lit(0)).alias("total"),
    ).select(
        "source",
        F.col("x.rule").alias("rule"),
        F.col("x.failing").cast("bigint").alias("failing"),
        F.col("total").cast("bigint").alias("total"),
    )


def claims_validation_report(raw_medical: DataFrame, raw_rx: DataFrame) -> DataFrame:
    """source, rule, failing rows, total rows, for every (source, rule) pair (0 when nothing fails)."""
    return _validation_long(raw_medical, "medical", MEDICAL_RULES).unionByName(
        _validation_long(raw_rx, "rx", RX_RULES)
    )


def _several_values(column: str) -> Column:
    """Whether a group has more than one value of a text column (NULL is one).

    The smallest and largest of two 64-bit hashes tell it in 32 bytes a group,
    where counting distinct values keeps each row's text, once for each column counted.
    """
    one, other = F.xxhash64(column), F.xxhash64(F.lit(1), column)
    return (F.min(one) != F.max(one)) | (F.min(other) != F.max(other))


def duplicate_claim_rows(raw_medical: DataFrame, raw_rx: DataFrame) -> DataFrame:
    """Per source: exact repeated rows, line keys re-sent in several files, and those whose Paid changed."""
    parts = []
    for source, raw, key in (("medical", raw_medical, ["ClaimID", "ClaimLine"]), ("rx", raw_rx, ["ClaimID"])):
        keyed = (
            raw.where(F.reduce(F.array(*[F.col(k).isNotNull() for k in key]), F.lit(True), lambda acc, x: acc & x))
            .groupBy(*key)
            .agg(
                _several_values("source_file").alias("resent"),
                _several_values("Paid").alias("changed_paid"),
            )
            .agg(
                F.count_if("resent").alias("resent_keys"),
                F.count_if(F.col("resent") & F.col("changed_paid")).alias("changed_paid_keys"),
            )
            .select(F.lit(source).alias("source"), F.lit(None).cast("bigint").alias("exact_repeat"), "resent_keys", "changed_paid_keys")
        )
        repeats = exact_repeat_count(raw).select(
            F.lit(source).alias("source"),
            "exact_repeat",
            F.lit(None).cast("bigint").alias("resent_keys"),
            F.lit(None).cast("bigint").alias("changed_paid_keys"),
        )
        parts += [keyed, repeats]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy("source").agg(
        F.coalesce(F.max("exact_repeat"), F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.coalesce(F.max("resent_keys"), F.lit(0)).cast("bigint").alias("resent_keys"),
        F.coalesce(F.max("changed_paid_keys"), F.lit(0)).cast("bigint").alias("changed_paid_keys"),
    )


def claim_id_reuse_across_members(raw_medical: DataFrame, raw_rx: DataFrame) -> DataFrame:
    """Claim ids carried by two or more distinct member keys, per source."""
    out = None
    for source, raw in (("medical", raw_medical), ("rx", raw_rx)):
        part = (
            raw.where(F.col("ClaimID").isNotNull())
            .groupBy("ClaimID")
            .agg(F.count_distinct("MemberID").alias("members"), F.count(F.lit(1)).alias("row_count"))
            .where(F.col("members") >= 2)
            .select(F.lit(source).alias("source"), "ClaimID", "members", "row_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


def member_id_near_matches(raw_medical: DataFrame, raw_rx: DataFrame, documents: DataFrame) -> DataFrame:
    """Keys equal after trimming and lower-casing but written differently, with their row counts.

    ``documents`` are bronze document rows (every file with a ClinicalDocument tag).
    """
    keys = (
        raw_medical.select(F.col("MemberID").alias("variant"))
        .unionByName(raw_rx.select(F.col("MemberID").alias("variant")))
        .unionByName(documents.select(F.col("patient_id").alias("variant")))
        .where(F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("normal_key", normal_key("variant"))
    )
    groups = (
        keys.groupBy("normal_key")
        .agg(F.collect_list(F.struct("variant", "row_count")).alias("variants"))
        .where(F.size("variants") >= 2)
    )
    return groups.select("normal_key", F.inline("variants")).select("normal_key", "variant", "row_count")


def duplicate_document_files(files: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with identical content.

    Files are grouped by a SHA-256 digest of the content (plus its length), so
    only 32-byte digests and paths are shuffled, not whole documents.
    """
    return (
        files.where(F.length("content") > 0)
        .select(
            "path",
            patient_id_from_path("path").alias("patient_id"),
            F.sha2(F.col("content"), 256).alias("digest"),
            F.length("content").cast("bigint").alias("content_chars"),
        )
        .groupBy("digest", "content_chars")
        .agg(
            F.min("path").alias("first_path"),
            F.count(F.lit(1)).alias("files"),
            F.count_distinct("patient_id").alias("patient_ids"),
        )
        .where(F.col("files") >= 2)
        .select("first_path", "files", "patient_ids", "content_chars")
    )


def document_patient_keys(files: DataFrame) -> DataFrame:
    """Each landed file's name, stem and derived patient key."""
    return files.select(
        "path",
        file_name("path").alias("file_name"),
        file_stem("path").alias("stem"),
        patient_id_from_path("path").alias("patient_id"),
        stem_has_underscore("path").alias("has_underscore"),
    )


# Expected-result SQL (DuckDB) for the quality reports, over the raw tables.
CLAIM_ID_REUSE_ACROSS_MEMBERS_SQL = """
SELECT source, ClaimID, members, row_count FROM (
  SELECT 'medical' AS source, ClaimID, COUNT(DISTINCT MemberID) AS members, COUNT(*) AS row_count
  FROM medical_claims WHERE ClaimID IS NOT NULL GROUP BY ClaimID
  UNION ALL
  SELECT 'rx', ClaimID, COUNT(DISTINCT MemberID), COUNT(*) FROM rx_claims WHERE ClaimID IS NOT NULL GROUP BY ClaimID
) WHERE members >= 2
"""

DUPLICATE_CLAIM_ROWS_SQL = """
WITH m AS (SELECT ClaimID, ClaimLine, COUNT(DISTINCT source_file) AS files,
                  COUNT(DISTINCT COALESCE(Paid, chr(0))) AS paid_values
           FROM medical_claims WHERE ClaimID IS NOT NULL AND ClaimLine IS NOT NULL GROUP BY ClaimID, ClaimLine),
     r AS (SELECT ClaimID, COUNT(DISTINCT source_file) AS files, COUNT(DISTINCT COALESCE(Paid, chr(0))) AS paid_values
           FROM rx_claims WHERE ClaimID IS NOT NULL GROUP BY ClaimID)
SELECT 'medical' AS source,
       (SELECT COUNT(*) FROM medical_claims) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM medical_claims)) AS exact_repeats,
       (SELECT COUNT(*) FROM m WHERE files > 1) AS resent_keys,
       (SELECT COUNT(*) FROM m WHERE files > 1 AND paid_values > 1) AS changed_paid_keys
UNION ALL
SELECT 'rx',
       (SELECT COUNT(*) FROM rx_claims) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rx_claims)),
       (SELECT COUNT(*) FROM r WHERE files > 1),
       (SELECT COUNT(*) FROM r WHERE files > 1 AND paid_values > 1)
"""

DOCUMENT_PATIENT_KEYS_SQL = r"""
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM ccd_files),
     s AS (SELECT path, file_name, regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM f)
SELECT path, file_name, stem, split_part(stem, '_', 1) AS patient_id, contains(stem, '_') AS has_underscore FROM s
"""

DUPLICATE_DOCUMENT_FILES_SQL = r"""
WITH k AS (SELECT path, content, split_part(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''), '_', 1) AS pid
           FROM ccd_files WHERE length(content) > 0)
SELECT MIN(path) AS first_path, COUNT(*) AS files, COUNT(DISTINCT pid) AS patient_ids, length(content) AS content_chars
FROM k GROUP BY content HAVING COUNT(*) >= 2
"""


def _validation_sql() -> str:
    from carelake.sources.claims import AMOUNT_OK_SQL, DATE_OK_SQL

    def block(source: str, table: str, date_rule: bool) -> str:
        rules = [
            ("null_member", "MemberID IS NULL"),
            ("member_not_clean", r"(regexp_matches(MemberID, '^\s|\s$') OR MemberID <> lower(MemberID))"),
            ("null_claim", "ClaimID IS NULL"),
            ("bad_allowed", f"(Allowed IS NOT NULL AND NOT {AMOUNT_OK_SQL.format(c='Allowed')})"),
            ("bad_paid", f"(Paid IS NOT NULL AND NOT {AMOUNT_OK_SQL.format(c='Paid')})"),
        ]
        if date_rule:
            rules.append(("bad_date", f"(FromDate IS NOT NULL AND NOT {DATE_OK_SQL.format(c='FromDate')})"))
        parts = [
            f"SELECT '{source}' AS source, '{name}' AS rule, COUNT(*) FILTER (WHERE COALESCE({cond}, false)) AS failing, "
            f"COUNT(*) AS total FROM {table}"
            for name, cond in rules
        ]
        parts.append(
            f"SELECT '{source}', 'exact_repeat', (SELECT COUNT(*) FROM {table}) - "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})), (SELECT COUNT(*) FROM {table})"
        )
        return "\nUNION ALL\n".join(parts)

    return block("medical", "medical_claims", False) + "\nUNION ALL\n" + block("rx", "rx_claims", True)


CLAIMS_VALIDATION_REPORT_SQL = _validation_sql()
