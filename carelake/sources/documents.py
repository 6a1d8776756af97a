"""Clinical XML documents: landing files -> parsed document rows.

A landing folder is represented as a DataFrame of ``(path, content,
modified_at)``, one row per file.  :func:`read_document_files` builds it from
real files with a single distributed scan; a table with the same columns can be
used directly.  :func:`parse_documents` turns it into bronze document rows with
Spark's built-in XML parser and an explicit schema, so every file is handled by
the same plan no matter how many files there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.keys import patient_id_from_path
from carelake.schemas import DOCUMENT_XML_OPTIONS, DOCUMENT_XML_SCHEMA, RAW_DOCUMENT_FILES

# A ClinicalDocument start tag, with or without a namespace prefix.
DOCUMENT_START_TAG = r"<([A-Za-z_][A-Za-z0-9_.-]*:)?ClinicalDocument[\s/>]"


def read_document_files(
    spark: SparkSession, path_glob: str, partitions: int | None = None, empty_files: bool = True
) -> DataFrame:
    """One row per file under ``path_glob``: path, UTF-8 content, modification time and whether it was valid UTF-8.

    Raises ``FileNotFoundError`` when nothing matches, so a wrong landing path
    fails loudly instead of publishing an empty table.  Bytes that are not UTF-8
    become replacement characters, so one such file never stops a load.
    ``partitions`` redistributes the files, for a few large ones on many cores.
    Spark's scan skips empty files; ``empty_files`` adds them from a file
    listing, which only a report of bad files needs.
    """
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path_glob)
    except Exception as exc:  # Spark raises AnalysisException for a path that does not exist
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"no document file matches {path_glob}") from exc
        raise
    landed = files.select(
        F.url_decode(F.regexp_replace(F.col("path"), r"\+", "%2B")).alias("path"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
        F.col("modificationTime").alias("modified_at"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"),
    )
    empty = _empty_files(files) if empty_files else []
    if empty:
        landed = landed.unionByName(spark.createDataFrame(empty, RAW_DOCUMENT_FILES), allowMissingColumns=True)
    return landed.repartition(partitions) if partitions else landed


def _empty_files(files: DataFrame) -> list[tuple]:
    """Zero-byte files among those that Spark listed for ``files``: its scan skips them.

    Spark compares both sides, and only empty files are looked at one by one.
    """
    import datetime as dt

    spark = files.sparkSession
    jvm = spark.sparkContext._jvm
    names = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files._jdf.inputFiles())
    listed = DataFrame(spark._jsparkSession.createDataset(names, jvm.org.apache.spark.sql.Encoders.STRING()).toDF(), spark)
    # the two lists write a local path with one slash or with three
    key = lambda name: F.regexp_replace(name, "^file:/+", "file:/").alias("key")
    listed = listed.toDF("name").select("name", key("name"))
    out = []
    for row in listed.join(files.select(key("_metadata.file_path")), "key", "left_anti").collect():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.name))
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        when = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, tz=dt.timezone.utc)
        out.append((str(status.getPath()), "", when))
    return out


def has_document_tag(content: Column | str) -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return c.rlike(DOCUMENT_START_TAG)


# Start and end tags of the root element; an attribute value may hold ">".
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
ROOT_TAG = r"</?(?:[A-Za-z_][A-Za-z0-9_.-]*:)?ClinicalDocument(?=[\s/>])" + _ATTRIBUTES + ">"
# Comments, CDATA sections and processing instructions, whose text may look like a tag.
NO_TAG = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
# After the root's end only white space, comments and processing instructions may follow.
NOTHING_MORE = r"(?s)" + ROOT_TAG + r"(?:\s|<!--.*?-->|<\?.*?\?>)*+\z"


def _one_root(content: Column) -> Column:
    """Whether the text ends with its first root element; the XML parser reads no further than that."""
    found = F.regexp_extract_all(content, F.lit(f"(?s){NO_TAG}|{ROOT_TAG}"), F.lit(0))
    tags = F.filter(found, lambda t: ~t.startswith("<!") & ~t.startswith("<?"))
    step = lambda t: F.when(t.startswith("</"), -1).when(t.endswith("/>"), 0).otherwise(1)

    def follow(state: Column, tag: Column) -> Column:
        depth = state.depth + step(tag)
        return F.struct(depth.alias("depth"), (state.ends + (depth == 0).cast("int")).alias("ends"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("ends"))
    followed = F.aggregate(tags, start, follow, lambda s: (s.depth == 0) & (s.ends == 1)) & content.rlike(NOTHING_MORE)
    # nearly every document names its root twice and ends with its end tag, which plain searches tell much faster
    name = "ClinicalDocument"
    named = (F.octet_length(content) - F.octet_length(F.replace(content, F.lit(name), F.lit("")))) / len(name)
    plain = F.substring_index(content, "<", -1).rlike(f"^/([A-Za-z_][A-Za-z0-9_.-]*:)?{name}\\s*>\\s*\\z")
    open_root = ~F.regexp_extract(content, f"(?s){ROOT_TAG}", 0).endswith("/>")
    return F.when((named == 2) & plain & open_root, True).otherwise(followed)


def _parse(content: Column) -> Column:
    """A generator of the parsed document and ``one_root``.

    Its fields can be used many times, also in filters, without parsing again:
    Spark copies an expression into each place that uses it, but not a generator.
    """
    doc = F.from_xml(content, DOCUMENT_XML_SCHEMA, DOCUMENT_XML_OPTIONS)
    return F.inline(F.array(F.struct(doc.alias("doc"), _one_root(content).alias("one_root"))))


WELL_FORMED = "doc._corrupt_record IS NULL AND one_root"


def parse_documents(files: DataFrame) -> DataFrame:
    """Bronze document rows from ``(path, content, modified_at)`` rows.

    One row per file whose content holds a ClinicalDocument start tag (empty
    files and files with another root give no row).  ``parsed`` is false for
    content that is not well-formed XML; such rows keep their key and carry no
    sections.  ``sections`` is the list of ``structuredBody`` sections with
    the fields the extractions need, ``document_date`` the day of the document's
    own effectiveTime, and ``content`` the whole document.

    Each document is parsed once, whatever is done with the result.
    """
    stamp = F.col("doc.effectiveTime._value")
    day = F.when(F.col("parsed") & stamp.rlike("^[0-9]{8}"), F.try_to_date(F.substring(stamp, 1, 8), "yyyyMMdd"))
    return (
        files.where(has_document_tag("content"))
        .select("path", "modified_at", "content", _parse(F.col("content")))
        .withColumn("parsed", F.expr(WELL_FORMED))
        .select(
            "path",
            patient_id_from_path("path").alias("patient_id"),
            "parsed",
            "modified_at",
            F.length("content").alias("content_chars"),
            day.alias("document_date"),
            F.when(F.col("parsed"), F.col("doc.component.structuredBody.component.section")).alias("sections"),
            "content",
        )
    )


def bad_documents(files: DataFrame) -> DataFrame:
    """Files that do not become parsed document rows, with the reason.

    ``empty`` (no characters), ``wrong_root`` (no ClinicalDocument start tag)
    or ``malformed`` (the tag is there but the XML is not well-formed), tested
    in that order.  Files read from storage can also be ``not_utf8``: they are
    loaded with replacement characters.
    """
    reason = (
        F.when(F.length("content") == 0, F.lit("empty"))
        .when(~has_document_tag("content"), F.lit("wrong_root"))
        .when(~F.expr(WELL_FORMED), F.lit("malformed"))
    )
    utf8 = ["valid_utf8"] if "valid_utf8" in files.columns else []
    if utf8:
        reason = F.coalesce(reason, F.when(~F.col("valid_utf8"), F.lit("not_utf8")))
    return (
        files.select("path", "content", *utf8, _parse(F.col("content")))
        .select("path", patient_id_from_path("path").alias("patient_id"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
