"""Clinical document flattening: sections -> medication and problem rows.

Input is bronze document rows (see :func:`carelake.sources.documents.parse_documents`):
``patient_id``, ``path``, ``parsed`` and ``sections``.  Sections are found by
exact title.  Each section is *projected* to just the fields the output needs;
per patient, sections with equal projections count once (so byte copies of a
file, or a section repeated across visits, collapse) while repeated entries
inside one section stay.  The deduplication is a hash aggregate on
``(patient_id, projection)``, so even a patient with a very large number of
files is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import size_or_zero

MEDICATIONS = "MEDICATIONS"
PROBLEMS = "PROBLEMS"


def _size0(c: Column) -> Column:
    return size_or_zero(c)


def document_sections(docs: DataFrame) -> DataFrame:
    """One row per section of a parsed document: patient_id, path, title, entry."""
    return (
        docs.where(F.col("parsed"))
        .select("patient_id", "path", F.explode("sections").alias("section"))
        .select("patient_id", "path", F.col("section.title").alias("title"), F.col("section.entry").alias("entry"))
    )


def sections_titled(docs: DataFrame, title: str) -> DataFrame:
    """Sections whose title is exactly ``title`` (case and white space matter)."""
    return document_sections(docs).where(F.col("title") == F.lit(title))


def medication_projection(entry: Column) -> Column:
    """A section's ordered list of medication concepts (code, system, system name, display name)."""
    return F.transform(
        entry,
        lambda e: F.struct(
            e.substanceAdministration.consumable.manufacturedProduct.manufacturedMaterial.code._code.alias("id"),
            e.substanceAdministration.consumable.manufacturedProduct.manufacturedMaterial.code._codeSystem.alias(
                "code_system"
            ),
            e.substanceAdministration.consumable.manufacturedProduct.manufacturedMaterial.code._codeSystemName.alias(
                "code_system_name"
            ),
            e.substanceAdministration.consumable.manufacturedProduct.manufacturedMaterial.code._displayName.alias(
                "medication_name"
            ),
        ),
    )


def _translations(observation: Column) -> Column:
    """The translations of all of an observation's values; NULL when there are none."""
    found = F.flatten(F.filter(F.transform(observation.value, lambda v: v.translation), lambda t: t.isNotNull()))
    return F.when(F.size(found) > 0, found)


def problem_projection(entry: Column) -> Column:
    """A section's ordered entries, each with its observations (reference + ordered translations)."""
    return F.transform(
        entry,
        lambda e: F.struct(
            F.transform(
                # a relationship without an observation still gives one, with nothing known of it
                F.flatten(F.transform(e.act.entryRelationship, lambda r: F.coalesce(r.observation, F.array(F.lit(None))))),
                lambda o: F.struct(
                    o.text.reference._value.alias("id"),
                    F.transform(
                        _translations(o),
                        lambda t: F.struct(
                            t._code.alias("code"),
                            t._codeSystem.alias("code_system"),
                            t._codeSystemName.alias("code_system_name"),
                            t._displayName.alias("problem_name"),
                        ),
                    ).alias("translations"),
                ),
            ).alias("observations")
        ),
    )


PROJECTIONS = {MEDICATIONS: medication_projection, PROBLEMS: problem_projection}


def projected_sections(docs: DataFrame, kind: str, title: str | None = None) -> DataFrame:
    """patient_id, projection of every section of ``kind`` (copies included)."""
    return sections_titled(docs, title or kind).select(
        "patient_id", PROJECTIONS[kind](F.col("entry")).alias("projection")
    )


def distinct_sections(docs: DataFrame, kind: str, title: str | None = None) -> DataFrame:
    """Per patient, each distinct section projection once."""
    return projected_sections(docs, kind, title).distinct()


def extract_medications(docs: DataFrame, title: str = MEDICATIONS) -> DataFrame:
    """One row per named medication entry of each patient's distinct medication sections."""
    return (
        distinct_sections(docs, MEDICATIONS, title)
        .select("patient_id", F.inline("projection"))
        .where(F.col("medication_name").isNotNull())
        .select("patient_id", "id", "code_system", "code_system_name", "medication_name")
    )


def extract_problems(docs: DataFrame, title: str = PROBLEMS) -> DataFrame:
    """One row per problem observation and translation of each patient's distinct problem sections.

    An observation without translation gives one row with NULL code fields; an
    entry without observations gives one row where only patient_id is set.
    Codes come from the translations only.
    """
    return (
        distinct_sections(docs, PROBLEMS, title)
        .select("patient_id", F.explode("projection").alias("e"))
        .select("patient_id", F.explode_outer("e.observations").alias("o"))
        .select("patient_id", F.col("o.id").alias("id"), F.explode_outer("o.translations").alias("t"))
        .select(
            "patient_id",
            "id",
            F.col("t.code").alias("code"),
            F.col("t.code_system").alias("code_system"),
            F.col("t.code_system_name").alias("code_system_name"),
            F.col("t.problem_name").alias("problem_name"),
        )
    )


def section_inventory(docs: DataFrame, extracted_titles: tuple[str, ...] = (MEDICATIONS, PROBLEMS)) -> DataFrame:
    """Per exact section title: sections, documents holding one, entry elements, and whether it is extracted."""
    return (
        document_sections(docs)
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("sections"),
            F.count_distinct("path").alias("documents"),
            F.sum(_size0(F.col("entry"))).cast("bigint").alias("entries"),
        )
        .withColumn("extracted", F.coalesce(F.col("title").isin(*extracted_titles), F.lit(False)))
    )


def collapsed_sections(docs: DataFrame) -> DataFrame:
    """Per (patient, kind): sections and entries before and after equal sections are merged."""
    medications, problems = F.col("title") == MEDICATIONS, F.col("title") == PROBLEMS
    return (
        document_sections(docs)
        .where(medications | problems)
        .select(
            "patient_id",
            F.col("title").alias("kind"),
            F.when(medications, medication_projection(F.col("entry"))).alias("m"),
            F.when(problems, problem_projection(F.col("entry"))).alias("p"),
        )
        .groupBy("patient_id", "kind", "m", "p")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("n_entries", (_size0(F.col("m")) + _size0(F.col("p"))).cast("bigint"))
        .groupBy("patient_id", "kind")
        .agg(
            F.sum("copies").cast("bigint").alias("sections"),
            F.count(F.lit(1)).alias("distinct_sections"),
            F.sum(F.col("copies") * F.col("n_entries")).cast("bigint").alias("entries_before"),
            F.sum("n_entries").cast("bigint").alias("entries_after"),
        )
    )


def entry_shape_report(docs: DataFrame, title: str = PROBLEMS) -> DataFrame:
    """Problem entries by number of observations, and observations by number of translations."""
    relationships = _or_empty(F.col("e.act.entryRelationship"))
    observations = F.flatten(F.transform(relationships, lambda r: _or_empty(r.observation)))
    item = lambda level, n: F.struct(F.lit(level).alias("level"), n.alias("n"))
    items = F.concat(
        F.array(item("relationships_per_entry", F.size(relationships))),
        F.transform(observations, lambda o: item("translations_per_observation", _size0(_translations(o)))),
    )
    return (
        sections_titled(docs, title)
        .select(F.explode("entry").alias("e"))
        .select(F.inline(items))
        .groupBy("level", "n")
        .agg(F.count(F.lit(1)).alias("items"))
        .select("level", F.col("n").cast("int").alias("n"), "items")
    )


def _or_empty(c: Column) -> Column:
    return F.coalesce(c, F.array())


def _problem_names(projection: Column) -> Column:
    """Problem names of a problems-section projection, one per row :func:`extract_problems` would emit."""
    none = F.array(F.lit(None).cast("string"))
    return F.flatten(
        F.transform(
            _or_empty(projection),
            lambda e: F.when(size_or_zero(e.observations) == 0, none).otherwise(
                F.flatten(
                    F.transform(
                        e.observations,
                        lambda o: F.when(size_or_zero(o.translations) == 0, none).otherwise(
                            F.transform(o.translations, lambda t: t.problem_name)
                        ),
                    )
                )
            ),
        )
    )


def clinical_lists(docs: DataFrame, medications_title: str = MEDICATIONS, problems_title: str = PROBLEMS) -> DataFrame:
    """Per patient, the sorted problem and medication name lists, from one pass over the documents.

    Columns ``patient_id, active_problems, active_medications``; a list is
    NULL when the patient has no rows of that kind.  Both lists come from a
    single deduplication and a single aggregation, so each document is parsed
    once.  The lists hold exactly one element per row of
    :func:`extract_problems` and :func:`extract_medications`.
    """
    sections = document_sections(docs).where(F.col("title").isin(medications_title, problems_title))
    both = sections.select(
        "patient_id",
        F.when(F.col("title") == medications_title, medication_projection(F.col("entry"))).alias("m"),
        F.when(F.col("title") == problems_title, problem_projection(F.col("entry"))).alias("p"),
    ).distinct()
    medication_names = F.filter(F.transform(_or_empty(F.col("m")), lambda x: x.medication_name), lambda n: n.isNotNull())
    items = F.concat(
        F.transform(medication_names, lambda n: F.struct(F.lit("m").alias("kind"), n.alias("name"))),
        F.transform(_problem_names(F.col("p")), lambda n: F.struct(F.lit("p").alias("kind"), n.alias("name"))),
    )
    lists = (
        both.select("patient_id", F.explode(items).alias("item"))
        .groupBy("patient_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("item.kind") == "p", F.struct(F.col("item.name").alias("problem_name"))))).alias(
                "active_problems"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("item.kind") == "m", F.struct(F.col("item.name").alias("medication_name"))))
            ).alias("active_medications"),
        )
    )
    return lists.select(
        "patient_id",
        F.when(F.size("active_problems") > 0, F.col("active_problems")).alias("active_problems"),
        F.when(F.size("active_medications") > 0, F.col("active_medications")).alias("active_medications"),
    )


def extract_clinical(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(problems, medications) rows of the same documents."""
    return extract_problems(docs), extract_medications(docs)


def extract_observations(docs: DataFrame) -> DataFrame:
    """Each distinct observation that stands directly under a section's entry, whatever the section's title.

    Allergies and vital signs are recorded this way.  An observation with
    several values gives one row each; one without gives a row with NULL value and unit.
    """
    return (
        docs.where("parsed")
        .select("patient_id", "document_date", F.explode("sections").alias("s"))
        .select("patient_id", "document_date", F.col("s.title").alias("section_title"), F.explode("s.entry").alias("e"))
        .select("patient_id", "document_date", "section_title", F.explode("e.observation").alias("o"))
        .select("patient_id", "document_date", "section_title", F.col("o.code._code").alias("code"), F.explode_outer("o.value").alias("v"))
        .select("patient_id", "document_date", "section_title", "code", F.col("v._value").alias("value"), F.col("v._unit").alias("unit"))
        .distinct()
    )


def current_clinical_lists(docs: DataFrame) -> DataFrame:
    """Per patient, the distinct problems and medications marked active in the documents of the latest date."""

    def names(title: str, status, of) -> Column:
        entries = F.flatten(F.transform(F.filter("sections", lambda s: s.title == title), lambda s: _or_empty(s.entry)))
        active = F.filter(entries, lambda e: status(e) == "active")
        return F.array_compact(_or_empty(of(active))).cast("array<string>")

    def together(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column)))).alias(column)

    problems = names(PROBLEMS, lambda e: e.act.statusCode._code, lambda entries: _problem_names(problem_projection(entries)))
    medications = names(
        MEDICATIONS,
        lambda e: e.substanceAdministration.statusCode._code,
        lambda entries: F.transform(medication_projection(entries), lambda m: m.medication_name),
    )
    dated = docs.where("parsed AND document_date IS NOT NULL").select(
        "patient_id", "document_date", problems.alias("active_problems"), medications.alias("active_medications")
    )
    by_day = dated.groupBy("patient_id", "document_date").agg(together("active_problems"), together("active_medications"))
    latest = F.max_by(F.struct("active_problems", "active_medications"), "document_date").alias("lists")
    return by_day.groupBy("patient_id").agg(F.max("document_date").alias("as_of"), latest).select("patient_id", "as_of", "lists.*")
