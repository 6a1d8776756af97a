"""Raw inputs and the derived bronze/silver frames, read from a data folder.

A data folder holds the three raw inputs as Parquet tables:
``ccd_files`` (path, content, modified_at: one row per landed XML file),
``medical_claims`` and ``rx_claims`` (CSV text columns plus source_file and
received_at).  The functions here derive bronze and silver frames lazily, so a
report reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.clinical import extract_medications, extract_problems
from carelake.sources.claims import MEDICAL, RX, bronze_claims
from carelake.functions.keys import patient_id_from_path
from carelake.sources.documents import has_document_tag, parse_documents

DOCUMENT_FILES = "ccd_files"
MEDICAL_CLAIMS = "medical_claims"
RX_CLAIMS = "rx_claims"


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, DOCUMENT_FILES)


def raw_medical(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, MEDICAL_CLAIMS)


def raw_rx(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, RX_CLAIMS)


def bronze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(document_files(spark, data_dir))


def document_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """path and patient_id of the bronze document rows, from the file names alone."""
    return document_files(spark, data_dir).where(has_document_tag("content")).select("path", patient_id_from_path("path").alias("patient_id"))


def bronze_medical(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_claims(raw_medical(spark, data_dir), MEDICAL)


def bronze_rx(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_claims(raw_rx(spark, data_dir), RX)


def medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_medications(bronze_documents(spark, data_dir))


def problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_problems(bronze_documents(spark, data_dir))
