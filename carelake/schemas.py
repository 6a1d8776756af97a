"""Input and output schemas.

Every schema is declared: codes and ids are text (leading zeros survive),
money is decimal(18,2), and the document read schema keeps only the XML paths
the extractions use.  Repeated XML elements are declared as arrays so that a
document with one section, one entry or one translation reads the same way as
one with many.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Attributes of a coded concept element (code, codeSystem, codeSystemName, displayName);
# XML attributes carry a leading underscore.
_CONCEPT = "STRUCT<_code: STRING, _codeSystem: STRING, _codeSystemName: STRING, _displayName: STRING>"

# Read schema of one ClinicalDocument: only the paths the section extractions touch.
DOCUMENT_XML_SCHEMA = f"""
effectiveTime STRUCT<_value: STRING>,
component STRUCT<structuredBody: STRUCT<component: ARRAY<STRUCT<section: STRUCT<
  title: STRING,
  entry: ARRAY<STRUCT<
    observation: ARRAY<STRUCT<code: STRUCT<_code: STRING>, value: ARRAY<STRUCT<_value: STRING, _unit: STRING>>>>,
    substanceAdministration: STRUCT<statusCode: STRUCT<_code: STRING>, consumable: STRUCT<manufacturedProduct: STRUCT<
      manufacturedMaterial: STRUCT<code: {_CONCEPT}>>>>,
    act: STRUCT<statusCode: STRUCT<_code: STRING>, entryRelationship: ARRAY<STRUCT<observation: ARRAY<STRUCT<
      text: STRUCT<reference: STRUCT<_value: STRING>>,
      value: ARRAY<STRUCT<translation: ARRAY<{_CONCEPT}>>>>>>>>>>>>>>>,
_corrupt_record STRING
"""

# Options for from_xml: keep text exactly (titles with trailing spaces stay distinct),
# give element text its own field so a `value` attribute cannot collide with it, and
# read prefixed elements like plain ones.
DOCUMENT_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "valueTag": "_text",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}

RAW_DOCUMENT_FILES = StructType(
    [
        StructField("path", StringType(), False),
        StructField("content", StringType(), False),
        StructField("modified_at", TimestampType(), False),
    ]
)

MEDICAL_CSV_COLUMNS = [
    "MemberID", "ClaimID", "ClaimLine", "FromDate", "ToDate", "DiagCode", "ProcCode",
    "ProviderID", "Allowed", "Paid",
]
RX_CSV_COLUMNS = [
    "MemberID", "ClaimID", "FromDate", "NDC", "DrugName", "Quantity", "DaysSupply",
    "PharmacyID", "Allowed", "Paid",
]
FILE_COLUMNS = ["source_file", "received_at"]

RX_HISTORY_ITEM = StructType(
    [
        StructField("rx_claim_id", StringType()),
        StructField("prescription_date", DateType()),
        StructField("national_drug_code", StringType()),
        StructField("rx_paid_amount", MONEY),
    ]
)

PROFILE = StructType(
    [
        StructField("patient_id", StringType()),
        StructField("total_medical_claims_count", LongType()),
        StructField("total_medical_allowed", MONEY_TOTAL),
        StructField("total_medical_paid", MONEY_TOTAL),
        StructField("total_rx_claims_count", LongType()),
        StructField("total_rx_allowed", MONEY_TOTAL),
        StructField("total_rx_paid", MONEY_TOTAL),
        StructField("rx_claims_history", ArrayType(RX_HISTORY_ITEM)),
        StructField("active_problems", ArrayType(StructType([StructField("problem_name", StringType())]))),
        StructField("active_medications", ArrayType(StructType([StructField("medication_name", StringType())]))),
    ]
)

MEDICATION_COLUMNS = ["patient_id", "id", "code_system", "code_system_name", "medication_name"]
PROBLEM_COLUMNS = ["patient_id", "id", "code", "code_system", "code_system_name", "problem_name"]
