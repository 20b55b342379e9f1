"""Schema and constants for application records."""

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Inventor and record field names, in dataset column order.
INVENTOR_FIELDS = (
    "inventor_city",
    "inventor_country",
    "inventor_name_first",
    "inventor_name_last",
    "inventor_state",
)
RECORD_FIELDS = (
    "application_number",
    "publication_number",
    "title",
    "decision",
    "date_produced",
    "date_published",
    "main_cpc_label",
    "cpc_labels",
    "main_ipcr_label",
    "ipcr_labels",
    "patent_number",
    "filing_date",
    "patent_issue_date",
    "abandon_date",
    "uspc_class",
    "uspc_subclass",
    "examiner_id",
    "examiner_name_last",
    "examiner_name_first",
    "examiner_name_middle",
    "inventor_list",
    "abstract",
    "summary",
    "full_description",
)

INVENTOR_SCHEMA = StructType(
    [StructField(name, StringType()) for name in INVENTOR_FIELDS]
)
LIST_TYPES = {
    "cpc_labels": ArrayType(StringType()),
    "ipcr_labels": ArrayType(StringType()),
    "inventor_list": ArrayType(INVENTOR_SCHEMA),
}
RECORD_SCHEMA = StructType(
    [StructField(name, LIST_TYPES.get(name, StringType())) for name in RECORD_FIELDS]
)

STRING_FIELDS = tuple(name for name in RECORD_FIELDS if name not in LIST_TYPES)
LONG_TEXT_FIELDS = ("abstract", "summary", "full_description")
FREE_TEXT_FIELDS = ("title", *LONG_TEXT_FIELDS)

# Stored records add data_year, which identifies their yearly collection.
STORED_FIELDS = (*RECORD_FIELDS, "data_year")
STORED_SCHEMA = StructType(
    [*RECORD_SCHEMA.fields, StructField("data_year", StringType())]
)

# Only applications with one of these final decisions are ingested.
ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"
FINAL_DECISIONS = (ACCEPTED, REJECTED)

# Large source document fields that are dropped from all datasets.
BULKY_FIELDS = ("claims", "background")

# Sentinel for an unknown application number; not a valid identifier.
PLACEHOLDER_NUMBER = "000000000"

DEFAULT_YEAR = "2018"
