"""Table schemas and column names shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DEVICE = "elevatingdevicesnumber"
LICENCE_LOCATION = "locationoftheelevatingdevice"
INSTALLED_LOCATION = "locationofdevice"
INSPECTION = "inspectionnumber"
INSPECTION_DATE = "earliest_inspection_date"
INSPECTION_TYPE = "inspectiontype"
OUTCOME = "inspectionoutcome"
ISSUE_DATE = "dateofissue"
ORDER_NOTE = "inspectionsadditionalinformation"
ORDER_TEXT = "directivewithinformation"
RISK = "riskscore"
ALTERATION_TYPE = "alterationtype"
ALTERATION_STATUS = "statusofalterationrequest"
NARRATIVE = "reportedoccurrencenarrative"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLES = {
    "licences": _build_schema(
        elevatingdevicesnumber=LongType(),
        locationoftheelevatingdevice=StringType(),
        licensestatus=StringType(),
        licenseexpirydate=StringType(),
        licenseholderaddress=StringType(),
        billingaddress=StringType(),
    ),
    "installations": _build_schema(
        elevatingdevicesnumber=LongType(),
        locationofdevice=StringType(),
        devicestatus=StringType(),
        devicetype=StringType(),
        owneraddress=StringType(),
    ),
    "inspections": _build_schema(
        inspectionnumber=LongType(),
        elevatingdevicesnumber=LongType(),
        earliest_inspection_date=StringType(),
        inspectiontype=StringType(),
        inspectionoutcome=StringType(),
    ),
    "inspection_orders": _build_schema(
        inspectionnumber=LongType(),
        elevatingdevicesnumber=LongType(),
        dateofissue=StringType(),
        directive=StringType(),
        inspectionsadditionalinformation=StringType(),
        riskscore=DoubleType(),
    ),
    "alterations": _build_schema(
        elevatingdevicesnumber=LongType(),
        alterationtype=StringType(),
        statusofalterationrequest=StringType(),
    ),
    "incidents": _build_schema(
        incidentnumber=LongType(),
        elevatingdevicesnumber=LongType(),
        reportedoccurrencenarrative=StringType(),
    ),
    "raw_files": _build_schema(
        file_id=LongType(),
        file_name=StringType(),
        dataset=StringType(),
        file_text=StringType(),
    ),
    "stop_words": _build_schema(word=StringType()),
    "lemma_forms": _build_schema(form=StringType(), lemma=StringType()),
    "encoder_tokens": _build_schema(
        token=StringType(), token_vector=ArrayType(FloatType())
    ),
    "encoder_files": _build_schema(file_name=StringType(), file_bytes=BinaryType()),
}

RECORD_TABLES = (
    "licences",
    "installations",
    "inspections",
    "inspection_orders",
    "alterations",
    "incidents",
)
