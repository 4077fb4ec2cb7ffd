"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIME = TimestampNTZType()
_TEXTS = ArrayType(StringType())
_WEIGHT_DECIMAL = DecimalType(3, 1)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PATIENT_COLUMNS = {
    "patient_id": _TEXT,
    "centre": _TEXT,
    "gender": _TEXT,
    "birth_date": _DATE,
    "internal_death_date": _DATE,
    "external_death_date": _DATE,
    "last_seen_date": _DATE,
}

SCHEMAS = {
    "patient": _build_schema(**_PATIENT_COLUMNS),
    "patient_update": _build_schema(
        update_id=_LONG, extracted_at=_TIME, **_PATIENT_COLUMNS
    ),
    "stay": _build_schema(
        patient_id=_TEXT,
        centre=_TEXT,
        hosp_id=_LONG,
        hosp_admission_datetime=_TIME,
        hosp_discharge_datetime=_TIME,
        stay_id=_LONG,
        unit_code=_TEXT,
        unit_admission_datetime=_TIME,
        unit_discharge_datetime=_TIME,
        inclusion_flag=_LONG,
    ),
    "unit_mapping": _build_schema(
        centre=_TEXT, unit_code=_TEXT, unit_name=_TEXT, unit_group=_TEXT
    ),
    "document_data": _build_schema(
        patient_id=_TEXT,
        centre=_TEXT,
        hosp_id=_LONG,
        stay_id=_LONG,
        document_data_id=_LONG,
        terminology_code=_TEXT,
        concept_code=_TEXT,
        concept_name=_TEXT,
        datetime=_TIME,
        numeric_value=_DOUBLE,
        text_value=_TEXT,
        unit=_TEXT,
    ),
    "traitement": _build_schema(
        ent_id=_TEXT,
        context_id=_TEXT,
        text_id=_TEXT,
        patient_id=_TEXT,
        context_type=_TEXT,
        ent_name=_TEXT,
        code_atc=_TEXT,
        code_ucd=_TEXT,
        dose=_TEXTS,
        frequency_duration=_TEXTS,
        ent_start=_LONG,
        ent_end=_LONG,
    ),
    "code_dictionary": _build_schema(dictionary_name=_TEXT, json_text=_TEXT),
    "charlson_map": _build_schema(
        code_prefix=_TEXT, category=_TEXT, weight=_INT, alt_weight=_INT, cancels=_TEXT
    ),
    "frailty_map": _build_schema(code_stem=_TEXT, weight=_WEIGHT_DECIMAL),
}

CLINICAL_TABLES = ("patient", "stay", "unit_mapping", "document_data", "traitement")
SCORE_TABLES = ("charlson_map", "frailty_map")

# Alternative column names used in hospital extracts.
_COLUMN_ALIASES = {"frequency_duration": "frequency/duration"}

# Source types that may be cast to each declared type. Any other mismatch is an error.
# Timezone-aware timestamps are converted to wall-clock time in the session time zone.
_CASTABLE_TYPES = {
    _TEXT: (IntegralType,),
    _INT: (IntegralType,),
    _LONG: (IntegralType,),
    _DOUBLE: (NumericType,),
    _WEIGHT_DECIMAL: (NumericType,),
    _DATE: (TimestampNTZType, TimestampType),
    _TIME: (DateType, TimestampType),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    castable_types = (NullType, *_CASTABLE_TYPES.get(target_type, ()))
    return source_type.simpleString() == target_type.simpleString() or isinstance(
        source_type, castable_types
    )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select only the columns declared for `table_name`, cast to their declared types.

    Raises `SchemaError` listing every column that is missing or cannot be cast.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs, errors = [], []
    for field in SCHEMAS[table_name]:
        source_col = (
            field.name
            if field.name in source_types
            else _COLUMN_ALIASES.get(field.name)
        )
        target_type = field.dataType.simpleString()
        if source_col not in source_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(source_types[source_col], field.dataType):
            errors.append(
                f"column {field.name} is {source_types[source_col].simpleString()}, not {target_type}"
            )
        else:
            cast_exprs.append(f"CAST(`{source_col}` AS {target_type}) AS {field.name}")
    if errors:
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")
    return df.selectExpr(*cast_exprs)
