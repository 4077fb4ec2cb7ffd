"""Disease dictionaries: JSON objects of the shape `{disease: {code: label}}`."""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    url_decode,
)

from wardline.functions.codes import CodeSet

log = logging.getLogger(__name__)

_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def _build_json_object_pattern(value_pattern: str) -> str:
    member = f"{_JSON_WHITESPACE_PATTERN}{_JSON_STRING_PATTERN}{_JSON_WHITESPACE_PATTERN}:{_JSON_WHITESPACE_PATTERN}{value_pattern}{_JSON_WHITESPACE_PATTERN}"
    return rf"\{{(?:{member}(?:,{member})*+|{_JSON_WHITESPACE_PATTERN})\}}"


def _is_valid_dictionary_json(text: Column) -> Column:
    """Validate the JSON structure with a regex, since `from_json` accepts trailing text, numbers and nulls."""
    return text.rlike(
        rf"\A{_JSON_WHITESPACE_PATTERN}{_build_json_object_pattern(_build_json_object_pattern(_JSON_STRING_PATTERN))}{_JSON_WHITESPACE_PATTERN}\z"
    )


def read_dictionary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 JSON files as `(dictionary_name, json_text)` rows, naming each dictionary after its file."""
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return spark.read.text(path, wholetext=True).select(
        regexp_replace(file_name, r"\.json$", "").alias("dictionary_name"),
        regexp_replace("value", r"\A\ufeff", "").alias("json_text"),
    )


def parse_dictionary_entries(dictionaries_df: DataFrame) -> DataFrame:
    """Parse well-formed dictionaries into one `(dictionary_name, disease, code, label)` row per entry.

    If a JSON object has duplicate keys, the last value is kept.
    """
    disease_map = from_json("json_text", "map<string, map<string, string>>")
    diseases_df = dictionaries_df.filter(
        _is_valid_dictionary_json(col("json_text"))
    ).select(
        "dictionary_name", posexplode(disease_map).alias("position", "disease", "codes")
    )
    last_position = F.max("position").over(
        Window.partitionBy("dictionary_name", "disease")
    )
    return (
        diseases_df.withColumn("last", last_position)
        .filter(col("position") == col("last"))
        .select(
            "dictionary_name",
            "disease",
            posexplode("codes").alias("position", "code", "label"),
        )
        .groupBy("dictionary_name", "disease", "code")
        .agg(max_by("label", "position").alias("label"))
    )


def find_malformed_dictionaries(dictionaries_df: DataFrame) -> DataFrame:
    """Return the names of the malformed dictionaries that `parse_dictionary_entries` skips."""
    return dictionaries_df.filter(~_is_valid_dictionary_json(col("json_text"))).select(
        "dictionary_name"
    )


def parse_code_sets(json_text: str) -> dict[str, CodeSet]:
    """Parse one dictionary into a code set per disease, preserving the order of the diseases."""
    diseases = json.loads(json_text.removeprefix("\ufeff"))
    if not isinstance(diseases, dict) or not all(
        isinstance(codes, dict) for codes in diseases.values()
    ):
        raise ValueError("a disease dictionary has the shape {disease: {code: label}}")
    for disease, codes in diseases.items():
        if not any(codes):
            log.warning(
                "%r lists no code and will never be flagged; a block of codes is written 'C00-C97'",
                disease,
            )
    return {disease: CodeSet.from_entries(codes) for disease, codes in diseases.items()}
