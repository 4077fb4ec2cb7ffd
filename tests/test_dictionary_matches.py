"""Tests for matching patient histories against disease dictionaries. All patients and dictionaries are synthetic."""

import pytest

from tests.compare import assert_rows_equal
from wardline.operators.comorbidities import dictionary_matches

HOSPITALIZATION_SCHEMA = "patient_id string, hosp_id bigint, centre string"


@pytest.fixture
def inputs(frame):
    history_keys = [
        ("A", 1, "N"),
        ("A", 1, "S"),
        ("A", 2, None),
        ("A", None, "N"),
        ("B", 3, "N"),
        (None, 4, "N"),
    ]
    stays = [(*key, 0) for key in history_keys] + [("A", 9, "N", 1), (None, 9, "N", 1)]
    diagnoses = [(*key, code) for key in history_keys for code in ("I50", "", None)]
    diagnoses += [("A", 1, "N", "I11"), ("A", 2, None, "E11"), ("A", 9, "N", "J44")]
    entries = [("own", "heart", code) for code in ("I50", "I50", "I11", "", None)]
    entries += [
        ("other", "heart", "I11"),
        (None, None, "I11"),
        ("own", "diabetes", "E11"),
        ("own", "lung", "J44"),
    ]
    return (
        frame(stays * 2, f"{HOSPITALIZATION_SCHEMA}, inclusion_flag bigint"),
        frame(diagnoses * 2, f"{HOSPITALIZATION_SCHEMA}, concept_code string"),
        frame(
            entries, "dictionary_name string, disease string, code string"
        ).repartition(3),
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_handles_null_keys_duplicates_and_shared_disease_names(
    inputs, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    expected = [
        ("own", "heart", "A", 2, 2),
        ("own", "diabetes", "A", 0, 1),
        ("other", "heart", "A", 1, 1),
        (None, None, "A", 1, 1),
    ]
    assert_rows_equal(dictionary_matches(*inputs), expected)


def test_match_aggregation_excludes_name_columns(inputs):
    plan = dictionary_matches(*inputs)._jdf.queryExecution().executedPlan().toString()
    aggregate_nodes = [
        node
        for node in plan.splitlines()
        if "Aggregate(" in node and "patient_id#" in node
    ]
    assert aggregate_nodes and not any(
        "dictionary_name#" in node or "disease#" in node for node in aggregate_nodes
    )
