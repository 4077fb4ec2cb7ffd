"""Tests for column expressions. All ward names, including the unusual spellings, are synthetic."""

import math
from datetime import date, datetime, time, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from wardline.functions.codes import CodeSet, expand_code_range
from wardline.functions.dates import age_in_years, parse_yyyymmdd, full_days_between
from wardline.functions.flags import any_flag
from wardline.functions.numbers import chi_square_p_value, format_one_decimal
from wardline.functions.text import normalize_text
from wardline.operators.wards import classify_units
from wardline.presets.diseases import DISEASES


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def test_normalize_text(frame):
    cases = {
        None: "",
        "  RÉA\u00a0\u202f Médicale\t\n": "rea medicale",
        "ÈÊËÀÂÇÏÎÔÙÛ": "eeeaaciiouu",
        "Cœur ü re\u0301a": "cœur ü re\u0301a",
    }
    assert values(
        frame([(text,) for text in cases], "text string"), normalize_text(col("text"))
    ) == [*cases.values()]


def test_classify_units_flags_icu_wards(frame):
    cases = {
        ("RÉA polyvalente", None): 1,
        (None, "USIC"): 1,
        ("Soins\u00a0 intensifs", ""): 1,
        ("rea-chir", "Orthopédie"): 1,
        ("x" * 30_000 + " usc", None): 1,
        ("Réadaptation", None): 0,
        ("rea_med", "usc2"): 0,
        ("usi\u0301", "œusi"): 0,
        ("Soins", "intensifs"): 0,
        ("Réanimation pédiatrique", None): 0,
        ("USC", "Néonatologie"): 0,
        ("Réanimation", "PED."): 0,
        (None, None): 0,
    }
    units = classify_units(frame(cases, "unit_name string, unit_group string"))
    assert values(units, "icu_unit_flag") == [*cases.values()]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)), st.integers(-3, 3)
        ),
        min_size=30,
    )
)
def test_full_days_between_truncates_toward_zero(frame, cases):
    rows = [(ts, ts.date() + timedelta(days=offset)) for ts, offset in cases]
    expected = [
        int((datetime.combine(day, time()) - ts) / timedelta(days=1))
        for ts, day in rows
    ]
    assert (
        values(
            frame(rows, "moment timestamp_ntz, day date"),
            full_days_between(col("moment"), col("day")),
        )
        == expected
    )


def test_age_uses_365_25_days_per_year(frame):
    cases = {
        datetime(2002, 1, 1, 23): 0,
        datetime(2002, 1, 2): 1,
        datetime(2000, 12, 31, 1): 0,
        datetime(2000, 12, 31): -1,
    }
    df = frame([(ts,) for ts in (*cases, None)], "moment timestamp_ntz")
    assert values(df, age_in_years(lit(date(2001, 1, 1)), col("moment"))) == [
        *cases.values(),
        None,
    ]


def test_parse_yyyymmdd_returns_null_for_invalid_dates(frame):
    invalid_dates = [
        None,
        0,
        -20200101,
        9990101,
        20190229,
        20190231,
        20191301,
        20190100,
        120200101,
        2**63 - 1,
    ]
    df = frame(
        [(number,) for number in (20200229, 99991231, *invalid_dates)], "digits bigint"
    )
    expected = [date(2020, 2, 29), date(9999, 12, 31), *[None] * len(invalid_dates)]
    assert values(df, parse_yyyymmdd(col("digits"))) == expected


def test_chi_square_p_value_matches_closed_forms(frame):
    statistics = [1e-12, 0.01, 1.0, 3.84, 25.0, 400.0, 1300.0]
    df = frame([(x,) for x in statistics], "x double")
    expected_1_dof = [math.erfc(math.sqrt(x / 2)) for x in statistics]
    expected_2_dof = [math.exp(-x / 2) for x in statistics]
    assert values(df, chi_square_p_value(col("x"), 1)) == pytest.approx(
        expected_1_dof, rel=1e-10, abs=0
    )
    assert values(df, chi_square_p_value(col("x"), 2)) == pytest.approx(
        expected_2_dof, rel=1e-10, abs=0
    )


def test_chi_square_p_value_edge_cases(frame):
    df = frame(
        [(0.0, 1), (5.0, 0), (1400.0, 1), (1e15, 3), (None, 1)], "x double, dof int"
    )
    assert values(df, chi_square_p_value(col("x"), col("dof"))) == [
        1.0,
        1.0,
        0.0,
        0.0,
        None,
    ]


def test_format_one_decimal_matches_python_formatting(frame):
    numbers = [100 * i / 80 for i in range(81)] + [0.15, 0.35, -2.25, 12345.678]
    assert values(
        frame([(x,) for x in numbers], "x double"), format_one_decimal("x")
    ) == [f"{x:.1f}" for x in numbers]


def test_any_flag_treats_null_as_zero(frame):
    assert values(
        frame([(None, None), (None, 1), (0, 0)], "a int, b int"), any_flag("ab")
    ) == [0, 1, 0]


def test_code_range_expansion():
    assert expand_code_range("C08-C10") == ["C08", "C09", "C10"]
    assert CodeSet.from_entries(["I21", "", "C00-C01", "I21"]) == CodeSet(
        ("I21",), ("C00", "C01")
    )
    with pytest.raises(ValueError, match="C10-C08"):
        expand_code_range("C10-C08")


def test_disease_dictionary_is_complete():
    assert [len(code_set.codes) for code_set in DISEASES.values()] == [
        12,
        7,
        4,
        3,
        1,
        7,
        9,
        9,
        0,
        7,
        10,
        44,
    ]
    assert len(DISEASES["active_cancer"].prefixes) == 98
