"""Tests for the k-anonymous data release."""

from itertools import combinations

import pandas as pd
import pytest

from tests.compare import assert_rows_equal, run_sql_to_pandas
from wardline.operators.anonymity import validate_k_anonymity, with_anonymous_groups
from wardline.plans.cohort import patient_table
from wardline.plans.sharing import k_anonymous_release
from wardline.statements import build_query

BOUND_COLUMNS = ["age_low", "age_high", "year_low", "year_high"]


def assert_minimal_k_anonymous_groups(audit: pd.DataFrame, k: int) -> None:
    for _, stratum in audit.groupby(["centre", "male"]):
        assert (stratum.released == (len(stratum) >= k)).all()
        assert (
            stratum[[*BOUND_COLUMNS, "group_size"]]
            .notna()
            .eq(stratum.released, axis=0)
            .all(axis=None)
        )
        groups = dict(list(stratum.groupby(BOUND_COLUMNS)))
        for bounds, group in groups.items():
            ages, years = group.age_at_admission, group.admission_year
            assert bounds == (ages.min(), ages.max(), years.min(), years.max())
            assert len(group) >= k and (group.group_size == len(group)).all()
            assert not any(
                k <= (col <= split).sum() <= len(group) - k
                for col in (ages, years)
                for split in col
            )
        for left, right in combinations(groups, 2):
            assert any(
                left[low + 1] < right[low] or right[low + 1] < left[low]
                for low in (0, 2)
            )


@pytest.mark.parametrize(
    ("tables", "k"),
    [("medium_dir", 10), ("small_dir", 10), ("awkward_dir", 2), ("empty_dir", 2)],
)
def test_release_contains_complete_cases_in_minimal_groups(
    spark, request, tmp_path, tables, k
):
    data_dir = request.getfixturevalue(tables)
    audit = k_anonymous_release(
        spark, data_dir, output_dir=str(tmp_path), k=k
    ).toPandas()
    assert_minimal_k_anonymous_groups(audit, k)

    index_sql = f"SELECT *, year(hosp_admission_datetime) AS admission_year FROM ({build_query('index_hospitalization')})"
    sql = f"SELECT cases.*, centre, admission_year FROM ({build_query('complete_cases')}) AS cases JOIN ({index_sql})"
    cases = run_sql_to_pandas(f"{sql} USING (patient_id)", data_dir)
    assert_rows_equal(
        audit.iloc[:, :5].values.tolist(), cases[audit.columns[:5]].values.tolist()
    )
    release = pd.read_parquet(tmp_path / "k_anonymous_release_tables" / "release")
    assert set(release) == {*cases, *BOUND_COLUMNS} - {
        "patient_id",
        "age_at_admission",
        "admission_year",
    }
    expected = cases.merge(
        audit[audit.released].set_index("patient_id")[BOUND_COLUMNS].astype(int),
        on="patient_id",
    )
    assert_rows_equal(
        release.values.tolist(), expected[release.columns].values.tolist()
    )
    withheld = spark.read.parquet(f"{tmp_path}/k_anonymous_release_tables/withheld")
    assert_rows_equal(withheld, [(len(cases), len(cases) - len(release))])


def test_saved_patient_table_produces_same_groups(spark, awkward_dir, tmp_path):
    patient_table(spark, awkward_dir, output_dir=str(tmp_path))
    from_saved = k_anonymous_release(
        spark, None, patient_table=f"{tmp_path}/patient_table", k=3
    )
    assert_rows_equal(from_saved, k_anonymous_release(spark, awkward_dir, k=3))


def test_finds_valid_split_when_median_split_is_invalid(frame):
    df = frame(
        [("a", age) for age in [1, 2, *[5] * 9, 9]] + [("b", 1)],
        "centre string, age int",
    )
    groups = (
        with_anonymous_groups(df, ["centre"], {"age": "age"}, 2).drop("age").distinct()
    )
    assert_rows_equal(
        groups,
        [("a", True, 1, 2, 2), ("a", True, 5, 9, 10), ("b", False, None, None, None)],
    )


def test_validation_rejects_group_smaller_than_k(frame):
    with pytest.raises(ValueError, match="1 groups"):
        validate_k_anonymity(frame([(1,), (1,), (2,)], "age int"), ["age"], 2)
