"""Test jobs with no SQL equivalent against brute-force calculations on reference query results."""

import math
from collections import defaultdict
from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import assert_rows_equal, run_sql, run_sql_to_pandas
from tests.sample_data import generate_edge_case_tables, write_tables
from wardline.models import design
from wardline.plans import diagnoses, regression
from wardline.statements import build_query

THERAPY_COVARIATES = ["omt_score", "furosemide", "omt_x_furosemide"]
ADJUSTED_COVARIATES = [
    *THERAPY_COVARIATES,
    "age_at_admission",
    "male",
    "charlson_score",
    "hfrs_score",
]


def cardiovascular(patients: pd.DataFrame) -> pd.DataFrame:
    return patients.assign(omt_x_furosemide=patients.omt_score * patients.furosemide)[
        patients.cv_history == 1
    ]


def to_survival_arrays(
    patients: pd.DataFrame, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        patients.time_days.to_numpy(),
        patients.event.to_numpy(),
        patients[terms].to_numpy(float),
    )


def summary(terms: list[str], fit: tuple[np.ndarray, np.ndarray]) -> list[tuple]:
    return [
        (term, *brute_force.wald_summary(coef, se))
        for term, coef, se in zip(terms, *fit)
    ]


@pytest.fixture(scope="module")
def everyone(medium_dir) -> pd.DataFrame:
    return run_sql_to_pandas(build_query("one_year_outcomes"), medium_dir)


@pytest.fixture(scope="module")
def complete(medium_dir) -> pd.DataFrame:
    return cardiovascular(run_sql_to_pandas(build_query("complete_cases"), medium_dir))


def test_therapy_model(spark, medium_dir, everyone):
    expected = summary(
        THERAPY_COVARIATES,
        brute_force.fit_cox(
            *to_survival_arrays(cardiovascular(everyone), THERAPY_COVARIATES)
        ),
    )
    assert_rows_equal(regression.study_cox_omt_furosemide(spark, medium_dir), expected)


def test_stratified_model(spark, medium_dir, everyone):
    patients = cardiovascular(everyone)
    expected = summary(
        THERAPY_COVARIATES,
        brute_force.fit_cox(
            *to_survival_arrays(patients, THERAPY_COVARIATES),
            patients.centre.to_numpy(),
        ),
    )
    assert_rows_equal(regression.cox_stratified_by_centre(spark, medium_dir), expected)


def test_adjusted_model(spark, medium_dir, complete):
    expected = summary(
        ADJUSTED_COVARIATES,
        brute_force.fit_cox(*to_survival_arrays(complete, ADJUSTED_COVARIATES)),
    )
    assert_rows_equal(regression.cox_adjusted(spark, medium_dir), expected)


def test_fit_statistics(spark, medium_dir, everyone):
    time, event, x = to_survival_arrays(cardiovascular(everyone), THERAPY_COVARIATES)
    beta, _ = brute_force.fit_cox(time, event, x)
    loglik, null_loglik = (
        brute_force.efron_partial_likelihood(time, event, x, point)[0]
        for point in (beta, 0 * beta)
    )
    lr_stat = 2 * (loglik - null_loglik)
    p_value = math.erfc(math.sqrt(lr_stat / 2)) + math.sqrt(
        2 * lr_stat / math.pi
    ) * math.exp(-lr_stat / 2)
    pairs = brute_force.count_concordance_pairs(time, event, (x * beta).sum(axis=1))
    expected = (
        len(time),
        event.sum(),
        loglik,
        null_loglik,
        6 - 2 * loglik,
        lr_stat,
        p_value,
        (pairs[0] + pairs[2] / 2) / sum(pairs),
    )
    assert_rows_equal(regression.cox_fit_statistics(spark, medium_dir), [expected])


def test_proportional_hazards_check(spark, medium_dir, everyone):
    time, event, x = to_survival_arrays(cardiovascular(everyone), THERAPY_COVARIATES)
    beta = np.append(brute_force.fit_cox(time, event, x)[0], 0)

    def add_time_interaction(column: np.ndarray, day: int) -> np.ndarray:
        return np.column_stack([x, column * day / 7])

    expected = []
    for term, column in zip(THERAPY_COVARIATES, x.T):
        _, score, information = brute_force.efron_partial_likelihood(
            time, event, partial(add_time_interaction, column), beta
        )
        statistic = score[3] ** 2 * np.linalg.inv(information)[3, 3]
        expected.append((term, statistic, math.erfc(math.sqrt(statistic / 2))))
    assert_rows_equal(
        regression.cox_proportional_hazards_check(spark, medium_dir), expected
    )


def test_bootstrap_standard_errors_are_close_to_model_based_errors(
    spark, medium_dir, everyone
):
    bootstrap_by_term = {
        row.term: row for row in regression.cox_bootstrap(spark, medium_dir).collect()
    }
    for term, coef, se in zip(
        THERAPY_COVARIATES,
        *brute_force.fit_cox(
            *to_survival_arrays(cardiovascular(everyone), THERAPY_COVARIATES)
        ),
    ):
        row = bootstrap_by_term[term]
        assert (row.coef, row.replicates) == (pytest.approx(coef), 200)
        assert row.boot_se == pytest.approx(se, rel=0.25)
        assert (row.boot_lower, row.boot_upper) == pytest.approx(
            (coef - 1.96 * se, coef + 1.96 * se), abs=se
        )


def test_univariable_screen_across_multiple_tasks(
    spark, medium_dir, everyone, monkeypatch
):
    monkeypatch.setattr(design, "CELLS_PER_TASK", 4_000)
    screen_rows = regression.cox_univariable_screen(spark, medium_dir).collect()
    assert len(screen_rows) == 22
    for row in screen_rows:
        time, event, x = to_survival_arrays(
            everyone.dropna(subset=row.term), [row.term]
        )
        (coef,), (se,) = brute_force.fit_cox(time, event, x)
        assert_rows_equal(
            [row],
            [(row.term, len(time), event.sum(), *brute_force.wald_summary(coef, se))],
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_time_varying_therapy(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    patients = cardiovascular(
        run_sql_to_pandas(build_query("one_year_outcomes"), input_dir)
    )
    drug_class_prefixes = [("C07",), ("C09A", "C09B", "C09C", "C09D"), ("C03DA",)]
    earliest_start = defaultdict(lambda: np.full(3, np.inf))
    for patient_id, code, raw_date in run_sql(
        "SELECT patient_id, upper(code_atc), ent_start FROM traitement", input_dir
    )[1]:
        try:
            start_day = datetime.fromisoformat(str(raw_date)).toordinal()
        except ValueError:
            continue
        for drug_class, prefixes in enumerate(drug_class_prefixes):
            if (
                len(str(raw_date)) == 8
                and code
                and code.startswith(prefixes)
                and not code.startswith("C09DX04")
            ):
                earliest_start[patient_id][drug_class] = min(
                    earliest_start[patient_id][drug_class], start_day
                )
    admissions = zip(patients.patient_id, patients.hosp_admission_datetime)
    offsets = np.array(
        [
            earliest_start[patient_id] - admitted_at.toordinal()
            for patient_id, admitted_at in admissions
        ]
    )
    time, event, _ = to_survival_arrays(patients, [])
    (coef,), (se,) = brute_force.fit_cox(
        time, event, lambda day: (offsets < day).sum(axis=1, keepdims=True)
    )
    expected = (
        "current_omt_score",
        len(time),
        event.sum(),
        *brute_force.wald_summary(coef, se),
    )
    assert_rows_equal(regression.cox_time_varying_omt(spark, input_dir), [expected])


def test_predicted_survival(spark, medium_dir, complete):
    time, event, x = to_survival_arrays(complete, ADJUSTED_COVARIATES)
    predictor = x @ brute_force.fit_cox(time, event, x)[0]
    cumulative_hazard = np.cumsum(
        [
            event[time == day].sum() / np.exp(predictor[time >= day]).sum()
            for day in range(366)
        ]
    )
    survival = [
        np.exp(-cumulative_hazard[day] * np.exp(predictor)) for day in (30, 90, 365)
    ]
    assert_rows_equal(
        regression.cox_predicted_survival(spark, medium_dir),
        zip(complete.patient_id, predictor, *survival),
    )


def test_propensity_weighted_survival(spark, medium_dir, complete):
    time, event, x = to_survival_arrays(
        complete, [*ADJUSTED_COVARIATES[3:], "icu_stay_flag", "furosemide"]
    )
    treated = (complete.omt_score >= 2).to_numpy(int)
    propensity = brute_force.logistic_probabilities(treated, x)
    weight = 1 / np.where(treated, propensity, 1 - propensity)
    expected = []
    for arm in (0, 1):
        survival = 1.0
        for day in np.unique(time[treated == arm]).tolist():
            at_risk = (treated == arm) & (time >= day)
            weighted_events = weight[at_risk & (time == day) & (event == 1)].sum()
            survival *= 1 - weighted_events / weight[at_risk].sum()
            expected.append(
                (
                    arm,
                    day,
                    at_risk.sum().item(),
                    weight[at_risk].sum(),
                    weighted_events,
                    survival,
                )
            )
    assert_rows_equal(
        regression.propensity_weighted_survival(spark, medium_dir), expected
    )


def test_risk_model_is_calibrated_and_outperforms_age_on_holdout(
    spark, large_dir, tmp_path
):
    predictions = regression.mortality_risk_model(
        spark, large_dir, output_dir=str(tmp_path)
    ).toPandas()
    outcomes = run_sql_to_pandas(build_query("one_year_outcomes"), large_dir)
    patients = outcomes.merge(predictions, on=["patient_id", "event"], how="outer")
    assert len(patients) == len(predictions) and patients.risk.between(0, 1).all()
    assert (
        (patients.hosp_admission_datetime < "2022-01-01")
        == (patients.subset == "train")
    ).all()
    train = patients[patients.subset == "train"]
    test = patients[patients.subset == "test"]
    assert train.risk.mean() == pytest.approx(train.event.mean(), abs=0.005)
    test_with_age = test.dropna(subset="age_at_admission")
    _, event, scores = to_survival_arrays(test_with_age, ["risk", "age_at_admission"])
    assert (
        brute_force.auc(event, scores[:, 0])
        > brute_force.auc(event, scores[:, 1]) + 0.04
    )
    tables_dir = tmp_path / "mortality_risk_model_tables"
    evaluation, model = (
        pd.read_parquet(tables_dir / name) for name in ("evaluation", "model")
    )
    assert evaluation.test_auc.item() == pytest.approx(
        brute_force.auc(test.event.to_numpy(), test.risk.to_numpy())
    )
    assert evaluation.converged.item()
    assert set(
        run_sql_to_pandas(build_query("score_input"), large_dir)
        .merge(train.patient_id)
        .concept_code
    ) < set(model.feature)


def test_holdout_outcomes_do_not_leak_into_risk_model(spark, awkward_dir, tmp_path):
    index_stays = run_sql_to_pandas(build_query("index_hospitalization"), awkward_dir)
    tables = generate_edge_case_tables()
    holdout_ids = set(
        index_stays.patient_id[index_stays.hosp_admission_datetime >= "2022-01-01"]
    )
    null_death_dates = {"internal_death_date": None, "external_death_date": None}
    tables["patient"] = [
        row | null_death_dates if row["patient_id"] in holdout_ids else row
        for row in tables["patient"]
    ]
    original_df = regression.mortality_risk_model(spark, awkward_dir)
    modified_df = regression.mortality_risk_model(spark, write_tables(tmp_path, tables))
    assert (
        original_df.where("event = 1").count() > modified_df.where("event = 1").count()
    )
    # Patients whose recorded death precedes admission only appear once their death dates are cleared.
    assert_rows_equal(
        modified_df.join(original_df, "patient_id", "left_semi").drop("event"),
        original_df.drop("event"),
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approximate_patient_counts(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sql = """
        SELECT concept_code, count(*), count(DISTINCT patient_id) FROM document_data
        WHERE (terminology_code = 'CIM-10' OR lower(terminology_code) = 'cim10') AND concept_code IS NOT NULL
        GROUP BY ALL
    """
    estimates = sorted(diagnoses.approx_code_patient_counts(spark, input_dir).collect())
    for row, (code, n_facts, n_patients) in zip(
        estimates, sorted(run_sql(sql, input_dir)[1]), strict=True
    ):
        assert row == (code, n_facts, pytest.approx(n_patients, rel=0.03))


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approximate_laboratory_quartiles(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT concept_code, icu_stay_flag, list(numeric_value ORDER BY numeric_value)
        FROM (SELECT DISTINCT * FROM document_data WHERE terminology_code = 'LOINC' AND isfinite(numeric_value))
        JOIN ({build_query("index_hospitalization")}) USING (patient_id, hosp_id, centre)
        WHERE concept_code IS NOT NULL
        GROUP BY ALL
    """
    estimates = sorted(diagnoses.approx_lab_quartiles(spark, input_dir).collect())
    for row, (code, icu, values) in zip(
        estimates, sorted(run_sql(sql, input_dir)[1]), strict=True
    ):
        assert row[:3] == (code, icu, len(values))
        for q, quartile in zip((0.25, 0.5, 0.75), row[3:]):
            assert quartile in [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - q * row.n) <= 0.005 * row.n + 1
            ]
