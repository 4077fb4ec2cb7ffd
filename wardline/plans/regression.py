"""One-year mortality models. Unless noted, the population is patients with a cardiovascular history."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_ym_interval, when

from wardline.functions.flags import as_flag
from wardline.models import cox_checks, cox_prediction, risk
from wardline.models.cox import CoxFit, fit_cox, fit_cox_on_periods, univariable_screen
from wardline.models.design import Terms
from wardline.models.propensity import with_treatment_weights
from wardline.operators.followup import find_nonpositive_followup, filter_valid_followup
from wardline.operators.hospitalizations import ADMISSION
from wardline.operators.quality import null_counts
from wardline.operators.treatments import therapy_periods
from wardline.plans.followup import (
    ANALYSIS_VARIABLES,
    OUTCOME_COLUMNS,
    load_analysis_frame,
    load_coded_followup,
    load_followup,
)
from wardline.plans.survival import LANDMARK_DAYS
from wardline.presets.diseases import DISEASES
from wardline.presets.drugs import DRUG_CLASSES
from wardline.sources.literals import literal_frame
from wardline.sources.results import ResultTable, save_all, get_auxiliary_dir
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import materialize, run_concurrently
from wardline.survival.curves import weighted_kaplan_meier

log = logging.getLogger(__name__)

ADJUSTMENTS = ("age_at_admission", "male", "charlson_score", "hfrs_score")
# Minimum OMT score for the treated group in the propensity-weighted comparison.
HIGH_OMT = 2
# Years of admissions before the test period used to tune the risk model's regularization strength.
VALIDATION_YEARS = 2


def _column_terms(*names: str) -> Terms:
    return {name: col(name) for name in names}


def build_therapy_terms(adjustments: Sequence[str] = ()) -> Terms:
    """Build model terms for the OMT score, furosemide and their interaction, then any adjustment covariates."""
    interaction = {"omt_x_furosemide": col("omt_score") * col("furosemide")}
    return {
        **_column_terms("omt_score", "furosemide"),
        **interaction,
        **_column_terms(*adjustments),
    }


def _load_cardiovascular_followup(
    spark: SparkSession, data_dir: str, saved: str | None, columns: Sequence[str]
) -> DataFrame:
    return load_followup(spark, data_dir, ["cv_history", *columns], saved).filter(
        col("cv_history") == 1
    )


def _load_cardiovascular_complete_cases(
    spark: SparkSession, data_dir: str, saved: str | None, icu: bool = False
) -> DataFrame:
    variables = [name for name in ANALYSIS_VARIABLES if icu or name != "icu_stay_flag"]
    return (
        load_analysis_frame(spark, data_dir, saved, variables)
        .dropna()
        .filter(col("cv_history") == 1)
    )


def _fit_therapy_model(
    spark: SparkSession, data_dir: str, saved: str | None, strata: Sequence[str] = ()
) -> CoxFit:
    patients = _load_cardiovascular_followup(
        spark, data_dir, saved, ["omt_score", "furosemide", *strata]
    )
    return fit_cox(filter_valid_followup(patients), build_therapy_terms(), strata)


def study_cox_omt_furosemide(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a Cox regression on the OMT score, furosemide and their interaction.

    Also saves the fit statistics (with the failure reason if fitting fails), null counts per column,
    and the patients with non-positive follow-up.
    """
    variables = [
        "gender",
        "age_at_admission",
        "charlson_score",
        "hfrs_score",
        "furosemide",
        "omt_score",
    ]
    patients = materialize(
        _load_cardiovascular_followup(spark, data_dir, patient_table, variables)
    )
    auxiliary_dir = get_auxiliary_dir(spark, output_dir, "study_cox_omt_furosemide")
    audits = {
        "suspect_followup": find_nonpositive_followup(patients),
        "null_counts": null_counts(
            filter_valid_followup(patients).select(
                *OUTCOME_COLUMNS, "cv_history", *variables
            )
        ),
    }
    tasks = {
        "fit": partial(fit_cox, filter_valid_followup(patients), build_therapy_terms()),
        "audits": partial(save_all, audits, auxiliary_dir),
    }
    fit = run_concurrently(spark, tasks)["fit"]
    failure_reason = lit(fit.estimate.failure).cast("string")
    save_all(
        {
            "fit_statistics": cox_checks.fit_statistics(fit).withColumn(
                "failure", failure_reason
            )
        },
        auxiliary_dir,
    )
    return fit.summary()


def cox_fit_statistics(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Return the therapy model's goodness of fit: likelihoods, AIC, likelihood-ratio test and concordance."""
    return cox_checks.fit_statistics(_fit_therapy_model(spark, data_dir, patient_table))


def cox_proportional_hazards_check(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Test the proportional hazards assumption for the therapy model."""
    return cox_checks.proportional_hazards_test(
        _fit_therapy_model(spark, data_dir, patient_table)
    )


def cox_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Compute bootstrap standard errors and confidence intervals for the therapy model."""
    return cox_checks.bootstrap(
        _fit_therapy_model(spark, data_dir, patient_table), resamples, seed
    )


def cox_stratified_by_centre(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Fit the therapy model with a separate baseline hazard for each centre."""
    return _fit_therapy_model(spark, data_dir, patient_table, ["centre"]).summary()


def cox_adjusted(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Fit the therapy model on complete cases, adjusting for age, gender, comorbidity and frailty."""
    return fit_cox(
        _load_cardiovascular_complete_cases(spark, data_dir, patient_table),
        build_therapy_terms(ADJUSTMENTS),
    ).summary()


def cox_predicted_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the adjusted model, then use it to predict each patient's survival at 30, 90 and 365 days."""
    patients = materialize(
        _load_cardiovascular_complete_cases(spark, data_dir, patient_table)
    )
    terms = build_therapy_terms(ADJUSTMENTS)
    model_path = (
        get_auxiliary_dir(spark, output_dir, "cox_predicted_survival") + "/model"
    )
    cox_prediction.save_model(fit_cox(patients, terms), model_path)
    predictions = cox_prediction.predict_survival(
        patients, terms, model_path, LANDMARK_DAYS
    )
    return predictions.select(
        "patient_id", "linear_predictor", *(f"survival_{day}" for day in LANDMARK_DAYS)
    )


def cox_univariable_screen(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Estimate the unadjusted hazard ratio of each flag and score in the full cohort, for a forest plot."""
    flags = [*DISEASES, *DRUG_CLASSES, "icu_stay_flag"]
    variables = [
        *flags,
        "omt_score",
        "age_at_admission",
        "charlson_score",
        "hfrs_score",
    ]
    return univariable_screen(
        filter_valid_followup(load_followup(spark, data_dir, variables, patient_table)),
        variables,
    )


def cox_time_varying_omt(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Estimate the hazard ratio per OMT point, treating the score as a time-varying covariate.

    Exposure to a drug starts the day after its first dated mention, to avoid immortal-time bias.
    """
    patients = materialize(
        filter_valid_followup(
            _load_cardiovascular_followup(spark, data_dir, patient_table, [])
        )
    )
    periods = therapy_periods(patients, Warehouse(spark, data_dir)["traitement"])
    fit = fit_cox_on_periods(periods, {"current_omt_score": col("omt_score")})
    summary = fit.summary()
    count_exprs = (
        f"{patients.count()}L AS patients",
        f"{fit.population.events}L AS events",
    )
    return summary.selectExpr("term", *count_exprs, *summary.columns[1:])


def propensity_weighted_survival(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Compute propensity-weighted survival curves for high versus low OMT scores.

    The weights balance age, gender, comorbidity, frailty, ICU status and furosemide.
    """
    patients = _load_cardiovascular_complete_cases(
        spark, data_dir, patient_table, icu=True
    )
    patients = materialize(
        patients.withColumn("treated", as_flag(col("omt_score") >= HIGH_OMT)).drop(
            "patient_id"
        )
    )
    weighted_patients = with_treatment_weights(
        patients, "treated", _column_terms(*ADJUSTMENTS, "icu_stay_flag", "furosemide")
    )
    return weighted_kaplan_meier(weighted_patients, "weight", ["treated"])


def mortality_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
    test_from: str = "2022-01-01",
) -> DataFrame:
    """Train a risk model for the full cohort on all history codes, testing on admissions from `test_from` onward.

    Saves the model as `model` and scores all patients from the saved copy. The test-set ROC AUC
    is logged and saved in `evaluation`, along with the convergence status.
    """
    cohort = load_coded_followup(
        spark, data_dir, ["age_at_admission", "gender", "icu_stay_flag"], patient_table
    )
    test_start = lit(test_from).cast("timestamp_ntz")
    split_label = when(col(ADMISSION) < test_start, "train").otherwise("test")
    patients = materialize(risk.with_stems(cohort.withColumn("subset", split_label)))
    is_validation = col(ADMISSION) >= test_start - make_ym_interval(
        lit(VALIDATION_YEARS)
    )
    fit = risk.fit_risk_model(patients.filter("subset = 'train'"), is_validation)

    auxiliary_dir = get_auxiliary_dir(spark, output_dir, "mortality_risk_model")
    model_table = ResultTable(spark, f"{auxiliary_dir}/model").replace(fit.model)
    predictions = materialize(
        risk.with_risk(patients, model_table.read()).select(
            "patient_id", "subset", "event", "risk"
        )
    )

    test_auc = risk.area_under_roc(predictions.filter("subset = 'test'"))
    log.info("area under the ROC curve on the test patients: %s", test_auc)
    evaluation = [(test_auc, fit.prior_width, fit.steps, fit.converged)]
    schema = "test_auc double, prior_width double, steps int, converged boolean"
    save_all({"evaluation": literal_frame(spark, evaluation, schema)}, auxiliary_dir)
    return predictions
