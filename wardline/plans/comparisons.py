"""Analyses beyond the study protocol, covering other groups (such as matched pairs or centres) and other outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    inline,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from wardline.functions.flags import quoted
from wardline.functions.numbers import Z_95, percent
from wardline.models.propensity import fit_log_odds
from wardline.operators.demographics import with_demographics
from wardline.operators.diagnoses import STEM_LENGTH
from wardline.operators.followup import (
    fixed_horizon,
    find_nonpositive_followup,
    filter_valid_followup,
)
from wardline.operators.hospital_days import with_hospital_days
from wardline.operators.hospitalizations import ADMISSION, collapse, pick_index
from wardline.operators.joins import lookup_join
from wardline.operators.matching import match_controls
from wardline.operators.patterns import frequent_patterns
from wardline.operators.quality import union_reports
from wardline.operators.readmission import readmission_followup
from wardline.plans.cohort import select_stays
from wardline.plans.followup import (
    ANALYSIS_VARIABLES,
    OUTCOME_COLUMNS,
    load_analysis_frame,
    load_coded_followup,
    load_followup,
)
from wardline.plans.survival import TICK_DAYS
from wardline.sources.results import save_all, get_auxiliary_dir
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import materialize, run_concurrently
from wardline.survival import curves, logrank
from wardline.survival.rank_sum import mann_whitney

CASE_MIX = ("age_at_admission", "male", "charlson_score", "hfrs_score", "icu_stay_flag")
EXACT_MATCH_COLUMNS = ("centre", "male", "cv_history", "charlson_score")
BALANCE_VARIABLES = (
    "age_at_admission",
    "male",
    "cv_history",
    "charlson_score",
    "hfrs_score",
    "omt_score",
)


def study_by_factor(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
    variables: Sequence[str] = ("gender", "centre", "age_at_admission"),
) -> DataFrame:
    """Compute one-year survival curves for each level of each variable, with a log-rank test across levels.

    Patients with a null value are only counted. The numbers at risk and suspect follow-up records are also saved.
    """
    variables, keys = list(dict.fromkeys(variables)), ["variable", "level_value"]
    levels = map_from_arrays(
        lit(variables), array(*(col(quoted(name)).cast("string") for name in variables))
    )
    cohort = load_followup(spark, data_dir, variables, patient_table)
    unpivoted = cohort.select(
        *OUTCOME_COLUMNS, ADMISSION, "death_date", explode(levels).alias(*keys)
    )
    event_counts = materialize(curves.build_event_table_with_anomalies(unpivoted, keys))
    pooled_events = materialize(
        curves.pool_events(filter_valid_followup(event_counts), keys)
    )
    events = pooled_events.filter(col("level_value").isNotNull())

    def run_logrank_test(variable: str) -> DataFrame:
        subset = pooled_events.filter(col("variable") == variable)
        missing = subset.filter(col("level_value").isNull()).agg(
            coalesce(F.sum(curves.exit_count()), lit(0))
        )
        return logrank.multi_group_test(subset, "level_value").select(
            missing.scalar().alias("missing_patients"),
            col("statistic").alias("logrank_statistic"),
            col("dof").alias("logrank_dof"),
            col("p_value").alias("logrank_p"),
        )

    tables = {
        "suspect_followup": find_nonpositive_followup(
            event_counts.filter(col("variable") == variables[0])
        ),
        "at_risk": curves.numbers_at_risk(events, keys, TICK_DAYS),
        "logrank": union_reports(
            run_concurrently(
                spark, {name: partial(run_logrank_test, name) for name in variables}
            ),
            "variable",
        ),
    }
    logrank_results = save_all(
        tables, get_auxiliary_dir(spark, output_dir, "study_by_factor")
    )["logrank"].read()
    return curves.curve_with_interval(events, keys).join(
        broadcast(logrank_results), "variable"
    )


def study_matched_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
    max_age_gap: int = 2,
) -> DataFrame:
    """Match as many ICU patients as possible to similar controls from the same centre, and compare survival.

    Matching does not use outcomes. Both groups' covariate means before and after matching are saved as
    `balance`, and the matched groups' survival curves as `curves`.
    """
    variables = ["centre", *ANALYSIS_VARIABLES]
    patients = materialize(
        load_analysis_frame(spark, data_dir, patient_table, variables).dropna()
    )
    in_icu = col("icu_stay_flag") == 1
    pairs = materialize(
        match_controls(
            patients, in_icu, EXACT_MATCH_COLUMNS, "age_at_admission", max_age_gap
        )
    )
    matched = pairs.filter("control IS NOT NULL").select(
        inline(array(struct(*patients.columns), "control"))
    )

    def compute_means(df: DataFrame) -> DataFrame:
        averages = [avg(name).alias(f"mean_{name}") for name in BALANCE_VARIABLES]
        return df.groupBy("icu_stay_flag").agg(count("*").alias("patients"), *averages)

    tables = {
        "balance": union_reports(
            {"before": compute_means(patients), "after": compute_means(matched)},
            "matching",
        ),
        "curves": curves.curve_with_interval(
            curves.build_event_table(matched, ["icu_stay_flag"]), ["icu_stay_flag"]
        ),
    }
    save_all(tables, get_auxiliary_dir(spark, output_dir, "study_matched_pairs"))
    pair_counts = pairs.groupBy("centre").agg(count("control").alias("centre_pairs"))
    return lookup_join(pairs, pair_counts, ["centre"], "inner").selectExpr(
        "patient_id",
        "centre",
        "time_days",
        "event",
        "control.patient_id AS control_id",
        "control.time_days AS control_time_days",
        "control.event AS control_event",
        "centre_pairs",
    )


def study_readmission(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate readmission incidence within a year of discharge by ICU status, with death as a competing risk.

    Patients without valid follow-up are saved as `excluded`, with the exclusion reason.
    """
    tables = Warehouse(spark, data_dir)
    cohort = readmission_followup(
        collapse(select_stays(tables, icu=True)), tables["patient"]
    )
    outcomes = {
        "readmissions": "readmission",
        "deaths": "death",
        "censored": "censored",
    }
    excluded_id = when(col("reason").isNotNull(), col("patient_id")).alias("patient_id")
    count_exprs = [
        count_if(col("outcome") == outcome).alias(name)
        for name, outcome in outcomes.items()
    ]
    event_counts = materialize(
        cohort.groupBy("icu_stay_flag", "time_days", "reason", excluded_id).agg(
            *count_exprs
        )
    )
    excluded = event_counts.filter("reason IS NOT NULL").select("patient_id", "reason")
    save_all(
        {"excluded": excluded},
        get_auxiliary_dir(spark, output_dir, "study_readmission"),
    )
    incidence_columns = {
        "readmissions": "readmission_incidence",
        "deaths": "death_incidence",
    }
    return curves.cumulative_incidence(
        event_counts.filter("reason IS NULL"), incidence_columns, ["icu_stay_flag"]
    )


def study_days_out_of_hospital(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compare days alive and out of hospital in the year after admission by ICU status, using a Mann-Whitney test.

    Per-patient day counts are saved as `hospital_days`, and patients without valid follow-up as `excluded`.
    """
    tables = Warehouse(spark, data_dir)
    hospitalizations = materialize(collapse(select_stays(tables, icu=True)))
    cohort = fixed_horizon(
        with_demographics(pick_index(hospitalizations), tables["patient"])
    )
    cohort = materialize(
        cohort.select(
            "patient_id", "icu_stay_flag", ADMISSION, "death_date", "time_days"
        )
    )
    patient_outputs = {
        "hospital_days": with_hospital_days(
            filter_valid_followup(cohort), hospitalizations
        ).drop(ADMISSION, "death_date"),
        "excluded": cohort.filter("(time_days >= 0) IS NOT TRUE"),
    }
    saved = save_all(
        patient_outputs,
        get_auxiliary_dir(spark, output_dir, "study_days_out_of_hospital"),
    )
    counts = (
        saved["hospital_days"]
        .read()
        .groupBy("icu_stay_flag", "days_out")
        .agg(count("*").alias("patients"))
    )
    counts = materialize(counts)
    test_result = mann_whitney(counts, col("icu_stay_flag") == 1, "days_out").select(
        struct("*")
    )
    return counts.withColumn("test", test_result.scalar()).select(
        *counts.columns, "test.*"
    )


def multimorbidity_patterns(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    min_patients: int = 5,
    one_in: int = 1_000,
) -> DataFrame:
    """Find frequent combinations of history diagnoses, with their one-year mortality and lift.

    Diagnosis codes are truncated to their stems. A combination is frequent if it occurs in at least
    `min_patients` patients and has a support of at least `1 / one_in` among patients with valid follow-up.
    """
    patients = load_coded_followup(spark, data_dir, [], patient_table)
    stems = transform(
        array_remove("codes", ""), lambda code: substring(code, 1, STEM_LENGTH)
    )
    patterns = frequent_patterns(patients, stems, min_patients, one_in)
    return patterns.select(
        *patterns.columns[:-1],
        percent("events", "patients").alias("mortality_pct"),
        "lift",
    )


def centre_mortality_ratio(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Compute each centre's case-mix-adjusted ratio of observed to expected one-year deaths, with funnel plot limits.

    Risks are predicted by a single logistic regression over all complete cases. If the model cannot be fitted,
    only the counts are populated and the reason is logged.
    """
    variables = ["centre", *(name for name in CASE_MIX if name != "male")]
    patients = materialize(
        load_analysis_frame(spark, data_dir, patient_table, variables)
        .dropna()
        .drop("patient_id")
    )
    log_odds = fit_log_odds(patients, "event", {name: col(name) for name in CASE_MIX})
    risk = lit(None).cast("double") if log_odds is None else 1 / (1 + exp(-log_odds))

    def sum_as_decimal(column: Column) -> Column:
        """Sum as decimals so that the result does not depend on row order."""
        return F.sum(column.cast("decimal(25, 24)")).cast("double")

    centres = patients.groupBy("centre").agg(
        count("*").alias("patients"),
        F.sum("event").alias("observed"),
        sum_as_decimal(risk).alias("expected"),
        sum_as_decimal(risk * (1 - risk)).alias("variance"),
    )
    ratio = try_divide("observed", "expected")
    margin = try_divide(Z_95 * sqrt("variance"), "expected")
    limits = {
        "limit_lower": when(margin > 1, 0.0).otherwise(1 - margin),
        "limit_upper": 1 + margin,
    }
    funnel_columns = {
        "mortality_ratio": ratio,
        **limits,
        "outlier": ~ratio.between(*limits.values()),
    }
    return centres.withColumns(funnel_columns).drop("variance")
