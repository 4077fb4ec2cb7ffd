"""Standalone survival curves, tables and tests. Unless noted, follow-up uses the fixed one-year horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    col,
    explode,
    lit,
    substring,
    transform,
    year,
)

from wardline.operators.diagnoses import STEM_LENGTH
from wardline.operators.followup import (
    open_ended,
    apply_all_followup_rules,
    filter_valid_followup,
)
from wardline.operators.hospitalizations import ADMISSION
from wardline.operators.joins import with_all_levels
from wardline.plans.cohort import load_cohort
from wardline.plans.followup import DATE_COLUMNS, load_coded_followup, load_followup
from wardline.presets.wards import ICU_LABELS
from wardline.sources.results import ResultTable
from wardline.sources.workspace import materialize, resolve_output_dir
from wardline.survival import contingency, curves, logrank
from wardline.survival.concordance import PAIR_KINDS, concordance, concordance_index
from wardline.survival.curves import build_event_table

# Time points, in days, for the numbers-at-risk table under a one-year curve.
TICK_DAYS = (0, 50, 100, 150, 200, 250, 300, 350, 365)
# Time points, in days, at which survival estimates are reported.
LANDMARK_DAYS = (30, 90, 365)


def _events(
    spark: SparkSession, data_dir: str, saved: str | None, by: Sequence[str] = ()
) -> DataFrame:
    return build_event_table(
        filter_valid_followup(load_followup(spark, data_dir, by, saved)), by
    )


def km_overall(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Compute the Kaplan-Meier curve and 95% confidence interval for the full cohort."""
    return curves.curve_with_interval(_events(spark, data_dir, patient_table))


def km_by_group(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    group: str = "icu_stay_flag",
) -> DataFrame:
    """Compute a Kaplan-Meier curve and 95% confidence interval per level of the patient table column `group`."""
    return curves.curve_with_interval(
        _events(spark, data_dir, patient_table, [group]), [group]
    )


def at_risk_table(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Return the at-risk, death and censoring counts shown under the survival curves by OMT score."""
    return curves.numbers_at_risk(
        _events(spark, data_dir, patient_table, ["omt_score"]), ["omt_score"], TICK_DAYS
    )


def life_table(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Build the monthly life table for the first year after the index admission."""
    return curves.monthly_life_table(_events(spark, data_dir, patient_table))


def outcome_table(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Summarize deaths, survivors and mortality, overall and by ICU status."""
    events = _events(spark, data_dir, patient_table, ["icu_stay_flag"])
    return contingency.outcomes_by_group(events, "icu_stay_flag", ICU_LABELS)


def crosstab_margins(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    group: str = "cv_history",
) -> DataFrame:
    """Cross-tabulate a patient table column against one-year vital status, with row and column totals."""
    return contingency.vital_status_crosstab(
        _events(spark, data_dir, patient_table, [group]), group
    )


def chi_square_test(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Test whether one-year mortality is independent of ICU status, and report the expected frequencies."""
    contingency_table = contingency.build_contingency_table(
        _events(spark, data_dir, patient_table, ["icu_stay_flag"]), "icu_stay_flag"
    )
    return contingency.independence_test(contingency_table, "icu_stay_flag", "event")


def logrank_two_sample(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Run a log-rank test of ICU versus non-ICU survival and report its statistical significance."""
    events = _events(spark, data_dir, patient_table, ["icu_stay_flag"])
    return logrank.with_significance(
        logrank.two_sample_test(events, col("icu_stay_flag") == 1)
    )


def logrank_stratified(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Run the ICU log-rank test stratified by centre, to control for confounding from differences between centres."""
    events = _events(spark, data_dir, patient_table, ["centre", "icu_stay_flag"])
    return logrank.two_sample_test(events, col("icu_stay_flag") == 1, strata=["centre"])


def logrank_k_sample(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Run a k-sample log-rank test across all OMT scores."""
    return logrank.multi_group_test(
        materialize(_events(spark, data_dir, patient_table, ["omt_score"])), "omt_score"
    )


def logrank_pairwise_omt(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Run pairwise log-rank tests between OMT scores, with Bonferroni correction."""
    test_results = logrank.pairwise_tests(
        _events(spark, data_dir, patient_table, ["omt_score"]), "omt_score"
    )
    return test_results.withColumnsRenamed({"low": "omt_low", "high": "omt_high"})


def logrank_code_screen(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Run a one-vs-rest log-rank test for each history code stem, controlling the false discovery rate."""
    stems = array_distinct(
        transform(
            array_remove("codes", ""), lambda code: substring(code, 1, STEM_LENGTH)
        )
    )
    # Append a null stem for every patient, so the null group holds the totals for the full population.
    exploded_stems = explode(array_append(stems, lit(None).cast("string")))
    patients = load_coded_followup(spark, data_dir, [], patient_table)
    events = materialize(
        build_event_table(
            patients.withColumn("code_stem", exploded_stems), ["code_stem"]
        )
    )
    stem_events = events.filter("code_stem IS NOT NULL")
    overall_events = events.filter("code_stem IS NULL")
    test_results = logrank.one_vs_rest_tests(stem_events, overall_events, "code_stem")
    return logrank.with_false_discovery_rate(test_results.drop("variance"))


def followup_rule_comparison(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Report survival at landmark days and median survival by cardiovascular history under each follow-up rule."""
    group_cols = ["followup_rule", "cv_history"]
    outcomes = filter_valid_followup(
        apply_all_followup_rules(
            load_cohort(spark, data_dir, [*DATE_COLUMNS, "cv_history"], patient_table)
        )
    )
    return curves.summarize_curves(
        curves.kaplan_meier(build_event_table(outcomes, group_cols), group_cols),
        group_cols,
        LANDMARK_DAYS,
    )


def survival_by_centre(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute long-term curves by centre, admission year and ICU status, and save them partitioned by centre."""
    group_cols = ["centre", "admission_year", "icu_stay_flag"]
    outcomes = filter_valid_followup(
        load_followup(
            spark, data_dir, ["centre", "icu_stay_flag"], patient_table, open_ended
        )
    )
    events = build_event_table(
        outcomes.withColumn("admission_year", year(ADMISSION)), group_cols
    )
    result_table = ResultTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/survival_by_centre"
    )
    result_table.replace(
        curves.curve_with_interval(events, group_cols).hint("rebalance", "centre"),
        partition_by=["centre"],
    )
    # `centre` is never null, but Spark reads an empty-string partition value back as null.
    return result_table.read().fillna("", ["centre"])


def score_concordance(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Compute the concordance index (C-index) of age, comorbidity index and frailty score for long-term survival."""
    score_cols = ["age_at_admission", "charlson_score", "hfrs_score"]
    outcomes = filter_valid_followup(
        load_followup(spark, data_dir, score_cols, patient_table, open_ended)
    )
    events = build_event_table(
        outcomes.unpivot(["time_days", "event"], score_cols, "score", "value"),
        ["score", "value"],
    )
    pair_counts = with_all_levels(
        concordance(materialize(events), "value", by=["score"]), score=score_cols
    )
    count_cols = [col(kind).cast("long") for kind in PAIR_KINDS]
    return pair_counts.select(
        "score", "patients", *count_cols, concordance_index().alias("c_index")
    )
