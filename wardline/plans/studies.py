"""End-to-end survival studies.

Each study returns its curves with test results, and saves auxiliary tables in `<output_dir>/<study>_tables/`.
The cohort is read once per study; all outputs are derived from the same event table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, struct

from wardline.functions.flags import quoted
from wardline.operators.followup import (
    FollowupRule,
    fixed_horizon,
    last_seen_horizon,
    open_ended,
    find_nonpositive_followup,
    filter_valid_followup,
)
from wardline.operators.quality import followup_losses, union_reports
from wardline.plans.cohort import Definitions, patient_table_columns
from wardline.plans.followup import load_followup
from wardline.plans.survival import TICK_DAYS
from wardline.presets.diseases import CV_LABELS
from wardline.presets.drugs import OMT_LEVELS
from wardline.presets.wards import ICU_LABELS
from wardline.sources.results import ResultTable, save_all, get_auxiliary_dir
from wardline.sources.workspace import materialize, run_concurrently
from wardline.survival import contingency, curves, logrank

# Inclusion criteria for each study population, as column-to-value equality filters.
POPULATIONS = {
    "all": {},
    "icu": {"icu_stay_flag": 1},
    "non_icu": {"icu_stay_flag": 0},
    "cv": {"cv_history": 1},
    "icu_cv": {"icu_stay_flag": 1, "cv_history": 1},
}

_REDUCED_TICK_DAYS = tuple(day for day in TICK_DAYS if day != 350)
_OMT_LABELS = {level: f"OMT {level}" for level in OMT_LEVELS}


def filter_cohort(cohort: DataFrame, population: Mapping[str, int]) -> DataFrame:
    """Return the patients matching every column-value pair in `population`."""
    for name, value in population.items():
        cohort = cohort.filter(col(name) == value)
    return cohort


def _with_test_columns(
    curve: DataFrame, test_result: ResultTable, **columns: str
) -> DataFrame:
    """Add columns from a saved test result to every row, specified as `alias=source_column` keyword arguments."""
    test_values = test_result.read().select(
        first(
            struct(
                *(col(source_col).alias(alias) for alias, source_col in columns.items())
            )
        )
    )
    return curve.withColumn("test", test_values.scalar()).select(
        *curve.columns, "test.*"
    )


@dataclass(frozen=True)
class SurvivalComparison(ABC):
    """Base class for studies comparing one-year survival across the labelled levels of `group`.

    `population` defines the inclusion criteria as a mapping of columns to required values.
    """

    name: str
    group: str
    labels: Mapping[int, str]
    population: Mapping[str, int] = field(default_factory=dict)
    tick_days: Sequence[int] = TICK_DAYS
    with_overall_tables: bool = False

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        patient_table: str | None = None,
        output_dir: str | None = None,
    ) -> DataFrame:
        """Save the auxiliary tables and return the survival curves, with test results on every row."""
        cohort = load_followup(
            spark, data_dir, [self.group, *self.population], patient_table
        )
        unfiltered_events = materialize(
            curves.build_event_table_with_anomalies(
                filter_cohort(cohort, self.population), [self.group]
            )
        )
        # The event table has at most 366 rows per level, so use one partition to avoid further shuffles.
        events = materialize(
            curves.pool_events(filter_valid_followup(unfiltered_events), [self.group])
        ).coalesce(1)
        tables = {
            "suspect_followup": find_nonpositive_followup(unfiltered_events),
            "at_risk": curves.numbers_at_risk(events, [self.group], self.tick_days),
        }
        if self.with_overall_tables:
            pooled_events = curves.pool_events(events)
            tables["overall_curve"] = curves.curve_with_interval(pooled_events)
            tables["life_table"] = curves.monthly_life_table(pooled_events)
        auxiliary_dir = get_auxiliary_dir(spark, output_dir, self.name)
        tasks = {
            "tests": lambda: save_all(self._tests(events), auxiliary_dir),
            "tables": lambda: save_all(tables, auxiliary_dir),
        }
        test_results = run_concurrently(spark, tasks)["tests"]
        return self._with_tests(
            curves.curve_with_interval(events, [self.group]), test_results
        )

    @abstractmethod
    def _tests(self, events: DataFrame) -> dict[str, DataFrame]:
        """Return the group comparison tables, keyed by output name."""

    @abstractmethod
    def _with_tests(
        self, curve: DataFrame, saved: Mapping[str, ResultTable]
    ) -> DataFrame:
        """Add the saved test results to the survival curves."""


class TwoGroupComparison(SurvivalComparison):
    """Compares levels 0 and 1 using a log-rank test and a chi-square test of their outcomes."""

    def _tests(self, events: DataFrame) -> dict[str, DataFrame]:
        contingency_table = contingency.build_contingency_table(events, self.group)
        return {
            "outcomes": contingency.outcomes_by_group(events, self.group, self.labels),
            "chi_square": contingency.independence_test(
                contingency_table, self.group, "event"
            ),
            "logrank": logrank.with_significance(
                logrank.two_sample_test(events, col(self.group) == 1)
            ),
        }

    def _with_tests(
        self, curve: DataFrame, saved: Mapping[str, ResultTable]
    ) -> DataFrame:
        curve = _with_test_columns(
            curve, saved["logrank"], logrank_statistic="statistic", logrank_p="p_value"
        )
        return _with_test_columns(
            curve, saved["chi_square"], chi2_statistic="statistic", chi2_p="p_value"
        )


class MultiGroupComparison(SurvivalComparison):
    """Compares any number of levels using a single k-sample log-rank test."""

    def _tests(self, events: DataFrame) -> dict[str, DataFrame]:
        return {
            "logrank": logrank.with_significance(
                logrank.multi_group_test(events, self.group)
            )
        }

    def _with_tests(
        self, curve: DataFrame, saved: Mapping[str, ResultTable]
    ) -> DataFrame:
        test_result = saved["logrank"]
        return _with_test_columns(
            curve,
            test_result,
            logrank_statistic="statistic",
            logrank_dof="dof",
            logrank_p="p_value",
        )


def study_icu(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare one-year survival by ICU status, and save the overall curve and life table."""
    study = TwoGroupComparison(
        "study_icu", "icu_stay_flag", ICU_LABELS, with_overall_tables=True
    )
    return study.run(spark, data_dir, patient_table, output_dir)


def study_cv_in_icu(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare one-year survival by cardiovascular history among ICU patients."""
    study = TwoGroupComparison(
        "study_cv_in_icu",
        "cv_history",
        CV_LABELS,
        POPULATIONS["icu"],
        _REDUCED_TICK_DAYS,
    )
    return study.run(spark, data_dir, patient_table, output_dir)


def study_cv_outside_icu(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare one-year survival by cardiovascular history among non-ICU patients."""
    study = TwoGroupComparison(
        "study_cv_outside_icu",
        "cv_history",
        CV_LABELS,
        POPULATIONS["non_icu"],
        _REDUCED_TICK_DAYS,
    )
    return study.run(spark, data_dir, patient_table, output_dir)


def study_omt(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare one-year survival by OMT score in the full cohort."""
    study = MultiGroupComparison("study_omt", "omt_score", _OMT_LABELS)
    return study.run(spark, data_dir, patient_table, output_dir)


def study_omt_in_cv(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare one-year survival by OMT score among patients with a cardiovascular history."""
    study = MultiGroupComparison(
        "study_omt_in_cv", "omt_score", _OMT_LABELS, POPULATIONS["cv"]
    )
    return study.run(spark, data_dir, patient_table, output_dir)


def study_omt_in_icu_cv(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare one-year survival by OMT score among ICU patients with a cardiovascular history."""
    study = MultiGroupComparison(
        "study_omt_in_icu_cv", "omt_score", _OMT_LABELS, POPULATIONS["icu_cv"]
    )
    return study.run(spark, data_dir, patient_table, output_dir)


def _load_events_by_cv_history(
    spark: SparkSession, data_dir: str, saved: str | None, rule: FollowupRule
) -> DataFrame:
    return curves.build_event_table(
        load_followup(spark, data_dir, ["cv_history"], saved, rule), ["cv_history"]
    )


def study_cv_fixed_horizon(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Compute one-year curves by cardiovascular history, assuming patients with no recorded death are alive."""
    events = _load_events_by_cv_history(spark, data_dir, patient_table, fixed_horizon)
    return curves.kaplan_meier(filter_valid_followup(events), ["cv_history"])


def study_cv_one_year(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Compute one-year curves by cardiovascular history, censored at the last contact."""
    events = _load_events_by_cv_history(
        spark, data_dir, patient_table, last_seen_horizon
    )
    return curves.kaplan_meier(filter_valid_followup(events), ["cv_history"])


def study_cv_long_term(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute long-term curves by cardiovascular history, and save the excluded patient count as `followup_audit`."""
    events = materialize(
        _load_events_by_cv_history(spark, data_dir, patient_table, open_ended)
    )
    save_all(
        {"followup_audit": followup_losses(events)},
        get_auxiliary_dir(spark, output_dir, "study_cv_long_term"),
    )
    return curves.kaplan_meier(filter_valid_followup(events), ["cv_history"])


def study_population_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
    populations: Sequence[str] = tuple(POPULATIONS),
) -> DataFrame:
    """Export the patient table with one-year follow-up to one plain Parquet directory per study population.

    Rows with nulls or negative follow-up times are retained. Returns the rows read back from the saved extracts.
    """
    if unknown_populations := set(populations) - set(POPULATIONS):
        raise ValueError(
            f"there is no population {', '.join(sorted(unknown_populations))}; choose from {', '.join(POPULATIONS)}"
        )
    columns = [
        *patient_table_columns(Definitions.of(spark, patient_table).diseases),
        "cv_history",
    ]
    cohort = load_followup(spark, data_dir, columns, patient_table)
    cohort = materialize(
        cohort.select("patient_id", *map(quoted, columns), "time_days", "event")
    )
    extracts = {name: filter_cohort(cohort, POPULATIONS[name]) for name in populations}
    saved_extracts = save_all(
        extracts, get_auxiliary_dir(spark, output_dir, "study_population_extracts")
    )
    return union_reports(
        {name: extract.read() for name, extract in saved_extracts.items()}, "population"
    )
