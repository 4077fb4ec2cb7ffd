"""Descriptive statistics for a cohort. Each table scans the cohort once, regardless of the number of variables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from wardline.functions.flags import quoted, recode
from wardline.functions.numbers import format_one_decimal, percent_or_zero
from wardline.operators.hospitalizations import ADMISSION
from wardline.operators.joins import with_all_levels
from wardline.operators.quantiles import (
    linear_quantile,
    nearest_quantile,
    with_positions,
)
from wardline.sources.literals import literal_frame

OVERALL_LABEL = "Whole"


def count_frequencies(
    df: DataFrame,
    variables: Sequence[str],
    dtype: str = "double",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per `variable` and `value`, including nulls. Values are cast to `dtype`."""
    typed = df.selectExpr(
        *by,
        *(f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}" for name in variables),
    )
    return (
        typed.unpivot(list(by), None, "variable", "value")
        .groupBy(*by, "variable", "value")
        .agg(count("*").alias("frequency"))
    )


def level_counts(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count patients per level of each grouping variable. Levels are numbered in ascending order; null is 0."""
    numeric_cols = [
        name for name, dtype in df.dtypes if name in variables and dtype != "string"
    ]
    numeric_value = when(
        col("variable").isin(numeric_cols), col("value").try_cast("double")
    )
    level_window = Window.partitionBy("variable").orderBy(
        numeric_value.asc_nulls_last(), asc_nulls_last("value")
    )
    return count_frequencies(df, variables, "string").select(
        "variable",
        when(col("value").isNull(), 0)
        .otherwise(row_number().over(level_window))
        .alias("level_no"),
        col("value").alias("level_value"),
        col("frequency").alias("patients"),
    )


def describe_frequencies(value_frequencies: DataFrame) -> DataFrame:
    """Aggregate `(value, frequency)` rows to one row of count, mean, sample standard deviation, range and quartiles."""
    value = col("value")
    frequency = col("frequency")
    mean = try_divide(F.sum(value * frequency).over(Window.partitionBy()), "known")
    sum_of_squares = F.sum(frequency * (value - col("mean")) ** 2)
    return (
        with_positions(value_frequencies)
        .withColumn("mean", mean)
        .agg(
            coalesce(F.sum(frequency), lit(0)).alias("rows"),
            coalesce(F.max("known"), lit(0)).alias("n"),
            F.max("mean").alias("mean"),
            sqrt(try_divide(sum_of_squares, F.max("known") - 1)).alias("sd"),
            F.min(value).alias("min"),
            linear_quantile(0.25).alias("q1"),
            linear_quantile(0.5).alias("median"),
            linear_quantile(0.75).alias("q3"),
            F.max(value).alias("max"),
        )
    )


def baseline_characteristics(
    cohort: DataFrame,
    group_col: str,
    labels: Mapping[int, str],
    continuous: Sequence[str],
    binary: Sequence[str],
) -> DataFrame:
    """Compute baseline characteristics, with one row per variable and stratum, including an overall stratum.

    The `patients` row comes first. Continuous variables are formatted as 'median [q1-q3]' and flags as 'n (pct%)'.
    """
    counts = count_frequencies(
        cohort.withColumn("patients", lit(1)),
        ["patients", *continuous, *binary],
        by=[group_col],
    )
    strata = array_compact(array(lit(OVERALL_LABEL), recode(col(group_col), labels)))
    stats = (
        with_positions(
            counts.withColumn("stratum", explode(strata)), ["variable", "stratum"]
        )
        .groupBy("variable", "stratum")
        .agg(
            F.sum("frequency").alias("size"),
            F.max("known").alias("known"),
            F.sum(when(col("value") == 1, col("frequency"))).alias("ones"),
            linear_quantile(0.5).alias("median"),
            nearest_quantile(0.25).alias("q1"),
            nearest_quantile(0.75).alias("q3"),
        )
    )
    kinds = {
        "patients": "size",
        **dict.fromkeys(continuous, "continuous"),
        **dict.fromkeys(binary, "binary"),
    }
    layout = literal_frame(
        cohort.sparkSession,
        [
            (i, name, kinds[name], stratum)
            for i, name in enumerate(kinds, 1)
            for stratum in (OVERALL_LABEL, *labels.values())
        ],
        "row_no int, variable string, kind string, stratum string",
    )
    is_continuous = col("kind") == "continuous"
    return (
        layout.join(stats, ["variable", "stratum"], "left")
        .select(
            "row_no",
            "variable",
            "stratum",
            coalesce(
                when(is_continuous, col("known")).otherwise(col("ones")), lit(0)
            ).alias("n"),
            when(col("kind") == "binary", percent_or_zero("ones", "size")).alias("pct"),
            *(
                when(is_continuous, col(name)).alias(name)
                for name in ("median", "q1", "q3")
            ),
            "kind",
        )
        .withColumn("cell", _format_cell())
        .drop("kind")
    )


def _format_cell() -> Column:
    median_iqr = concat(
        format_one_decimal("median"),
        lit(" ["),
        format_one_decimal("q1"),
        lit("-"),
        format_one_decimal("q3"),
        lit("]"),
    )
    count_pct = concat("n", lit(" ("), format_one_decimal("pct"), lit("%)"))
    return recode(
        col("kind"),
        {
            "size": col("n").cast("string"),
            "continuous": median_iqr,
            "binary": count_pct,
        },
    )


def format_baseline_table(baseline: DataFrame, labels: Mapping[int, str]) -> DataFrame:
    """Pivot the small `baseline_characteristics` output to one row per variable and one text column per stratum."""
    cells = [
        F.max(when(col("stratum") == name, col("cell"))).alias(name)
        for name in (OVERALL_LABEL, *labels.values())
    ]
    return (
        baseline.coalesce(1).groupBy("row_no", "variable").agg(*cells).orderBy("row_no")
    )


def drug_use_by_disease(
    cohort: DataFrame, diseases: Sequence[str], drugs: Sequence[str], score_col: str
) -> DataFrame:
    """Return the patient count, patient count per drug, score range and `cohort_size` for each `disease`."""
    combination_counts = cohort.groupBy(
        *map(quoted, diseases), *drugs, score_col
    ).count()
    has_disease = col("has") == 1
    counts = (
        combination_counts.unpivot([*drugs, score_col, "count"], None, "disease", "has")
        .groupBy("disease")
        .agg(
            F.sum("count").alias("cohort_size"),
            F.sum(when(has_disease, col("count"))).alias("patients"),
            *(
                expr(f"sum(count) FILTER (WHERE has = 1 AND {drug} = 1)").alias(drug)
                for drug in drugs
            ),
            F.min(when(has_disease, col(score_col))).alias(f"min_{score_col}"),
            F.max(when(has_disease, col(score_col))).alias(f"max_{score_col}"),
        )
    )
    score_range = {
        name: when(col("patients") > 0, col(name))
        for name in (f"min_{score_col}", f"max_{score_col}")
    }
    return with_all_levels(counts, disease=diseases).withColumns(score_range)


def disease_profiles(
    diseases: DataFrame,
    patient_diseases: DataFrame,
    cohort: DataFrame,
    drugs: Sequence[str],
) -> DataFrame:
    """Compute prevalence (overall and by ICU status), drug use and OMT score range for each row of `diseases`.

    `patient_diseases` has one row per disease of each `cohort` patient, so any number of diseases is supported.
    """
    in_icu = col("icu_stay_flag") == 1
    strata = {
        "patients": ("cohort", lit(True)),
        "icu_patients": ("icu", in_icu),
        "non_icu_patients": ("non_icu", ~in_icu),
    }
    count_exprs = [
        count_if(condition).alias(name) for name, (_, condition) in strata.items()
    ]
    counts = patient_diseases.groupBy(*diseases.columns).agg(
        *count_exprs,
        *(count_if(col(drug) == 1).alias(drug) for drug in drugs),
        F.min("omt_score").alias("min_omt_score"),
        F.max("omt_score").alias("max_omt_score"),
    )
    profiles = diseases.join(counts, diseases.columns, "left").fillna(0, list(strata))
    prevalences = [
        column
        for name, (stratum, _) in strata.items()
        for column in (
            name,
            percent_or_zero(name, f"everyone.{name}").alias(f"pct_of_{stratum}"),
        )
    ]
    return profiles.withColumn(
        "everyone", cohort.agg(struct(*count_exprs)).scalar()
    ).select(
        *diseases.columns,
        *prevalences,
        *(percent_or_zero(drug, "patients").alias(f"pct_{drug}") for drug in drugs),
        "min_omt_score",
        "max_omt_score",
    )


def score_distribution(
    cohort: DataFrame,
    score_col: str,
    levels: Sequence[int],
    populations: Mapping[str, Column],
) -> DataFrame:
    """Count patients per population and score level, and compute each population's share of the cohort."""
    membership = cohort.select(
        score_col, *(condition.alias(name) for name, condition in populations.items())
    )
    counts = (
        membership.unpivot(score_col, None, "population", "member")
        .groupBy("population", score_col)
        .agg(count_if("member").alias("patients"), count("*").alias("everyone"))
    )
    window = Window.partitionBy("population")
    population_size = F.sum("patients").over(window)
    cohort_size = F.sum("everyone").over(window)
    return with_all_levels(
        counts, **{"population": list(populations), score_col: levels}
    ).select(
        "population",
        score_col,
        "patients",
        percent_or_zero("patients", population_size).alias("pct"),
        population_size.alias("population_size"),
        cohort_size.alias("cohort_size"),
        percent_or_zero(population_size, cohort_size).alias("population_pct"),
    )


def histograms(
    cohort: DataFrame, score_cols: Sequence[str], bins: int = 20, decimals: int = 1
) -> DataFrame:
    """Compute an equal-width histogram per score. Bins are left-closed; the last also includes its upper edge.

    Scores are rounded to `decimals` places and binned with integer arithmetic, so floating-point error
    cannot put an edge value in the wrong bin. A constant score gets a range of width 1 centred on it.
    """
    scale = 2 * 10**decimals
    frequencies = count_frequencies(cohort, score_cols).filter(col("value").isNotNull())
    scaled = frequencies.withColumn(
        "value", F.round(col("value") * 10**decimals).cast("long") * 2
    )
    min_value, max_value = (
        agg_fn("value").over(Window.partitionBy("variable"))
        for agg_fn in (F.min, F.max)
    )
    margin = when(min_value == max_value, scale // 2).otherwise(0)
    with_range = scaled.withColumns(
        {"low": min_value - margin, "width": max_value - min_value + 2 * margin}
    )
    in_bin = f"bin_no = least((value - low) * {bins} div width + 1, {bins})"
    return (
        with_range.withColumn("bin_no", explode(sequence(lit(1), lit(bins))))
        .groupBy("variable", "low", "width", "bin_no")
        .agg(expr(f"sum(if({in_bin}, frequency, 0)) AS patients"))
        .selectExpr(
            "variable AS score",
            "bin_no",
            f"(low * {bins} + width * (bin_no - 1)) / {bins * scale} AS lower_edge",
            f"(low * {bins} + width * bin_no) / {bins * scale} AS upper_edge",
            "patients",
        )
    )


def monthly_inclusions(cohort: DataFrame) -> DataFrame:
    """Count total and ICU patients per centre and admission month, excluding null admission dates."""
    return (
        cohort.filter(col(ADMISSION).isNotNull())
        .groupBy("centre", trunc(ADMISSION, "month").alias("month_start"))
        .agg(count("*").alias("patients"), F.sum("icu_stay_flag").alias("icu_patients"))
    )
