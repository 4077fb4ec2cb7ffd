"""Mortality risk model: ridge logistic regression in MLlib, trained on all history codes.

The model is a plain table of `(kind, feature, log_odds)` rows, which a clinician can read and any
SQL engine can apply.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode_outer,
    lit,
    substring,
    transform,
    when,
)

from wardline.functions.flags import as_flag
from wardline.operators.diagnoses import STEM_LENGTH
from wardline.operators.joins import lookup_join
from wardline.sources.literals import literal_frame
from wardline.sources.workspace import (
    materialize,
    run_concurrently,
    estimate_task_count,
)

log = logging.getLogger(__name__)

# Candidate standard deviations for the normal prior (ridge penalty) on each code's log odds ratio. Ties
# resolve to the earlier candidate. Rare codes need no special handling: the prior shrinks their weights towards 0.
PRIOR_SCALES = (0.1, 0.03, 0.3)
TOLERANCE = 1e-6
# Iteration limit. A fit that reaches it is reported as not converged.
MAX_STEPS = 2_000
# Smaller partitions are not worth the task overhead, which is paid on every iteration.
EXAMPLES_PER_TASK = 100_000
# Multiplier for the age, gender and ICU features, which widens their prior by the same factor.
CLINICAL_SCALE = 20.0
# Ages outside this range are treated as birth date errors.
PLAUSIBLE_AGES = (0, 110)
TYPICAL_AGE = 75

_MAX_VOCAB_SIZE = 2**31 - 1
_MODEL_SCHEMA = "kind string, feature string, log_odds double"


class RiskFit(NamedTuple):
    """Training result: the coefficient table, selected prior scale, iteration count and convergence status."""

    model: DataFrame
    prior_width: float | None = None
    steps: int = 0
    converged: bool = True


def with_stems(patients: DataFrame) -> DataFrame:
    """Extend each patient's `codes` with their stems (ICD-10 categories), formatted as 'I50*'."""
    stems = transform(
        "codes", lambda code: concat(substring(code, 1, STEM_LENGTH), lit("*"))
    )
    return patients.withColumn("codes", array_union("codes", stems))


def _clinical_features() -> dict[str, Column]:
    age = col("age_at_admission")
    gender = col("gender")
    is_valid_age = age.between(*PLAUSIBLE_AGES)
    return {
        "decades_over_typical_age": when(
            is_valid_age, (age - TYPICAL_AGE) / 10
        ).otherwise(0),
        "age_unknown": 1 - as_flag(is_valid_age),
        "male": as_flag(gender == "M"),
        "female": as_flag(gender == "F"),
        "intensive_care": col("icu_stay_flag"),
    }


def _fit_ridge(examples: DataFrame, prior_scale: float) -> LogisticRegressionModel:
    penalty = 1 / (examples.count() * prior_scale**2)
    options = {
        "regParam": penalty,
        "standardization": False,
        "tol": TOLERANCE,
        "maxIter": MAX_STEPS,
    }
    return LogisticRegression(labelCol="event", **options).fit(examples)


def _select_prior_scale(examples: DataFrame) -> float:
    """Fit each prior scale on the training split and return the one with the highest `validation` log-likelihood."""
    train_df = examples.filter("NOT validation")
    validation_df = examples.filter("validation")
    if validation_df.isEmpty() or train_df.select("event").distinct().count() < 2:
        return PRIOR_SCALES[0]

    def log_likelihood(scale: float) -> float:
        label_probability = vector_to_array("probability")[col("event")]
        return (
            _fit_ridge(train_df, scale)
            .transform(validation_df)
            .agg(avg(F.log(label_probability)))
            .first()[0]
        )

    scores = run_concurrently(
        examples.sparkSession,
        {str(scale): partial(log_likelihood, scale) for scale in PRIOR_SCALES},
    )
    return max(PRIOR_SCALES, key=lambda scale: scores[str(scale)])


def fit_risk_model(patients: DataFrame, is_validation: Column) -> RiskFit:
    """Train a model to predict `event` from age, gender, ICU stay and all `codes`. Empty input gives an empty model.

    Rows matching `is_validation` are held out to tune the prior scale. The final model is then fitted on all rows.
    """
    if not (patient_count := patients.count()):
        return RiskFit(literal_frame(patients.sparkSession, [], _MODEL_SCHEMA))
    clinical_features = {
        name: value * CLINICAL_SCALE for name, value in _clinical_features().items()
    }
    vectorizer = CountVectorizer(
        inputCol="codes", outputCol="code_vector", vocabSize=_MAX_VOCAB_SIZE
    ).fit(patients)
    vocabulary = vectorizer.vocabulary
    input_cols = (
        [*clinical_features, "code_vector"] if vocabulary else list(clinical_features)
    )
    encoded = vectorizer.transform(patients.withColumns(clinical_features))
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        encoded
    )
    num_partitions = estimate_task_count(
        patients.sparkSession, patient_count, EXAMPLES_PER_TASK
    )
    examples = materialize(
        assembled.select(
            "event", "features", is_validation.alias("validation")
        ).repartition(num_partitions)
    )
    prior_scale = _select_prior_scale(examples)
    lr_model = _fit_ridge(examples, prior_scale)
    if (iterations := lr_model.summary.totalIterations) >= MAX_STEPS:
        log.warning("the risk model has not converged after %d steps", iterations)
    features = [
        *(("clinical", name) for name in clinical_features),
        *(("code", code) for code in vocabulary),
    ]
    rows = [
        (kind, feature, weight * (CLINICAL_SCALE if kind == "clinical" else 1))
        for (kind, feature), weight in zip(features, lr_model.coefficients.toArray())
    ]
    model = literal_frame(
        patients.sparkSession,
        [("clinical", "intercept", lr_model.intercept), *rows],
        _MODEL_SCHEMA,
    )
    return RiskFit(model, prior_scale, iterations, iterations < MAX_STEPS)


def with_risk(patients: DataFrame, model: DataFrame) -> DataFrame:
    """Replace `codes` with `risk`, the predicted probability that `event` is 1. Unseen codes are ignored."""
    feature_exprs = {"intercept": lit(1), **_clinical_features()}
    clinical_weights = sorted(
        model.filter("kind = 'clinical'").select("feature", "log_odds").collect()
    )
    # Decimal sums are order-independent, so patients with identical features get identical risks.
    code_weights = model.filter("kind = 'code'").select(
        "feature", col("log_odds").cast("decimal(18, 14)")
    )
    group_cols = [name for name in patients.columns if name != "codes"]
    weighted_codes = lookup_join(
        patients.withColumn("feature", explode_outer("codes")),
        code_weights,
        ["feature"],
        "left",
    )
    code_log_odds = coalesce(F.sum("log_odds").cast("double"), lit(0.0))
    log_odds = sum(
        (feature_exprs[feature] * weight for feature, weight in clinical_weights),
        code_log_odds,
    )
    return weighted_codes.groupBy(*group_cols).agg(
        (1 / (1 + exp(-log_odds))).alias("risk")
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of `risk`, counting ties as half, or None unless both `event` classes are present."""
    (has_both_classes,) = predictions.agg(F.min("event") < F.max("event")).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="event", numBins=0
    )
    return evaluator.evaluate(predictions) if has_both_classes else None
