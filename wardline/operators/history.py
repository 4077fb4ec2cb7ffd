"""Features derived from a patient's diagnosis history, computed in a single pass over the diagnoses."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode_outer,
    expr,
    size,
    when,
)

from wardline.functions.codes import CodeSet
from wardline.operators.code_bits import CodeBitmapLayout, RuleTable
from wardline.operators.hospitalizations import (
    HOSPITALIZATION_KEY,
    collapse,
    is_history,
    is_inclusion,
    pick_index,
)
from wardline.operators.scores import with_scores


class Measure(Protocol):
    """Columns derived from the code sets a patient matches, such as disease flags."""

    code_sets: Sequence[CodeSet]

    def columns(self, bits: CodeBitmapLayout) -> dict[str, str]:
        """Return a SQL expression for each of the measure's columns."""


class HistoryProfile:
    """Computes several measures together, plus scores if `score_rules` are passed as `scores`.

    `summarize(evidence(...))` returns one compact row per hospitalisation. These rows can be persisted
    and re-aggregated with newer evidence, which is how incremental refreshes and streaming work.
    """

    def __init__(self, *measures: Measure, scores: RuleTable | None = None):
        self.measures, self._scores = measures, scores
        self.bits = CodeBitmapLayout(
            code_set for measure in measures for code_set in measure.code_sets
        )

    def evidence(self, stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
        """Union stays with the relevant diagnoses, so that a group-by can combine them without a join."""
        linked_diagnoses = diagnoses.filter(col("hosp_id").isNotNull())
        return stays.unionByName(
            self._encode(linked_diagnoses), allowMissingColumns=True
        )

    def summarize(self, evidence: DataFrame, *extra: Column) -> DataFrame:
        """Aggregate per hospitalisation, with any `extra` aggregates. Flags are null if it has only diagnoses."""
        return collapse(self._rule_by_rule(evidence), *self._merged(), *extra)

    def cohort(self, summary: DataFrame) -> DataFrame:
        """Return each included patient's index hospitalisation, with measures computed from their history."""
        has_match = self.bits.any_set() | (size("rules") > 0 if self._scores else False)
        relevant = summary.filter(is_inclusion() | (is_history() & has_match))
        return self._decode(
            pick_index(self._rule_by_rule(relevant), *self._merged(where=is_history()))
        )

    def per_hospitalization(
        self, hospitalizations: DataFrame, diagnoses: DataFrame
    ) -> DataFrame:
        """Add measures to each hospitalisation, computed from its own diagnoses."""
        matches = (
            self._rule_by_rule(self._encode(diagnoses))
            .groupBy(*HOSPITALIZATION_KEY)
            .agg(*self._merged())
        )
        return self._decode(
            hospitalizations.join(matches, HOSPITALIZATION_KEY, "left").fillna(
                0, self.bits.words
            )
        )

    def digest(self) -> str:
        """Return a hash that changes whenever the bitmap layout, measure definitions or score rules change."""
        columns = [measure.columns(self.bits) for measure in self.measures]
        definition = (
            self.bits.code_sets,
            columns,
            self._scores and self._scores.fingerprint,
        )
        return hashlib.sha256(repr(definition).encode()).hexdigest()

    def _encode(self, diagnoses: DataFrame) -> DataFrame:
        encoded = self.bits.encode(diagnoses, self._scores)
        return (
            encoded.withColumn("rules", array("rule")).drop("rule")
            if self._scores
            else encoded
        )

    def _rule_by_rule(self, df: DataFrame) -> DataFrame:
        """Explode `rules` before aggregating, so that each group buffers only its distinct rules."""
        return df.withColumn("rule", explode_outer("rules")) if self._scores else df

    def _merged(self, where: Column | None = None) -> list[Column]:
        rules = collect_set(
            col("rule") if where is None else when(where, col("rule"))
        ).alias("rules")
        return self.bits.merged(where) + ([rules] if self._scores else [])

    def _decode(self, df: DataFrame) -> DataFrame:
        if self._scores:
            df = with_scores(df)
        columns = {
            name: expr(sql)
            for measure in self.measures
            for name, sql in measure.columns(self.bits).items()
        }
        return df.withColumns(columns).drop(*self.bits.words)
