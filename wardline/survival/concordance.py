"""Harrell's concordance index, computed exactly over all comparable pairs without materialising them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
)

from wardline.sources.workspace import materialize

PAIR_KINDS = ("concordant", "discordant", "tied")


def concordance(events: DataFrame, risk_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count concordant, discordant and tied pairs in an event table grouped by `risk_col`. Scans the table twice.

    A patient who dies is comparable with every patient who has a later time or is censored on the same
    day. The pair is concordant if the patient who died has the higher risk, discordant if lower, and
    tied if equal. Pair counts are decimals because they overflow a bigint at a few billion patients.

    Risk values are ranked and the rank range is recursively bisected. Any two distinct ranks fall into
    the lower and upper halves of the same block at exactly one level, so cumulative counts over time
    give each block's pair counts. The cost grows logarithmically with the number of distinct risk
    values, and each window partition has at most one row per day.
    """
    # Ranks need not be consecutive, so each partition is numbered independently. Levels for unused bits are skipped.
    sorted_risks = events.select(risk_col).dropna().distinct().orderBy(risk_col)
    ranks = materialize(sorted_risks.withColumn("rank", monotonically_increasing_id()))
    used_bits = ranks.select(bit_or("rank")).first()[0] or 0
    # Level 0 has one block per rank and is used to count ties.
    levels = [
        0,
        *(bit + 1 for bit in range(used_bits.bit_length()) if used_bits >> bit & 1),
    ]
    blocks = (
        events.join(ranks, risk_col)
        .withColumn("level", explode(lit(levels)))
        .withColumn(
            "upper", F.expr("level > 0 AND getbit(rank, greatest(level - 1, 0)) = 1")
        )
        .groupBy(
            *by, "level", F.expr("shiftright(rank, level)").alias("block"), "time_days"
        )
        .agg(
            F.expr("sum(if(upper, events, 0)) AS upper_events"),
            F.expr("sum(if(upper, censored, 0)) AS upper_censored"),
            F.expr("sum(if(upper, 0, events)) AS lower_events"),
            F.expr("sum(if(upper, 0, censored)) AS lower_censored"),
        )
    )
    risk_set_window = Window.partitionBy(*by, "level", "block").orderBy(
        desc("time_days")
    )
    survivor_counts = {
        f"{half}_outliving": F.expr(f"sum({half}_events + {half}_censored)").over(
            risk_set_window
        )
        - col(f"{half}_events")
        for half in ("upper", "lower")
    }
    count_exprs = {
        "patients": "if(level = 0, lower_events + lower_censored, 0)",
        "concordant": "CAST(upper_events AS decimal(18)) * lower_outliving",
        "discordant": "CAST(lower_events AS decimal(18)) * upper_outliving",
        "tied": "if(level = 0, CAST(lower_events AS decimal(18)) * lower_outliving, 0)",
    }
    return (
        blocks.withColumns(survivor_counts)
        .groupBy(*by)
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in count_exprs.items()
            )
        )
    )


def concordance_index() -> Column:
    """Return the proportion of concordant pairs, with ties weighted 0.5, or null if there are no comparable pairs."""
    return F.expr(
        "try_divide(concordant + tied * 0.5D, double(concordant + discordant + tied))"
    )
