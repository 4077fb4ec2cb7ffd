"""Skew-aware joins for tables dominated by a hot key, such as a catch-all patient record."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardline.functions.flags import quoted
from wardline.operators.sieve import sift
from wardline.sources.literals import literal_frame
from wardline.sources.workspace import materialize

# Keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = 100_000
# Fraction of rows sampled to detect hot keys. Affects only the partitioning, never the result.
CENSUS_FRACTION = 0.001
# Any key outside the top 1,000 holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
# Up to this many keys are also pushed down to the Parquet reader, so it can skip pages with no matching key.
MAX_PUSHED_KEYS = 1_000
# Spark pushes down longer IN lists only as a min/max range filter.
_KEYS_PER_LIST = 10


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(rows.sparkSession)
    )


def _hot_key_hashes(rows: DataFrame, keys: list[str]) -> list[int]:
    key_counts = (
        rows.select(*keys)
        .sample(CENSUS_FRACTION, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .count()
    )
    hot_keys = key_counts.filter(col("count") > HOT_KEY_ROWS * CENSUS_FRACTION)
    return [row.key for row in hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def _skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    census: DataFrame | None,
) -> DataFrame:
    """Join with salting on the hot keys sampled from `census`, replicating only those keys' lookup rows per salt."""
    hot_hashes = (
        [] if census is None or rows.isStreaming else _hot_key_hashes(census, keys)
    )
    if not hot_hashes:
        return rows.join(lookup, keys, how)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = when(xxhash64(*keys).isin(hot_hashes), num_salts).otherwise(1)
    # Salt by input partition ID: it spreads even exact duplicates and is stable across task retries.
    salted = rows.withColumn("_salt", spark_partition_id() % salts_per_key)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` with few rows per key (inner, left, semi or anti).

    A small lookup is broadcast; otherwise hot keys are salted. Hot keys are detected by sampling
    `census` if given, which helps when it is cheaper to scan than `rows`.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return _skew_join(rows, lookup, list(keys), how, rows if census is None else census)


def materialized_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run `lookup_join` with a lookup whose size Spark cannot estimate, such as groups filtered by count.

    The lookup is materialised and measured first. If it can be broadcast, `rows` are neither shuffled nor sampled.
    """
    lookup = materialize(lookup)
    size_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if size_bytes <= _get_broadcast_threshold(lookup.sparkSession):
        return rows.join(broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup, keys, how)


class KeySet:
    """A set of distinct keys for filtering large tables, using null-safe equality.

    Spark cannot estimate how few keys an incoming batch or an anti-join has, so they are materialised and
    measured on first use. If they can be broadcast, the large tables are never shuffled. Otherwise a
    bounded-size Bloom filter is applied during the scan, so little more than the matching rows is shuffled.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(self._keys.distinct().select(struct("*").alias("_key")))

    @cached_property
    def _size(self) -> Row:
        size_sql = "coalesce(sum(octet_length(to_json(_key))), 0) AS bytes"
        return self._stored.selectExpr("count(*) AS keys", size_sql).first()

    @cached_property
    def _pushed_filter(self) -> Column:
        name, dtype = self._keys.dtypes[0]
        if dtype != "string" or self._size.keys > MAX_PUSHED_KEYS:
            return lit(True)
        values = {row[0] for row in self._stored.select(col("_key")[name]).collect()}
        non_null = sorted(values - {None})
        filters = [
            col(name).isin(non_null[i : i + _KEYS_PER_LIST])
            for i in range(0, len(non_null), _KEYS_PER_LIST)
        ]
        return reduce(or_, filters, col(name).isNull() & lit(None in values))

    def _fits_broadcast(self) -> bool:
        return self._size.bytes <= _get_broadcast_threshold(self._keys.sparkSession)

    def _keyed(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self._pushed_filter).withColumn(
            "_key", struct(*self._keys.columns)
        )

    def _candidates(self, keyed: DataFrame) -> DataFrame:
        if self._fits_broadcast():
            return keyed.join(broadcast(self._stored), "_key", "left_semi")
        # Equal keys hash to the same value only if they have the same type.
        common_type = self._stored.union(keyed.select("_key")).schema["_key"].dataType
        key_hash = xxhash64(col("_key").cast(common_type)).alias("_hash")
        return sift(
            keyed.select("*", key_hash),
            self._stored.select(key_hash),
            "_hash",
            self._size.keys,
        ).drop("_hash")

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter `rows` to the key set in one scan with no shuffle. The result may include a few false positives."""
        return self._candidates(self._keyed(rows)).drop("_key")

    def pick(self, rows: DataFrame, unique: bool = False) -> DataFrame:
        """Return the rows whose key is in the set. If their keys are `unique`, skip the second scan for hot keys."""
        keyed = self._keyed(rows)
        matched = self._candidates(keyed)
        if not self._fits_broadcast():
            matched = _skew_join(
                matched, self._stored, ["_key"], "left_semi", None if unique else keyed
            )
        return matched.drop("_key")


def join_measures(
    rows: DataFrame, measures: DataFrame, keys: Sequence[str] = ("patient_id",)
) -> DataFrame:
    """Left join `measures`, which has one row per key, and fill missing measure values with zero."""
    measure_columns = [name for name in measures.columns if name not in keys]
    zero_filled = {
        name: expr(f"coalesce({quoted(name)}, 0)") for name in measure_columns
    }
    return rows.join(measures, list(keys), "left").withColumns(zero_filled)


def with_all_levels(counts: DataFrame, **levels: Sequence) -> DataFrame:
    """Reindex `counts` to the Cartesian product of the report `levels`, filling missing combinations with zero."""
    schema = StructType([counts.schema[name] for name in levels])
    return join_measures(
        literal_frame(counts.sparkSession, product(*levels.values()), schema),
        counts,
        list(levels),
    )
