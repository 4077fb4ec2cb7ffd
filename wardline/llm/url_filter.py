"""Allow or block URLs by looking up host and path rules in a Bloom filter cascade.

A rule can only match a suffix of a URL's host combined with a prefix of its path. The cascade is exact over the
set of these candidate keys for the whole corpus, a few per URL. Pages are then classified during the scan with
no join or shuffle, so even a host with a third of all pages causes no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from wardline.llm.bloom_cascade import MAX_CASCADE_BYTES, CascadeTooLarge, build_cascade
from wardline.llm.corpus import ascii_lower, bind_once, text_or_empty
from wardline.llm.shuffles import salted_join

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches userinfo before a domain, and a trailing dot or port after it.
DOMAIN_STRIP_PATTERN = r"(?s)\A.*@|\.?(:[0-9]*)?\z"
# A key is one of these prefixes plus a rule's host and path. Among equally long rules, the greater prefix wins.
ALLOW, BLOCK, BLOCKED_DOMAIN = "a", "b", "d"


def _build_rule_keys(rules: DataFrame, blocked_domains: DataFrame | None) -> DataFrame:
    verdict = col("verdict")
    prefix = when(verdict == "allow", ALLOW).when(verdict == "block", BLOCK)
    all_rules = rules.select(prefix.alias("mark"), "host", "path")
    if blocked_domains is not None:
        all_rules = all_rules.union(
            blocked_domains.select(lit(BLOCKED_DOMAIN), "host", lit(""))
        )
    all_rules = all_rules.dropna(subset=["mark", "host"]).fillna("", ["path"])
    all_rules = all_rules.filter(
        col("host").rlike("^[^/]+$") & col("path").rlike("^(/|$)")
    )
    return all_rules.withColumn("key", concat("mark", ascii_lower(col("host")), "path"))


def _host_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host's suffixes, from its last label up to its last `max_labels` labels."""

    def build_suffixes(labels: Column) -> Column:
        counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(
            counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )

    return bind_once(split(host, r"\."), build_suffixes)


def _candidate_keys(rule_keys: DataFrame) -> Column:
    """Build a URL's candidate keys, limited to the maximum label count and the path lengths found in the rules."""
    key_shape = when(
        col("mark") != BLOCKED_DOMAIN, struct("mark", F.length("path").alias("length"))
    )
    max_labels_expr = coalesce(F.max(size(split("host", r"\."))), lit(1))
    max_labels, key_shapes = rule_keys.select(
        max_labels_expr, collect_set(key_shape)
    ).first()
    prefixes = lit([prefix for prefix, _ in key_shapes]).cast("array<string>")
    path_lengths = lit([length for _, length in key_shapes]).cast("array<int>")
    host = col("host")
    domain = regexp_replace("host", DOMAIN_STRIP_PATTERN, "")
    path = col("path")

    def build_suffix_keys(suffix: Column) -> Column:
        def build_key(prefix: Column, length: Column) -> Column:
            return when(
                F.length(path) >= length, concat(prefix, suffix, left(path, length))
            )

        return array_compact(zip_with(prefixes, path_lengths, build_key))

    domain_keys = transform(
        _host_suffixes(domain, max_labels),
        lambda suffix: concat(lit(BLOCKED_DOMAIN), suffix),
    )
    return concat(
        flatten(transform(_host_suffixes(host, max_labels), build_suffix_keys)),
        domain_keys,
    )


def _match_with_join(urls: DataFrame, rule_keys: DataFrame) -> DataFrame:
    """Match URLs to rules with salted joins, as a fallback when the cascade is too large to broadcast."""
    keyed_urls = urls.withColumn("place", struct("host", "path"))
    candidates = keyed_urls.select("place", explode("keys").alias("key")).distinct()
    matched_keys = salted_join(
        candidates, rule_keys.select("key").distinct(), "key", col("place")
    )
    matches = matched_keys.groupBy("place").agg(collect_list("key").alias("matches"))
    return salted_join(
        keyed_urls.drop("keys"), matches, "place", col("page_id"), "left"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns one row per input row: `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_domain`.

    `rules` has the columns `host`, `path` and `verdict` (`allow` or `block`). A rule matches URLs on its host or
    any subdomain whose path starts with the rule's path. The longest match wins, and `block` wins ties. If no
    rule matches, a URL is blocked when its host belongs to one of the `blocked_domains` (column `host`), ignoring
    userinfo, port and trailing dot. The longest matching domain is reported. All other URLs are allowed.

    A URL that is null or has no `://` gets an empty host and path, and is allowed. A rule with a null path matches
    every path. Rules with no host, an unknown verdict, or a non-empty path without a leading slash are ignored.
    Page ids may be null, and pages and rules may contain duplicates.
    URLs are never truncated, other columns are ignored, and empty input returns no rows.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    rule_keys = _build_rule_keys(rules, blocked_domains)
    urls = pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path"))
    urls = urls.withColumn("keys", _candidate_keys(rule_keys))
    try:
        cascade = build_cascade(
            rule_keys,
            urls.select(explode_outer("keys").alias("key")),
            max_cascade_bytes,
        )
        matched = cascade.with_matches(urls)
    except CascadeTooLarge:
        matched = _match_with_join(urls, rule_keys)

    def get_longest_match(*prefixes: str) -> Column:
        matching_keys = F.filter(
            "matches", lambda key: left(key, lit(1)).isin(*prefixes)
        )
        return array_max(
            transform(
                matching_keys, lambda key: struct(F.length(key), key.alias("key"))
            )
        )["key"]

    rule = get_longest_match(ALLOW, BLOCK)
    domain = get_longest_match(BLOCKED_DOMAIN)
    return matched.select(
        "page_id",
        "host",
        "path",
        substr(rule, lit(2)).alias("rule"),
        when(coalesce(rule.startswith(BLOCK), domain.isNotNull()), "block")
        .otherwise("allow")
        .alias("verdict"),
        substr(domain, lit(2)).alias("blocked_domain"),
    )
