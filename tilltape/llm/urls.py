"""Allow and block rules for URLs, matched by a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that share a prefix form a contiguous
interval in sort order. Rules and addresses are sorted together and scanned once for hosts and once for paths.
The rule table can be any size: it is never collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    inline,
    last,
    length,
    lit,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tilltape.llm.frames import stored, unique_column_name
from tilltape.operators.search import with_upper_bound_index
from tilltape.settings import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

# Neither byte occurs in UTF-8. One separates the parts of a key; the other sorts after every key with a given prefix.
_SEPARATOR, _BEYOND = b"\xfe", b"\xff"

# The sorted keys are split into ranges that are scanned independently. Only the boundaries are collected to the driver.
_RANGES_PER_PARTITION = 8
_MAX_RANGES = 16_384

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host and path from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and includes
    any port or user name. Both values are empty if the URL is null or has no ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return _lower_ascii(host), path


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``apply_url_rules`` from a short list of (verdict, host, path) tuples."""
    structs = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_structs = structs.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_structs))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path concatenated) and ``verdict`` to each page.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains, if the page's path
    starts with the rule's. The longest rule wins; ties go to the longer host and then to ``block``. If no rule
    matches, or the URL is null or has no ``://``, ``rule`` is null and the verdict is ``default``. A rule without a
    host or verdict is ignored, and one without a path matches every path. Duplicate pages are preserved, duplicate
    rules count once, and either table may be empty. The four output columns overwrite any of the same names; other
    columns are kept and pass through one shuffle.
    """
    host, path = parse_host_and_path(url_column)
    address_col = unique_column_name(pages, "address")
    decision_col = unique_column_name(pages, "decision")
    parsed = pages.withColumn(
        address_col, struct(host.alias("host"), path.alias("path"))
    )
    rules = rules.where(col("verdict").isNotNull() & (col("host") != "")).select(
        "verdict",
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    best_rules = stored(
        _find_best_rules(
            parsed.select(col(address_col).alias("address")).distinct(), rules
        )
    )
    # Force a sort-merge join: addresses compress so well that file size estimates would cause an oversized broadcast.
    joined = parsed.join(
        best_rules.toDF(address_col, decision_col).hint("merge"), address_col, "left"
    )
    output_columns = {
        "host": col(address_col)["host"],
        "path": col(address_col)["path"],
        "rule": col(decision_col)["rule"],
        "verdict": coalesce(col(decision_col)["verdict"], lit(default)),
    }
    return joined.withColumns(output_columns).drop(address_col, decision_col)


def _find_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule for each distinct ``address`` that has a match."""
    host = col("address.host")
    path = col("address.path")
    rule_hosts = rules.select(
        _build_sort_key(_reverse_host(col("host"))), col("host").alias("rule")
    ).distinct()
    host_matches = _prefix_join(
        addresses.select(_build_sort_key(_reverse_host(host), path), "address"),
        rule_hosts,
    )

    rule_text = concat("host", "path")
    is_block = col("verdict") == BLOCK
    priority = (
        length(rule_text).alias("length"),
        length("host").alias("depth"),
        is_block.alias("blocks"),
    )
    best_rule = F.max(struct(*priority, rule_text.alias("rule"), "verdict")).alias(
        "rule"
    )
    rule_paths = rules.groupBy(_build_sort_key(col("host"), col("path"))).agg(best_rule)
    # Among one host's rules, only the longest matching path can win.
    path_matches = _prefix_join(
        host_matches.select(_build_sort_key(col("rule"), path, host), "address"),
        rule_paths,
        top_only=True,
    )
    return path_matches.groupBy("address").agg(F.max("rule").alias("rule"))


def _prefix_join(
    points: DataFrame, prefixes: DataFrame, top_only: bool = False
) -> DataFrame:
    """Join each point's ``address`` to the ``rule`` of every prefix of its key, or only the longest if ``top_only``.

    Keys must be unique on each side. A prefix defines an interval from its own key to just past all keys that start
    with it, so intervals nest. In a sweep over the sorted events, the running sum of starts (+1) and ends (-1) is the
    height of the stack of active rules, and the stack entry at each level is the last rule pushed there.
    """
    points = stored(points)
    prefixes = stored(prefixes)
    bounds = _sample_range_boundaries(
        points.select("key").union(prefixes.select("key"))
    )

    def with_range_id(df: DataFrame, key: Column, output: str) -> DataFrame:
        return with_upper_bound_index(
            df.withColumn("cuts", lit(bounds)), "cuts", key, len(bounds), output
        ).drop("cuts")

    # Replicate each interval to every range it overlaps, so that each range starts with the correct stack.
    end_key = concat("key", lit(_BEYOND))
    intervals = with_range_id(
        with_range_id(prefixes, col("key"), "first"), end_key, "last"
    )
    edges = array(
        struct("key", lit(1).alias("step")),
        struct(end_key.alias("key"), lit(-1).alias("step")),
    )
    replicated = intervals.withColumn("stretch", explode(sequence("first", "last")))
    edge_events = replicated.select("stretch", "rule", inline(edges))

    events = with_range_id(points, col("key"), "stretch").unionByName(
        edge_events, allowMissingColumns=True
    )
    with_height = events.withColumn(
        "height", F.sum("step").over(_cumulative_window("stretch"))
    )

    # A rule is pushed at one level, and a point reads all levels up to its own. Windowing by level costs a second
    # sort of the range but no shuffle, and keeps the query plan independent of how deeply the rules nest.
    is_point = col("step").isNull()
    height = col("height")
    level = (
        height
        if top_only
        else explode(sequence(when(is_point, 1).otherwise(height), height))
    )
    with_level = with_height.where(
        (height > 0) & (is_point | (col("step") == 1))
    ).withColumn("level", level)
    filled = with_level.withColumn(
        "rule",
        last("rule", ignorenulls=True).over(_cumulative_window("stretch", "level")),
    )
    return filled.where(is_point).select("address", "rule")


def _cumulative_window(*columns: str) -> WindowSpec:
    return (
        Window.partitionBy(*columns)
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _sample_range_boundaries(keys: DataFrame) -> list[bytes]:
    """Sample keys by hash to use as range boundaries. They balance the load and do not affect the result."""
    num_ranges = min(
        _RANGES_PER_PARTITION * shuffle_partitions(keys.sparkSession), _MAX_RANGES
    )
    sampled = keys.where(
        pmod(xxhash64("key"), lit(keys.count() // num_ranges + 1)) == 0
    )
    return sorted(
        {b"", *(bytes(row.key) for row in sampled.limit(2 * _MAX_RANGES).collect())}
    )


def _build_sort_key(first: Column, *rest: Column) -> Column:
    delimited = (
        piece for part in rest for piece in (lit(_SEPARATOR), part.cast("binary"))
    )
    return concat(first.cast("binary"), *delimited).alias("key")


def _reverse_host(host: Column) -> Column:
    """Turn ``www.example.com`` into ``com.example.www.``; the last dot keeps ``example`` from matching ``examples``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
