"""Allow or block URLs by host and path using Bloom filter cascades.

Each URL has a short list of candidate rule keys, each a host suffix followed by a path prefix.
The first cascade is built over the candidate keys of all pages and tests whether a key is a rule.
The second tests whether a rule blocks. Pages are evaluated without a join or shuffle, so a host
that accounts for most of them does not cause skew.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    from_json,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tagtally.llm.bloom import BloomCascade
from tagtally.llm.text import ascii_lower, coalesce_to_empty_string
from tagtally.storage import ScratchTable

ALLOW, BLOCK = "allow", "block"

# Keeps a cascade within its size limit: each rule takes up to five bytes given a trillion keys.
RULES_PER_PASS = 4_000_000

# After the first "://", captures the host up to "/", "?" or "#", then the path up to "?" or "#".
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table for ``apply_url_rules`` from (host, path, verdict) tuples."""
    records = [
        {"host": host, "path": path, "verdict": verdict}
        for host, path, verdict in rules
    ]
    schema = "array<struct<host: string, path: string, verdict: string>>"
    rule_array = from_json(lit(json.dumps(records)), schema)
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    otherwise: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its matching ``rule`` and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. A rule's key is its host
    and path concatenated. The longest key takes precedence, with ties broken by host length. A
    rule listed with both verdicts blocks, a null path matches every path, and rules without a host
    are ignored.

    Host matching ignores ASCII case. A URL that is null or lacks "://" has an empty host and path.
    If no rule matches, ``rule`` is null and the verdict is ``otherwise``. The pages are scanned
    more than once and must not change until the result has been consumed.

    More than ``rules_per_pass`` rules are applied in multiple passes, with the same result. Pages
    are materialized between passes, so drop large columns beforehand in that case.
    """
    rules = _validate_rules(rules)
    num_rules, max_labels, path_lengths = rules.agg(
        count("*"), F.max(size(split("host", r"\."))), collect_set(length("path"))
    ).first()
    candidates = _candidate_keys(
        col("host"), col("path"), max_labels or 1, sorted(path_lengths)
    )

    url = coalesce_to_empty_string("url")
    result = pages.withColumns(
        {
            "host": ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            "rule": lit(None).cast("string"),
            "verdict": lit(otherwise),
        }
    )
    num_passes = math.ceil(num_rules / rules_per_pass)
    checkpoint = None
    for pass_index in range(num_passes):
        if pass_index:
            previous_checkpoint = checkpoint
            checkpoint = ScratchTable(result)
            result = checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.remove()
        rule_batch = rules.filter(pmod(F.hash("key"), lit(num_passes)) == pass_index)
        result = _override_verdicts(result, rule_batch, candidates)
    return result


def _override_verdicts(
    pages: DataFrame, rules: DataFrame, candidates: Column
) -> DataFrame:
    """Update each page's ``rule`` and ``verdict`` if a higher-precedence rule matches."""
    rule_filter = BloomCascade(rules, pages.select(explode(candidates).alias("key")))
    block_filter = BloomCascade(rules.filter(col("verdict") == BLOCK), rules)

    def update_best_match(best: Column, key: Column) -> Column:
        is_better_match = rule_filter.contains(key) & (
            _precedence(key) > _precedence(coalesce_to_empty_string(best.rule))
        )
        verdict = when(block_filter.contains(key), BLOCK).otherwise(ALLOW)
        return when(
            is_better_match, struct(key.alias("rule"), verdict.alias("verdict"))
        ).otherwise(best)

    # Temporarily store the (rule, verdict) struct in the ``rule`` column, then unpack it.
    best_matches = pages.withColumn(
        "rule", aggregate(candidates, struct("rule", "verdict"), update_best_match)
    )
    return best_matches.withColumns(
        {"rule": col("rule.rule"), "verdict": col("rule.verdict")}
    )


def _precedence(key: Column) -> Column:
    """Return a sort key that orders rules by key length, then by host length."""
    return array(length(key), length(substring_index(key, "/", 1)))


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Drop rules without a host and add ``key``. Raise ``ValueError`` if a rule is malformed."""
    rules = rules.select(
        ascii_lower(coalesce_to_empty_string("host")).alias("host"),
        coalesce_to_empty_string("path").alias("path"),
        "verdict",
    ).filter(col("host") != "")
    is_valid = (
        coalesce_to_empty_string("verdict").isin(ALLOW, BLOCK)
        & ~col("host").contains("/")
        & left("path", lit(1)).isin("", "/")
    )
    if malformed := rules.filter(~is_valid).first():
        raise ValueError(
            f"a rule needs a bare host, a path from '/' and a verdict: {malformed}"
        )
    return rules.withColumn("key", concat("host", "path"))


def _candidate_keys(
    host: Column, path: Column, max_labels: int, path_lengths: Sequence[int]
) -> Column:
    """Combine host suffixes of up to ``max_labels`` labels, shortest first, with path prefixes."""
    suffixes = transform(
        sequence(lit(1), lit(max_labels)),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
    prefixes = transform(
        lit(list(path_lengths)).cast("array<int>"), lambda n: left(path, n)
    )
    return flatten(
        transform(
            array_distinct(suffixes),
            lambda suffix: transform(
                array_distinct(prefixes), lambda prefix: concat(suffix, prefix)
            ),
        )
    )
