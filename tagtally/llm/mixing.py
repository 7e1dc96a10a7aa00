"""Mix sources to target weights using pivotal dependent rounding.

A source whose target is 1.4 times its size needs an average of 1.4 copies of each document.
Rounding each document independently would miss the target due to sampling variance. Instead, pairs
of documents exchange fractional parts until one count is an integer, preserving each document's
expected copies and the source's exact total. Unresolved fractions move up a reduction tree to be
paired with those of other nodes, so no task processes more than one node of a source at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tagtally.llm.kernels import pivotal
from tagtally.llm.text import (
    DOCUMENT_KEY,
    NON_WHITESPACE_PATTERN,
    attach_findings,
    select_with_document_key,
    word_count,
)
from tagtally.operators.ranking import with_row_number
from tagtally.operators.skew import HotKeys, null_safe_join
from tagtally.storage import Workspace, materialize

MAX_COPIES = 3

# Target number of rows per node of the reduction tree.
FAN_IN = 128

# Rows that share this key form one sampling unit and are rounded together.
_SAMPLING_KEY = (*DOCUMENT_KEY, "source")

# Adds a ``weight`` column to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name. Unlisted sources, including null, get ``default_weight``."""
    weight_map = create_map(*[lit(part) for entry in weights.items() for part in entry])
    weight = coalesce(try_element_at(weight_map, col("source")), lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], [asc_nulls_last("source")], "rank")
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", get(lit(list(weights)), weight_index)).drop(
            "rank"
        )

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Each row also has the ``DOCUMENT_KEY``, the ``size`` in words, and the ``source`` with its
    ``source_size`` and ``target``.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Targets
    are capped at ``max_copies`` times the source size, with the excess redistributed to the other
    sources. Each source's sampled word count is within half a document of its target. The result
    depends only on the input rows and ``seed``, not on partitioning.

    Null is treated as a regular source. Documents without words get their source's rounded rate.
    Rows with the same id, text and source are sampled together as one larger document.
    """
    with Workspace() as workspace:
        size = word_count("text", NON_WHITESPACE_PATTERN).alias("size")
        document_sizes = workspace.save(
            select_with_document_key(documents, size, "source")
        )
        units = workspace.save(
            document_sizes.groupBy(*_SAMPLING_KEY).agg(F.sum("size").alias("words"))
        )
        sources = workspace.save(
            units.groupBy("source").agg(
                F.sum("words").alias("source_size"), count("*").alias("units")
            )
        )
        targets = _with_targets(workspace.save(weighting(sources)), budget, max_copies)
        rounded = _round_fractions(
            _build_leaf_nodes(units, targets, seed, fan_in), fan_in, workspace
        )
        copies = (col("whole") + F.round("fraction")).cast("int").alias("copies")
        copy_counts = rounded.select(*_SAMPLING_KEY, "source_size", "target", copies)
        return materialize(null_safe_join(document_sizes, copy_counts, _SAMPLING_KEY))


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, adding a zero-based ``copy`` index."""
    selected = plan.where(col("copies") > 0).select(*_SAMPLING_KEY, "copies").distinct()
    copy_indices = selected.withColumn(
        "copy", sequence(lit(0), col("copies") - 1)
    ).drop("copies")
    return attach_findings(documents, copy_indices, "source").withColumn(
        "copy", explode("copy")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count and sampling ``rate`` using water-filling.

    Each pass redistributes the remaining budget among uncapped sources until no more hit their cap.
    """
    cap = col("source_size") * float(max_copies)
    weight = col("weight").cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(cap, weight * words_per_weight)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def _build_leaf_nodes(
    units: DataFrame, targets: DataFrame, seed: int, fan_in: int
) -> DataFrame:
    """Split each unit's rate into ``whole`` and ``fraction``, and assign it a random ``node``."""
    # Null struct fields compare equal, so wrapping the key in a struct makes the join null-safe.
    join_key = struct("source")
    rates = targets.withColumn("origin", join_key).drop("source")
    units_with_rates = HotKeys(rates, "origin", "units").join(
        units.withColumn("origin", join_key), rates, *DOCUMENT_KEY
    )
    sampling_hash = xxhash64(lit(seed), *_SAMPLING_KEY)
    fraction = col("rate") - floor("rate")
    return units_with_rates.select(
        *units.columns,
        "source_size",
        "target",
        floor("rate").alias("whole"),
        when(col("words") > 0, fraction).otherwise(F.round(fraction)).alias("fraction"),
        sampling_hash.alias("lot"),
        pmod(sampling_hash, ceil(col("units") / fan_in)).alias("node"),
    )


def _round_fractions(units: DataFrame, fan_in: int, workspace: Workspace) -> DataFrame:
    """Round each ``fraction`` to 0 or 1, leaving at most one unresolved per source."""
    is_fractional = (col("fraction") > 0) & (col("fraction") < 1)
    schema = units.schema.toNullable()
    resolved = []
    while True:
        kernel = partial(
            pivotal.round_nodes, level=len(resolved), schema=to_arrow_schema(schema)
        )
        level_result = workspace.save(
            units.repartition("source", "node")
            .sortWithinPartitions("source", "node", "lot", *DOCUMENT_KEY)
            .mapInArrow(kernel, schema)
        )
        if not level_result.where(is_fractional).agg(F.max("node")).first()[0]:
            return reduce(DataFrame.unionByName, resolved, level_result)
        resolved.append(level_result.where(~is_fractional))
        units = level_result.where(is_fractional).withColumn(
            "node", expr(f"node div {fan_in}")
        )
