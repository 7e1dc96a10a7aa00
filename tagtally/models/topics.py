"""Genre discovery by latent Dirichlet allocation (LDA), with games as documents and tags as words.

The model has one row per tag, holding its expected game count in each genre, and is fitted by
batch expectation maximisation (EM). Games are partitioned into blocks, and each block receives one
copy of every model row it needs, so a frequent tag costs no more than any other within a block.
Games stay in the same blocks across iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from tagtally.functions.hashing import hash_to_uniform
from tagtally.functions.lists import has_non_empty_value, distinct_non_empty
from tagtally.models.matrices import column_sums, build_vector, vector_sum
from tagtally.operators import kernels
from tagtally.operators.blocks import RowBlocks
from tagtally.operators.ranking import with_row_number, top_n_per_group
from tagtally.storage import Workspace, materialize

GENRES = 20
BLOCK_GAMES = 131_072
MAX_PASSES = 20

# Convergence threshold: stop once an iteration reassigns less than this fraction of the counts.
SETTLED_SHARE = 0.02

LABEL_TAGS = 5

_COUNTS_SCHEMA = "tag string, vector array<double>"
_MIXTURES_SCHEMA = "game_id bigint, vector array<double>"


class GenreModel:
    """An LDA model of genres (``topic``, 0-based) fitted to all tags of all ``games``.

    Initialization uses tag hashes, so the same games produce the same genres.
    """

    def __init__(self, games: DataFrame, genres: int = GENRES):
        self.genres = genres
        with Workspace() as workspace:
            blocks = _GameBlocks(games, workspace)
            counts = workspace.save(_init_topic_counts(blocks.games, genres))
            totals = column_sums(counts, genres)
            for _ in range(MAX_PASSES):
                model = counts.select("tag", "vector")
                expected_counts = blocks.apply(
                    kernels.genre_counts, model, _COUNTS_SCHEMA, totals
                )
                updates = expected_counts.withColumn("is_new", lit(True)).unionByName(
                    model.withColumn("is_new", lit(False))
                )
                counts = workspace.save(
                    _aggregate_updates(updates, genres), replacing=counts
                )
                totals, reassigned = counts.agg(
                    vector_sum(genres), F.sum("moved")
                ).first()
                if not reassigned or reassigned < SETTLED_SHARE * sum(totals):
                    break
            self._counts = materialize(counts.select("tag", "vector"))
            self._totals = totals

    def genre_tags(self) -> DataFrame:
        """Return each genre's distribution over all tags, with a ``weight`` and ``rank`` per tag."""
        ranked = with_row_number(
            self._weights(), ["topic"], _weight_desc_order(), "rank"
        )
        return ranked.select("topic", col("rank").cast("int"), "tag", "weight")

    def game_genres(self, games: DataFrame) -> DataFrame:
        """Return each tagged game's genre ``mixture``, its main genre and that genre's top tags.

        A game with only out-of-vocabulary tags gets a uniform mixture and a null main genre.
        """
        sorted_tags = sort_array(collect_list(struct("rank", "tag")))["tag"]
        top_tags = top_n_per_group(
            self._weights(), ["topic"], _weight_desc_order(), LABEL_TAGS
        )
        labels = (
            top_tags.groupBy("topic")
            .agg(sorted_tags)
            .toDF("main_topic", "main_topic_tags")
        )

        max_weight = array_max("vector")
        max_index = (array_position("vector", max_weight) - 1).cast("int")
        main_topic = when(max_weight > array_min("vector"), max_index)
        # The result reads from the block tables, which are much smaller than a materialized copy.
        blocks = _GameBlocks(games, Workspace(), reused=False)
        return (
            blocks.apply(
                kernels.genre_mixtures, self._counts, _MIXTURES_SCHEMA, self._totals
            )
            .withColumn("main_topic", main_topic)
            .join(broadcast(labels), "main_topic", "left")
            .selectExpr("game_id", "vector AS mixture", "main_topic", "main_topic_tags")
        )

    def _weights(self) -> DataFrame:
        totals = lit(self._totals).cast("array<double>")
        weights = zip_with("vector", totals, lambda count, total: count / total)
        return self._counts.select("tag", posexplode(weights).alias("topic", "weight"))


class _GameBlocks(RowBlocks):
    """Tagged ``games`` partitioned into blocks, with their tags as the model lookup keys."""

    def __init__(self, games: DataFrame, workspace: Workspace, reused: bool = True):
        tagged_games = workspace.save(
            games.filter(has_non_empty_value("tags")).select(
                "game_id", distinct_non_empty("tags").alias("tags")
            )
        )
        lookup_keys = explode("tags").alias("tag")
        super().__init__(
            tagged_games, "game_id", lookup_keys, BLOCK_GAMES, workspace, reused
        )
        self.games = self.rows


def _init_topic_counts(games: DataFrame, genres: int) -> DataFrame:
    """Weight each tag's game count unevenly across genres so that they start well separated."""
    initial_counts = build_vector(
        genres, lambda genre: col("count") * F.pow(hash_to_uniform("tag", genre), 4)
    )
    tag_counts = games.select(explode("tags").alias("tag")).groupBy("tag").count()
    return tag_counts.select("tag", initial_counts.alias("vector"))


def _aggregate_updates(updates: DataFrame, genres: int) -> DataFrame:
    """Sum the new vectors per tag. ``moved`` is half the L1 distance from the previous vector."""
    reassigned = aggregate("shift", lit(0.0), lambda acc, delta: acc + F.abs(delta) / 2)
    return (
        updates.groupBy("tag")
        .agg(
            vector_sum(genres, "if(is_new, vector[{0}], 0)"),
            vector_sum(genres, "if(is_new, 1, -1) * vector[{0}]").alias("shift"),
        )
        .select("tag", "vector", reassigned.alias("moved"))
    )


def _weight_desc_order() -> list:
    """Order by descending weight in single precision, so summation order cannot reorder ties."""
    return [col("weight").cast("float").desc(), "tag"]
