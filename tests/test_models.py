"""Tests that models return complete results on any catalog and beat baselines on held-out data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tagtally.models.game_tags import evaluate_game_tags
from tagtally.models.studio_tags import evaluate_recommendations
from tagtally.models.topics import GenreModel
from tagtally.plans import learning
from tagtally.sources.tables import read_games
from tests.support import (
    make_game,
    read_games_as_sets,
    group_ranked_rows,
    count_tag_cooccurrences,
    count_tags_by_studio,
    write_tables,
)

# Pairs of catalog fixture name and the factor by which a model must beat the baseline.
CATALOGS = [("awkward_dir", 0), ("medium_dir", 1.4)]


def split_at_newest_period(data_dir):
    games = read_games_as_sets(data_dir)
    latest_period = max(row["batch_id"] for row in games)
    train = [row for row in games if row["batch_id"] < latest_period and row["tags"]]
    holdout = [
        row for row in games if row["batch_id"] == latest_period or not row["tags"]
    ]
    ranking = Counter(tag for row in train for tag in row["tags"]).most_common()
    return train, holdout, [tag for tag, _ in ranking]


@pytest.mark.parametrize(("tables", "factor"), CATALOGS)
def test_predict_game_tags(spark, request, tables, factor):
    data_dir = request.getfixturevalue(tables)
    _, holdout, ranked_tags = split_at_newest_period(data_dir)
    rows = learning.predict_game_tags(spark, data_dir).collect()
    predictions_by_game = group_ranked_rows(rows, "game_id")

    assert len(predictions_by_game) == len(holdout)
    assert {row.tag for row in rows} <= set(ranked_tags)
    for game in holdout:
        predictions = predictions_by_game[game["game_id"]]
        assert len(predictions) == len({row.tag for row in predictions}) == 5
        assert all(row.hit == (row.tag in game["tags"]) for row in predictions)
    baseline = sum(len(game["tags"] & set(ranked_tags[:5])) for game in holdout)
    assert sum(row.hit for row in rows) >= factor * baseline


@pytest.mark.parametrize(("tables", "factor"), CATALOGS)
def test_recommend_publisher_tags(spark, request, tables, factor):
    data_dir = request.getfixturevalue(tables)
    train, holdout, ranked_tags = split_at_newest_period(data_dir)
    existing = count_tags_by_studio(train, "publisher")
    adopted = count_tags_by_studio(holdout, "publisher")
    rows = learning.recommend_publisher_tags(spark, data_dir).collect()
    recs_by_publisher = group_ranked_rows(rows, "publisher")

    assert recs_by_publisher.keys() == existing.keys()
    baseline = 0
    for publisher, recs in recs_by_publisher.items():
        candidates = [tag for tag in ranked_tags if tag not in existing[publisher]]
        assert (
            len(recs)
            == len({row.tag for row in recs} & set(candidates))
            == min(5, len(candidates))
        )
        assert all(
            row.adopted == (row.tag in adopted.get(publisher, ())) for row in recs
        )
        baseline += sum(tag in adopted.get(publisher, ()) for tag in candidates[:5])
    assert sum(row.adopted for row in rows) >= factor * baseline


def test_recommends_remaining_tags_to_publisher_with_nearly_all_tags(spark, tmp_path):
    common = [f"t{i}" for i in range(60)]
    games = [make_game(i, common, publisher=["Giant", "Everything"]) for i in range(3)]
    games += [
        make_game(3, ["rare"], publisher=["Everything"]),
        make_game(4, [], batch_id=1),
    ]
    rows = learning.recommend_publisher_tags(
        spark, write_tables(tmp_path, games=games)
    ).collect()
    assert rows == [("Giant", 1, "rare", False)]


@pytest.mark.parametrize(
    "evaluate",
    [evaluate_game_tags, lambda games: evaluate_recommendations(games, "publisher")],
    ids=["games", "publishers"],
)
def test_holdout_tags_do_not_leak_into_predictions(spark, small_dir, evaluate):
    games = read_games(spark, small_dir)
    latest_period = games.agg(F.max("batch_id")).first()[0]
    retagged = games.withColumn(
        "tags", expr(f"if(batch_id = {latest_period}, array('leak'), tags)")
    )
    assert {row[:3] for row in evaluate(retagged).collect()} == {
        row[:3] for row in evaluate(games).collect()
    }


@pytest.fixture
def many_tags_dir(tmp_path):
    """Write a catalog with 16 themes in which every game also has two unique tags."""
    games = [
        make_game(
            n,
            [f"theme {n % 16}", f"mood {n % 16}" * (n % 3), f"a{n}", f"b{n}"],
            [f"d{n % 1600}"],
        )
        for n in range(2400)
    ]
    return write_tables(tmp_path, games=games)


@pytest.mark.parametrize("tables", ["medium_dir", "many_tags_dir"])
def test_developer_clusters_are_compact_and_converged(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = count_tags_by_studio(read_games_as_sets(data_dir), "developer")
    rows = learning.cluster_developers(spark, data_dir).collect()
    assert sorted(row.developer for row in rows) == sorted(profiles)

    tags = sorted(set().union(*profiles.values()))
    vectors = np.array(
        [[profiles[row.developer][tag] for tag in tags] for row in rows], float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(16))
    centroids = np.array([vectors[clusters == i].mean(axis=0) for i in range(16)])
    distances = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    assigned_distances = distances[np.arange(len(rows)), clusters]

    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (
        assigned_distances.sum() <= 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_proportional_profiles_share_a_cluster(spark, tmp_path):
    studio_tags = [
        ("One", "ab"),
        *[("Three", "ab")] * 3,
        ("Other", "c"),
        ("Untagged", ""),
    ]
    games = [
        make_game(i, list(tags), [name]) for i, (name, tags) in enumerate(studio_tags)
    ]
    clusters = dict(
        learning.cluster_developers(
            spark, write_tables(tmp_path, games=games)
        ).collect()
    )
    assert (
        len(clusters) == 3 and clusters["One"] == clusters["Three"] != clusters["Other"]
    )


def test_nearest_embeddings_are_cooccurring_tags(spark, medium_dir):
    games = [row for row in read_games_as_sets(medium_dir) if row["tags"]]
    tag_counts = Counter(tag for row in games for tag in row["tags"])
    pair_counts = count_tag_cooccurrences(games)
    tags, vectors = zip(
        *sorted(learning.tag_embeddings(spark, medium_dir).collect()), strict=True
    )
    vectors = np.array(vectors)

    assert list(tags) == sorted(tag for tag, count in tag_counts.items() if count >= 20)
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    similarities = vectors @ vectors.T - 2 * np.eye(len(tags))

    def lift(tag_a, tag_b):
        pair_count = pair_counts[min(tag_a, tag_b), max(tag_a, tag_b)]
        return pair_count * len(games) / (tag_counts[tag_a] * tag_counts[tag_b])

    nearest = np.argsort(-similarities, axis=1)[:, :5]
    lifts = np.array(
        [[lift(tag, tags[n]) for n in indices] for tag, indices in zip(tags, nearest)]
    )
    assert np.mean(lifts[:, 0] >= 2) >= 0.9
    assert np.mean(lifts >= 2) >= 0.9


def test_rare_tag_genre_is_recovered_regardless_of_partitioning(spark, tmp_path):
    tag_lists = [[f"common {n % 4} {tag}" for tag in range(520)] for n in range(24)]
    rare = [f"rare {tag}" for tag in range(400)]
    games = [make_game(i, tags) for i, tags in enumerate([rare] * 5 + tag_lists)]
    catalog = read_games(spark, write_tables(tmp_path, games=games))

    weights = GenreModel(catalog.repartition(2)).genre_tags().collect()
    assert len(weights) == 20 * (4 * 520 + 400)
    genres = group_ranked_rows(weights, "topic")
    for row in GenreModel(catalog.repartition(7)).game_genres(catalog).collect():
        assert row.main_topic_tags == [
            entry.tag for entry in genres[row.main_topic][:5]
        ]
        assert set(row.main_topic_tags) <= set(games[row.game_id][-1])


def test_planted_genres_are_recovered_in_unseen_games(spark, tmp_path):
    rng = random.Random(1)
    genres = [[f"{name} {i}" for i in range(8)] for name in ("sea", "space", "farm")]
    games = [
        make_game(i, rng.sample(genres[i % 3], 4), batch_id=i // 600)
        for i in range(660)
    ]
    games += [
        make_game(-1, ["unheard of"], batch_id=1),
        make_game(-2, [None, ""], batch_id=1),
    ]
    catalog = read_games(spark, write_tables(tmp_path, games=games))

    model = GenreModel(catalog.filter("batch_id = 0"), genres=6)
    out_of_vocab_row, *unseen = sorted(
        model.game_genres(catalog.filter("batch_id = 1")).collect()
    )

    assert out_of_vocab_row == (-1, [1 / 6] * 6, None, None)
    assert len(unseen) == 60
    for row in unseen:
        assert sum(row.mixture) == pytest.approx(1)
        assert row.mixture[row.main_topic] == max(row.mixture)
        assert set(row.main_topic_tags) <= set(genres[row.game_id % 3])


def test_genre_model_beats_popularity_baseline_on_masked_tags(spark, medium_dir):
    train, holdout, _ = split_at_newest_period(medium_dir)
    popularity = Counter(tag for row in train for tag in row["tags"])
    rng = random.Random(1)
    examples = [
        row
        for row in holdout
        if len(row["tags"]) > 3 and row["tags"] <= popularity.keys()
    ]
    masked = {row["game_id"]: rng.choice(sorted(row["tags"])) for row in examples}
    observed = [
        (row["game_id"], sorted(row["tags"] - {masked[row["game_id"]]}))
        for row in examples
    ]

    train_df = read_games(spark, medium_dir).filter(
        col("batch_id") < examples[0]["batch_id"]
    )
    model = GenreModel(train_df)
    weights = {(row.topic, row.tag): row.weight for row in model.genre_tags().collect()}
    assert sum(weights.values()) == pytest.approx(model.genres)
    ratios = []
    for row in model.game_genres(
        spark.createDataFrame(observed, ["game_id", "tags"])
    ).collect():
        tag = masked[row.game_id]
        likelihood = sum(
            prob * weights[topic, tag] for topic, prob in enumerate(row.mixture)
        )
        ratios.append(likelihood / (popularity[tag] / popularity.total()))
    assert np.exp(np.mean(np.log(ratios))) >= 1.5
