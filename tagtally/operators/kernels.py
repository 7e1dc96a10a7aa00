"""NumPy kernels that run on executors, each over a bounded block of a partition's rows."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Features per dense matrix multiplication chunk. Bounds memory regardless of list length.
CHUNK_FEATURES = 4096

# Number of items and source lists per chunk when computing weighted sums.
CHUNK_ITEMS = 16
CHUNK_LISTS = 512

# Games per topic inference chunk, sized to fit in the CPU cache.
CHUNK_GAMES = 256

# Document-topic prior on each game's genre weights. Small because most games have few genres.
GENRE_PRIOR = 0.05

# Topic-word prior: the pseudocount added to the game count of every genre and tag.
TAG_PRIOR = 0.01

# Number of iterations used to update the genre responsibilities of a game's tags.
GENRE_ITERATIONS = 8


def blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Rechunk batches into blocks of ``rows`` rows, merging any remainder into the last block."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= 2 * rows:
            remaining = pa.concat_batches(buffer)
            while remaining.num_rows >= 2 * rows:
                yield remaining.slice(0, rows)
                remaining = remaining.slice(rows)
            buffer = [remaining]
            buffered_rows = remaining.num_rows
    if buffered_rows:
        yield pa.concat_batches(buffer)


def local_roots(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` to the minimum node (``root``) of its connected component, per block."""
    for edges in blocks(batches, block_rows):
        nodes = pc.unique(pa.chunked_array(edges.columns)).sort()
        left, right = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            left, right = root[left], root[right]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})


def find_nearest_in_block(items: pa.Table, n: int) -> pa.Table:
    """Find the ``n`` nearest neighbours (``other``) of each ``item`` within a block.

    Each item has a list of distinct ``features``. ``similarity`` is the dot product if ``weights``
    is present and the Jaccard index otherwise. Tie-breaking depends only on the ``number`` column.

    If ``tags`` and their ``games`` counts are present, features are only used to select neighbours.
    ``similarity`` is then the dot product of the counts, or null if either tag list is empty.
    """
    [block] = items.sort_by("number").combine_chunks().to_batches()
    features = block["features"]
    sizes = features.value_lengths().to_numpy()
    if "weights" in block.schema.names:
        similarity = _dot_products(features, block["weights"].flatten().to_numpy())
    else:
        intersection = _dot_products(features, np.ones(sizes.sum(), np.float32))
        similarity = intersection / np.maximum(sizes[:, None] + sizes - intersection, 1)
    np.fill_diagonal(similarity, 0)

    top_idx = np.argpartition(-similarity, min(n, len(sizes)) - 1, axis=1)[:, :n]
    row_idx, positions = np.nonzero(np.take_along_axis(similarity, top_idx, axis=1) > 0)
    neighbour_idx = top_idx[row_idx, positions]
    scores = similarity[row_idx, neighbour_idx]
    if "tags" in block.schema.names:
        products = _dot_products(
            block["tags"], block["games"].flatten().to_numpy().astype(float)
        )
        is_empty = block["tags"].value_lengths().to_numpy() == 0
        scores = pa.array(
            products[row_idx, neighbour_idx],
            mask=is_empty[row_idx] | is_empty[neighbour_idx],
        )
    return pa.table(
        {
            "item": block["item"].take(row_idx),
            "other": block["item"].take(neighbour_idx),
            "similarity": scores,
        }
    )


def _dot_products(features: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products of different rows, skipping features unique to one row."""
    row_idx = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
    codes = features.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    col_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]
    width = int(is_shared.sum())

    products = np.zeros((len(features), len(features)))
    for start in range(0, width, CHUNK_FEATURES):
        in_chunk = (col_idx >= start) & (col_idx < start + CHUNK_FEATURES)
        chunk = np.zeros(
            (len(features), min(CHUNK_FEATURES, width - start)), weights.dtype
        )
        chunk[row_idx[in_chunk], col_idx[in_chunk] - start] = weights[in_chunk]
        products += chunk @ chunk.T
    return products


def best_sums(
    rows: pa.Table, lists: pa.Table, width: int, n: int, decimals: int
) -> pa.Table:
    """Return the top ``n`` of ``width`` ``columns`` and their ``scores`` per ``item`` in a block.

    Each row either adds its ``source``'s ``values``, scaled by ``weight``, to the item's scores or
    excludes a column (``barred``) for that item. Ties go to the lowest column index, and a score
    of 0 means no result. ``unread`` is the weighted sum of the sources' residuals (``rest``).
    """
    items = rows["item"].combine_chunks().dictionary_encode()
    order = np.argsort(items.indices.to_numpy(), kind="stable")
    item_idx = items.indices.to_numpy()[order]
    num_items = len(items.dictionary)
    matched_idx = pc.index_in(rows["source"], lists["source"].combine_chunks())
    source_idx = matched_idx.fill_null(lists.num_rows).to_numpy()[order]
    weights = rows["weight"].fill_null(0).to_numpy()[order]
    excluded_cols = rows["barred"].fill_null(width).to_numpy()[order]

    column_lists = lists["columns"].combine_chunks()
    lengths = np.append(column_lists.value_lengths().to_numpy(), 0)
    end_offsets = np.cumsum(lengths)
    col_idx = column_lists.flatten().to_numpy()
    values = lists["values"].combine_chunks().flatten().to_numpy()

    top_cols = np.zeros((num_items, n), np.int32)
    scores = np.zeros((num_items, n))
    for offset in range(0, num_items, CHUNK_ITEMS):
        chunk_idx = np.arange(min(CHUNK_ITEMS, num_items - offset))
        low, high = np.searchsorted(
            item_idx, np.array([offset, offset + CHUNK_ITEMS], item_idx.dtype)
        )
        sums = np.zeros((len(chunk_idx), width + 1))
        for start in range(low, high, CHUNK_LISTS):
            row_slice = slice(start, min(start + CHUNK_LISTS, high))
            sizes = lengths[source_idx[row_slice]]
            entry_idx = np.repeat(
                end_offsets[source_idx[row_slice]] - np.cumsum(sizes), sizes
            )
            entry_idx += np.arange(len(entry_idx))
            flat_idx = (
                np.repeat((item_idx[row_slice] - offset) * (width + 1), sizes)
                + col_idx[entry_idx]
            )
            weighted_values = np.repeat(weights[row_slice], sizes) * values[entry_idx]
            sums += np.bincount(flat_idx, weighted_values, sums.size).reshape(
                sums.shape
            )
        sums[item_idx[low:high] - offset, excluded_cols[low:high]] = 0
        rounded = np.where(sums > 0, sums.round(decimals), -1)
        for rank in range(n):
            top_idx = rounded.argmax(axis=1)
            top_cols[offset + chunk_idx, rank], scores[offset + chunk_idx, rank] = (
                top_idx,
                sums[chunk_idx, top_idx],
            )
            rounded[chunk_idx, top_idx], sums[chunk_idx, top_idx] = -1, 0

    residuals = np.append(lists["rest"].to_numpy(), 0.0)
    return pa.table(
        {
            "item": items.dictionary,
            "columns": _to_list_array(top_cols),
            "scores": _to_list_array(scores),
            "unread": np.bincount(item_idx, weights * residuals[source_idx]),
        }
    )


def segment_sums(studios: pa.Table, model: pa.Table, *centres: np.ndarray) -> pa.Table:
    """Sum a block's values by ``tag`` and cluster. The null-tag row holds the studio counts."""
    tag_idx, values, studio_idx, labels = _assign_nearest_centroids(
        studios, model, *centres
    )
    num_clusters = len(centres[0])
    sums = np.bincount(
        tag_idx * num_clusters + labels[studio_idx],
        values,
        model.num_rows * num_clusters,
    )
    vectors = np.vstack(
        [sums.reshape(-1, num_clusters), np.bincount(labels, minlength=num_clusters)]
    )
    tags = pa.chunked_array([*model["tag"].chunks, pa.nulls(1, model["tag"].type)])
    return pa.table({"tag": tags, "vector": _to_list_array(vectors)})


def segment_members(
    studios: pa.Table, model: pa.Table, *centres: np.ndarray
) -> pa.Table:
    """Assign each studio (``name``) in a block to the ``cluster`` with the nearest centroid."""
    *_, labels = _assign_nearest_centroids(studios, model, *centres)
    return pa.table({"name": studios["name"], "cluster": labels.astype(np.int32)})


def _assign_nearest_centroids(
    studios: pa.Table,
    model: pa.Table,
    cluster_sizes: np.ndarray,
    squared_norms: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each tag's model index, value and studio index, and each studio's cluster label.

    The model holds the sum of each cluster's member vectors. ``cluster_sizes`` gives the member
    counts and ``squared_norms`` the squared norms of those sums. Distances are rounded so that
    summation order cannot put identical studios in different clusters.
    """
    tags = studios["tags"].combine_chunks()
    lengths = tags.value_lengths().to_numpy()
    tag_idx = pc.index_in(tags.flatten(), model["tag"]).to_numpy().astype(np.intp)
    values = pc.list_flatten(studios["values"]).to_numpy()
    sums = pc.list_flatten(model["vector"]).to_numpy().reshape(-1, len(cluster_sizes))

    distances = np.full((len(tags), len(cluster_sizes)), np.inf)
    for cluster in np.flatnonzero(cluster_sizes):
        products = np.add.reduceat(
            values * sums[:, cluster][tag_idx], np.cumsum(lengths) - lengths
        )
        size = cluster_sizes[cluster]
        distances[:, cluster] = squared_norms[cluster] / size**2 - products * (2 / size)
    studio_idx = np.repeat(np.arange(len(tags)), lengths)
    return tag_idx, values, studio_idx, distances.round(9).argmin(axis=1)


def genre_counts(games: pa.Table, model: pa.Table, totals: list[float]) -> pa.Table:
    """Compute the expected game count per ``tag`` and genre for a block of games."""
    counts = np.zeros((len(totals), model.num_rows))
    for _, tag_idx, responsibilities, _ in _infer_topic_responsibilities(
        games, model, totals
    ):
        for topic_counts, topic_responsibilities in zip(
            counts, responsibilities, strict=True
        ):
            np.add.at(topic_counts, tag_idx.ravel(), topic_responsibilities.ravel())
    return pa.table({"tag": model["tag"], "vector": _to_list_array(counts.T)})


def genre_mixtures(games: pa.Table, model: pa.Table, totals: list[float]) -> pa.Table:
    """Return the genre distribution for each ``game_id`` in a block."""
    weights = np.zeros((games.num_rows, len(totals)))
    for game_idx, _, _, chunk_weights in _infer_topic_responsibilities(
        games, model, totals
    ):
        weights[game_idx] = chunk_weights.T
    scaled_weights = weights / weights.max(axis=1, keepdims=True)
    mixtures = scaled_weights / scaled_weights.sum(axis=1, keepdims=True)
    return pa.table({"game_id": games["game_id"], "vector": _to_list_array(mixtures)})


def _infer_topic_responsibilities(
    games: pa.Table, model: pa.Table, totals: list[float]
) -> Iterator[tuple]:
    """Infer each tag's genre (topic) responsibilities from the model and the game's other tags.

    Yields one tuple per chunk of games with the same tag count: row indices, model indices shaped
    (tag, game), responsibilities shaped (genre, tag, game) and weights shaped (genre, game).
    Out-of-vocabulary tags get zero responsibility.
    """
    tags = games["tags"].combine_chunks()
    sizes = tags.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    flat_tag_idx = (
        pc.index_in(tags.flatten(), model["tag"]).fill_null(model.num_rows).to_numpy()
    )

    counts = pc.list_flatten(model["vector"]).to_numpy().reshape(-1, len(totals))
    tag_probs = (counts + TAG_PRIOR) / (np.array(totals) + 1)
    topic_tag_probs = np.vstack([tag_probs, np.zeros(len(totals))]).T.copy()
    for size in np.unique(sizes):
        same_size_idx = np.flatnonzero(sizes == size)
        for game_idx in np.split(
            same_size_idx, range(CHUNK_GAMES, len(same_size_idx), CHUNK_GAMES)
        ):
            tag_idx = flat_tag_idx[offsets[game_idx] + np.arange(size)[:, None]].astype(
                np.intp
            )
            likelihoods = topic_tag_probs.take(tag_idx, axis=1)
            leave_one_out_weights = 1.0
            for _ in range(GENRE_ITERATIONS):
                responsibilities = likelihoods * leave_one_out_weights
                responsibilities /= np.maximum(
                    responsibilities.sum(axis=0), np.finfo(float).tiny
                )
                weights = responsibilities.sum(axis=1) + GENRE_PRIOR
                leave_one_out_weights = weights[:, None] - responsibilities
            yield game_idx, tag_idx, responsibilities, weights


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
