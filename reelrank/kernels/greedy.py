"""Greedy diversity re-ranking, vectorized over a block of users."""

import numpy as np
import pyarrow as pa

from reelrank.functions.vectors import COMPARISON_SCALE
from reelrank.kernels.arrays import unnest


def pick_diverse(users: pa.RecordBatch, k: int, penalty: float):
    """Yield one batch per rank, containing each user's selected movie at that rank.

    ``contenders`` must be a non-empty list of ``movie_id, score, genre_set``, sorted by movie id.
    """
    user_idx, candidates = unnest(users["contenders"])
    movie_ids, scores, genre_sets = candidates.flatten()
    scores = np.asarray(scores)
    candidate_idx, genre_names = unnest(genre_sets)
    genres = genre_names.dictionary_encode()
    # Key by (user, genre) so that a selected movie is compared only with that user's candidates.
    keys = user_idx[candidate_idx] * len(genres.dictionary) + np.asarray(genres.indices)
    n_genres = np.bincount(candidate_idx, minlength=len(user_idx))
    starts = np.searchsorted(user_idx, np.arange(len(users)))
    positions = np.arange(len(user_idx))

    gains = scores.copy()
    for rank in range(1, k + 1):
        rounded_gains = np.rint(gains * COMPARISON_SCALE)
        is_best = rounded_gains == np.maximum.reduceat(rounded_gains, starts)[user_idx]
        best_idx = np.minimum.reduceat(
            np.where(is_best, positions, len(user_idx)), starts
        )
        selected = best_idx[gains[best_idx] > -np.inf]
        yield pa.record_batch(
            {
                "user_id": users["user_id"].take(user_idx[selected]),
                "rank": np.full(len(selected), rank, np.int32),
                "movie_id": movie_ids.take(selected),
                "score": scores[selected],
                "gain": gains[selected],
            }
        )
        is_shared = np.isin(
            keys, keys[candidate_idx == best_idx[user_idx[candidate_idx]]]
        )
        n_shared = np.bincount(candidate_idx[is_shared], minlength=len(user_idx))
        jaccard = n_shared / np.maximum(
            n_genres + n_genres[best_idx[user_idx]] - n_shared, 1
        )
        gains = np.minimum(gains, scores - penalty * jaccard)
        gains[selected] = -np.inf
