"""Block-max index that each task uses for exact top-k search over one shard of documents."""

from collections.abc import Sequence

import numpy as np

from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


class BlockIndex:
    """Blocks of documents in id order, each with a forward index and per-term min/max weights."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int):
        slots = np.arange(-(-len(ids) // block_size) * block_size).reshape(
            -1, block_size
        )
        rows = np.minimum(slots, len(ids) - 1)
        self._vacant = slots != rows
        self._ids = ids[rows]
        self._forward = weights[rows]
        self._highest, self._lowest = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        floors: Sequence[int | None] = (),
    ) -> np.ndarray:
        """Return each query's top k as an array with three rows: query id, document id and score.

        All active queries score one block per iteration. ``floors`` holds an optional minimum
        score per query, a k-th best score found elsewhere; lower scores are pruned.
        """
        sentinel = -_abs_score_bound(weights, self._highest, self._lowest) - 1
        bounds = score_upper_bounds(weights, self._highest, self._lowest)
        weights = weights.astype(bounds.dtype)
        cutoffs = np.full((len(weights), 1), sentinel, weights.dtype)
        for query_idx, floor in enumerate(floors):
            if floor is not None:
                cutoffs[query_idx] = max(floor - 1, sentinel)
        top_scores = np.repeat(cutoffs, k, axis=1)
        top_ids = np.zeros((len(weights), k), np.int64)

        active = np.arange(len(weights))
        for next_blocks in np.argsort(-bounds, axis=1).T:
            active = active[
                bounds[active, next_blocks[active]] >= top_scores[active, -1]
            ]
            if not len(active):
                break
            self.blocks_scored += len(active)
            blocks = next_blocks[active]
            ids = self._ids[blocks]
            scores = np.einsum("qdt,qt->qd", self._forward[blocks], weights[active])
            scores[self._vacant[blocks] | (ids == query_ids[active, None])] = sentinel

            has_candidate = scores.max(axis=1) >= top_scores[active, -1]
            to_update = active[has_candidate]
            scores = np.hstack([top_scores[to_update], scores[has_candidate]])
            ids = np.hstack([top_ids[to_update], ids[has_candidate]])
            top_indices = np.lexsort([ids, -scores])[:, :k]
            top_scores[to_update] = np.take_along_axis(scores, top_indices, axis=1)
            top_ids[to_update] = np.take_along_axis(ids, top_indices, axis=1)

        is_hit = top_scores > cutoffs
        hit_query_ids = np.repeat(query_ids, is_hit.sum(axis=1))
        return np.array(
            [hit_query_ids, top_ids[is_hit], top_scores[is_hit].astype(np.int64)]
        )


def score_upper_bounds(
    weights: np.ndarray, term_max: np.ndarray, term_min: np.ndarray
) -> np.ndarray:
    """Compute a score upper bound per query and document range from its min/max term weights."""
    if _abs_score_bound(weights, term_max, term_min) > np.iinfo(np.int64).max - 1:
        weights = weights.astype(object)
    return np.maximum(weights, 0) @ term_max.T + np.minimum(weights, 0) @ term_min.T


def _abs_score_bound(
    weights: np.ndarray, term_max: np.ndarray, term_min: np.ndarray
) -> int:
    return (
        _max_abs_weight(weights)
        * max(_max_abs_weight(term_max), _max_abs_weight(term_min))
        * weights.shape[1]
    )


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
