"""A hierarchical navigable small-world (HNSW) index over one shard's unit vectors (Malkov and Yashunin, 2018).

Searches and insertions are batched so that they run as vectorized array operations.
"""

from dataclasses import dataclass

import numpy as np

from docketbell.llm.arrays import Ragged, run_starts

NONE = -1

_WORKING_BYTES = 32 << 20
_MAX_BATCH_SIZE = 512


def layer_sizes(num_nodes: int, degree: int) -> list[int]:
    """Return the node count per layer, bottom first. Nodes are in random order, so each layer is a prefix of them."""
    sizes = [num_nodes]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // degree))
    return sizes


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW graph. Each layer has one adjacency list per node, padded with `NONE`; `layers[0]` holds all nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Link each vector to `degree` of its `beam` nearest predecessors. Reverse edges can double a node's degree."""
        graph, num_inserted = cls(vectors, []), 1
        for size in reversed(layer_sizes(len(vectors), degree)):
            edges = np.full((size, 2 * degree), NONE, np.int32)
            if graph.layers:
                edges[:num_inserted] = graph.layers[0]
            graph.layers.insert(0, edges)
            while num_inserted < size:
                new_nodes = np.arange(
                    num_inserted,
                    min(size, num_inserted + min(num_inserted, graph.in_step(beam))),
                )
                graph._insert(new_nodes, degree, beam)
                num_inserted += len(new_nodes)
        return graph

    def in_step(self, beam: int) -> int:
        """Return the query batch size for `search`, based on the working memory budget."""
        bytes_per_query = (
            len(self.vectors)
            + 32 * beam
            + 2 * self.layers[0].shape[1] * self.vectors[0].nbytes
        )
        return int(np.clip(_WORKING_BYTES // bytes_per_query, 1, _MAX_BATCH_SIZE))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam` approximate nearest neighbours, unordered, and their cosine similarities."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for edges in self.layers[:0:-1]:
            nodes, _ = self._search_layer(edges, queries, nodes, 1)
        return self._search_layer(self.layers[0], queries, nodes, beam)

    def _search_layer(
        self,
        edges: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding each query's best unexpanded node until none remain."""
        shape = (len(queries), beam)
        active = np.arange(len(queries))
        nodes = np.full(shape, NONE, np.int32)
        scores = np.full(shape, -np.inf, np.float32)
        nodes[:, :1], scores[:, :1] = entry_points, self._cosines(entry_points, queries)
        frontier_scores = scores.copy()
        # The extra last column is indexed by the NONE sentinel.
        visited = np.zeros((len(queries), len(edges) + 1), bool)
        visited[:, NONE] = visited[active, entry_points[:, 0]] = True
        while len(active):
            best = frontier_scores[active].argmax(axis=1)
            frontier_scores[active, best] = -np.inf
            neighbours = edges[nodes[active, best]]
            cosines = self._cosines(neighbours, queries[active])
            cosines[visited[active[:, None], neighbours]] = -np.inf
            visited[active[:, None], neighbours] = True

            improving = np.flatnonzero(cosines.max(axis=1) > scores[active].min(axis=1))
            rows = active[improving]
            neighbours = neighbours[improving]
            cosines = cosines[improving]
            top_indices = np.argpartition(
                np.hstack([scores[rows], cosines]), -beam, axis=1
            )[:, -beam:]
            top_indices += np.arange(len(rows))[:, None] * (beam + edges.shape[1])
            for current, updates in (
                (nodes, neighbours),
                (scores, cosines),
                (frontier_scores, cosines),
            ):
                current[rows] = np.hstack([current[rows], updates]).take(top_indices)
            active = active[frontier_scores[active].max(axis=1) > -np.inf]
        return np.where(scores > -np.inf, nodes, NONE), scores

    def _cosines(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        """Insert nodes into the current bottom layer. They are not yet searchable, so also compare them pairwise."""
        edges = self.layers[0]
        vectors = self.vectors[new_nodes]
        batch_cosines = np.where(
            np.tri(len(new_nodes), k=-1, dtype=bool), vectors @ vectors.T, -np.inf
        )
        batch_neighbours = np.argsort(-batch_cosines, axis=1)[:, : degree // 2]
        batch_neighbours = np.where(
            batch_neighbours < np.arange(len(new_nodes))[:, None],
            new_nodes[batch_neighbours],
            NONE,
        )
        neighbours = self._diverse(
            new_nodes,
            np.hstack([self.search(vectors, max(beam, degree))[0], batch_neighbours]),
            degree,
        )
        edges[new_nodes, :degree] = neighbours

        # Add reverse edges. Each target's candidates are the new nodes that rank it highest.
        targets = neighbours.T.ravel()
        sources = np.tile(new_nodes, degree)
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets == NONE) :]
        incoming = Ragged(
            sources[order], np.append(run_starts(targets[order]), len(order))
        )
        targets = targets[order[incoming.offsets[:-1]]]
        incoming = incoming.part(0, degree)
        candidates = np.full((len(targets), degree), NONE, np.int32)
        candidates[incoming.owners, incoming.positions] = incoming.values
        candidates = -np.sort(-np.hstack([edges[targets], candidates]), axis=1)
        edges[targets] = candidates[:, : 2 * degree]

        overflow_rows = np.flatnonzero(candidates[:, 2 * degree] != NONE)
        batch_size = self.in_step(beam)
        for rows in (
            overflow_rows[start : start + batch_size]
            for start in range(0, len(overflow_rows), batch_size)
        ):
            used_columns = (candidates[rows] != NONE).any(axis=0)
            edges[targets[rows]] = self._diverse(
                targets[rows], candidates[rows][:, used_columns], 2 * degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, ranking last any that are closer to a selected one than to the node."""
        cosines = np.where(
            candidates == NONE, -np.inf, self._cosines(candidates, self.vectors[nodes])
        )
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = (vectors @ vectors.transpose(0, 2, 1)) > cosines[:, None, :]
        is_dominated = candidates == NONE
        for rank in range(candidates.shape[1] - 1):
            is_dominated[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_dominated[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(is_dominated, axis=1, kind="stable")[:, :max_neighbours],
            1,
        )
