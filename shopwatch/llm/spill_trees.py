"""Random-projection spill trees: executor-side code to build a tree, route vectors through it and search a leaf.

Each node projects its vectors onto a random direction and splits them near the median. Vectors close to the
threshold go to both children, so that near neighbors are rarely separated (Dasgupta and Sinha, "Randomized
partition trees for exact nearest neighbor search", 2013).

No split can separate a dense cluster of near-duplicates. Vectors within half the threshold angle of a pivot
all match each other, so they form a ``core`` whose pairs are counted without being compared.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy
import pyarrow
import xxhash

NO_CORE = 0

# Each node tries this many directions at these quantiles and picks the split with the fewest candidate pairs.
_DIRECTIONS = 3
_FRACTILES = (0.5, 0.35, 0.65, 0.2, 0.8)
_MAX_PAIRS_LEFT = 0.8
_MAX_CORES = 64


@dataclass(frozen=True)
class Forest:
    """Similarity search settings. ``number_type`` is the numpy dtype used to serialize vectors."""

    min_cosine: float
    trees: int
    leaf_size: int
    spill: float
    sample_size: int
    number_type: str

    def pack(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Serialize each vector to bytes."""
        return (
            (numpy.array(vector, self.number_type).tobytes(),) for (vector,) in rows
        )

    def plan(self, is_root: bool, sample: Iterator[tuple]) -> Iterator[tuple]:
        """Plan a cell's next splits from a sample of it. For a root cell, build all trees and select the pivots."""
        cells, sizes, _, cores, packed = zip(*sample)
        cell = cells[0]
        size = sizes[0]
        vectors = self._units(packed)
        scale = size / len(vectors)
        n_trees = self.trees if is_root else 1
        pivots = self._pivots(vectors, scale) if is_root else []
        cores = self._cores(cell, pivots, vectors, cores)
        trees = [
            self._grow(_child_id(cell, tree), vectors, cores, scale)
            for tree in range(n_trees)
        ]
        # A single-leaf tree compares all pairs, which makes the other trees redundant.
        unsplit = [tree for tree in trees if tree.get("is_leaf")]
        yield cell, size, json.dumps({"pivots": pivots, "trees": unsplit[:1] or trees})

    def route(self, batch: pyarrow.Table, plans: pyarrow.Table) -> pyarrow.Table:
        """Route a batch of one cell's vectors through its planned trees. A cell without a plan is a leaf."""
        cell = batch["cell"][0].as_py()
        vectors = self._units(batch["vector"].to_numpy())
        leaf_plan = {"pivots": [], "trees": [{"cell": cell, "is_leaf": True}]}
        plan = json.loads(plans["plan"][0].as_py()) if len(plans) else leaf_plan
        cores = self._cores(cell, plan["pivots"], vectors, batch["core"].to_numpy())
        stack = [
            (tree, root, numpy.arange(len(batch)))
            for tree, root in enumerate(plan["trees"])
        ]
        assignments = []
        while stack:
            tree, node, indices = stack.pop()
            if "cell" in node:
                assignments.append(({"tree": tree, **node}, indices))
            elif len(indices):
                masks = self._sides(
                    _project(vectors[indices], node["direction"]), node["cut"]
                )
                stack += [
                    (tree, child, indices[mask])
                    for child, mask in zip(node["children"], masks)
                ]
        nodes, members = zip(*assignments)
        rows = numpy.concatenate(members)
        node_indices = numpy.arange(len(nodes)).repeat(list(map(len, members)))
        routed = pyarrow.Table.from_pylist(nodes).take(node_indices)
        return routed.append_column("doc", batch["doc"].take(rows)).append_column(
            "core", pyarrow.array(cores[rows])
        )

    def search(self, tile: pyarrow.Table) -> pyarrow.Table:
        """Search one tile of a leaf. Return each matched vector, its weighted degree and a peer in its component."""
        vectors = self._units(tile["vector"].to_numpy())
        similar = numpy.triu(vectors @ vectors.T >= self.min_cosine, 1)
        matched = numpy.flatnonzero(similar.any(axis=0) | similar.any(axis=1))
        is_cross_slice, tile = tile["low"][0] != tile["high"][0], tile.take(matched)
        slices, subgroups, weights = (
            tile[name].to_numpy() for name in ("slice", "kin", "weight")
        )
        adjacency = similar[numpy.ix_(matched, matched)] & (
            subgroups[:, None] != subgroups
        )
        if is_cross_slice:
            adjacency &= slices[:, None] != slices
        adjacency |= adjacency.T
        # A pair may share many leaves, so count it only in the first.
        rows_by_earlier_leaf = defaultdict(list)
        for row, leaves in enumerate(tile["earlier_leaves"].to_numpy()):
            for leaf in leaves.tolist():
                rows_by_earlier_leaf[leaf].append(row)
        for rows in rows_by_earlier_leaf.values():
            if len(rows) > 1:
                adjacency[numpy.ix_(rows, rows)] = False
        nodes = numpy.flatnonzero(adjacency.any(axis=1))
        docs = tile["doc"]
        peers = _label_components(adjacency)[nodes]
        return pyarrow.table(
            {
                "node": docs.take(nodes),
                "weight": adjacency[nodes] @ weights,
                "peer": docs.take(peers),
            }
        )

    def _units(self, packed: Sequence[bytes]) -> numpy.ndarray:
        vectors = (
            numpy.frombuffer(b"".join(packed), self.number_type)
            .reshape(len(packed), -1)
            .astype(numpy.float64)
        )
        # Rescale first to avoid overflow or underflow when squaring.
        vectors /= numpy.abs(vectors).max(axis=1, keepdims=True)
        return vectors / numpy.linalg.norm(vectors, axis=1, keepdims=True)

    def _in_core(self, vectors: numpy.ndarray, pivots: numpy.ndarray) -> numpy.ndarray:
        return vectors @ pivots.T >= math.cos(math.acos(self.min_cosine) / 2) + 1e-9

    def _pivots(self, sample: numpy.ndarray, scale: float) -> list[list[float]]:
        """Return the centroids of the dense clusters that would fill at least half a leaf."""
        neighbors = self._in_core(sample, sample)
        pivots = []
        while len(pivots) < _MAX_CORES:
            cluster = neighbors[neighbors.sum(axis=1).argmax()].copy()
            if (cluster.sum() - 1) * scale < self.leaf_size / 2:
                break
            centroid = sample[cluster].sum(axis=0)
            centroid /= numpy.linalg.norm(centroid)
            neighbors[:, cluster | self._in_core(sample, centroid)] = False
            pivots.append(centroid.tolist())
        return pivots

    def _cores(
        self,
        cell: int,
        pivots: list,
        vectors: numpy.ndarray,
        existing_cores: Sequence[int],
    ) -> numpy.ndarray:
        if not pivots:
            return numpy.array(existing_cores)
        in_core = self._in_core(vectors, numpy.array(pivots))
        core_ids = numpy.array(
            [_child_id(cell, f"core {i}") for i in range(len(pivots))]
        )
        return numpy.where(
            in_core.any(axis=1), core_ids[in_core.argmax(axis=1)], NO_CORE
        )

    def _sides(
        self, projections: numpy.ndarray, threshold: float
    ) -> tuple[numpy.ndarray, numpy.ndarray]:
        margin = self.spill * math.sqrt(2 - 2 * self.min_cosine)
        return projections <= threshold + margin, projections >= threshold - margin

    def _grow(
        self, node: int, sample: numpy.ndarray, cores: numpy.ndarray, scale: float
    ) -> dict:
        """Build a subtree from a sample in which each vector represents ``scale`` input vectors."""
        n_pairs = _count_candidate_pairs(cores)
        if n_pairs * scale <= self.leaf_size * len(sample):
            return {"cell": node, "is_leaf": True}
        if scale > 1 and len(sample) < self.sample_size / 16:
            return {"cell": node, "is_leaf": False}
        candidate_splits = []
        for direction in (
            _child_id(node, f"direction {i}") for i in range(_DIRECTIONS)
        ):
            projections = _project(sample, direction)
            non_core = projections[cores == NO_CORE]
            for threshold in [
                *(numpy.quantile(non_core, _FRACTILES) if len(non_core) else ()),
                projections.mean(),
            ]:
                n_remaining = sum(
                    _count_candidate_pairs(cores[mask])
                    for mask in self._sides(projections, threshold)
                )
                candidate_splits.append((n_remaining, direction, float(threshold)))
        n_remaining, direction, threshold = min(candidate_splits)
        if n_remaining > _MAX_PAIRS_LEFT * n_pairs:
            return {"cell": node, "is_leaf": True}
        masks = enumerate(self._sides(_project(sample, direction), threshold))
        children = [
            self._grow(_child_id(node, i), sample[mask], cores[mask], scale)
            for i, mask in masks
        ]
        return {"direction": direction, "cut": threshold, "children": children}


def _label_components(adjacency: numpy.ndarray) -> numpy.ndarray:
    labels = numpy.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = numpy.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _child_id(node: int, name: int | str) -> int:
    return xxhash.xxh3_64_intdigest(f"{node}/{name}".encode()) >> 1


def _project(vectors: numpy.ndarray, direction: int) -> numpy.ndarray:
    return vectors @ numpy.random.default_rng(direction).standard_normal(
        vectors.shape[1]
    )


def _count_candidate_pairs(cores: numpy.ndarray) -> int:
    sizes = numpy.unique(cores[cores != NO_CORE], return_counts=True)[1]
    return len(cores) ** 2 - int((sizes**2).sum())
