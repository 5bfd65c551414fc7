"""Naive reference implementations of algorithms that cannot be expressed in SQL. For small inputs only."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import permutations

import numpy as np

Graph = Mapping[Hashable, Counter]


class ExactLogisticRegression:
    """Logistic regression that solves the sentiment model's objective to convergence on raw term counts.

    The L2 penalty applies to standardised features, so IDF scaling does not change the optimum.
    """

    def __init__(
        self,
        texts: Sequence[list[str]],
        labels: Sequence[int],
        terms: Sequence[str],
        reg_param=0.01,
    ):
        self._columns = {term: column for column, term in enumerate(terms)}
        rows, columns, counts = self._sparse(texts)
        labels, n_docs, n_terms = np.array(labels), len(texts), len(terms)
        sums = np.bincount(columns, counts, n_terms)
        std = np.sqrt(
            np.maximum(np.bincount(columns, counts**2, n_terms) - sums**2 / n_docs, 0)
            / (n_docs - 1)
        )
        scale = np.divide(1, std, out=np.zeros(n_terms), where=std > 0)

        def gradient(params: np.ndarray) -> np.ndarray:
            margins = (
                np.bincount(rows, counts * (params[:-1] * scale)[columns], n_docs)
                + params[-1]
            )
            errors = (_sigmoid(margins) - labels) / n_docs
            weight_gradient = (
                np.bincount(columns, counts * errors[rows], n_terms) * scale
            )
            return np.append(weight_gradient + reg_param * params[:-1], errors.sum())

        params = prev_params = np.zeros(n_terms + 1)
        while np.abs(gradient(params)).max() > 1e-7:
            lookahead = params + 0.95 * (params - prev_params)
            prev_params, params = params, lookahead - 0.02 * gradient(lookahead)
        self.weights = params[:-1] * scale
        self.intercept = params[-1]

    def probabilities(self, texts: Sequence[list[str]]) -> np.ndarray:
        rows, columns, counts = self._sparse(texts)
        return _sigmoid(
            np.bincount(rows, counts * self.weights[columns], len(texts))
            + self.intercept
        )

    def _sparse(self, texts: Sequence[list[str]]) -> np.ndarray:
        entries = [
            (row, self._columns[term], count)
            for row, text in enumerate(texts)
            for term, count in Counter(text).items()
            if term in self._columns
        ]
        return np.array(entries, dtype=int).reshape(-1, 3).T


def exact_pagerank(
    edges: Sequence[tuple[str, str, int]], damping: float = 0.85
) -> dict[str, float]:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[index[target], index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


def build_tag_graph(tag_lists: Iterable[list[str | None] | None]) -> Graph:
    graph = defaultdict(Counter)
    for tags in tag_lists:
        for source, target in permutations(
            sorted({tag.lower() for tag in tags or [] if tag}), 2
        ):
            graph[source][target] += 1
    return graph


def modularity(graph: Graph, community: Mapping) -> float:
    merged = _merge_communities(graph, community)
    total_weight = sum(edges.total() for edges in merged.values())
    return sum(
        edges[label] / total_weight - (edges.total() / total_weight) ** 2
        for label, edges in merged.items()
    )


def louvain_modularity(graph: Graph) -> float:
    while True:
        community = _local_moves(graph)
        if len(set(community.values())) == len(graph):
            return modularity(graph, community)
        graph = _merge_communities(graph, community)


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each cluster centroid, with columns sorted by label."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, n_clusters: int, n_runs: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < n_clusters:
            min_sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
                    ],
                ]
            )
        labels = None
        new_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        while not np.array_equal(labels, new_labels):
            labels = new_labels
            new_labels = squared_distances(points, new_labels).argmin(axis=1)
        costs.append(squared_distances(points, labels).min(axis=1).sum())
    return min(costs)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _merge_communities(graph: Graph, community: Mapping) -> Graph:
    merged = defaultdict(Counter)
    for node, edges in graph.items():
        for neighbour, weight in edges.items():
            merged[community[node]][community[neighbour]] += weight
    return merged


def _local_moves(graph: Graph) -> dict:
    community = {node: node for node in graph}
    volume = {node: edges.total() for node, edges in graph.items()}
    total_weight, moved = sum(volume.values()), True
    while moved:
        moved = False
        for node, edges in graph.items():
            degree, current_label = edges.total(), community[node]
            link_weights = Counter({current_label: 0})
            for neighbour, weight in edges.items():
                link_weights[community[neighbour]] += weight if neighbour != node else 0
            volume[current_label] -= degree
            gains = {
                label: weight * total_weight - volume[label] * degree
                for label, weight in link_weights.items()
            }
            community[node] = max(gains, key=gains.get)
            volume[community[node]] += degree
            moved |= community[node] != current_label
    return community
