"""Brute-force reference implementations of the graph algorithms, over lists of ``(src, dst)`` pairs."""

import hashlib
from collections import Counter, defaultdict

import numpy as np

from batchmine.functions.draws import DEFAULT_SEED


def draw(key):
    return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) / 2**32


def vertices(pairs):
    return {vertex for pair in pairs for vertex in pair}


def build_adjacency(pairs):
    adjacency = defaultdict(set)
    for src, dst in pairs:
        adjacency[src].add(dst)
    return adjacency


def symmetrize_edges(pairs):
    return [
        (a, b) for src, dst in pairs if src != dst for a, b in ((src, dst), (dst, src))
    ]


def bfs_distances(adjacency, sources, max_hops=float("inf")):
    distances, frontier, hop = dict.fromkeys(sources, 0), set(sources), 0
    while frontier and hop < max_hops:
        hop += 1
        frontier = (
            set().union(*(adjacency[vertex] for vertex in frontier)) - distances.keys()
        )
        distances.update(dict.fromkeys(frontier, hop))
    return distances


def betweenness(pairs):
    ids = sorted(vertices(pairs))
    src, dst = np.searchsorted(ids, list(set(pairs))).T
    n_vertices = len(ids)
    centrality = np.zeros(len(ids))
    for source in set(src):
        path_counts = np.zeros(n_vertices)
        dependencies = np.zeros(n_vertices)
        levels = []
        path_counts[source] = 1
        while len(
            frontier_edges := np.flatnonzero(
                (path_counts > 0)[src] & (path_counts == 0)[dst]
            )
        ):
            levels.append((src[frontier_edges], dst[frontier_edges]))
            path_counts += np.bincount(
                dst[frontier_edges], path_counts[src[frontier_edges]], n_vertices
            )
        for u, v in reversed(levels[1:]):
            dependencies += np.bincount(
                u, path_counts[u] / path_counts[v] * (1 + dependencies[v]), n_vertices
            )
        centrality += dependencies
    return dict(zip(ids, centrality / (n_vertices * (n_vertices - 1))))


def strong_components(pairs):
    adjacency = build_adjacency(pairs)
    reachable = {
        vertex: bfs_distances(adjacency, [vertex]) for vertex in vertices(pairs)
    }
    components = {
        u: [v for v in targets if u in reachable[v]] for u, targets in reachable.items()
    }
    return [
        (vertex, min(component), len(component))
        for vertex, component in components.items()
    ]


def weak_components(pairs):
    return strong_components(pairs + symmetrize_edges(pairs))


def core_numbers(pairs):
    adjacency, remaining = build_adjacency(symmetrize_edges(pairs)), vertices(pairs)
    cores, k = {}, 0
    while remaining:
        pruned = {
            vertex for vertex in remaining if len(adjacency[vertex] & remaining) <= k
        }
        cores.update(dict.fromkeys(pruned, k))
        remaining -= pruned
        k += not pruned
    return list(cores.items())


def pagerank(pairs, damping, iterations):
    adjacency = build_adjacency(pair for pair in pairs if pair[0] != pair[1])
    all_vertices = vertices(pairs)
    scores = dict.fromkeys(all_vertices, 1 / len(all_vertices))
    for _ in range(iterations):
        next_scores = dict.fromkeys(all_vertices, (1 - damping) / len(all_vertices))
        for vertex, score in scores.items():
            targets = adjacency[vertex] or all_vertices
            for target in targets:
                next_scores[target] += damping * score / len(targets)
        scores = next_scores
    return list(scores.items())


def sample_live_edges(pairs, probability=0.5, seed=DEFAULT_SEED):
    trials = [
        (src, dst, k + 1)
        for (src, dst), multiplicity in Counter(pairs).items()
        for k in range(multiplicity)
    ]
    return [
        (src, dst, k)
        for src, dst, k in trials
        if draw(f"{seed}:e:{src}:{dst}:{k}") < probability
    ]


def reachable_by_source(pairs, max_hops=3):
    sources = {src for src, _ in pairs}
    adjacency = build_adjacency(
        (src, dst) for src, dst, _ in sample_live_edges(pairs) if dst in sources
    )
    return {
        source: set(bfs_distances(adjacency, [source], max_hops)) for source in sources
    }


def greedy_max_coverage(reachable, n_sources):
    covered = set()
    for _ in range(min(n_sources, len(reachable))):
        covered |= reachable[
            min(
                reachable,
                key=lambda source: (-len(reachable[source] - covered), source),
            )
        ]
    return len(covered)


def modularity(pairs, membership):
    volumes = Counter(membership[vertex] for pair in pairs for vertex in pair)
    n_internal_edges = sum(membership[src] == membership[dst] for src, dst in pairs)
    return n_internal_edges / len(pairs) - sum(
        (volume / (2 * len(pairs))) ** 2 for volume in volumes.values()
    )
