"""Brute-force reference implementations that follow each algorithm's definition, used to verify results in tests."""

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

NULL_VALUES = (None, "", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")


def csv_records(text: str) -> list[list[str] | None]:
    """Parse semicolon-delimited records, including the header. A record with an unclosed quote becomes None."""
    records = []
    fields = []
    field = ""
    state = "start"
    position = 0
    while position < len(text):
        character = text[position]
        pair = text[position : position + 2]
        position += 1
        if state == "quoted":
            position += pair == '""'
            field, state = (
                (field, "plain")
                if character == '"' and pair != '""'
                else (field + character, state)
            )
        elif character == "\n" or pair == "\r\n":
            position += pair == "\r\n"
            records += [[*fields, field]] if fields or state != "start" else []
            fields, field, state = [], "", "start"
        elif character == ";":
            fields = [*fields, field]
            field = ""
            state = "start"
        else:
            field, state = (
                (field, "quoted")
                if character == '"' and state == "start"
                else (field + character, "plain")
            )
    if fields or state != "start":
        records.append(None if state == "quoted" else [*fields, field])
    return records


def tfidf(
    texts: Sequence[str], min_df: float = 0.01, max_df: float = 0.9
) -> tuple[list[str], np.ndarray]:
    term_counts = [Counter(re.findall(r"\w\w+", text.lower())) for text in texts]
    doc_freq = Counter(term for counts in term_counts for term in counts)
    terms = sorted(
        term
        for term, count in doc_freq.items()
        if min_df <= count / len(texts) <= max_df
    )
    idf = np.array(
        [np.log((1 + len(texts)) / (1 + doc_freq[term])) + 1 for term in terms]
    )
    return terms, unit_rows(
        np.array([[counts[term] for term in terms] for counts in term_counts]) * idf
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms < 1e-9, np.inf, norms)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - row, axis=1) for row in left])


def numbered(labels: Sequence) -> np.ndarray:
    """Renumber labels from 0 in order of first appearance."""
    label_ids = {}
    return np.array([label_ids.setdefault(label, len(label_ids)) for label in labels])


def means(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(vectors: np.ndarray, labels: np.ndarray | None = None) -> float:
    clusters = (
        [vectors]
        if labels is None
        else [vectors[labels == label] for label in np.unique(labels)]
    )
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def dbscan(
    vectors: np.ndarray, radius: float, min_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run DBSCAN and return the cluster labels and neighbour counts."""
    adjacency = distances(vectors, vectors) <= radius
    is_core = adjacency.sum(axis=1) >= min_neighbours
    labels = np.full(len(vectors), -1)
    cluster_id = 0
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            stack, labels[start] = [start], cluster_id
            while stack:
                neighbours = np.flatnonzero(adjacency[stack.pop()] & (labels < 0))
                labels[neighbours] = cluster_id
                stack.extend(neighbours[is_core[neighbours]])
            cluster_id += 1
    return labels, adjacency.sum(axis=1)


def ward(vectors: np.ndarray, k: int) -> tuple[np.ndarray, list[float]]:
    """Run Ward clustering one merge at a time and return the labels and merge costs."""
    centroids, labels, sizes = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    sizes = sizes.astype(float)
    is_active = np.ones(len(centroids), dtype=bool)
    merge_costs = []
    cost_matrix = (
        distances(centroids, centroids) ** 2
        * np.outer(sizes, sizes)
        / np.add.outer(sizes, sizes)
    )
    np.fill_diagonal(cost_matrix, np.inf)
    while is_active.sum() > k:
        a, b = np.unravel_index(cost_matrix.argmin(), cost_matrix.shape)
        merge_costs.append(cost_matrix[a, b])
        centroids[a] = np.average(centroids[[a, b]], axis=0, weights=sizes[[a, b]])
        sizes[a], is_active[b], labels[labels == b] = sizes[a] + sizes[b], False, a
        updated_costs = (
            ((centroids - centroids[a]) ** 2).sum(axis=1)
            * sizes
            * sizes[a]
            / (sizes + sizes[a])
        )
        cost_matrix[a] = cost_matrix[:, a] = np.where(is_active, updated_costs, np.inf)
        cost_matrix[b] = cost_matrix[:, b] = cost_matrix[a, a] = np.inf
    return numbered(labels), merge_costs


def kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run k-means to convergence with k-means++ initialisation and return the labels."""
    centroids = [vectors[rng.integers(len(vectors))]]
    sq_distances = np.inf
    while len(centroids) < k:
        sq_distances = np.minimum(
            sq_distances, ((vectors - centroids[-1]) ** 2).sum(axis=1)
        )
        centroids.append(
            vectors[rng.choice(len(vectors), p=sq_distances / sq_distances.sum())]
        )
    labels = None
    while not np.array_equal(
        labels, labels := distances(np.array(centroids), vectors).argmin(axis=0)
    ):
        centroids = means(vectors, labels)
    return labels


def bisecting(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    labels = np.zeros(len(vectors), dtype=int)
    for new_label in range(1, k):
        rows = np.flatnonzero(
            labels
            == np.argmax(
                [inertia(vectors[labels == label]) for label in range(new_label)]
            )
        )
        labels[rows[kmeans(vectors[rows], 2, rng) == 1]] = new_label
    return labels


def median_inertia(cluster_fn, vectors: np.ndarray, k: int) -> float:
    return np.median(
        [
            inertia(vectors, cluster_fn(vectors, k, np.random.default_rng(seed)))
            for seed in range(3)
        ]
    )


def silhouettes(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    sums = distances(vectors, vectors) @ membership
    sizes = membership.sum(axis=0)
    peer_counts = membership @ sizes - 1
    a = sums[membership] / peer_counts.clip(min=1)
    b = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return np.where(
        (peer_counts > 0) & (a != b), (b - a) / np.maximum(a, b).clip(min=1e-300), 0
    )


def calinski_harabasz(vectors: np.ndarray, labels: np.ndarray) -> float:
    k = len(np.unique(labels))
    within_ss = inertia(vectors, labels)
    return (inertia(vectors) - within_ss) / (k - 1) / (within_ss / (len(vectors) - k))


def davies_bouldin(vectors: np.ndarray, labels: np.ndarray) -> float:
    centroids = means(vectors, labels)
    clusters = [vectors[labels == label] for label in np.unique(labels)]
    scatters = [
        distances([centroid], cluster).mean()
        for centroid, cluster in zip(centroids, clusters)
    ]
    separations = distances(centroids, centroids)
    return (
        (
            np.add.outer(scatters, scatters)
            / np.where(separations == 0, np.inf, separations)
        )
        .max(axis=1)
        .mean()
    )
