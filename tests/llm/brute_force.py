"""Naive reference implementations shared by several tests."""

import re
from collections.abc import Callable
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_component_ids(
    ids: list[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the smallest id in each row's connected component."""
    labels = list(range(len(ids)))
    for i, j in combinations(range(len(ids)), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    id_label_pairs = [
        (id_, label) for id_, label in zip(ids, labels) if id_ is not None
    ]
    min_id_by_label = {
        label: id_ for id_, label in sorted(id_label_pairs, reverse=True)
    }
    return [min_id_by_label.get(label) for label in labels]
