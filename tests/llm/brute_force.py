"""Brute-force reference implementations of logic shared by several operators."""

import re
from collections.abc import Callable, Sequence
from itertools import combinations


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def shingles(text: str | None, width: int) -> list[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    starts = range(max(1, len(words) - width + 1)) if words else []
    return [" ".join(words[start : start + width]) for start in starts]


def connected_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list:
    """Compare all index pairs and label each index with the minimum ID in its component."""
    components = [{node} for node in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if components[i] is not components[j] and has_edge(i, j):
            components[i] |= components[j]
            for node in components[i]:
                components[node] = components[i]
    return [
        min((ids[n] for n in nodes if ids[n] is not None), default=None)
        for nodes in components
    ]
