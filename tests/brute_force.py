"""Brute-force reference implementations of the library's optimized algorithms."""

from collections.abc import Iterable


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[list]:
    """Return the connected components as a sorted list of sorted node lists."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(map(sorted, set(component_by_node.values())))


def is_one_edit_apart(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between two strings is exactly 1."""
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def max_bipartite_matching_size(adjacency: dict) -> int:
    """Return the size of a maximum bipartite matching, given each left node's neighbors."""
    right_to_left: dict = {}

    def try_augment(left, visited: set) -> bool:
        for right in adjacency[left]:
            if right not in visited:
                visited.add(right)
                if right not in right_to_left or try_augment(
                    right_to_left[right], visited
                ):
                    right_to_left[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in adjacency)
