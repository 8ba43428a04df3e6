"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections.abc import Iterable


def connected_sets(edges: Iterable[tuple]) -> list[list]:
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, components))


def distance_km(start: tuple[float, float], end: tuple[float, float]) -> float:
    sin_half_dlon, sin_half_dlat = (
        math.sin(math.radians(dest - origin) / 2) for origin, dest in zip(start, end)
    )
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(start[1]))
        * math.cos(math.radians(end[1]))
        * sin_half_dlon**2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))
