"""WKT of geometries given as GeoJSON objects."""

from __future__ import annotations


def _positions(coordinates: list) -> str:
    if coordinates and not isinstance(coordinates[0], (list, tuple)):
        return " ".join(repr(c) for c in coordinates[:3])
    return ", ".join(p if isinstance(c[0], (int, float)) else f"({p})" for c in coordinates for p in [_positions(c)])


def wkt(geometry: dict) -> str:
    name = geometry["type"].upper()
    if name == "GEOMETRYCOLLECTION":
        parts = ", ".join(wkt(g) for g in geometry["geometries"])
        return f"{name} ({parts})" if parts else f"{name} EMPTY"
    first = coordinates = geometry["coordinates"]
    while first and isinstance(first[0], (list, tuple)):
        first = first[0]
    if not first:
        return f"{name} EMPTY"
    return f"{name}{' Z' * (len(first) > 2)} ({_positions(coordinates)})"
