"""Generate column names that do not collide with existing columns."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count


def make_unique_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return the first unused name among ``base_name``, ``base_name_2``, ``base_name_3``..., ignoring case."""
    existing_lower = {name.lower() for name in existing_names}
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    return next(name for name in candidates if name.lower() not in existing_lower)
