"""Reusable, skew-tolerant DataFrame operators with no business logic."""

from collections.abc import Sequence

Keys = str | Sequence[str]


def as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
