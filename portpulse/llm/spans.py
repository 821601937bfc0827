"""Character spans of several kinds as one compact text."""

from __future__ import annotations

import hashlib

Span = tuple[int, int, str]  # start, end (exclusive), kind


def listed(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """kind:start:end of each span by start, then by the order of ``kinds``."""
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], kinds.index(x[2]), x[1])))


def digest(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """SHA-256 of the list, in lower-case hexadecimal."""
    return hashlib.sha256(listed(spans, kinds).encode()).hexdigest()
