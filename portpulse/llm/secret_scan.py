"""Find credentials in texts: all rules in one pass over the bytes.

The rules are compiled to one automaton (see ``automaton``).  It reports where
matches end; the rule's backward automaton then gives the start.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from portpulse.llm.automaton import compile_search, match_ends, match_start
from portpulse.llm.spans import Span, digest, listed
from portpulse.llm.text_blocks import TextBlock, map_texts


@dataclass(frozen=True)
class Rule:
    """A pattern whose match counts if its value, the last group or else all
    of it, has ``least`` characters.  A failing match still uses its text up.

    A pattern must end in a fixed text or in a repeated set of characters, so
    that a match can't go on after a gap.
    """

    kind: str
    pattern: bytes
    least: int


GENERAL = (
    Rule("assign", rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 12),
    Rule("access", rb"AKIA[A-Z0-9]+", 18),
    Rule("hex", rb"[0-9a-f]{6,}", 16),  # shorter runs are parts of words
)
#: Published token formats of hosting, chat, payment and identity services.
SERVICES = (
    Rule("repository", rb"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat", rb"xox[abeoprs]-[A-Za-z0-9-]+", 24),
    Rule("maps", rb"AIza[A-Za-z0-9_-]+", 39),
    Rule("payment", rb"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("signed", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", rb"-----BEGIN [A-Z ]+-----", 20),
)


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]):
    return compile_search([r.pattern for r in rules])


def find(data: bytes, rules: tuple[Rule, ...]) -> list[Span]:
    """Spans in code points, leftmost and not overlapping within each kind."""
    scanner, back = _compiled(rules)
    ends = match_ends(scanner, data)
    if not ends:
        return []
    lead = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
    hits: dict[int, int] = dict(ends)
    used, found = [0] * len(rules), []
    for end, patterns in ends:
        last = patterns & ~hits.get(end + 1, 0)  # where the match can't grow any more
        for k, rule in enumerate(rules):
            if last >> k & 1 and (start := match_start(back[k], data, end, used[k])) is not None:
                used[k] = end
                match = re.fullmatch(rule.pattern, data[start:end])
                if len(match[match.re.groups]) >= rule.least:
                    found.append((int(lead[start]), int(lead[end]), rule.kind))
    return found


def scanned(docs: DataFrame, keep: list[str], text: str = "text",
            general: tuple[Rule, ...] = GENERAL, services: tuple[Rule, ...] = SERVICES) -> DataFrame:
    """Columns ``keep``, the number of spans of each general kind, a digest of
    the general spans and the list of all spans.  Null is an empty text."""
    rules = general + services
    kinds = tuple(r.kind for r in rules)
    base = tuple(r.kind for r in general)

    def start():
        def work(block: TextBlock):
            spans = [find(block.raw(i), rules) for i in range(block.n)]
            own = [[x for x in s if x[2] in base] for s in spans]
            return [*([sum(x[2] == k for x in s) for s in own] for k in base),
                    [digest(s, base) for s in own], [listed(s, kinds) for s in spans]]

        return work

    counts = ", ".join(f"n_{k} long" for k in base)
    return map_texts(docs, keep, f"{counts}, base_sha256 string, spans string", start, text)
