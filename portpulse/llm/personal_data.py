"""Find personal data in texts: exact formats, and a tagger for loose ones.

Four kinds are found: e-mail addresses, IPv4 addresses, payment card numbers
and international phone numbers.  Exact formats follow fixed rules.  A
character tagger, trained on labelled spans in windows of the corpus' own
language, adds what people write in looser ways: "(743) 555-3824" or
"ann at mail dot org".  Whole texts are tagged in overlapping windows; each
character takes its tag from the window it is most central in.  The spans are
then joined, cut at words, and kept if they spell a possible address or number
and leave the exact ones alone.

A span of any kind holds a digit, an at sign, the word dot or an at in
brackets, so windows without any of them can't add one and are not decoded.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.llm.char_tagger import CharTagger, codes
from portpulse.llm.spans import Span, digest, listed
from portpulse.llm.text_blocks import TextBlock, map_texts

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
#: The tagger learns from this many snippets of the corpus at most.
SNIPPETS = 1024

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_SET = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SIGN = np.isin(np.arange(256), list(b"0123456789@"))
_SPELLED = r"\bdot\b|[(\[{] ?at ?[)\]}]"
_SPELLED_BYTES = re.compile(_SPELLED.encode(), re.I)
_NEAR = re.compile("[0-9@]|" + _SPELLED, re.I)
#: How a sign may be written out, and what the kinds look like when it is not.
_WRITTEN = {"@": re.compile(r"\s*(@|[(\[{]\s?at\s?[)\]}]|\bat\b)\s*", re.I),
            ".": re.compile(r"\s*(\.|[(\[{]\s?dot\s?[)\]}]|\bdot\b)\s*", re.I)}
_FORM = {"email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), "ip": re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}"),
         "card": re.compile(r"[0-9]([ .-]?[0-9])+"), "phone": re.compile(r"\+?[0-9(]([ ().-]{0,2}[0-9])+")}


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    n = len(d := _digits(text))
    if kind == "card":
        return 12 <= n <= 19 and luhn(d)
    return kind == "email" or 9 <= n <= 15


def exact_spans(text: str) -> list[Span]:
    """Spans in fixed formats, leftmost and not overlapping within each kind."""
    found = []
    used = 0
    at = text.find("@")
    while at >= 0:  # each address surrounds an at sign
        start = at
        while start > used and text[start - 1] in _LOCAL_SET:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            found.append((start, domain.end(), "email"))
            used = domain.end()
        else:
            used = at + 1
        at = text.find("@", used)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def _examples(rng: np.random.Generator) -> tuple[str, int]:
    """One labelled string: a made-up span of a kind, or a look-alike (-1)."""
    d = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *x: x[rng.integers(len(x))]
    word = lambda: "".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(2, 9)))
    kind = int(rng.integers(-3, 4))
    if kind == 0:
        host = pick(".", "-", "").join([word(), word()]) + "." + pick("com", "org", "net", "example.com")
        name = pick(word(), word() + "." + word(), word() + d(2))
        if rng.random() < 0.5:
            return name + pick("@", "@", " @ ", "@ ") + host, 0
        plain = (" at ", " dot ")
        at, dot = pick(plain, plain, plain, (" AT ", " DOT "), (" [at] ", " [dot] "), (" (at) ", " (dot) "), ("(at)", "."))
        return name + at + host.replace(".", dot), 0
    if kind == 1:
        return pick(".", ".", " . ", " dot ").join(str(x) for x in rng.integers(0, 256, 4)), 1
    if kind == 2:
        return pick(" ", "-", "", ".").join([d(4), d(4), d(4), d(4)]), 2
    if kind == 3:
        area = pick("(" + d(3) + ") ", d(3) + "-", d(3) + " ", d(3) + ".")
        return pick("+" + d(1) + " ", "+" + d(2) + " ", "", "") + area + d(3) + pick("-", " ", ".") + d(4), 3
    return pick(lambda: f"{d(4)}-{d(2)}-{d(2)}", lambda: f"${d(2)},{d(3)}.{d(2)}", lambda: "".join(
        rng.choice(list("0123456789abcdef"), 32)), lambda: f"version {d(1)}.{d(1)}.{d(1)}", lambda: d(4),
        lambda: f"{d(2)}:{d(2)}", lambda: f"@{word()}", lambda: f"{d(3)} {word()} {d(2)}",
        lambda: f"{word()} at {word()} {word()}", lambda: f"a dot {word()}", lambda: f"at the dot {word()} {word()}")(), -1


def labelled_windows(snippets: list[str], n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and tag windows: labelled strings set into the given texts."""
    rng = np.random.default_rng(seed)
    snippets = [s for s in snippets if s] or ["a text of some words"]
    x, y = np.zeros((n, WINDOW), np.int64), np.zeros((n, WINDOW), np.int64)
    for i in range(n):
        span, kind = _examples(rng)
        around = snippets[rng.integers(len(snippets))].ljust(WINDOW)
        cut = int(rng.integers(0, WINDOW))
        join = (" ", "\n", ": ", " (", "")[rng.integers(5)] if cut else ""
        before = around[:cut] + join
        after = (" ", ". ", "\n", ", ", "###")[rng.integers(5)] + around[cut:] + around
        shift = max(0, len(before) + len(span) - WINDOW) if rng.random() < 0.8 else 0
        whole = (before + span + after)[shift:shift + WINDOW]
        x[i, :len(whole)] = codes(whole)
        if kind >= 0:
            start, end = len(before) - shift, min(WINDOW, len(before) - shift + len(span))
            y[i, max(0, start):end] = 2 + 2 * kind
            if 0 <= start < WINDOW:
                y[i, start] = 1 + 2 * kind
    return x, y


def train_tagger(docs: DataFrame, text: str = "text", windows: int = 6000) -> CharTagger:
    """Train on snippets of at most SNIPPETS texts, chosen by a hash of the text."""
    start = 1 + F.pmod(F.xxhash64(text), F.greatest(F.length(text) - 4 * WINDOW, F.lit(1))).cast("int")
    words = F.regexp_replace(F.substr(F.col(text), start, F.lit(4 * WINDOW)), "[0-9@]", "")
    rows = (docs.where(F.length(text) > 0).select(words.alias("s"), F.xxhash64(text).alias("h"))
            .distinct().orderBy("h").limit(SNIPPETS).collect())
    tagger = CharTagger(len(KINDS))
    tagger.fit(*labelled_windows([r.s for r in rows], windows), epochs=5)
    return tagger


def _tagged(tagger: CharTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger sees in each text, from overlapping windows."""
    half = WINDOW // 2
    windows, places = [], []
    for k, text in enumerate(texts):
        x = np.concatenate([np.zeros(half, np.int64), codes(text), np.zeros(WINDOW, np.int64)])
        signs = np.array([m.start() for m in _NEAR.finditer(text)], np.int64)
        # Window w reads from half * (w - 1) and decides on the quarter around its middle.
        near = np.unique(np.concatenate([signs // half + s for s in (-1, 0, 1, 2)])) if len(signs) else signs
        for w in near[(near >= 0) & (near * half < len(text) + half)]:
            part = x[w * half:w * half + WINDOW]
            windows.append(np.pad(part, (0, WINDOW - len(part))))
            places.append((k, int(w) * half - half))
    tags = [np.zeros(len(t), np.int64) for t in texts]
    for at in range(0, len(windows), 4096):
        found = tagger.decode(np.stack(windows[at:at + 4096]))
        for (k, start), row in zip(places[at:at + 4096], found, strict=True):
            low, high = max(0, start + half // 2), min(len(tags[k]), start + half // 2 + half)
            if low < high:
                tags[k][low:high] = row[low - start:high - start]
    spans = []
    for text, row in zip(texts, tags, strict=True):
        kind = np.where(row > 0, (row - 1) // 2, -1)
        cut = np.flatnonzero((np.diff(kind, prepend=-1) != 0) | (row % 2 == 1))
        own = []
        for a, b in zip(cut, np.append(cut, len(row))[1:], strict=True):
            if kind[a] >= 0:
                piece = text[a:b]
                a, b = a + len(piece) - len(piece.lstrip()), b - len(piece) + len(piece.rstrip())
                own.append((int(a), int(b), KINDS[kind[a if a < len(row) else -1]]))
        spans.append(own)
    return spans


def _possible(kind: str, piece: str) -> bool:
    """Whether a piece of text is an address or number, once its signs are no longer spelled out."""
    if kind in ("email", "ip"):
        piece = _WRITTEN["."].sub(".", piece)
    if kind == "email":
        piece = _WRITTEN["@"].sub("@", piece)
    return _FORM[kind].fullmatch(piece) is not None and _valid(kind, piece)


_MORE = re.compile(r"((\.|\s?[(\[{]\s?dot\s?[)\]}]\s?|\s+dot\s+)[A-Za-z0-9-]+)+", re.I)

_HANGING = re.compile(r"\s*(\.|[(\[{]\s?dot\s?[)\]}]|\bdot)\s*$", re.I)


def _trimmed(text: str, span: Span) -> Span | None:
    """The longest run of whole words in a tagged span that is a possible one.

    No digits are left out, since part of a number is another number, and an
    address goes on as long as its domain does.
    """
    start, end, kind = span
    while start and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
        end += 1
    if kind == "email":
        end -= len(text[start:end]) - len(_HANGING.sub("", text[start:end]))
        more = _MORE.match(text, end)
        end = more.end() if more else end
    words = [(m.start(), m.end()) for m in re.finditer(r"\S+", text[start:end])][:12]
    for size in range(len(words), 0, -1):
        for i in range(len(words) - size + 1):
            a, b = start + words[i][0], start + words[i + size - 1][1]
            b -= len(text[a:b]) - len(text[a:b].rstrip(".,;:!?"))
            whole = kind == "email" or _digits(text[start:end]) == _digits(text[a:b])
            if b > a and whole and _possible(kind, text[a:b]):
                return a, b, kind
    return None


def reconciled(text: str, exact: list[Span], tagged: list[Span]) -> list[Span]:
    """Exact spans, and the possible ones among the tagged that touch no other."""
    out = sorted(exact)
    starts, ends = [s for s, _, _ in out], list(accumulate((e for _, e, _ in out), max))
    last = 0
    for span in sorted(tagged):
        before = bisect_left(starts, span[1])
        if before and ends[before - 1] > span[0]:
            continue
        span = _trimmed(text, span)
        if span is None or span[0] < last:
            continue
        before = bisect_left(starts, span[1])
        if not before or ends[before - 1] <= span[0]:
            out.append(span)
            last = span[1]
    return out


def found(docs: DataFrame, keep: list[str], tagger: CharTagger, text: str = "text") -> DataFrame:
    """Columns ``keep``, the number of exact spans of each kind, their digest,
    and the list of all spans.  Null is an empty text."""
    def start():
        def work(block: TextBlock):
            exact: list[list[Span]] = [[] for _ in range(block.n)]
            spans = list(exact)
            signs = block.sums(_SIGN[block.data])
            rows = [i for i in range(block.n) if signs[i] or _SPELLED_BYTES.search(block.raw(i))]
            texts = [block.text(i) for i in rows]
            for i, whole, tagged in zip(rows, texts, _tagged(tagger, texts), strict=True):
                exact[i] = exact_spans(whole)
                spans[i] = reconciled(whole, exact[i], tagged)
            return [*([sum(x[2] == k for x in s) for s in exact] for k in KINDS),
                    [digest(s, KINDS) for s in exact], [listed(s, KINDS) for s in spans]]

        return work

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return map_texts(docs, keep, f"{counts}, base_sha256 string, spans string", start, text)
