"""Encode texts to the ids of a public subword vocabulary, and back.

The coder reads a SentencePiece model of merge-ranked pieces with byte
fallback and gives the ids that the model's own library gives.  It runs
forward over a text like a Viterbi search: for each position it keeps one
backpointer, the last piece of the best path up to there.  A piece may follow
another only if the merge rules, applied to the two alone, leave them as they
are; that holds for exactly one last piece at each position.

Only a window of positions is kept.  A piece to come can start at most the
longest piece's length back, so once the paths of all positions within that
reach run through one boundary, everything before it is final and its ids are
given out.  The word boundaries of most texts are such points for any
continuation; the ids of stretches between them are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portpulse.llm.text_blocks import TextBlock, map_texts

#: The sign that stands for a space in pieces.
SPACE = "▁"
#: Remembered stretches; when there are twice as many, the older half goes.
REMEMBERED = 300_000
#: Stretches up to this length are worth remembering.
SHORT = 40


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Remembered(dict):
    """Stretch -> packed ids, computed when missing, with two generations."""

    def __init__(self, make):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, stretch: str) -> bytes:
        found = self.older.get(stretch)
        if found is None:
            found = self.make(stretch)
        if len(stretch) <= SHORT:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[stretch] = found
        return found


class PieceCoder:
    """Encoder and decoder for one model file."""

    def __init__(self, model_file: str):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.vocab_size()
        score, self.id, self.byte = {}, {}, [0] * 256
        surface = []
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte[value] = i
                surface.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                surface.append(b"")
            else:
                score[piece], self.id[piece] = -model.get_score(i), i
                surface.append(piece.replace(SPACE, " ").encode())
        self.surface = surface
        # Of equal scores, such as those of runs of spaces, the leftmost merge comes first.
        order = {x: i for i, x in enumerate(sorted(set(score.values())))}
        self.rank = {p: order[x] for p, x in score.items()}
        self.is_byte = np.zeros(n, bool)
        self.is_byte[self.byte] = True
        self.reach = max(map(len, self.id))
        self.ends = Automaton()  # finds the longer pieces that end at each position
        for piece in self.id:
            if len(piece) > 1:
                self.ends.add_word(piece, piece)
        self.ends.make_automaton()
        self.kind = np.dtype(np.uint16 if n <= 1 << 16 else np.uint32)
        # No piece runs from a word into the next one's space sign.
        self.splits = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.id) and "\n" not in "".join(self.id)
        self._split: dict[str, tuple[str, str] | None] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self.packed = _Remembered(self._stretch)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes ``piece``: best rank first, then
        leftmost.  None for a character, or if the merges end otherwise."""
        if piece in self._split:
            return self._split[piece]
        parts = list(piece)
        while len(parts) > 2:
            best = min(((self.rank[x], i) for i in range(len(parts) - 1)
                        if (x := parts[i] + parts[i + 1]) in self.rank), default=None)
            if best is None:
                break
            i = best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        found = self._split[piece] = tuple(parts) if len(parts) == 2 else None
        return found

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether two pieces side by side stay as they are.

        Undo their merges from the last to the first.  At each point, the parts
        that touch must not have been a better merge than the one undone.
        """
        limit = len(self.rank)
        while True:
            if self.rank.get(left + right, limit) < limit:
                return False
            made_left = self.rank[left] if len(left) > 1 else -1
            made_right = self.rank[right] if len(right) > 1 else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_right >= made_left:  # of equal merges, the left one comes first
                limit, right = made_right + 1, self._halves(right)[0]
            else:
                limit, left = made_left, self._halves(left)[1]

    def _extend(self, text: str, last: list[str]) -> None:
        """Add the last piece of the path to each further position of ``text``;
        ``last`` ends at the position before."""
        pairs, settled = self._pairs, len(last) - 1
        last.extend(text[settled:])  # a single character, unless a longer piece fits
        for at, piece in self.ends.iter(text, max(0, settled + 1 - self.reach)):
            if at < settled:
                continue
            key = last[at + 1 - len(piece)], piece
            fits = pairs.get(key)
            if fits is None:
                if len(pairs) >= REMEMBERED:
                    pairs.clear()
                fits = pairs[key] = bool(self._halves(piece)) and (not key[0] or self._may_follow(*key))
            if fits:
                last[at + 1], settled = piece, at + 1

    def _stretch(self, text: str) -> bytes:
        """Packed ids of a stretch that nothing before or after it changes."""
        if len(text) > SHORT:
            return np.fromiter(self.stream([text]), self.kind).tobytes()
        last = [""]
        self._extend(text, last)
        return array(self.kind.char, self._path(last, len(text))).tobytes()

    def stream(self, chunks: Iterable[str]) -> Iterator[int]:
        """Ids of one text given in chunks, with space signs in place of spaces."""
        window, last = "", [""]  # last[i]: the last piece before position i of the window
        for chunk in chunks:
            for at in range(0, len(chunk), 256):
                window += chunk[at:at + 256]
                self._extend(window, last)
                # Walk the paths of all positions still within reach back to where they meet.
                alive = set(range(max(0, len(window) - self.reach + 1), len(window) + 1))
                while len(alive) > 1 and (top := max(alive)):
                    alive.remove(top)
                    alive.add(top - len(last[top]))
                meet = alive.pop()
                yield from self._path(last, meet)
                window, last = window[meet:], last[meet:]
        yield from self._path(last, len(window))

    def _path(self, last: list[str], end: int) -> list[int]:
        pieces = []
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        ids = []
        for piece in reversed(pieces):
            if piece in self.id:
                ids.append(self.id[piece])
            else:
                ids.extend(self.byte[b] for b in piece.encode())
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; none for an empty one."""
        if not text:
            return np.zeros(0, self.kind)
        if not self.splits:
            return np.fromiter(self.stream([SPACE, text.replace(" ", SPACE)]), self.kind)
        if "  " in text or text[0] == " " or SPACE in text:
            marked = SPACE + text.replace(" ", SPACE)
            parts = re.findall(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", marked)
        else:
            parts = (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")
        return np.frombuffer(b"".join(map(self.packed.__getitem__, parts)), self.kind)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids.  A space sign in the text was read as a space."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def coder(model_file: str) -> PieceCoder:
    """One coder for each Python process, so that tasks share what it remembers."""
    return PieceCoder(model_file)


def encoded(docs: DataFrame, keep: list[str], model_file: str | None = None, text: str = "text") -> DataFrame:
    """Columns ``keep``, the texts' piece ids, and whether they decode to the text.

    Null and empty texts have no ids and count as restored.
    """
    model_file = model_file or default_model()

    def start():
        code = coder(model_file)

        def work(block: TextBlock):
            ids, restored = [], []
            for i in range(block.n):
                whole = block.text(i)
                ids.append(code.encode(whole))
                restored.append(code.decode(ids[-1].tolist()) == whole.replace(SPACE, " "))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            values = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), restored]

        return work

    return map_texts(docs, keep, "ids array<int>, restored boolean", start, text)
