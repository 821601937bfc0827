"""Quality rules from counts and from tokeniser fertility.

A public subword vocabulary knows ordinary language: it cuts it into long
pieces, rarely falls back to bytes, and uses many different pieces.  Noise,
markup debris and broken encodings show as few characters per token, many
byte tokens or a low token entropy.  What is usual differs by language, so
each language's own documents set its bands.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.llm.pieces import PieceCoder, coder, default_model
from portpulse.llm.text_blocks import WHITE, TextBlock, map_texts, xxh64
from portpulse.session import checkpoint_root

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW = 8
#: Documents below this many words fail.
MIN_WORDS = 20
#: Documents fail when repeated 8-word windows hold more of their words, in percent.
MAX_REPEAT = 30
#: A language of fewer documents is judged by the common languages of its script.
MIN_DOCUMENTS = 20
#: Scripts differ if their shares of ASCII bytes differ by more than this.
SCRIPT_GAP = 0.3

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
FERTILITY = "n_tokens long, chars_per_token double, byte_share double, entropy double"


def _repeated_words(block: TextBlock) -> np.ndarray:
    """Words of each text that lie in windows found twice or more in it."""
    starts, ends, first = block.words
    counts = np.diff(first)
    windows = np.maximum(counts - _WINDOW + 1, 0)
    out = np.zeros(block.n, np.int64)
    if not windows.any():
        return out
    h = xxh64(block.data, starts, ends - starts)
    doc = np.repeat(np.arange(block.n), windows)
    at = np.arange(len(doc)) - (np.cumsum(windows) - windows)[doc] + first[doc]
    with np.errstate(over="ignore"):
        key = doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for k in range(_WINDOW):
            key = (key ^ (key >> np.uint64(29)) ^ h[at + k]) * np.uint64(0xBF58476D1CE4E5B9)
    ranked = np.sort(key)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(twice):
        return out
    place = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    hit = at[twice[place] == key]
    cover = np.zeros(len(starts) + _WINDOW + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + _WINDOW, -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:len(starts)] > 0)])
    return total[first[1:]] - total[first[:-1]]


def _duplicate_lines(block: TextBlock) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    cut = np.flatnonzero(block.data == 10)
    docs = np.arange(block.n)
    doc = np.concatenate([docs, np.searchsorted(block.offsets, cut, "right") - 1])
    start = np.concatenate([block.offsets[:-1], cut + 1])
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    end = np.concatenate([start[1:] - 1, [len(block.data)]])
    last = np.concatenate([doc[1:] != doc[:-1], [True]])
    end[last] = block.offsets[doc[last] + 1]
    word = np.searchsorted(block.words[0], start)
    full = word < np.searchsorted(block.words[0], end)
    doc, h = doc[full], xxh64(block.data, start[full], (end - start)[full])
    order = np.lexsort((h, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (h[order][1:] == h[order][:-1])
    return np.bincount(doc[order][1:][same], minlength=block.n)


def block_counts(block: TextBlock) -> list[np.ndarray]:
    """The fields of ``COUNTS`` for each text of a block."""
    solid = (block.data & 0xC0 != 0x80) & ~WHITE[block.data]
    return [np.diff(block.words[2]), block.sums(solid), block.sums(_SYMBOL[block.data]),
            _duplicate_lines(block), _repeated_words(block)]


def token_measures(text: str, code: PieceCoder) -> tuple[int, float | None, float | None, float | None]:
    """The fields of ``FERTILITY``: the last three are null without tokens.

    Tabs and line ends have no piece of their own in most vocabularies and
    don't count as byte tokens.
    """
    ids = code.encode(text)
    if not len(ids):
        return 0, None, None, None
    _, n = np.unique(ids, return_counts=True)
    p = n / len(ids)
    fallen = int(code.is_byte[ids].sum()) - sum(map(text.count, "\t\n\r"))
    return len(ids), len(text) / len(ids), max(0, fallen) / len(ids), float(-(p * np.log2(p)).sum())


def measured(docs: DataFrame, keep: list[str], model_file: str | None = None, text: str = "text") -> DataFrame:
    """Columns ``keep``, the fields of ``COUNTS`` and ``FERTILITY``, and ascii_share.

    A null text counts as an empty one, whose shares and means are null.
    """
    model_file = model_file or default_model()

    def start():
        code = coder(model_file)

        def work(block: TextBlock):
            tokens = [token_measures(block.text(i), code) for i in range(block.n)]
            plain, size = block.sums(block.data < 128).tolist(), np.diff(block.offsets).tolist()
            return [*block_counts(block), *map(list, zip(*tokens, strict=True)),
                    [a / n if n else None for a, n in zip(plain, size, strict=True)]]

        return work

    return map_texts(docs, keep, f"{COUNTS}, {FERTILITY}, ascii_share double", start, text)


def language_key(lang: str | Column) -> Column:
    """The two or three letters of a language tag, or 'und' for anything else.

    There are fewer than 20,000 such keys, which bounds the table of bands.
    """
    tag = F.lower(F.regexp_extract(F.col(lang) if isinstance(lang, str) else lang, r"^([A-Za-z]{2,3})([-_]|$)", 1))
    return F.when(F.length(tag) > 0, tag).otherwise("und")


def bands(measures: DataFrame, lang: str = "lang") -> DataFrame:
    """(language, usual) with the median of each measure over all documents of a
    language, and the quartiles of its characters per token.

    ``usual`` is an array: an untagged document may be in any language, so 'und'
    has the values of all the others, and its own only if there are no others.
    A language of fewer than ``MIN_DOCUMENTS`` documents has the values of the
    common languages of its script, if there are any, since a few documents would
    only be compared with themselves.
    """
    own = (measures.where("n_tokens > 0").groupBy(language_key(lang).alias("language"))
           .agg(F.count("*").alias("n"), F.struct(*[F.percentile_approx(c, 0.5, 1000).alias(c)
                           for c in ("chars_per_token", "byte_share", "entropy", "ascii_share")],
                         F.percentile_approx("chars_per_token", [0.25, 0.75], 1000).alias("quartiles")).alias("own")))
    known = (F.col("language") != "und") & (F.col("n") >= MIN_DOCUMENTS)
    others = own.where(known).agg(F.collect_list("own").alias("others"))
    alike = F.when(F.col("language") == "und", F.col("others")).otherwise(F.filter(
        "others", lambda x: F.abs(x["ascii_share"] - F.col("own.ascii_share")) <= SCRIPT_GAP))
    return own.crossJoin(others).select("language", F.when(~known & (F.size(alike) > 0), alike)
                                        .otherwise(F.array("own")).alias("usual"))


def verdict(measures: DataFrame, lang: str = "lang", reach: float = 1.5, least_width: float = 0.05,
            noise: float = 2.0, byte_room: float = 0.1, entropy_share: float = 0.6) -> DataFrame:
    """Add base_failed and kept to measured rows.

    A document is rejected when its characters per token lie further outside
    its language's quartiles than ``reach`` times the distance between these,
    on a logarithmic scale: kinds of writing differ more in some languages and
    collections than in others.  The band holds at least ``least_width`` on
    both sides of the median, as a share of it, since many equal documents
    leave no distance.  A document is also rejected when its share of byte
    tokens is more than ``byte_room`` above the median, or when its entropy is
    under ``entropy_share`` of the median.  All bands widen by
    ``noise / sqrt(tokens)``: the length of a token varies by about half its mean,
    so 2 allows for four standard errors of a short text.  A document without a
    language tag, or in a rare language, passes if it fits any of several common ones.
    """
    usual = F.broadcast(bands(measures, lang))
    x = measures.withColumn("language", language_key(lang)).join(usual, "language", "left")
    slack = noise / F.sqrt("n_tokens")

    def fits(usual: Column) -> Column:
        low, high, middle = usual["quartiles"][0], usual["quartiles"][1], usual["chars_per_token"]
        least = F.least(low * F.pow(low / high, F.lit(reach)), middle * (1 - least_width))
        most = F.greatest(high * F.pow(high / low, F.lit(reach)), middle * (1 + least_width))
        return (F.col("chars_per_token").between(least - slack * middle, most + slack * middle)
                & (F.col("byte_share") <= usual["byte_share"] + byte_room + slack)
                & (F.col("entropy") >= usual["entropy"] * (entropy_share - slack)))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT * F.col("n_words"))
    return (x.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.exists("usual", fits), F.lit(False)))
            .drop("language", "usual"))


def accepted(docs: DataFrame, lang: str = "lang", text: str = "text", model_file: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose texts pass, with the same columns.

    Every text is measured once; the measured rows are checkpointed, since the
    bands need all of them before any can be judged.
    """
    checkpoint_root(docs.sparkSession)
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("_text"), F.col(lang).alias("lang"))
    measures = measured(packed, ["row", "lang"], model_file, "_text").checkpoint()
    return verdict(measures).where("kept").select("row.*")
