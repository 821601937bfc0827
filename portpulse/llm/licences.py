"""Recognise licences by their sentences.

Licence texts are put together from a limited stock of sentences.  Each known
sentence, without case, punctuation and line breaks, has an identifier; a
licence is a rule over an ordered sequence of identifiers.  That finds notices
inside other text and tells licences apart that share most of their words.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from portpulse.llm.text_blocks import TextBlock, map_texts

#: What is left of a line or sentence.
REST = r"[^\n\x1e]*"
_VERSION = r"( |-)?(version |v( )?|v\.( )?)?"
#: Names that notices use, short ones included.
NAMES = {
    "apache": rf"apache( software)?( licen[cs]e)?{_VERSION}2(\.0)?",
    "gpl": rf"(gnu )?((lesser |library |affero )?general public licen[cs]e|[la]?gpl)({_VERSION}[123](\.[01])?"
           r"(\+|-only|-or-later| or( at your option any)? (later|newer)( version)?)?)?",
    "mpl": rf"(mozilla public licen[cs]e|mpl){_VERSION}2(\.0)?",
    "bsd": r"((simplified|new|revised|modified) )?(([0234]|two|three)( |-)clause )?bsd"
           r"(( |-)([0234]|two|three)( |-)clause)?",
    "cc0": r"(cc0|creative commons zero)(( |-)(v)?1\.0)?( universal)?",
    "mit": r"mit", "isc": r"isc", "unlicense": r"unlicense",
}
_UNDER = (r"(((the|this|our|all) ((?!under )\S+ ){0,4}(is|are) )?((dual|also) )?(released|licen[cs]ed|distributed|"
          r"(made )?available|published|provided) under (an? |the )?((terms|conditions) of (the )?)?|licen[cs]e )")
#: The title of a licence text stands alone, but for its date.
_TITLE = (r"(the )?((mit|isc|%s) licen[cs]e|apache licen[cs]e version 2\.0|mozilla public licen[cs]e version 2\.0|"
          r"gnu (lesser |library |affero )?general public licen[cs]e version [123](\.[01])?)"
          r"(?=( mit)?( ([0-9]+ )?[a-z]+ [0-9]{4})?[^\S\n\x1e]*\n)" % NAMES["bsd"])
#: Known sentences: identifier and pattern over normalised words.  A space stands
#: for any white space, line and sentence ends included.
SENTENCES = {
    "apache_2": r"(this (work|file|project|software) is )?(released|licensed|distributed|available) under (the )?"
                r"apache( software)? license version 2(\.0)?( the license)?",
    "apache_not_except": r"you may not use this file except in compliance with the license",
    "apache_as_is": r"unless required by applicable law or agreed to in writing software distributed under the "
                    r"license is distributed on an as is basis without warranties or conditions of any kind "
                    r"either express or implied",
    "mit_name": r"(this (work|file|project|software|code) is )?(released|licensed|distributed|available) under "
                r"(the )?(terms of the )?mit licen[cs]e",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 r"associated documentation files the software to deal in the software without restriction" + REST,
    "mit_notice": r"the above copyright notice and this permission notice shall be included in all copies or "
                  r"substantial portions of the software",
    "as_is": r"(the|this) software is provided (by the ((?!provided |as is )\S+ )+)?as is" + REST,
    "isc_grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without "
                 r"fee is hereby granted provided that the above copyright notice and this permission notice appear in "
                 r"all copies",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted "
                 r"provided that the following conditions are met",
    "bsd_source": r"((1|a) )?redistributions of source code must retain the above copyright notice this list of "
                  r"conditions and the following disclaimer",
    "bsd_binary": r"((2|b) )?redistributions in binary form must reproduce the above copyright notice this list of "
                  r"conditions and the following disclaimer in the documentation and or other materials provided "
                  r"with the distribution",
    "bsd_names": r"((3|c) )?neither the name of ((?!neither |nor )\S+ )+nor the names of its contributors may "
                 r"be used to endorse or promote products derived from this software without specific prior written "
                 r"permission",
    "gpl_name": r"(this (work|file|project|software|program|library) is )?(released|licensed|distributed|available) "
                r"under (the )?(terms of the )?gnu (?P<family>lesser |library |affero )?general public license "
                r"version (?P<version>[123](\.[01])?)(?P<later> or( at your option any)? later( version)?)?",
    "gpl_free": REST + r"\b(program|library) is free software you can redistribute it and or modify it under the "
                r"terms of the gnu (?P<family2>lesser |library |affero )?general public license as published by the "
                r"free software foundation either version (?P<version2>[123](\.[01])?) of the license or at your "
                r"option any later version",
    "mpl_2": r"this source code form is subject to the terms of the mozilla public license v 2\.0",
    "cc_by": r"(this (work|text|page|article|document|file) is )?(released|licensed|distributed|available) under "
             r"(an? |the )?(terms of the )?(creative commons|cc)( |-)(?P<kind>(attribution|by)"
             r"(( |-)(sharealike|noncommercial|non-commercial|noderivatives|noderivs|nc|sa|nd))*)"
             r"(( |-)(?P<version3>[1-4]\.[05]))?( (international|unported|generic))?( licen[cs]e)?",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "spdx": r"spdx-license-identifier[^\S\n]+(?P<id>[a-z0-9.+-]+([^\S\n]+(and|or|with)[^\S\n]+[a-z0-9.+-]+)*)" + REST,
    # Other notices may go on after a comma, dash or bracket.
    "named": rf"(?P<name>{_UNDER}({'|'.join(NAMES.values())})( licen[cs]e)?(?=[^\S\n\x1e]*[\n\x1e\x1f])|{_TITLE})" + REST,
}
#: Licences by the sentences that make them, in order; the longest rule that matches wins.
RULES = {
    ("apache_2",): "Apache-2.0",
    ("apache_2", "apache_not_except"): "Apache-2.0",
    ("apache_2", "apache_not_except", "apache_as_is"): "Apache-2.0",
    ("mit_name",): "MIT",
    ("mit_grant", "mit_notice"): "MIT",
    ("mit_grant", "mit_notice", "as_is"): "MIT",
    ("isc_grant",): "ISC",
    ("isc_grant", "as_is"): "ISC",
    ("bsd_grant", "bsd_source", "bsd_binary"): "BSD-2-Clause",
    ("bsd_grant", "bsd_source", "bsd_binary", "as_is"): "BSD-2-Clause",
    ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names"): "BSD-3-Clause",
    ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names", "as_is"): "BSD-3-Clause",
    ("mpl_2",): "MPL-2.0",
    ("unlicense",): "Unlicense",
}
_FAMILY = {"": "GPL", "lesser": "LGPL", "library": "LGPL", "affero": "AGPL"}
_CC_PART = {"attribution": "BY", "share": "SA", "noncomm": "NC", "non-comm": "NC", "noder": "ND"}
#: A known sentence begins and ends at the start or end of a line or sentence.
_KNOWN = re.compile(r"[\n\x1e][^\S\n\x1e]*(?:%s)(?=[^\S\n\x1e]*[\n\x1e])" % "|".join(
    f"(?P<{name}>{pattern.replace(' ', chr(92) + 's+')})" for name, pattern in SENTENCES.items()))
#: Every known sentence has one of these, or the word CC; single words, since lines may break anywhere.
_HINTS = [b"gpl", b"license", b"licence", b"permission", b"redistribution", b"unencumbered", b"provided", b"commons"]
_CC = re.compile(rb"cc[^a-z]")
_MARGIN = re.compile(r"^[ \t]*(?://+|/?\*+/?|#+|--|;+|%+|>)", re.M)
_MARKS = re.compile(r"[\"'“”‘’/*]+")
_BREAKS = re.compile(r"[(),\[\]]+|(?<=[^\S\n])[-–—]+(?=\s)")
_END = re.compile(r"[:;!?]+|\.+(?=\s)")
_SMALL = {"apache": "Apache", "clause": "Clause", "unlicense": "Unlicense", "only": "only", "or": "or", "later": "later"}


def may_have_notice(raw: bytes) -> bool:
    """False for most texts without a notice, at little cost."""
    raw = raw.lower()
    return any(hint in raw for hint in _HINTS) or _CC.search(raw) is not None


def normalised(text: str) -> str:
    """Lower case without comment margins and quotes; each sentence ends in \\x1e,
    brackets, commas and dashes are \\x1f (white space for patterns), and a line end
    stands before and after the text."""
    return _END.sub("\x1e", _BREAKS.sub("\x1f", _MARKS.sub(" ", _MARGIN.sub("", f"\n{text.lower()}\n"))))


def _spelled(licence: str) -> str:
    """A licence identifier in its usual spelling."""
    known = re.fullmatch(r"(apache|mit|isc|bsd|mpl|[la]?gpl|cc0?|unlicense)(-.*)?", licence)
    return "-".join(_SMALL.get(x, x.upper()) for x in licence.split("-")) if known else licence


def _named(notice: str) -> str:
    """The identifier of the licence that a notice or title names."""
    name = " ".join(notice.split())
    kind = next(k for k, pattern in NAMES.items() if re.search(rf"(^|\s){pattern}( licen[cs]e)?$", name)
                or re.search(rf"(^|\s){pattern}\b", name))
    if kind == "gpl":
        family = re.search(r"lesser|library|affero|\b[la]gpl", name)
        prefix = {"l": "LGPL", "a": "AGPL"}[family[0][0]] if family else "GPL"
        version = re.search(r"(?:licen[cs]e|gpl)\D*([123])(\.[01])?", name)
        later = re.search(r"\+|later|newer", name)
        return f"{prefix}-{version[1]}{version[2] or '.0'}-{'or-later' if later else 'only'}" if version else prefix
    if kind == "bsd":
        clauses = re.search(r"([0234]|two|three)[ -]clause|simplified|new|revised|modified", name)
        number = {"two": "2", "three": "3", "simplified": "2"}.get(clauses[1] or clauses[0], clauses[1] or "3") if clauses else ""
        return f"BSD-{number}-Clause" if number else "BSD"
    return {"apache": "Apache-2.0", "mpl": "MPL-2.0", "cc0": "CC0-1.0", "mit": "MIT", "isc": "ISC",
            "unlicense": "Unlicense"}[kind]


def known_sentences(text: str) -> list[tuple[int, str, str]]:
    """(line, identifier, detail) of each known sentence in order.

    Sentences may span lines.  Since headings, table rows and short notices
    have no punctuation, a sentence may begin and end with any line.
    """
    text, found, line, at = normalised(text), [], -1, 0
    for match in _KNOWN.finditer(text):
        name = next(n for n in SENTENCES if match[n] is not None)
        line += text.count("\n", at, match.start(name))
        at = match.start(name)
        found.append((line, name, _detail(name, match)))
    return found


def _detail(name: str, match: re.Match) -> str:
    """The licences that a sentence names by itself, with their versions."""
    g = match.groupdict()
    if name == "gpl_name":
        version = g["version"] if "." in g["version"] else g["version"] + ".0"
        return f"{_FAMILY[(g['family'] or '').strip()]}-{version}-{'or-later' if g['later'] else 'only'}"
    if name == "gpl_free":
        version = g["version2"] if "." in g["version2"] else g["version2"] + ".0"
        return f"{_FAMILY[(g['family2'] or '').strip()]}-{version}-or-later"
    if name == "cc_by":
        parts = re.findall("attribution|by|share|sa|noncomm|non-comm|nc|noder|nd", g["kind"])
        return "-".join(["CC", *[_CC_PART.get(p, p.upper()) for p in parts], *filter(None, [g["version3"]])])
    if name == "named":
        return _named(g["name"])
    return " ".join(_spelled(x) for x in re.split(r"\s+(?:and|or|with)\s+", g["id"])) if g["id"] else ""


def licences(sentences: list[tuple[int, str, str]]) -> list[str]:
    """Licences of an identifier sequence, by the longest rule at each place.

    Known sentences that complete no rule are reported as 'unknown'.
    """
    names, found, at = [n for _, n, _ in sentences], [], 0
    while at < len(names):
        size = next((n for n in range(5, 0, -1) if tuple(names[at:at + n]) in RULES and len(names) >= at + n), 0)
        found += [RULES[tuple(names[at:at + size])]] if size else (sentences[at][2] or "unknown").split()
        at += size or 1
    return list(dict.fromkeys(found))


def recognised(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep``, the licences of each whole text in order of
    appearance, and the identifiers of its known sentences.  Both are empty
    for texts without notices, null and empty ones."""
    def start():
        def work(block: TextBlock):
            rows = [known_sentences(block.text(i)) if may_have_notice(block.raw(i)) else [] for i in range(block.n)]
            return [[licences(r) for r in rows], [[n for _, n, _ in r] for r in rows]]

        return work

    return map_texts(docs, keep, "licences array<string>, sentences array<string>", start, text)
