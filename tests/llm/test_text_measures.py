"""Quality rules, personal data, licences and the learned score on small texts.

All addresses and numbers here are made up for the tests.
"""

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from portpulse.llm import byte_network, fertility, licences, personal_data
from portpulse.llm.text_blocks import TextBlock


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), lines, len(covered)]


def test_counts_equal_plain_python():
    rng = random.Random(7)
    parts = ["a b c d e f g h ", "word ", "é# ", "\n", " \n", "same line\n", "x\ty ", "漢|字 "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([0, 2, 9, 60]))) for _ in range(300)] + [None, ""]
    got = fertility.block_counts(TextBlock(pa.array(texts)))
    assert np.column_stack(got).tolist() == [plain_counts(t) for t in texts]


def test_noise_is_rejected(spark):
    rng = random.Random(1)
    words = "the quality of ordinary language shows in long pieces that return in every other sentence we read".split()
    rows = [(i, " ".join(rng.choices(words, k=80)), "en", i) for i in range(40)]
    rows += [(100, " ".join("".join(rng.choices("qxzjkvw#!9", k=7)) for _ in range(80)), "en", 0),
             (101, "too short", "en", 0), (102, None, None, 0), (103, "again " * 50, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    kept = fertility.accepted(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(40))
    assert fertility.accepted(docs.limit(0)).count() == 0


def kept_rows(spark, rows):
    """Ids that pass among (id, language, characters per token) of long documents, measures made up for the test."""
    measures = spark.createDataFrame([(i, lang, 900, 0, 40000, float(c), 0.0, 7.5, 0.1 if lang == "ja" else 1.0)
                                      for i, (lang, c) in rows.items()],
                                     "doc_id int, lang string, n_words long, n_repeat_words long, n_tokens long, "
                                     "chars_per_token double, byte_share double, entropy double, ascii_share double")
    return {r.doc_id for r in fertility.verdict(measures).where("kept").collect()}


def test_bands_follow_the_spread_of_a_language(spark):
    varied = {i: ("en", c) for i, c in enumerate(np.linspace(2.8, 4.2, 60))}
    even = {100 + i: ("fr", c) for i, c in enumerate(np.linspace(2.34, 2.36, 60))}
    assert kept_rows(spark, varied | even | {200: ("en", 1.5), 201: ("fr", 2.0), 202: ("fr", 2.8)}) == {*varied, *even}


def test_untagged_documents_may_be_in_any_language(spark):
    tagged = {100 * k + i: (lang, c + i / 1000) for k, (lang, c) in enumerate([("en", 2.63), ("es", 2.29)]) for i in range(20)}
    untagged = {1000 + i: (None, 2.64 if i % 9 else 2.3) for i in range(60)}
    noise = {2000: (None, 1.5), 2001: ("??", 3.5)}
    assert kept_rows(spark, tagged | untagged | noise) == {*tagged, *untagged}
    alone = {i: (None, 2.6 + i / 1000) for i in range(20)}
    assert kept_rows(spark, alone | noise) == set(alone)


def test_rare_languages_are_judged_by_common_ones_of_their_script(spark):
    common = {i: ("en", 2.6 + i / 1000) for i in range(30)}
    # Random letters may not set the band of their own tag; a script of its own may.
    assert kept_rows(spark, common | {100: ("zz", 1.5), 101: ("nl", 2.6), 102: ("ja", 1.1)}) == {*common, 101, 102}


def test_exact_spans_equal_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "ip":
            return all(int(p) <= 255 for p in text.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and personal_data.luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    rng = random.Random(1)
    parts = ["a", "@", "b.c", ".", "1", "12", "+", "+1 ", "(555) ", "555-1234", "x@y.z", "-", "é", "192.168.0.1",
             "0000255", "4111 1111 1111 1111", " ", "%", "\n", "256"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.choice([1, 5, 15, 40])))
        want = sorted((m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0]))
        assert sorted(personal_data.exact_spans(text)) == want


def test_tagger_adds_loose_formats(spark):
    filler = "some words about nothing in particular that go on for a while "
    texts = [filler + "write to ann.lee @ mail.org today", filler + "or call (743) 555-3824 after noon, " + filler,
             filler + "x1@y.org", filler + "on 2024-05-01 for $12,300.00", None, "",
             filler + "ask kim.roe at mail dot org, or look at the dot on the map, " + filler]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    tagger = personal_data.train_tagger(docs)
    x, y = personal_data.labelled_windows([filler * 3], 500, seed=5)
    assert (tagger.decode(x) == y).mean() > 0.98
    got = {r.doc_id: r for r in personal_data.found(docs, ["doc_id"], tagger).collect()}
    start = texts[1].index("(743)")
    assert got[1].spans == f"phone:{start}:{start + 14}" and got[1].n_phone == 0
    assert got[0].spans.startswith("email:") and got[2].n_email == 1
    assert got[3].spans == got[4].spans == got[5].spans == ""
    start = texts[6].index("kim")
    assert got[6].spans == f"email:{start}:{start + 23}" and got[6].n_email == 0
    # Held-out spans in forms that the exact rules don't know, set into the text.
    rng, hits, wrong, total = np.random.default_rng(7), 0, 0, 0
    for _ in range(300):
        span, kind = personal_data._examples(rng)
        text = f"{filler}{span} {filler}"
        exact = personal_data.exact_spans(text)
        want = (len(filler), len(filler) + len(span), personal_data.KINDS[kind])
        new = set(personal_data.reconciled(text, exact, personal_data._tagged(tagger, [text])[0])) - set(exact)
        if kind >= 0 and not exact and personal_data._possible(want[2], span):
            total += 1
            hits += want in new
        wrong += len(new - {want})
    assert total > 40 and hits > 0.7 * total and wrong < 0.1 * total


def test_many_spans_are_reconciled_in_one_pass():
    piece = "a1@b.org or (743) 555-3824, "
    text = piece * 40_000
    exact = [(i * len(piece), i * len(piece) + 8, "email") for i in range(40_000)]
    tagged = [(s + 12, s + 26, "phone") for s, _, _ in exact] + [(s + 3, s + 9, "email") for s, _, _ in exact]
    start = time.perf_counter()
    got = personal_data.reconciled(text, exact, tagged)
    assert sorted(got) == sorted(exact + tagged[:40_000]) and time.perf_counter() - start < 20


def test_score_learns_noise(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("aeiounrst" if i % 2 else "$%&QXZ", k=5)) for _ in range(rng.choice([9, 900])))
             for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    network = byte_network.train(docs, labels.where(~byte_network.held_out()))
    rows = byte_network.scored(docs, ["doc_id"], network).withColumn("out", byte_network.held_out()).collect()
    held = [r for r in rows if r.out and r.doc_id < 400]
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in held]) > 0.95


def test_licences():
    mit = """Heading without end
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including the rights to use it.
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software."""
    cases = {"": [], "A permission slip.": [], mit: ["MIT"], "Some words\nReleased under the MIT License.": ["MIT"],
             "x\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
             "SPDX-License-Identifier: BSD-3-Clause\nint x;": ["BSD-3-Clause"],
             "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"]}
    for text, want in cases.items():
        assert licences.licences(licences.known_sentences(text)) == want, text


def test_creative_commons_notices():
    cases = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "This work is licensed under CC BY 4.0.": "CC-BY-4.0",
             "Licensed under CC-BY-SA-3.0.": "CC-BY-SA-3.0", "This page is licensed under CC BY-SA.": "CC-BY-SA",
             "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
             "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 2.5 Generic "
             "License.": "CC-BY-NC-SA-2.5",
             "Licensed under Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported.": "CC-BY-NC-ND-3.0"}
    for text, want in cases.items():
        assert licences.licences(licences.known_sentences(text)) == [want], text


def test_notices_end_with_their_line():
    long = "\n".join(["a line without an end mark"] * 40)
    cases = {"Released under the MIT License\nSome other sentence.": ["MIT"],
             f"SPDX-License-Identifier: ISC\n{long}\nThe end.": ["ISC"],
             f"{long}\n// Licensed under the GNU General Public License, version 2\n// or later\n{long}":
                 ["GPL-2.0-or-later"],
             "SPDX-License-Identifier:\nnothing": [], "Released under the MIT License of old\ntimes": []}
    for text, want in cases.items():
        assert licences.licences(licences.known_sentences(text)) == want, text
    assert licences.known_sentences(f"{long}\n\n  Released under\nthe MIT License\n")[0][:2] == (41, "mit_name")


def test_common_notices_and_titles():
    cases = {
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": ["MIT"],
        "Licensed under the MIT license, see LICENSE.": ["MIT"], "The code is available under the MIT License.": ["MIT"],
        "MIT License": ["MIT"], "License: MIT": ["MIT"], "The MIT License (MIT)\n\nCopyright 2020": ["MIT"],
        "Released under the Apache License 2.0.": ["Apache-2.0"], "Licensed under Apache-2.0.": ["Apache-2.0"],
        "This is licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "Licensed under the GNU GPL v3.": ["GPL-3.0-only"], "Licensed under GPLv3.": ["GPL-3.0-only"],
        "Distributed under LGPL-2.1-or-later": ["LGPL-2.1-or-later"], "Published under the AGPLv3+.": ["AGPL-3.0-or-later"],
        "Distributed under the BSD 3-Clause License.": ["BSD-3-Clause"], "Licensed under the BSD license.": ["BSD"],
        "All files are released under the two-clause BSD licence (see COPYING).": ["BSD-2-Clause"],
        "Licensed under the Mozilla Public License 2.0.": ["MPL-2.0"], "Released under CC0 1.0 Universal.": ["CC0-1.0"],
        "                              Apache License\n                        Version 2.0, January 2004\n"
        "                     http://www.apache.org/licenses/\n": ["Apache-2.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0-only"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": ["LGPL-2.1-only"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note)": ["GPL-2.0-only", "linux-syscall-note"],
        # These only mention a licence.
        "We compared the MIT License with the Apache License, Version 2.0.": [], "GPL and BSD differ.": [],
        "He released under pressure the MIT rowing team.": [], "A license for MIT students costs little.": []}
    for text, want in cases.items():
        for written in (text, f"Some words.\n{text}\nMore words follow here"):
            assert licences.may_have_notice(written.encode()) or not want
            assert licences.licences(licences.known_sentences(written)) == want, written


def test_published_wordings():
    wordings = {
        "apache_2": 'Licensed under the Apache License, Version 2.0 (the "License");',
        "apache_not_except": "you may not use this file except in compliance with the License.",
        "apache_as_is": 'Unless required by applicable law or agreed to in writing, software distributed under the '
                        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
                        'either express or implied.',
        "mit_name": "Released under the MIT License.",
        "mit_grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software '
                     'and associated documentation files (the "Software"), to deal in the Software without '
                     'restriction, including without limitation the rights to use, copy, modify, merge, publish, '
                     'distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the '
                     'Software is furnished to do so, subject to the following conditions:',
        "mit_notice": "The above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the Software.",
        "as_is": 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR '
                 'IMPLIED WARRANTIES ARE DISCLAIMED.',
        "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                     "without fee is hereby granted, provided that the above copyright notice and this permission "
                     "notice appear in all copies.",
        "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:",
        "bsd_source": "1. Redistributions of source code must retain the above copyright notice, this list of "
                      "conditions and the following disclaimer.",
        "bsd_binary": "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
                      "conditions and the following disclaimer in the documentation and/or other materials provided "
                      "with the distribution.",
        "bsd_names": "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written "
                     "permission.",
        "gpl_name": "This program is licensed under the GNU Lesser General Public License, version 2.1.",
        "gpl_free": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                    "the License, or (at your option) any later version.",
        "mpl_2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                 "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "cc_by": "Released under Creative Commons Attribution 4.0 International.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "spdx": "SPDX-License-Identifier: MIT",
        "named": "Licensed under the BSD 3-Clause License.",
    }
    assert set(wordings) == set(licences.SENTENCES)
    for name, text in wordings.items():
        for written in (text, "An opening line\n# " + text.replace(" ", "\n# ") if name != "spdx" else text):
            assert licences.may_have_notice(written.encode()), name
            assert [n for _, n, _ in licences.known_sentences(written)] == [name], written
    assert licences.may_have_notice(b"Available under CC BY 4.0") and not licences.may_have_notice(b"Success, access")
    assert licences.licences(licences.known_sentences(wordings["mpl_2"])) == ["MPL-2.0"]
    assert licences.licences(licences.known_sentences(wordings["gpl_free"])) == ["GPL-3.0-or-later"]
