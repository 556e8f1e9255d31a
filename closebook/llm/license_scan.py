"""License notices found by conditional compression.

Lines that speak of a license, with the lines around them that use the words of
license texts, form candidate blocks.  Each block is compressed alone and with every
template as a raw zstandard dictionary: the template that saves the most is the best
guess.  The guess is confirmed word by word: the block must hold the template's words
in order but for a few, and every number and every word that tells licenses apart.

Defined cases: a null or empty text has no notice; repeated rows are scanned each on
its own; a table without rows gives no rows.  Letter case, punctuation and line breaks
do not matter.
"""

from __future__ import annotations

import difflib
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.common import read

#: The header of the GNU licenses; what stands before it names the program.
GNU = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)
GNU_ONLY = "free software; you can redistribute it and/or modify it under the terms of the GNU {} version {} as published by the Free Software Foundation."
GNU_LICENSES = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
BSD_ADVERTS = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization. "
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Public wording of license notices, by SPDX identifier.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(name, wording.format(title, version)) for name, title, version in GNU_LICENSES for wording in (GNU, GNU_ONLY)],
    ("BSD-2-Clause", BSD_START + BSD_END),
    ("BSD-3-Clause", BSD_START + BSD_NAMES + BSD_END),
    ("BSD-4-Clause", BSD_START + BSD_ADVERTS + BSD_NAMES + BSD_END),
]
#: Words that tell one license from another; a difference in one of them rejects a guess.
TELLING = frozenset("mit apache gnu lesser affero mozilla bsd isc cc cc0 by sa nc nd clause public domain library endorse advertising".split())
SPEAKS = r"(?i)licen[sc]e|permission (?:is hereby|to use)|public domain|free software|redistributions? (?:and use|of source|in binary)|\bcc0\b"
WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+[0-9]*")
#: The number of an item in a list of conditions, which some copies of a text have and others not.
ITEM = re.compile(r"(?<!version)(\n[^\w\n]*)[0-9]{1,2}[.)][ \t]+(?=[^\W\d_])")
#: Blocks remembered by a Python worker, so that a notice that a third of all texts carry is compared once.
REMEMBERED = 50_000


class Scanner:
    def __init__(self) -> None:
        import zstandard

        self.alone = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.templates = [
            (name, WORD.findall(text.lower()), zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(" ".join(WORD.findall(text.lower())).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
            for name, text in TEMPLATES
        ]
        self.vocabulary = {w for _, words, _ in self.templates for w in words}
        self.known: dict[str, list[tuple[str, int, int]]] = {}

    def blocks(self, text: str) -> Iterator[tuple[int, str]]:
        """(start, block): runs of lines in license wording around a line that speaks of a license.

        Blank lines, bare comment marks and short ends of sentences between such lines belong to the block.
        """
        at, first, held, between, speaks = 0, 0, [], [], False
        for line in [*text.split("\n"), ""]:
            words = WORD.findall(line.lower()) if len(line) < 4000 else []
            named = bool(re.search(SPEAKS, line))
            if named or (len(words) > 2 and 10 * sum(w in self.vocabulary for w in words) >= 7 * len(words)):
                first = first if held else at
                held += [*between, line]
                between, speaks = [], speaks or named
            elif held and at + len(line) < len(text) and len(line) < 4000 and len(words) <= 2 and self.vocabulary.issuperset(words):
                between.append(line)
            else:
                if speaks:
                    yield first, "\n".join(held)
                held, between, speaks = [], [], False
            at += len(line) + 1

    def notices(self, block: str) -> list[tuple[str, int, int]]:
        """(license, bytes saved, words that differ) of the confirmed notices of a block, best first."""
        if block in self.known:
            return self.known[block]
        words = WORD.findall(ITEM.sub(r"\1", block.lower()))
        present = Counter(words)
        plain = " ".join(words).encode()
        alone = len(self.alone.compress(plain))
        ranked = sorted(((alone - len(c.compress(plain)), -i) for i, (_, _, c) in enumerate(self.templates)), reverse=True)
        found: dict[str, tuple[str, int, int]] = {}
        for saved, i in ranked:
            name, wording, _ = self.templates[-i]
            if saved <= 0 or name in found:
                continue
            absent = Counter(wording) - present
            if 10 * absent.total() > 2 * len(wording) or any(w in TELLING or w[0].isdigit() for w in absent):
                continue
            match = difflib.SequenceMatcher(None, wording, words, autojunk=False)
            parts = [m for m in match.get_matching_blocks() if m.size]
            if not parts:
                continue
            low, high = parts[0].b, parts[-1].b + parts[-1].size
            same = {w for m in parts for w in range(m.b, m.b + m.size)}
            extra = [words[w] for w in range(low, high) if w not in same]
            kept = {w for m in parts for w in range(m.a, m.a + m.size)}
            missing = [w for j, w in enumerate(wording) if j not in kept]
            telling = any(w in TELLING or w[0].isdigit() for w in missing + extra)
            if not telling and 10 * (len(missing) + len(extra)) <= 2 * len(wording):
                found[name] = (name, saved, len(missing) + len(extra))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known[block] = list(found.values())
        return self.known[block]


def scan(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, the ``licenses`` found (sorted, comma-joined) and ``notices`` (license:start:end:words that differ)."""

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner()
        for batch in batches:
            names, places = [], []
            for text in batch["text"]:
                found = [(n, at, at + len(b), d) for at, b in scanner.blocks(text or "") for n, _, d in scanner.notices(b)] if text else []
                names.append(",".join(sorted({f[0] for f in found})))
                places.append(",".join(":".join(map(str, f)) for f in found))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "licenses": names, "notices": places})

    speaking = F.when(F.col("text").rlike(SPEAKS), F.col("text"))
    return docs.select("doc_id", speaking.alias("text")).mapInPandas(scanned, "doc_id long, licenses string, notices string")


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in every document."""
    return scan(read(spark, tables_dir, "documents"))
