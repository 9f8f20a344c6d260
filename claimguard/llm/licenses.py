"""License notices in texts, found by how well a known notice helps to compress them.

Words such as "license" mark candidate blocks. Each block is compressed alone
and with every template as a raw zstandard dictionary; the template that saves
most is the best guess. It is confirmed by comparing the wording, which also
yields the exact differences. Words that tell licenses of one family apart, such as
"lesser" or a version, must agree.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache, lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names under which texts refer to a license, by SPDX identifier.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal license"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
}
#: How a text places itself under a license of that name.
FORMS = ["Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}"]
_GNU = "redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
#: Sentences of the license texts and of the headers they recommend for files.
SENTENCES = {
    "AGPL-3.0": [_GNU.format("Affero General Public License", "3")],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "GPL-2.0": [_GNU.format("General Public License", "2")],
    "GPL-3.0": [_GNU.format("General Public License", "3")],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": [_GNU.format("Lesser General Public License", "2.1")],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", "3")],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "proprietary": ["All rights reserved."],
}
TRIGGER = r"(?i)licen[sc]|permission (?:is hereby|to use)|redistribution and use|all rights reserved|released under|unencumbered software"
#: Share of a notice's words that a text must hold in order.
ALIKE = 0.85
#: Words of license names that do not tell one license from another.
SHARED_WORDS = {"general", "gnu", "international", "license", "public", "version"}
#: Licenses are compared in wording if they compress a block at most this many bytes worse than the best.
MARGIN = 12
_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


class Template:
    """The notices of one license, and a compressor that knows them."""

    def __init__(self, name: str):
        phrases = [f"SPDX-License-Identifier: {name}", f"Licensed under {name}", *SENTENCES.get(name, [])]
        phrases += [form.format(known) for known in NAMES.get(name, []) for form in FORMS]
        self.name, self.notices = name, sorted({tuple(_words(p)) for p in phrases}, key=lambda w: (-len(w), w))
        raw = " ".join(word for notice in self.notices for word in notice).encode()
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


@cache
def _templates() -> tuple[list[Template], zstandard.ZstdCompressor]:
    return [Template(name) for name in sorted({*NAMES, *SENTENCES})], zstandard.ZstdCompressor(level=3)


@cache
def _reach() -> int:
    """Words of the longest notice."""
    return max(len(notice) for template in _templates()[0] for notice in template.notices)


@cache
def _telling() -> set[str]:
    """Words that name a license: a notice with another one of them belongs to another license."""
    return {word for names in NAMES.values() for name in names for word in _words(name)} - SHARED_WORDS


def _confirm(notice: tuple[str, ...], words: tuple[str, ...]) -> tuple[int, int, list[str]] | None:
    """(first word, end, differences) of ``notice`` in ``words``, or None if the wording is another."""
    if len(set(notice).intersection(words)) < ALIKE * len(set(notice)):
        return None
    same = [b for b in SequenceMatcher(None, notice, words, autojunk=False).get_matching_blocks() if b.size]
    first, last = same[0].b, same[-1].b + same[-1].size
    if sum(b.size for b in same) < ALIKE * len(notice) or last - first > len(notice) / ALIKE:
        return None
    changes = SequenceMatcher(None, notice, words[first:last], autojunk=False).get_opcodes()
    gone = [w for kind, a, b, _, _ in changes if kind in ("delete", "replace") for w in notice[a:b]]
    added = [w for kind, _, _, a, b in changes if kind in ("insert", "replace") for w in words[first:last][a:b]]
    if any(w in _telling() or w[0].isdigit() for w in gone + added):
        return None
    return first, last, [f"-{w}" for w in gone] + [f"+{w}" for w in added]


@lru_cache(maxsize=4096)
def _best(words: tuple[str, ...], at: int) -> tuple[str, int, int, str] | None:
    """(license, first word, end, differences) of the notice around word ``at``, if there is one."""
    templates, alone = _templates()
    near = " ".join(words[max(0, at - 8) : at + 12]).encode()
    saved = [len(alone.compress(near)) - len(template.packer.compress(near)) for template in templates]
    confirmed = []
    for template, bytes_saved in zip(templates, saved, strict=True):
        for notice in template.notices if bytes_saved >= max(saved) - MARGIN else ():
            start = max(0, at - len(notice))
            hit = _confirm(notice, words[start : at + len(notice)])
            if hit:
                first, last, changes = hit
                confirmed.append((len(changes), first - last, template.name, start + first, start + last, " ".join(changes)))
    return min(confirmed)[2:] if confirmed else None


def notices(text: str) -> list[tuple[str, int, int, str]]:
    """(license, start, end, differences) of every notice in a text, in order; places are in characters.

    Differences list words missing from the notice as ``-word`` and added ones as ``+word``.
    Of several notices at one place the one with the fewest differences counts, then the longest.
    """
    spots = [(m.start(), m.end(), m[0].lower()) for m in _WORD.finditer(text)]
    ends = [end for _, end, _ in spots]
    found, done = [], 0
    for match in re.finditer(TRIGGER, text):
        at = bisect_right(ends, match.start())
        if at < done:
            continue
        low = max(done, at - _reach())
        best = _best(tuple(word for *_, word in spots[low : at + _reach()]), at - low)
        if best:
            name, first, last, changes = best
            found.append((name, spots[low + first][0], spots[low + last - 1][1], changes))
            done = low + last
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per license notice in ``text``: ``doc_id, license, start, end, differences``.

    Texts without a notice, null and empty ones give no row. ``start`` and ``end``
    are code points, end exclusive; ``differences`` is empty for exact wording.
    """
    marked = docs.where(F.col("text").rlike(TRIGGER)).select("doc_id", "text")
    fields = [("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("differences", pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *notice) for i, text in enumerate(batch.column("text")) for notice in notices(text.as_py())]
            ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, *[pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(fields, 1)]], names=["doc_id", *[f for f, _ in fields]]
            )

    return marked.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, license string, start int, end int, differences string")
