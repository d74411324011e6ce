"""Licence scans: winnowed fingerprints pick candidate templates, banded alignment confirms them.

Every template is cut into runs of ``GRAM`` words, of which winnowing keeps the
smallest hash in every ``WINDOW`` neighbours.  The same choice on a document
finds every shared run of at least ``GRAM + WINDOW - 1`` words in the inverted
index.  Alignment of the words around such a hit then measures how much of the
template is there, through small edits.  Long templates, such as whole licence
texts, are aligned only where enough of their fingerprints lie close together.
Licences often differ in a name or a number only, so those must match exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtstats.llm.arrays import grams, hashes, plain_words, room, slices

GRAM = 3
WINDOW = 3
#: Words from which a template counts as long.
LONG = 40
#: Share of a long template's fingerprints that must lie near one diagonal.
DENSE = 0.1

MATCHES = "array<struct<license:string,coverage:double,start:int,end:int>>"

#: GNU licences by SPDX name: full name, version, kind of work and date of the text.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2", "program", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "program", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "library", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "library", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "program", "19 November 2007"),
}
#: Creative Commons licences by short name, and the reach that each version states.
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
REACH = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}

#: Notices that state the licence of a text, by SPDX name.
NOTICES = (
    {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "MIT": "Released under the MIT License.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "BSD-2-Clause OR BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    }
    | {spdx: f"This work is licensed under the {name}, version {version}." for spdx, (name, version, _, _) in GNU.items()}
    | {f"CC-{short}-{version}": f"Licensed under CC {short} {version}." for short in COMMONS for version in REACH}
)
#: Headers that licences ask for at the top of a file or page.
HEADERS = (
    {
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    }
    | {
        spdx: f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
        for spdx, (name, version, work, _) in GNU.items()
    }
    | {
        f"CC-{short}-{version}": f"licensed under a Creative Commons {name} {version} {reach} License"
        for short, name in COMMONS.items()
        for version, reach in REACH.items()
    }
)
#: Words that tell a licence from others like it.  Where a template holds them, so must what is taken for it.
NAMING = (
    {"Apache-2.0": ["Apache License", "2.0"], "MIT": ["MIT License"], "MPL-2.0": ["Mozilla Public License", "2.0"]}
    | {spdx: [name, version, f"{name} Version {version}, {date}"] for spdx, (name, version, _, date) in GNU.items()}
    | {f"CC-{short}-{v}": [f"CC {short} {v}", f"Commons {name} {v}"] for short, name in COMMONS.items() for v in REACH}
)


def known_licenses() -> list[tuple[str, str]]:
    """SPDX name and template of every short notice, file header and licence text."""
    files = resources.files("courtstats.llm").joinpath("license_texts").iterdir()
    texts = sorted((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files if file.name.endswith(".txt"))
    return [*NOTICES.items(), *HEADERS.items(), *texts]


def winnowed(hashed: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions of the smallest gram in every window of neighbours, the last of equals.

    ``left`` counts the words from each position to the end of its text.
    """
    rolled = grams(hashed, GRAM)
    full = np.flatnonzero(left[: max(0, len(rolled) - WINDOW + 1)] >= GRAM + WINDOW - 1)
    if not len(full):
        return full
    last_first = np.stack([rolled[full + shift] for shift in reversed(range(WINDOW))])
    return np.unique(full + WINDOW - 1 - last_first.argmin(0))


def align(template: list[bytes], words: list[bytes], start: int, band: int) -> tuple[int, int, int]:
    """Most template words matched in order near the diagonal from ``start``; first and end word of that match."""
    best = (0, 0, 0)
    row: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        now: dict[int, tuple[int, int, int]] = {}
        side = (0, 0, 0)
        for j in range(max(0, start + i - band), min(len(words), start + i + band + 1)):
            count, first, end = max(row.get(j, (0, 0, 0)), side, key=lambda x: (x[0], x[1] - x[2]))
            if words[j] == word:
                before = row.get(j - 1, (0, j, j))
                if before[0] + 1 > count:
                    count, first, end = before[0] + 1, before[1] if before[0] else j, j + 1
            side = now[j] = (count, first, end)
        edge = row.get(start + i - band - 1, (0, 0, 0))
        now.setdefault(start + i - band - 1, edge)
        row = now
        best = max(best, *now.values(), key=lambda x: (x[0], x[1] - x[2]))
    return best


def align_long(template: list[bytes], words: list[bytes], start: int, band: int) -> tuple[int, int, int]:
    """What ``align`` finds, for long templates: a longest common subsequence, with a bit for each template word."""
    low = max(0, start - band)
    part = words[low : max(0, start + len(template) + band)]
    count, end = _subsequence(template, part)
    first = end - _subsequence(template[::-1], part[:end][::-1])[1]
    return count, low + first, low + end


def _subsequence(template: list[bytes], words: list[bytes]) -> tuple[int, int]:
    """Length of the longest common subsequence, and how many of the words it takes to reach it."""
    places: dict[bytes, int] = defaultdict(int)
    for i, word in enumerate(template):
        places[word] |= 1 << i
    every = free = (1 << len(template)) - 1
    fewest, end = len(template), 0
    for j, word in enumerate(words, 1):
        met = free & places.get(word, 0)
        if met:
            free = ((free + met) | (free - met)) & every
            left = free.bit_count()
            if left < fewest:
                fewest, end = left, j
    return len(template) - fewest, end


def dense(starts: list[int], band: int, least: float) -> Iterator[int]:
    """The middle of each group of at least ``least`` starts that lie within ``band``."""
    starts, i = sorted(starts), 0
    while i < len(starts):
        end = bisect_right(starts, starts[i] + band)
        if end - i >= least:
            yield starts[(i + end) // 2]
            i = end
        else:
            i += 1


def license_matches(
    text: Column | str = "text", templates: Mapping[str, str] | Iterable[tuple[str, str]] | None = None, least: float = 0.8
) -> Column:
    """Array of ``struct<license, coverage, start, end>``, in text order.

    ``templates`` are names and texts, by default ``known_licenses()``; a name
    may have several.  ``coverage`` is the share of the template's words found
    in order, at least ``least``; ``start`` and ``end`` are character offsets.
    Where matches overlap, the one with the most words stands, the better
    covered of equals.  The words that name a known licence and its version must all be there,
    whatever the coverage.  A null or empty text has none.  Templates need at least
    ``GRAM + WINDOW - 1`` words.
    """
    named = known_licenses() if templates is None else templates.items() if isinstance(templates, Mapping) else templates
    bodies = [(name, plain_words(body.encode())) for name, body in named]
    short = [name for name, body in bodies if len(body) < GRAM + WINDOW - 1]
    if short:
        raise ValueError(f"templates with too few words: {short}")
    naming = [
        [phrase for phrase in (plain_words(x.encode()) for x in NAMING.get(name, [])) if _holds(body, phrase)] for name, body in bodies
    ]

    @F.arrow_udf(MATCHES)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        prints = []
        for number, (_, body) in enumerate(bodies):
            hashed = hashes(body)
            rolled, picked = grams(hashed, GRAM), winnowed(hashed, room(np.array([len(body)]))).tolist()
            prints.append(len(picked))
            for at in picked:
                index[int(rolled[at])].append((number, at))
        keys = np.sort(np.array(list(index), np.uint64))
        for texts in batches:
            out = []
            for part in slices(texts):
                split = [plain_words(x) for x in part]
                counts = np.array([len(x) for x in split], np.int64)
                first, hashed = np.cumsum(counts) - counts, hashes([word for own in split for word in own])
                picked = winnowed(hashed, room(counts))
                rolled = grams(hashed, GRAM)[picked]
                near: list[dict[int, list[int]]] = [defaultdict(list) for _ in part]
                for k in np.flatnonzero(np.isin(rolled, keys)).tolist():
                    row = int(np.searchsorted(first, picked[k], "right")) - 1
                    place = int(picked[k] - first[row])
                    for number, at in index[int(rolled[k])]:
                        near[row][number].append(place - at)
                out += [_matches(x, w, own, bodies, naming, prints, least) if own else [] for x, w, own in zip(part, split, near, strict=True)]
            kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
            yield pa.array(out, pa.list_(kind))

    return scan(text)


def _holds(words: list[bytes], phrase: list[bytes]) -> bool:
    """Whether the words of the phrase follow each other somewhere."""
    return b" %b " % b" ".join(phrase) in b" %b " % b" ".join(words)


def _matches(
    text: bytes,
    words: list[bytes],
    near: dict[int, list[int]],
    bodies: list[tuple[str, list[bytes]]],
    naming: list[list[list[bytes]]],
    prints: list[int],
    least: float,
) -> list[dict]:
    """The templates at the places found, none overlapping one with more words."""
    found = []
    for number, starts in near.items():
        name, body = bodies[number]
        band, long = 2 + len(body) // 10, len(body) >= LONG
        for start in dense(starts, band, DENSE * prints[number]) if long else set(starts):
            count, first, end = (align_long if long else align)(body, words, start, band)
            if count >= least * len(body) and all(_holds(words[first:end], phrase) for phrase in naming[number]):
                found.append((-count, -count / len(body), first, end, name))
    chosen: list[tuple] = []
    for match in sorted(found):
        if not any(match[2] < other[3] and other[2] < match[3] for other in chosen):
            chosen.append(match)
    spans = [m.span() for m in re.finditer(rb"[0-9A-Za-z\x80-\xff]+", text)] if chosen else []
    out = []
    for _, share, first, end, name in sorted(chosen, key=lambda x: x[2]):
        at = [len(text[:byte].decode()) for byte in (spans[first][0], spans[end - 1][1])]
        out.append({"license": name, "coverage": -share, "start": at[0], "end": at[1]})
    return out
