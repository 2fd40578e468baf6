"""License notices in text, found by MinHash over overlapping windows.

A text is cut into windows at several sizes, each twice as long as its step, so a
notice of up to a step's words lies whole in one window of the fitting size. A
window and a notice that agree on any band are compared: the notice matches if
enough of its word shingles stand in the window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.text_arrays import ALPHANUMERIC, mix, runs, words
from tidemark.sources.tables import read_table

_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_AS_IS = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """The standard headers of a GNU license, for this version alone and with later ones, and its short forms."""
    start = f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation"
    return (
        f"This program is free software: {start}, either version {version} of the License, or (at your option) any later version.",
        f"This program is free software; {start}; version {version} of the License.",
        f"{start}, version {version}.",
        f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
        f"Licensed under the GNU {name}, version {version}.",
        f"Licensed under the GNU {name} v{version}.",
    )


#: Notices by license, as their licenses or authors give them.
_TEXTS: dict[str, tuple[str, ...]] = {
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
    ),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ),
    "BSD-2-Clause": (
        _CONDITIONS + _AS_IS,
        "Licensed under the BSD 2-Clause License.",
    ),
    "BSD-3-Clause": (
        _CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. " + _AS_IS,
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC0 1.0 Universal Public Domain Dedication",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License 2.0.",
    ),
    "GPL-2.0": (
        *_gnu("General Public License", "2"),
        "This work is licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0-only",
    ),
    "GPL-3.0": (
        *_gnu("General Public License", "3"),
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.",
    ),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. "
        "In no event will the authors be held liable for any damages arising from the use of this software.",
        "Licensed under the zlib License.",
    ),
}
NOTICES = {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in _TEXTS.items()}
SHINGLE = 3
BANDS = 24
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class NoticeIndex:
    """Notices with their shingles and the smallest hash of each band, by window size.

    A window holds at most ``2 * step`` shingles and a notice of its size more than a
    quarter of these, so they agree on one of ``bands`` single-value bands with a
    probability of at least ``1 - 0.75 ** bands``: 99.9% with 24.
    """

    def __init__(self, notices: Mapping[str, tuple[str, ...]], bands: int = BANDS):
        rows = [(name, text) for name in sorted(notices) for text in notices[name]]
        rng = np.random.default_rng(5)
        self.factors = rng.integers(1, 1 << 62, bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.names, self.shingles = [], []
        for w in words(pa.array([t for _, t in rows], pa.string()), ALPHANUMERIC):
            for (name, _), a, b in zip(rows[w.rows], w.first[:-1], w.first[1:]):
                own = np.unique(runs(w.hashes[a:b], SHINGLE))
                if len(own):
                    self.names.append(name)
                    self.shingles.append(own)
        self.steps: dict[int, list[int]] = defaultdict(list)
        for k, s in enumerate(self.shingles):
            self.steps[max(2, 1 << int(np.ceil(np.log2(len(s)))))].append(k)

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """``(notice, start, end)`` of the windows of shingles that agree with a notice on a band."""
        found = set()
        for factor in self.factors:
            order = mix(hashes * factor)
            order[hashes == _NONE] = _NONE
            step, lows = 1, order
            while step < max(self.steps, default=0) and len(lows):
                # Minima of blocks twice as long come from those of the blocks before.
                lows = np.minimum.reduceat(lows, np.arange(0, len(lows), 2))
                step *= 2
                if step not in self.steps:
                    continue
                windows = np.minimum(lows, np.append(lows[1:], _NONE))
                known = {int(mix(self.shingles[k] * factor).min()): [] for k in self.steps[step]}
                for k in self.steps[step]:
                    known[int(mix(self.shingles[k] * factor).min())].append(k)
                for at in np.flatnonzero(np.isin(windows, np.array(list(known), np.uint64))).tolist():
                    found.update((k, at * step, (at + 2) * step) for k in known[int(windows[at])])
        return found


def _without_overlap(matches: list[tuple[float, int, str, int, int]]) -> list[tuple[str, int, int]]:
    """The best match at each place: by the runs of words found, then by their share of the notice."""
    kept: list[tuple[str, int, int]] = []
    for _, _, name, start, end in sorted(matches, key=lambda m: (-round(m[0] * m[1]), -m[0], m[2], m[3])):
        if all(end <= s or e <= start for _, s, e in kept):
            kept.append((name, start, end))
    return sorted(kept, key=lambda m: (m[1], m[0]))


def find_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """License notices in every whole text.

    A notice matches where at least ``containment`` of its runs of three words stand
    in one window. Returns doc_id, n_notices, licenses (distinct names, sorted) and
    spans (``name:first word:end``, by place). One row per row; a null text counts as
    empty. Notices of fewer than three words are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        for batch in batches:
            for w in words(batch.column("text"), ALPHANUMERIC):
                n = len(w.first) - 1
                every = runs(w.hashes, SHINGLE)
                # Runs that reach into the next text belong to none.
                for back in range(1, SHINGLE):
                    over = w.first[1:] - back
                    every[over[(over >= 0) & (over < len(every))]] = _NONE
                matches = defaultdict(dict)
                for k, start, end in index.candidates(every):
                    places = np.arange(start, min(end, len(every)))
                    places = places[np.isin(every[places], index.shingles[k])]
                    for d in np.unique(np.searchsorted(w.first, places, "right") - 1).tolist():
                        own = places[(places >= w.first[d]) & (places < w.first[d + 1])]
                        part = len(np.unique(every[own])) / len(index.shingles[k])
                        if part >= containment:
                            span = (index.names[k], int(own[0] - w.first[d]), int(own[-1] - w.first[d]) + SHINGLE)
                            matches[d][span] = max(matches[d].get(span, (0, 0)), (part, len(index.shingles[k])))
                found = [_without_overlap([(*v, *s) for s, v in matches[d].items()]) if d in matches else [] for d in range(n)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(w.rows.start, n), pa.array([len(f) for f in found], pa.int64()),
                    pa.array([",".join(sorted({s[0] for s in f})) for f in found], pa.string()),
                    pa.array([",".join(f"{a}:{b}:{c}" for a, b, c in f) for f in found], pa.string())],
                    ["doc_id", "n_notices", "licenses", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_notices long, licenses string, spans string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the ``documents`` table."""
    return find_licenses(read_table(spark, folder, "documents"))
