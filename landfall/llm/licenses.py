"""Find licence notices in documents.

A text is cut into overlapping windows two to four times as long as a notice, so every occurrence lies whole in one
window. Minimum hashes of the windows' shingles are compared band by band with those of the
notices; a shared band makes a candidate, and the share of the notice's shingles found in the window
decides. The number of bands follows from the least similarity a true match can have.
"""

from __future__ import annotations

import importlib.resources
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from landfall.llm import shingles
from landfall.llm.tables import read_table

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.75
# The chance to miss a notice that is contained just well enough.
MISS_CHANCE = 1e-4

# Names of licences as notices give them, after "under" and the words in _LINKS.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2", "Apache 2.0 License", "Apache 2 License",
                   "Apache-2.0 License", "Apache-2.0", "Apache 2.0", "Apache v2", "Apache v2 License", "Apache Software License, Version 2.0"),
    "Apache": ("Apache License", "Apache Software License"),
    "MIT": ("MIT License", "MIT Licence", "MIT-License", "MIT/X11 License", "MIT Open Source License", "Expat License", "X11 License"),
    "ISC": ("ISC License", "ISC Licence"),
    "BSD": ("BSD License", "BSD Licence", "BSD-style License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause License", "BSD-2-Clause", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause License", "BSD-3-Clause", "New BSD License", "Modified BSD License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0", "MPL v2.0"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL": ("Mozilla Public License",),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "EPL-2.0", "EPL 2.0"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "EPL-1.0", "EPL 1.0"),
    "CDDL": ("Common Development and Distribution License", "CDDL"),
    "EUPL": ("European Union Public Licence", "European Union Public License", "EUPL"),
    "BSL-1.0": ("Boost Software License",), "Zlib": ("zlib License", "zlib/libpng License"), "Unlicense": ("Unlicense",), "WTFPL": ("WTFPL",),
    "Artistic": ("Artistic License", "Artistic License 2.0"), "PSF": ("Python Software Foundation License", "PSF License"),
    "OFL-1.1": ("SIL Open Font License", "Open Font License"), "ODbL": ("Open Database License", "ODbL"),
    "GFDL": ("GNU Free Documentation License", "GFDL"), "OGL": ("Open Government Licence", "Open Government License"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 License", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0"),
    "CC": ("Creative Commons License", "Creative Commons Licence"),
}
for _code, _long, _short in (("GPL", "GNU General Public License", "GPL"), ("LGPL", "GNU Lesser General Public License", "LGPL"),
                             ("AGPL", "GNU Affero General Public License", "AGPL")):
    NAMES[_code] = (_long, _short, f"GNU {_short}")
    for _version in {"GPL": ("2", "3"), "LGPL": ("2.1", "3"), "AGPL": ("3",)}[_code]:
        NAMES[f"{_code}-{_version if '.' in _version else _version + '.0'}"] = tuple(
            form for name in NAMES[_code] for form in (f"{name} version {_version}", f"{name} v{_version}", f"{name}v{_version}", f"{name}-{_version}.0", f"{name} {_version}"))
for _code, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    NAMES[f"CC-{_code}"] = (f"CC {_code}", f"CC-{_code}", f"Creative Commons {_code}", f"Creative Commons {_long}")
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_code}-{_version}"] = (*(f"{name} {_version}" for name in NAMES[f"CC-{_code}"]), f"CC-{_code}-{_version}",
                                           f"Creative Commons {_long} {_version} International", f"Creative Commons {_long} {_version} Unported")
_LINKS = ("", "the ", "a ", "an ", "the terms of the ")
_COLON = "colon-after-license"
# A copyright line this many words from a licence belongs to it and reserves nothing more.
BESIDE = 32

# Notices and grants as their licences word them.
NOTICES = {
    "Proprietary": "All rights reserved",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "Apache-2.0-text": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "BSD-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"),
    "GPL-text": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation"),
    "LGPL-text": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation"),
    "AGPL-text": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation"),
    "MPL-2.0-text": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at"),
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."),
    "EPL-2.0-text": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    "BSL-1.0-text": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib-text": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
        "damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely"),
    "Unlicense-text": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0-text": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    "GFDL-text": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
}


def all_notices() -> dict[str, tuple[str, ...]]:
    """Every wording to search for, by licence: named licences, standard notices and full texts."""
    found = {name: (*(f"under {link}{form}" for form in forms for link in _LINKS), f"SPDX-License-Identifier {name}",
                    *(f"license: {form}" for form in dict.fromkeys((name, *forms)))) for name, forms in NAMES.items()}
    for name in ("MIT", "BSD", "Apache", "GPL", "LGPL", "AGPL", "ISC", "MPL-2.0", "Apache-2.0"):
        found[name] += (f"{name} licensed", f"{name}-licensed", f"The {name} License ({name})")
    for code in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
        found[code] += tuple(f"SPDX-License-Identifier {code}-{which}" for which in ("only", "or-later"))
    for name, forms in NAMES.items():
        if re.fullmatch(r"CC-BY.*\d", name):  # with its version, the short name says enough
            found[name] += tuple(form for form in forms if form.startswith("CC"))
    found |= {name: (text,) for name, text in NOTICES.items()}
    folder = importlib.resources.files("landfall.llm") / "licence_texts"
    return found | {f"{file.name.removesuffix('.txt')}-full": (file.read_text("utf-8"),) for file in folder.iterdir() if file.name.endswith(".txt")}


def bands_for(similarity: float, miss_chance: float = MISS_CHANCE) -> int:
    """How many bands of one minimum hash find a pair of this similarity but for ``miss_chance``."""
    return math.ceil(math.log(miss_chance) / math.log(1 - similarity))


# Steps are powers of two, so a notice of n shingles lies in a window of less than 4 n: at least
# 0.75 n shared of at most 4.25 n.
BANDS = bands_for(LEAST_CONTAINED / (5 - LEAST_CONTAINED))
_FACTORS = np.random.Generator(np.random.PCG64(40)).integers(1, 2**62, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _plain(text: str | None) -> str:
    """Words without punctuation around them, so that "Reserved." equals "reserved". The colon of "License: MIT"
    becomes a word, since "license" and a name may also meet where one sentence ends and the next begins."""
    text = re.sub(r"(?i)\b(licen[cs]e):", rf"\1 {_COLON} ", text or "")
    return re.sub(r"[\x21-\x2C\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+|\.(?=\s|$)", " ", text)


class Notices:
    """The shingles and band hashes of all notices, grouped by the length of window they need."""

    def __init__(self, notices: dict[str, str | tuple[str, ...]], size: int = SHINGLE_WORDS):
        self.groups: dict[tuple[int, int], dict] = {}
        wordings = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.names, self.words, self.covered = [name for name, _ in wordings], [], {}
        for index, words in enumerate(shingles.text_words([_plain(text) for _, text in wordings])):
            self.words.append(words)
            if len(words) == 0:
                continue
            width = min(size, len(words))
            own = np.unique(shingles.windows(words, width))
            step = 1 << (len(words) - width).bit_length()  # at least the number of the notice's shingles
            group = self.groups.setdefault((width, step), {"notices": [], "bands": [], "marked": np.zeros(1 << 20, dtype=bool)})
            hashed = own[None, :] * _FACTORS[:, None]
            group["notices"].append((index, own))
            group["bands"].append(hashed.min(axis=1))
            # A window's minimum hash can only be the notice's if the window holds the very shingle it comes from.
            group["marked"][own[hashed.argmin(axis=1)] >> np.uint64(44)] = True
        for group in self.groups.values():
            group["bands"] = np.stack(group["bands"])

    def _covers(self, longer: int, shorter: int) -> bool:
        """Whether most of one notice's wording is part of another's, as the GPL's is of the LGPL's."""
        if (longer, shorter) not in self.covered:
            width = min(SHINGLE_WORDS, len(self.words[shorter]))
            own = shingles.windows(self.words[shorter], width)
            self.covered[longer, shorter] = len(self.words[longer]) >= width and np.isin(own, shingles.windows(self.words[longer], width)).mean() > 0.5
        return self.covered[longer, shorter]

    def find(self, words: np.ndarray) -> dict[str, tuple[float, int]]:
        """Notices in a text, with how much of each was found and the word where its window starts.

        Where a notice is found only as part of another's wording, the other alone is reported."""
        best: dict[int, tuple[float, int, int]] = {}
        marks_of: dict[int, np.ndarray] = {}
        for (width, step), group in self.groups.items():
            if len(words) < width:
                continue
            if width not in marks_of:
                marks_of[width] = shingles.windows(words, width)
            marks = marks_of[width]
            blocks = {int(place) // step for place in np.flatnonzero(group["marked"][marks >> np.uint64(44)])}
            for first in sorted(blocks | {block - 1 for block in blocks if block}):
                window = marks[first * step : (first + 2) * step]
                lowest = (window[None, :] * _FACTORS[:, None]).min(axis=1)
                for at in np.flatnonzero((group["bands"] == lowest).any(axis=1)):
                    index, own = group["notices"][at]
                    share = float(np.isin(own, window).mean())
                    if share >= LEAST_CONTAINED and share > best.get(index, (0.0, 0, 0))[0]:
                        best[index] = (share, first * step, first * step + 2 * step + width)
        found: dict[str, tuple[float, int]] = {}
        for index, (share, start, end) in best.items():
            part = any(start < other_end and other_start < end and (other_share, len(self.words[other])) > (share, len(self.words[index]))
                       and self._covers(other, index) for other, (other_share, other_start, other_end) in best.items() if other != index)
            part = part or self.names[index] == "Proprietary" and any(
                start < other_end + BESIDE and other_start < end + BESIDE for other, (_, other_start, other_end) in best.items() if self.names[other] != "Proprietary")
            if not part and share > found.get(self.names[index], (0.0, 0))[0]:
                found[self.names[index]] = (share, start)
        return found


def find_notices(documents: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """``(doc_id, license, contained, near_word)``: one row per row of ``documents`` and notice found in it.

    Null, empty and clean texts give no row. A notice found several times is reported where most of it
    was found, the first of equal places. Repeated rows are each reported. Other columns are ignored.
    """
    notices = all_notices() if notices is None else notices

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Notices(notices)
        for batch in batches:
            rows = []
            words = (own for _, part in shingles.blocks(batch["text"].tolist()) for own in shingles.text_words([_plain(text) for text in part]))
            for doc_id, own in zip(batch["doc_id"], words, strict=True):
                rows += [(doc_id, name, share, place) for name, (share, place) in known.find(own).items()]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "contained", "near_word"])

    return documents.select("doc_id", "text").mapInPandas(scan, "doc_id long, license string, contained double, near_word long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the snapshot's documents."""
    return find_notices(read_table(spark, folder, "documents"))
