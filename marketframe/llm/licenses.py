"""License detection in whole texts by ordered signature rules.

Several hundred patterns come from a table of licenses and the ways texts name
one.  A keyword search (one pass of an Aho-Corasick automaton) tells which
rules can match a text at all; only those patterns run.  Detections then
compete: rules are ordered, a detection that lies inside one of higher or
equal priority is dropped, and equal spans go to the earlier rule.

Besides the detections, every place of a few base phrases is counted by word
position; their labels always stay.  Words are runs of ASCII letters and
digits and of non-ASCII characters, compared with A-Z as a-z.  A null text
counts as empty; columns named like a result column are replaced.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketframe.llm.frames import append_columns, read_table
from marketframe.llm.words import ALPHANUMERIC, find_words, text_blocks

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label -> names by which texts call the license, a version pattern or None, and its SPDX identifiers (regular expressions)
LICENSES: dict[str, tuple[list[str], str | None, str]] = {
    "agpl": (["gnu affero general public license", "affero general public license", "gnu agpl"], r"[123](?:\.0)?", r"agpl-[13]\.0(?:-only|-or-later)?"),
    "lgpl": (["gnu lesser general public license", "gnu library general public license", "gnu lgpl"], r"[23](?:\.[01])?", r"lgpl-[23]\.[01](?:-only|-or-later)?"),
    "gfdl": (["gnu free documentation license", "gnu fdl"], r"1\.[123]", r"gfdl-1\.[123](?:-only|-or-later)?"),
    "gpl": (["gnu general public license", "gnu gpl", "general public license"], r"[123](?:\.0)?", r"gpl-[123]\.0(?:-only|-or-later)?"),
    "apache": (["apache license", "apache software license"], r"(?:1\.[01]|2(?:\.0)?)", r"apache-(?:1\.[01]|2\.0)"),
    "mit": (["mit license", "mit/x11 license", "expat license", "x11 license"], None, r"mit(?:-0)?"),
    "bsd-3-clause": (["3-clause bsd license", "bsd 3-clause license", "new bsd license", "revised bsd license", "modified bsd license"], None, r"bsd-3-clause(?:-clear)?"),
    "bsd-2-clause": (["2-clause bsd license", "bsd 2-clause license", "simplified bsd license", "freebsd license"], None, r"bsd-2-clause"),
    "bsd": (["bsd license", "bsd-style license", "berkeley software distribution license"], None, r"bsd-[14]-clause|0bsd"),
    "mpl": (["mozilla public license"], r"[12]\.[01]", r"mpl-[12]\.[01]"),
    "epl": (["eclipse public license"], r"[12]\.0", r"epl-[12]\.0"),
    "cddl": (["common development and distribution license"], r"1\.[01]", r"cddl-1\.[01]"),
    "eupl": (["european union public licence", "european union public license"], r"1\.[012]", r"eupl-1\.[012]"),
    "isc": (["isc license"], None, r"isc"),
    "zlib": (["zlib license", "zlib/libpng license"], None, r"zlib(?:-acknowledgement)?"),
    "boost": (["boost software license"], r"1\.0", r"bsl-1\.0"),
    "artistic": (["artistic license", "perl artistic license"], r"[12]\.0", r"artistic-[12]\.0"),
    "python": (["python software foundation license", "psf license"], r"2", r"psf-2\.0|python-2\.0"),
    "unlicense": (["the unlicense"], None, r"unlicense"),
    "wtfpl": (["do what the fuck you want to public license"], r"2", r"wtfpl"),
    "openssl": (["openssl license"], None, r"openssl"),
    "php": (["php license"], r"3\.0[01]?", r"php-3\.0[01]?"),
    "ofl": (["sil open font license", "open font license"], r"1\.[01]", r"ofl-1\.[01]"),
    "odbl": (["open database license", "open data commons open database license"], r"1\.0", r"odbl-1\.0"),
    "odc-by": (["open data commons attribution license"], r"1\.0", r"odc-by-1\.0"),
    "pddl": (["public domain dedication and license"], r"1\.0", r"pddl-1\.0"),
    "ms-pl": (["microsoft public license"], None, r"ms-pl"),
    "ms-rl": (["microsoft reciprocal license"], None, r"ms-rl"),
    "postgresql": (["postgresql license"], None, r"postgresql"),
    "openrail": (["openrail license", "responsible ai license"], None, r"(?:bigscience-)?openrail(?:-m)?"),
    "cc0": (["creative commons zero", "cc0 public domain dedication", "cc0 license"], r"1\.0", r"cc0-1\.0"),
    "cc-by-nc-nd": (["creative commons attribution-noncommercial-noderivatives", "cc by-nc-nd"], r"[1234]\.0", r"cc-by-nc-nd-[1234]\.0"),
    "cc-by-nc-sa": (["creative commons attribution-noncommercial-sharealike", "cc by-nc-sa"], r"[1234]\.0", r"cc-by-nc-sa-[1234]\.0"),
    "cc-by-nc": (["creative commons attribution-noncommercial", "cc by-nc"], r"[1234]\.0", r"cc-by-nc-[1234]\.0"),
    "cc-by-nd": (["creative commons attribution-noderivatives", "cc by-nd"], r"[1234]\.0", r"cc-by-nd-[1234]\.0"),
    "cc-by-sa": (["creative commons attribution-sharealike", "cc by-sa"], r"[1234]\.0", r"cc-by-sa-[1234]\.0"),
    "cc-by": (["creative commons attribution", "cc by"], r"[1234]\.0", r"cc-by-[1234]\.0"),
}

# label -> pattern of sentences that only that license, or only such a notice, holds, its keyword and its weight
SENTENCES = [
    ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy", "hereby granted", 1.0),
    ("isc", r"permission to use, copy, modify, and/?(?:or)? distribute this software for any purpose", "permission to use", 0.95),
    ("bsd", r"redistribution and use in source and binary forms, with or without modification", "redistribution", 0.95),
    ("apache", r"you may not use this file except in compliance with the license", "in compliance", 0.95),
    ("gpl", r"this program is free software[:;] you can redistribute it and/or modify", "free software", 0.9),
    ("zlib", r"this software is provided 'as-is', without any express or implied warranty", "as-is", 0.8),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered", 1.0),
    ("boost", r"to use, reproduce, display, distribute, execute, and transmit the software", "transmit the software", 0.95),
    ("public-domain", r"(?:released|dedicated|placed) (?:in|in)?to the public domain", "public domain", 0.8),
    ("all-rights-reserved", r"all rights reserved", "all rights reserved", 0.6),
    ("proprietary", r"(?:proprietary and confidential|unauthorized copying of this file)", "proprietary", 0.7),
    ("proprietary", r"unauthorized copying of this (?:file|document|work)", "unauthorized copying", 0.7),
]


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern
    weight: float


class Detection(NamedTuple):
    """A span of the text's UTF-8 bytes that a rule found."""

    label: str
    start: int
    end: int
    weight: float


def build_rules() -> list[Rule]:
    """All signature rules, most specific form first; the order is their priority."""
    rules = []

    def add(label: str, keyword: str, pattern: str, weight: float) -> None:
        rules.append(Rule(label, keyword, re.compile(pattern.replace(" ?", r"[\s*#/]*").replace(" ", r"[\s*#/]+").encode()), weight))

    for label, (_, _, spdx) in LICENSES.items():
        add(label, "spdx", rf"spdx-license-identifier:\s*(?:{spdx})(?![\w.-])", 1.0)
    for label, pattern, keyword, weight in SENTENCES:
        add(label, keyword, pattern, weight)
    grants = r"(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?"
    for label, (names, version, _) in LICENSES.items():
        for name in names:
            escaped = r"\b" + re.escape(name).replace(r"\ ", " ")
            if version:
                add(label, name, rf"{grants}{escaped},? (?:version |v\.? ?)?{version}\b", 0.95)
                add(label, name, rf"{escaped},? (?:version |v\.? ?)?{version}\b", 0.85)
            add(label, name, rf"{grants}{escaped}\b", 0.9)
            add(label, name, rf"{escaped}\b(?! of)", 0.7)
            add(label, name, rf"see (?:the )?{escaped}\b", 0.7)
    return rules


class Scanner:
    """Runs the rules on single texts, given as UTF-8 with A-Z already in lower case."""

    def __init__(self, rules: list[Rule] | None = None):
        self.rules = build_rules() if rules is None else rules
        by_keyword: dict[str, list[int]] = {}
        for i, rule in enumerate(self.rules):
            # The first word gates: later blanks of a name may be any white space in the text.
            by_keyword.setdefault(max(rule.keyword.split(), key=len), []).append(i)
        self._gate = ahocorasick.Automaton()
        for keyword, which in by_keyword.items():
            self._gate.add_word(keyword, which)
        self._gate.make_automaton()
        # A text without any of these substrings holds no keyword; it is cheaper to look for them first.
        self._hints = shortest_cover(list(by_keyword))

    def detect(self, text: bytes) -> list[Detection]:
        """Detections that no other detection of at least their priority contains, in text order."""
        if not any(hint in text for hint in self._hints):
            return []
        active = sorted({i for _, which in self._gate.iter(text.decode("latin-1")) for i in which})
        found = [(*match.span(), i) for i in active for match in self.rules[i].pattern.finditer(text)]
        kept, reached = [], {}
        for start, end, i in uncontained(found):
            rule = self.rules[i]
            # A longer span of lower priority replaces what it contains only if both name the same license.
            if end > reached.get(rule.label, -1):
                reached[rule.label] = end
                kept.append(Detection(rule.label, start, end, rule.weight))
        return sorted(kept, key=lambda d: (d.start, d.end))


def uncontained(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans (start, end, priority) that no span of a smaller priority number contains, longest first from each start.

    Spans pass by start.  A tree over their ends tells the best priority among those that passed and end no earlier.
    """
    ends = {end: i for i, end in enumerate(sorted({end for _, end, _ in spans}, reverse=True), 1)}
    best, out = [len(spans) and max(p for *_, p in spans) + 1] * (len(ends) + 1), []
    for start, end, priority in sorted(spans, key=lambda s: (s[0], -s[1], s[2])):
        at, least = ends[end], best[0]
        while at:
            least, at = min(least, best[at]), at & (at - 1)
        if least >= priority:
            out.append((start, end, priority))
            at = ends[end]
            while at < len(best):
                best[at], at = min(best[at], priority), at + (at & -at)
    return out


def shortest_cover(keywords: list[str]) -> list[bytes]:
    """Few short strings such that every keyword contains one of them."""
    stems = ["licen", "spdx"]
    return [s.encode() for s in stems] + [k.encode() for k in keywords if not any(s in k for s in stems)]


_BREAK = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
_INSIDE = rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]"
_LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))
_scanner: list[Scanner] = []


def _phrase_pattern(phrase: str) -> re.Pattern:
    return re.compile(rb"(?<!" + _INSIDE + rb")" + _BREAK.join(w.encode() for w in phrase.split()) + rb"(?!" + _INSIDE + rb")")


def scan_licenses(texts: DataFrame, text: str = "text", phrases: dict[str, str] | None = None) -> DataFrame:
    """Add what each text says about its license.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places
    of base phrases and the smallest and largest word position among them;
    ``base_labels`` and ``labels``: distinct, sorted, comma-joined;
    ``score``: chance that the labels hold, 0 without any; ``detections``: the
    spans found, in bytes of the text.
    """
    phrases = BASE_PHRASES if phrases is None else phrases
    types = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
             "labels": "string", "score": "double",
             "detections": "array<struct<label:string,start:long,end:long>>"}

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not _scanner:
            _scanner.append(Scanner())
        scanner = _scanner[0]
        patterns = [(_phrase_pattern(p), max(p.split(), key=len).encode(), label) for p, label in phrases.items()]
        rows = []
        for block in text_blocks(batch.column(batch.schema.get_field_index(text))):
            words = find_words(block, ALPHANUMERIC)
            whole = block.data.tobytes().translate(_LOWER)
            for i in range(len(block.offsets) - 1):
                value = whole[block.offsets[i]: block.offsets[i + 1]]
                first, last = words.bounds[i], words.bounds[i + 1]
                places, base = [], set()
                for pattern, keyword, label in patterns:
                    if keyword in value:
                        found = [m.start() for m in pattern.finditer(value)]
                        places += found
                        base.update([label] * bool(found))
                detections = scanner.detect(value)
                at = np.searchsorted(words.starts[first:last], np.array(places, np.int64) + block.offsets[i])
                chance = 1.0
                for weight in [0.9] * len(base) + [d.weight for d in detections]:
                    chance *= 1 - min(weight, 0.999)
                rows.append((int(last - first), len(places), int(at.min()) if places else None, int(at.max()) if places else None,
                             ",".join(sorted(base)), ",".join(sorted(base | {d.label for d in detections})), 1 - chance,
                             [{"label": d.label, "start": d.start, "end": d.end} for d in detections]))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
            [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))]
        return [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]

    return append_columns(texts, types, compute)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(documents).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
