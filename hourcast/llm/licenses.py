"""License scans by sentence recognition.

Sentences of a text are normalised and looked up among known license
sentences.  The identifiers found, in text order, are then matched against
ordered rules: a rule names a license and the identifiers that must follow one
another.  Earlier rules win, and a sentence serves one match only.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from hourcast.llm.tables import documents, per_task

#: Known sentences of license texts by identifier, in lower case without punctuation.
SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc_first_grant": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "apache_header": "licensed under the apache license version 2 0 the license",
    "apache_comply": "you may not use this file except in compliance with the license",
    "mpl_header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
}
#: GNU licenses: the version that a header names, and what the header calls the work and the license.
_GNU = {
    "GPL-2.0": ("2", "program", "general public license"), "GPL-3.0": ("3", "program", "general public license"),
    "LGPL-2.1": ("2 1", "library", "lesser general public license"), "LGPL-3.0": ("3", "library", "lesser general public license"),
    "AGPL-3.0": ("3", "program", "affero general public license"),
}
_GNU_RULES = []
for _name, (_version, _work, _license) in _GNU.items():
    for _kind in dict.fromkeys((_work, "program")):
        _terms = f"this {_kind} is free software you can redistribute it and or modify it under the terms of the gnu {_license}"
        _by = "as published by the free software foundation"
        for _suffix, _form, _text in (
            ("or-later", "later", f"{_terms} {_by} either version {_version} of the license or at your option any later version"),
            ("only", "only", f"{_terms} {_by} version {_version} of the license"),
            ("only", "fixed", f"{_terms} version {_version} {_by}"),
        ):
            SENTENCES[f"{_name} {_kind} {_form}"] = _text
            _GNU_RULES.append((f"{_name}-{_suffix}", (f"{_name} {_kind} {_form}",)))
#: License names as they stand in a sentence like "Released under the MIT License", normalised.
NAMES = {
    "mit license": "MIT", "isc license": "ISC", "unlicense": "Unlicense",
    "bsd 2 clause license": "BSD-2-Clause", "bsd 3 clause license": "BSD-3-Clause",
    "apache license version 2 0": "Apache-2.0", "apache license 2 0": "Apache-2.0",
    "gnu general public license version 2": "GPL-2.0", "gnu general public license version 3": "GPL-3.0",
    "gnu lesser general public license version 3": "LGPL-3.0", "gnu affero general public license version 3": "AGPL-3.0",
    "mozilla public license version 2 0": "MPL-2.0", "mozilla public license 2 0": "MPL-2.0",
    "cc0 1 0": "CC0-1.0", "cc by 4 0": "CC-BY-4.0", "cc by sa 4 0": "CC-BY-SA-4.0", "cc by nd 4 0": "CC-BY-ND-4.0",
    "cc by nc 4 0": "CC-BY-NC-4.0", "cc by nc sa 4 0": "CC-BY-NC-SA-4.0", "cc by nc nd 4 0": "CC-BY-NC-ND-4.0",
}
#: Full titles of Creative Commons licenses, which may also stand alone.
TITLES = {
    "creative commons " + " ".join({"by": "attribution", "nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}[part] for part in kind.split("-")) + " 4 0 international": f"CC-{kind.upper()}-4.0"
    for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
}
NAMES |= TITLES
#: Rules in order of precedence: the license, and identifiers that follow one another.
RULES = [
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("MIT", ("mit_grant", "mit_notice")),
    ("Apache-2.0", ("apache_header", "apache_comply")),
    ("ISC", ("isc_grant",)),
    ("ISC", ("isc_first_grant",)),
    *_GNU_RULES,
    ("MPL-2.0", ("mpl_header",)),
    ("Unlicense", ("unlicense_grant",)),
    ("Apache-2.0", ("apache_header",)),
    *((name, (f"named {name}",)) for name in sorted({*NAMES.values(), *(name for name, _ in _GNU_RULES)})),
]

_BY_TEXT = {text: name for name, text in SENTENCES.items()}
#: Beginnings of known sentences, which a semicolon or an abbreviation may cut into several parts.
_OPENINGS = {text[: space.start()] for text in _BY_TEXT for space in re.finditer(" ", text)}
_NAMED = re.compile(
    r"(?:.* )?(?:licensed|released|distributed|published|available) under (?:the |an? )?(?:terms of )?(?:the )?("
    + "|".join(sorted(NAMES, key=len, reverse=True)) + r")(?: public)?(?: license)?(?: only)?(?: see the (?:license (?:md |txt )?)+file(?: for .*)?)?"
)
#: An expression of license identifiers, such as `(MIT OR Apache-2.0) AND ISC`.
_SPDX = re.compile(r"(?i)SPDX-License-Identifier:\s*(\(*[\w.+-]+\)*(?:\s+(?:AND|OR|WITH)\s+\(*[\w.+-]+\)*)*)")
_KNOWN = {name.lower(): name for name in (*NAMES.values(), *(name for name, _ in RULES))}
_ENDORSE = re.compile(r"neither the name of .* may be used to endorse or promote products derived from this software without specific prior written permission")
#: Parts end at punctuation and at lines that hold no more than comment marks.
_BREAK = re.compile(r"(?<=[.!?;])\s+|(?<=:)\s*\n|\n[^\w\n]*\n")
#: Parts that the sentence about endorsement is sought in, as names like "Example Inc." cut it.
_ENDORSE_PARTS = 8
_BETWEEN = re.compile(r"[^a-z0-9]+")
_NUMBERED = re.compile(r"^(?:\d|[a-z]) (?=redistributions|neither)")
_CLUES = ("license", "permission", "redistribut")
#: The longest word of every known sentence and name that holds no clue.
_RARE = sorted({max(text.split(), key=len) for text in (*_BY_TEXT, *NAMES) if not any(clue in text for clue in _CLUES)})
#: Every known sentence holds one of these, so other texts need not be cut into sentences.
_TRIGGER = re.compile(r"(?ai)licen[sc]e|permission|redistribut|(?<![a-z0-9])(?:" + "|".join(_RARE) + ")(?![a-z0-9])")


def normalised(sentence: str) -> str:
    """Lower-case letters and digits, one space between them."""
    text = _BETWEEN.sub(" ", sentence.lower().replace("licence", "license")).strip()
    return _NUMBERED.sub("", text)


def spdx_ids(expression: str) -> list[str]:
    """Identifiers of the known licenses of an SPDX expression, in its order; `GPL-2.0+` means that version or later."""
    found = []
    for word in re.findall(r"[\w.+-]+", expression.lower()):
        word = word.rstrip(".")
        word = f"{word[:-1]}-or-later" if word.endswith("+") else word
        if name := _KNOWN.get(word) or _KNOWN.get(word.removesuffix("-only")):
            found.append(f"named {name}")
    return found


def sentence_id(text: str) -> str | None:
    """Identifier of a known license sentence, given normalised."""
    if text in _BY_TEXT:
        return _BY_TEXT[text]
    if found := _NAMED.fullmatch(text):
        return f"named {NAMES[found[1]]}"
    if title := TITLES.get(text.removesuffix(" license").removesuffix(" public")):
        return f"named {title}"
    return "bsd_endorse" if _ENDORSE.fullmatch(text) else None


def sentence_ids(parts: list[str]) -> list[str]:
    """Identifiers of the known license sentences that one or several adjoining parts of a text make up."""
    pairs = [(part, text) for part in parts if (text := normalised(part))]
    found, i = [], 0
    while i < len(pairs):
        if named := _SPDX.search(pairs[i][0]):
            found += spdx_ids(named[1])
            i += 1
            continue
        whole, end = pairs[i][1], i + 1
        while whole in _OPENINGS and end < len(pairs):
            whole, end = f"{whole} {pairs[end][1]}", end + 1
        if whole not in _BY_TEXT:
            whole, end = pairs[i][1], i + 1
        name = _BY_TEXT.get(whole) or sentence_id(pairs[i][1])
        if not name and whole.startswith("neither the name of "):
            for last in range(i + 2, min(i + _ENDORSE_PARTS, len(pairs)) + 1):
                if _ENDORSE.fullmatch(" ".join(text for _, text in pairs[i:last])):
                    name, end = "bsd_endorse", last
                    break
        if name:
            found.append(name)
        i = end
    return found


def match_rules(ids: list[str]) -> list[str]:
    """Licenses of the rules that the identifiers fulfil, in the order of their first sentence."""
    free, found = list(enumerate(ids)), []
    for name, wanted in RULES:
        while True:
            taken, k = [], 0
            for place in free:
                if place[1] == wanted[k]:
                    taken.append(place)
                    k += 1
                    if k == len(wanted):
                        break
            if k < len(wanted):
                break
            found.append((taken[0][0], name))
            free = [place for place in free if place not in taken]
    return list(dict.fromkeys(name for _, name in sorted(found)))


def licenses_of(text: str | None) -> list[str]:
    """Licenses that a text names or quotes, without repeats.

    The text is read twice: with every line as sentences of its own, and with
    line breaks taken as spaces, since license texts are often wrapped.
    """
    if not text or not _TRIGGER.search(text):
        return []
    lines = [part for line in text.split("\n") for part in _BREAK.split(line)]
    wrapped = [re.sub(r"\s*\n[\s*#/]*", " ", part) for part in _BREAK.split(text)]
    found = [match_rules(sentence_ids(reading)) for reading in (wrapped, lines)]
    return list(dict.fromkeys(found[0] + found[1]))


def _scan():
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array([licenses_of(t) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "licenses"])

    return work


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses that every document names or quotes: one row per row of `docs`.

    Missing and empty texts have none.  Other columns are ignored.
    """
    return documents(docs, id_col, text_col).mapInArrow(per_task(_scan), "doc_id long, licenses array<string>")
