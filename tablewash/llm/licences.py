"""Licences stated in texts, recognised sentence by sentence.

Texts are cut into sentences, each normalised to its lower-case words. Known
licence sentences map to identifiers, and a licence is found where a rule's
identifiers follow one another in order, with at most ``MAX_GAP`` other
sentences between two of them (copyright lines, for example). Rules are tried
longest first, and a sentence serves one licence only.

A sentence ends at its punctuation, at a line without words, and around
copyright and SPDX lines. Comment marks at the start of lines are dropped first, so a
licence reads the same in a source file's header as in a text of its own. Known
sentences are cut by the same code as texts; one that holds a semicolon or colon
becomes several. One-line notices ("This project is licensed under ...") are
recognised by the licence's name, and ``SPDX-License-Identifier`` lines by their
expression.

A whole licence text is recognised by its title. Licence texts end with a sample of the
notice that programs under them should carry; it follows a sentence that says so, and
doesn't count as a notice of its own. Each licence is reported once per text.

Null or empty text has no sentences and no licence. Line breaks inside a
sentence don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.sources.tables import read_table

MAX_GAP = 2
#: Sentences that may lie between the invitation to copy a sample notice and the sample.
SAMPLE_GAP = 8

#: Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-title": "MIT License",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-redistribute-3": "This program is free software: you can redistribute it and/or modify it under the terms of "
                          "the GNU General Public License as published by the Free Software Foundation, either "
                          "version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                 "or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted.",
    "apache-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl1-header": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                      "neighboring rights to this software to the public domain worldwide.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
                   "the software and accompanying documentation covered by this license (the \"Software\") to use, "
                   "reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative "
                   "works of the Software, and to permit third-parties to whom the Software is furnished to do so, "
                   "all subject to the following:",
}

#: Licence (SPDX identifier) and the sentences that state it, in order.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-title"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("Apache-2.0", ["apache-header", "apache-use", "apache-copy"]),
    ("Apache-2.0", ["apache-header", "apache-use"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0-or-later", ["gpl-redistribute-3", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-redistribute-3"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Apache-2.0", ["apache-text"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("MPL-1.1", ["mpl1-header"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-dedication"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
]

#: Names by which one-line notices call a licence. Words such as "license" and "version" don't count.
NAMES = {
    "MIT": ["MIT", "Expat"],
    "Apache-2.0": ["Apache 2.0", "Apache 2", "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "ISC": ["ISC"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0", "Mozilla Public License, v. 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "EUPL-1.2": ["European Union Public License 1.2", "EUPL 1.2"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0", "CDDL 1.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "OFL-1.1": ["SIL Open Font License 1.1", "OFL 1.1"],
    "Zlib": ["zlib", "zlib/libpng"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0 Universal"],
}
_CC_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
for _terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _long = "-".join(_CC_TERMS[term] for term in _terms.split("-"))
        NAMES[f"CC-{_terms}-{_version}"] = [
            f"CC {_terms} {_version}", f"Creative Commons {_terms} {_version}", f"Creative Commons {_long} {_version}",
            f"Creative Commons {_long.replace('NonC', 'Non-C').replace('ShareA', 'Share-A')} {_version}"]

_GNU = [("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"),
        ("LGPL", "Library General Public License", "2.0"), ("LGPL", "Lesser General Public License", "2.1"),
        ("LGPL", "Lesser General Public License", "3.0"), ("AGPL", "Affero General Public License", "3.0")]
for _short, _long, _version in _GNU:
    _id, _terms = f"{_short}-{_version}", f"you can redistribute it and/or modify it under the terms of the GNU {_long}"
    _by = "as published by the Free Software Foundation"
    for _number in sorted({_version, _version.removesuffix(".0")}):
        _later = f"either version {_number} of the License, or (at your option) any later version."
        for _kind, _texts in (
                ("or-later", [f"{_terms} {_by}; {_later}", f"{_terms} {_by}, {_later}"]),
                ("only", [f"{_terms} version {_number} {_by}.", f"{_terms}, {_by}, version {_number}.",
                          f"{_terms} {_by}; version {_number} of the License.",
                          f"{_terms} {_by}, version {_number} of the License."])):
            for _text in _texts:
                _name = f"{_id}-{_kind}-{len(SENTENCES)}".lower()
                SENTENCES[_name] = _text
                RULES.append((f"{_id}-{_kind}", [_name]))
            _end = " or later" if _kind == "or-later" else ""
            NAMES.setdefault(f"{_id}-{_kind}", []).extend(
                f"{name}{_end}" for name in (f"{_short} {_number}", f"{_long} {_number}", f"{_number} of the {_long}",
                                             f"{_number} of the {_short}", f"{_long} ({_short}) {_number}"))

#: Titles of whole licence texts.
TITLES = {
    "GPL-2.0-only": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0-only": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1-only": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0-only": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0-only": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International Public License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
}
for _licence, _title in TITLES.items():
    SENTENCES[f"{_licence}-title".lower()] = _title
    RULES.append((_licence, [f"{_licence}-title".lower()]))

#: Sentences of licence texts that introduce the sample notice.
SAMPLES = {
    "sample-program": "To do so, attach the following notices to the program.",
    "sample-library": "To apply these terms, attach the following notices to the library.",
}
SENTENCES.update(SAMPLES)

_SENTENCE_END = re.compile(r"(?<!License-Identifier)[.;:!?](?=\s)|\n\s*\n|\Z")
#: What comes before a line's text: blanks and comment marks, some of which are words.
_LINE_START = re.compile(r"^[^\w\n(©]*(?:(?:dnl|REM)\b[^\w\n(©]*)?", re.MULTILINE)
_OWN_LINE = re.compile(r"^(?:copyright[ \t]*(?:\(c\)|©|[0-9])|\(c\)|©|SPDX-).*$", re.MULTILINE | re.IGNORECASE)
_WORD = re.compile(r"[a-z0-9]+")


def normalise(sentence: str) -> str:
    return " ".join(_WORD.findall(sentence.lower().replace("https:", "http:")))


def cut_sentences(text: str) -> Iterator[tuple[str, str]]:
    """The sentences of a text that have words, each as it stands and normalised."""
    text = _OWN_LINE.sub("\n\\g<0>\n\n", _LINE_START.sub("", text))
    start = 0
    for end in _SENTENCE_END.finditer(text):
        sentence = text[start:end.end()]
        start = end.end()
        if words := normalise(sentence):
            yield sentence, words


def split_sentences(text: str) -> list[str]:
    """The normalised sentences of a known text; one or two words that punctuation cuts off don't count."""
    parts = [words for _, words in cut_sentences(text)]
    return [words for words in parts if words.count(" ") > 1] or parts


def _name_sentences() -> dict[str, str]:
    """Identifiers by normalised sentence; the later parts of an entry are numbered from 2."""
    known: dict[str, str] = {}
    for name, text in SENTENCES.items():
        for number, words in enumerate(split_sentences(text), 1):
            known.setdefault(words, name if number == 1 else f"{name}-{number}")
    return known


KNOWN = _name_sentences()
#: Rules by the identifiers that texts give, longest first.
_PARTS = sorted(((licence, [KNOWN[words] for name in rule for words in split_sentences(SENTENCES[name])])
                 for licence, rule in RULES), key=lambda r: -len(r[1]))
#: A text without any of these words can't state a licence.
_HINT = re.compile(r"licen[sc]e|redistribut|permission|provided|copyright notice|copyright and related|public domain|"
                   r"(?:released|available|distributed|published)\s+under", re.IGNORECASE)

#: Sentences that hold a name of their own, by identifier.
_NAMED = {
    "bsd-names": re.compile("neither the names? of .+ nor the names of (?:its|any|other) contributors may be used to endorse or "
                            "promote products derived from this software without specific prior written permission"),
    "cc0-dedication": re.compile("to the extent possible under law .+ (?:has|have) waived all copyright and related or "
                                 "neighboring rights to .+"),
}
#: One-line notices: what is licensed, the verb, and the licence's name.
_NOTICE = re.compile(
    r"(?:(?:[a-z0-9]+ ){1,7}(?:is|are) (?:free software )?|(?:code|content|text|documentation|data|software|source) )?"
    r"(?<!not )(?:made |dual )?(?:licen[sc]ed|released|distributed|available|published) under "
    r"(?:the |an? )?(?:(?:terms|conditions|terms and conditions) of (?:the |an? )?)?(.{2,120}?)(?: (?:see|which) .*)?")
_FILLER = re.compile(r"\b(?:licen[sc]e|version|v|the|gnu|international|unported|generic)\b")


def _name_key(name: str) -> str:
    """A licence's name without the words and marks that vary."""
    name = re.sub(r"(?<=[0-9])\+", " or later", name)
    name = re.sub(r"v(?=[0-9])", " ", normalise(name))
    name = re.sub(r"\bor (?:at your option )?any later(?: version)?\b|\bor later version\b", "or later", name)
    return " ".join(re.sub(r"\bonly$", "", _FILLER.sub(" ", name)).split())


_BY_NAME = {_name_key(name): licence for licence, names in NAMES.items() for name in [licence, *names]}
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.IGNORECASE)
#: Before the identifier of a licence that a sentence states by itself.
STATED = "states:"


def stated_licences(sentence: str, words: str) -> list[str]:
    """Licences that one sentence names in a notice or an SPDX expression."""
    if found := _SPDX.match(sentence.strip()):
        names = re.findall(r"[\w.+-]+", re.sub(r"\bWITH[ \t]+[\w.+-]+", "", found[1]))
        # older identifiers of GNU licences have no ending or a plus sign
        return [re.sub(r"^([AL]?GPL-[0-9.]+)$", r"\1-only", re.sub(r"^([AL]?GPL-[0-9.]+)\+$", r"\1-or-later", name))
                for name in names if name not in ("AND", "OR")]
    if " under " in words and (found := _NOTICE.fullmatch(words)):
        # the name as written, for its plus sign
        later = " or later" if re.search(r"[0-9]\+", sentence) else ""
        licence = _BY_NAME.get(_name_key(found[1] + later))
        return [licence] if licence else []
    return []


def known_sentences(text: str) -> tuple[list[str], list[int]]:
    """Identifiers of a text's licence sentences, and each one's place among all sentences."""
    names, places = [], []
    if not _HINT.search(text):
        return names, places
    for place, (sentence, words) in enumerate(cut_sentences(text)):
        known = KNOWN.get(words) or next((name for name, form in _NAMED.items() if form.fullmatch(words)), None)
        here = [known] if known else [STATED + licence for licence in stated_licences(sentence, words)]
        names += here
        places += [place] * len(here)
    return names, places


def _follow(rule: list[str], first: int, names: list[str], places: list[int], used: set[int]) -> list[int]:
    """Where the identifiers of ``rule`` stand from ``first`` on; empty if one is missing."""
    taken = [first]
    for wanted in rule[1:]:
        following = next((i for i in range(taken[-1] + 1, len(names)) if i not in used
                          and names[i] == wanted and places[i] - places[taken[-1]] <= MAX_GAP + 1), None)
        if following is None:
            return []
        taken.append(following)
    return taken


def match_rules(names: list[str], places: list[int]) -> list[str]:
    """Licences whose rules the identifiers satisfy, each once, in order of appearance."""
    used, samples, open_until = set(), set(), -1
    for i, (name, place) in enumerate(zip(names, places, strict=True)):
        if name in SAMPLES:
            open_until = place + SAMPLE_GAP + 1
        elif place <= open_until:
            samples.add(i)
            open_until = -1
    found = [(places[i], name.removeprefix(STATED)) for i, name in enumerate(names) if name.startswith(STATED) and i not in samples]
    for licence, rule in _PARTS:
        for first, name in enumerate(names):
            if name == rule[0] and first not in used and (taken := _follow(rule, first, names, places, used)):
                used.update(taken)
                if samples.isdisjoint(taken):
                    found.append((places[first], licence))
    return list(dict.fromkeys(licence for _, licence in sorted(found)))


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, the licences it states, and its licence sentences in order."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [known_sentences(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([match_rules(*k) for k in known], pa.list_(pa.string())),
                 pa.array([k[0] for k in known], pa.list_(pa.string()))],
                [key, "licences", "licence_sentences"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scan, f"{key} {kind}, licences array<string>, licence_sentences array<string>")


def licences_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states, so that it can be used accordingly."""
    return find_licences(read_table(spark, data_dir, "documents"))
