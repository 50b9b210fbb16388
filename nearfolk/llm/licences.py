"""Recognises licences by their sentences.

Texts are cut into sentences; those with a word that licences use are normalised
and looked up among known licence sentences.  Ordered rules then read the
sequence of identifiers found in a document and name the licences it states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Only sentences with one of these are looked at.
TELLING = (
    "(?i)licen[cs]e|copyright|permission|warrant|redistribut|liab|public domain|all rights reserved|endorse|spdx"
    r"|\b[al]?gpl|\bmpl|\bcc.?(?:by|zero|0)|creative commons|under (?:the )?(?:apache|mit\b)"
)
#: What announces a licence; ``and`` and ``or`` do so right after another one only.
GIVEN = r"\b(?:(?:licensed|released|available|distributed) under|and|or) (?:the terms of )?(?:either )?(?:the |a )?"
UNDER = r"\b(?:under|subject to|and|or) (?:the terms (?:and conditions )?of )?(?:either )?(?:version (?P<version_>\d+(?:\.\d+)*) of )?(?:the )?"
#: Known sentences, or parts of them, in normal form; ``<version>`` and ``<name>`` stand for what a licence or author
#: fills in.  A version can stand in several places, told apart by underscores.
NUMBER = r"(?P<version>\d+(?:\.\d+)*)"
VERSION = rf"(?: ?(?:version |v ?)?{NUMBER})?"
PUBLISHED = (
    r"(?: as published by the free software foundation(?: inc)?)?"
    r"(?: (?:version |v ?)(?P<version__>\d+(?:\.\d+)*)(?: of the license)?)?"
)
SENTENCES = {
    "spdx": r"^spdx license identifier (?P<name>[a-z0-9.+ -]+)$",
    "cc": rf"{GIVEN}(?:cc|creative commons) ?(?P<name>by(?: nc)?(?: sa| nd)?|zero|0)\b{VERSION}",
    "apache": rf"{GIVEN}apache (?:license{VERSION}|(?:version |v ?)?(?P<version_>\d+(?:\.\d+)*)(?: license)?)",
    "mit": rf"{GIVEN}mit(?: license\b|(?= and\b| or\b|$))",
    "bsd": rf"{GIVEN}(?:(?P<name>2|3) clause )?bsd license\b",
    "mpl": rf"{UNDER}(?:mozilla public license|mpl){VERSION}",
    "lgpl": rf"{UNDER}(?:gnu (?:lesser|library) (?:general public license|gpl)|(?:gnu )?lgpl)(?: lgpl)?{VERSION}{PUBLISHED}",
    "agpl": rf"{UNDER}(?:gnu affero (?:general public license|gpl)|(?:gnu )?agpl)(?: agpl)?{VERSION}{PUBLISHED}",
    "gpl": rf"{UNDER}(?:gnu general public license|(?:gnu )?gpl)(?: gpl)?{VERSION}{PUBLISHED}",
    "or_later": rf"(?:\beither version {NUMBER} (?:of the license )?or )?\bat your option any later version\b|\bor (?:at your option )?(?:any )?later\b(?: version)?(?: the [al]?gpl\b)?|\+",
    "permission": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "notice": r"\bthe above copyright notice and this permission notice shall be included in all copies\b",
    "as_is": r"^(?:the|this) software is provided (?:by .* )?as is\b",
    "redistribution": r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    "retain": r"\bredistributions of source code must retain the above copyright notice\b",
    "reproduce": r"\bredistributions in binary form must reproduce the above copyright notice\b",
    "endorse": r"^neither the name .* may be used to endorse or promote products\b",
    "isc": r"\bpermission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted\b",
    "unlicense": r"\bthis is free and unencumbered software released into the public domain\b",
    "rights": r"\ball rights reserved$",
    "copyright": r"\bcopyright (?:c )?(?:\d{4}|by )",
}
#: A rule names a licence where its sentences follow one another, others between them allowed; longer rules come first.
RULES = [
    ("BSD-3-Clause", ("redistribution", "retain", "reproduce", "endorse")),
    ("MIT", ("permission", "notice", "as_is")),
    ("BSD-2-Clause", ("redistribution", "retain", "reproduce")),
    ("GPL-{version}-or-later", ("gpl", "or_later")),
    ("LGPL-{version}-or-later", ("lgpl", "or_later")),
    ("AGPL-{version}-or-later", ("agpl", "or_later")),
    ("{name}", ("spdx",)),
    ("CC-{name}-{version}", ("cc",)),
    ("Apache-{version}", ("apache",)),
    ("MIT", ("mit",)),
    ("MIT", ("permission",)),
    ("BSD-{name}-Clause", ("bsd",)),
    ("MPL-{version}", ("mpl",)),
    ("LGPL-{version}", ("lgpl",)),
    ("AGPL-{version}", ("agpl",)),
    ("GPL-{version}", ("gpl",)),
    ("ISC", ("isc",)),
    ("Unlicense", ("unlicense",)),
    ("all rights reserved", ("rights",)),
]
#: Sentences that may stand between those of one rule.
BETWEEN = 3
KNOWN = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
#: Neither the dot of "v. 2" nor a semicolon before the version ends a sentence, comment signs between them or not.
SENTENCE = re.compile(
    r"(?:[^.!?;\n]|[.!?;](?!\s|$)|\n(?![ \t]*\n)"
    r"|(?i:(?<=\bv)\.(?=[\s#*/]+\d)|;(?=[\s#*/]+(?:either[\s#*/]+)?version[\s#*/]+\d)))+"
)
FOUND = "doc_id long, licences array<struct<licence: string, start: int, end: int>>, sentences array<string>"


def normalise(sentence: str) -> str:
    """Lower case, without punctuation, comment signs and repeated space; dots stay in numbers."""
    kept = re.sub(r"\.(?!\d)|(?<!\d)\.|[^\w.+]|_", " ", sentence.lower().replace("licence", "license"))
    return " ".join(kept.split())


def known_sentences(text: str) -> Iterator[tuple[str, dict, int, int]]:
    """Identifier of each known licence sentence or part of one, what it fills in, and the sentence's place in ``text``."""
    for found in SENTENCE.finditer(text):
        if not re.search(TELLING, found[0]):
            continue
        sentence = normalise(found[0])
        matches = [(match.start(), at, name, match) for at, (name, pattern) in enumerate(KNOWN.items()) for match in pattern.finditer(sentence)]
        end = -2
        for start, _, name, match in sorted(matches, key=lambda one: one[:2]):
            joined = match[0].startswith(("and ", "or ", "+"))
            if start >= end and (not joined or start <= end + 1):
                yield name, {key.rstrip("_"): value for key, value in match.groupdict().items() if value}, *found.span()
                end = match.end()


def name_licence(template: str, filled: dict) -> str:
    """The licence's name; parts that the text leaves open are left out."""
    parts = [part.strip("{}") if part[0] != "{" else filled.get(part.strip("{}")) for part in template.split("-")]
    return "-".join(part.upper().replace(" ", "-") if part in filled.values() else part for part in parts if part)


def match_rules(sentences: list[tuple[str, dict, int, int]]) -> list[tuple[str, int, int]]:
    """Licences ``(name, start, end)`` stated by a sequence of known sentences; each sentence counts for one."""
    free, licences = [True] * len(sentences), []
    for first in range(len(sentences)):
        for template, rule in RULES if free[first] else []:
            used: list[int] = []
            for at in range(first, len(sentences)):
                # "Or later" speaks of the licence right before it.
                if len(used) == len(rule) or used and at - used[-1] > (1 if rule[len(used)] == "or_later" else BETWEEN + 1):
                    break
                if free[at] and sentences[at][0] == rule[len(used)]:
                    used.append(at)
                elif not used:
                    break
            if len(used) == len(rule):
                filled = {key: value for at in reversed(used) for key, value in sentences[at][1].items() if value}
                licences.append((name_licence(template, filled), sentences[first][2], sentences[used[-1]][3]))
                for at in used:
                    free[at] = False
                break
    return licences


def scan_licences(documents: DataFrame) -> DataFrame:
    """A row for each document with known licence sentences.

    ``sentences`` lists their identifiers in order, ``licences`` what they
    amount to, placed by characters; it is empty where no rule applies.
    Repeated rows are reported each; null and empty texts never.
    """
    licence = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch["text"], TELLING), False))
            names, licences, sentences = [], [], []
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if found := list(known_sentences(text)):
                    names.append(name)
                    licences.append([dict(zip(("licence", "start", "end"), one)) for one in match_rules(found)])
                    sentences.append([one[0] for one in found])
            arrays = [pa.array(names, pa.int64()), pa.array(licences, licence), pa.array(sentences, pa.list_(pa.string()))]
            yield pa.record_batch(arrays, ["doc_id", "licences", "sentences"])

    return documents.select("doc_id", "text").mapInArrow(scan, FOUND)
