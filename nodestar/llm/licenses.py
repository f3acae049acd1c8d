"""License notices in texts, found by phrases and by templates with markup.

A template is the wording of a notice in which ``[...]`` marks words that may be
missing and ``<n>`` marks up to n replaceable words (a name, a year, a version).
All other words are mandatory and must match exactly, up to where licenses with added
conditions differ. Templates are compiled to
automata over words; a text carries a license when an automaton accepts
somewhere in it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.llm.tables import map_columns, read
from nodestar.llm.words import words_of

# Phrases that name a license wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Mandatory wording that notices share, after the public texts of these licenses.
BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met [<1>] redistributions of source code must retain the above copyright notice this list "
    "of conditions and the following disclaimer [<1>] redistributions in binary form must reproduce the above copyright "
    "notice this list of conditions and the following disclaimer in the documentation and or other materials provided "
    "with the distribution")
BSD_NO_ENDORSEMENT = (
    "[<1>] neither the name of <12> nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission")

# Usual notices, after the same texts.
TEMPLATES = [
    ("mit", "[this] [software] [is] released under [the terms of] the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files [the software] to deal in the software without restriction "
            "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
            "copies of the software and to permit persons to whom the software is furnished to do so subject to the "
            "following conditions the above copyright notice and this permission notice [including the next paragraph] "
            "shall be included in all copies or substantial portions of the software the software is provided as is"),
    ("apache-2", "licensed under [the terms of] the apache license version 2 [0] [the license]"),
    ("gpl-3", "licensed under the [terms of the] gnu general public license [gpl] version 3 [or <4> later]"),
    ("gpl-2", "licensed under the [terms of the] gnu general public license [gpl] version 2 [or <4> later]"),
    *((label, f"under the terms of {wording} as published by the free software foundation{after}")
      for label, name, version in [
          ("gpl-2", "general", "2"), ("gpl-3", "general", "3"), ("lgpl-2", "library general", "2"),
          ("lgpl-2.1", "lesser general", "2 1"), ("lgpl-3", "lesser general", "3"), ("agpl-3", "affero general", "3")]
      for wording, after in [
          (f"the gnu {name} public license", f" [either] version {version}"),
          (f"the gnu {name} public license version {version}", ""),
          (f"version {version} of the gnu {name} public license", "")]),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee "
            "is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    *(("bsd", f"{BSD_CONDITIONS} {more}this software is provided by <12> as is") for more in ("", f"{BSD_NO_ENDORSEMENT} ")),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    *(("cc-by", f"licensed under [a] [the] creative commons attribution {version} <3> license")
      for version in ("2 0", "2 5", "3 0", "4 0")),
    *(("cc-by", f"licensed under [a] [the] cc by {version}") for version in ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "[this] [<2>] [is] licensed under [a] [the] cc by nc [<1>] [0]"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial [<1>] [0] [<1>] license"),
]


@dataclass(frozen=True)
class Automaton:
    """States 0..end over words: ``exact[s]`` is the word that leads on from s,
    ``free[s]`` tells whether any word does, ``skips[s]`` where s may jump unread."""

    label: str
    exact: tuple[bytes | None, ...]
    free: tuple[bool, ...]
    skips: tuple[tuple[int, ...], ...]
    end: int

    def closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def starts(self) -> set[bytes]:
        return {self.exact[s] for s in self.closure({0}) if s < self.end and self.exact[s]}

    def match(self, words: list[bytes], at: int) -> tuple[int, int] | None:
        """Words read and fixed words among them, for the longest accepted run from ``at``."""
        runs, found, read_words = {s: 0 for s in self.closure({0})}, None, 0
        while runs:
            if self.end in runs:
                found = read_words, runs[self.end]
            if at + read_words >= len(words):
                break
            word, following = words[at + read_words], {}
            for state, fixed in runs.items():
                if state < self.end and (self.free[state] or self.exact[state] == word):
                    for s in self.closure({state + 1}):
                        following[s] = max(following.get(s, 0), fixed + (not self.free[state]))
            runs, read_words = following, read_words + 1
        return found


def compile_template(label: str, template: str) -> Automaton:
    """Compile a template; ``[``/``]`` enclose optional words and do not nest."""
    exact: list[bytes | None] = []
    free: list[bool] = []
    jumps: list[tuple[int, int]] = []
    opened = 0
    for part in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", template):
        if part == "[":
            opened = len(exact)
        elif part == "]":
            jumps.append((opened, len(exact)))
        elif part[0] == "<":
            count, first = int(part[1:-1]), len(exact)
            exact += [None] * count
            free += [True] * count
            jumps += [(first + i, first + count) for i in range(1, count)]
        else:
            exact.append(part.encode())
            free.append(False)
    skips = [tuple(b for a, b in jumps if a == s) for s in range(len(exact) + 1)]
    return Automaton(label, tuple(exact), tuple(free), tuple(skips), len(exact))


class Scanner:
    """All automata by the words they can start with."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.by_word: dict[bytes, list[tuple[Automaton, bool]]] = {}
        for machine, base in [*((compile_template(v, k), True) for k, v in phrases.items()),
                              *((compile_template(*t), False) for t in templates)]:
            for word in machine.starts():
                self.by_word.setdefault(word, []).append((machine, base))

    def scan(self, text: bytes | None) -> tuple:
        words = words_of(text)
        places, base, labels, score = [], set(), set(), 0.0
        if not self.by_word.keys().isdisjoint(words):
            for at, word in enumerate(words):
                for machine, is_base in self.by_word.get(word, ()):
                    if hit := machine.match(words, at):
                        labels.add(machine.label)
                        score = max(score, hit[1] / hit[0])
                        if is_base:
                            places.append(at)
                            base.add(machine.label)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), score)


COLUMNS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
           "base_labels": "string", "labels": "string", "score": "double"}


def scan_licenses(docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = (),
                  phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License labels of every text.

    Words are runs of digits, letters and non-ASCII characters after lower-casing
    A-Z. ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of ``phrases``; ``labels`` adds what the templates accept. ``score`` is
    the share of fixed wording in the most literal match, 0 without one. Null and
    empty texts have no words and no labels; repeated rows are scanned alike.
    """
    scanner = Scanner(phrases, templates)

    def scan(columns: dict[str, list]) -> dict[str, list]:
        rows = [scanner.scan(x) for x in columns["__text"]]
        return {name: [r[i] for r in rows] for i, name in enumerate(COLUMNS)}

    chosen = docs.select(*keep, F.col(text_column).cast("binary").alias("__text"))
    schema = chosen.drop("__text").schema
    for name, kind in COLUMNS.items():
        schema = schema.add(name, kind)
    return map_columns(chosen, scan, schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every row of ``documents``."""
    return scan_licenses(read(spark, root, "documents"), keep=("doc_id",))
