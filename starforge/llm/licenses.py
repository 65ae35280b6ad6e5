"""Licence detection by template markup.

A template is licence wording in which `[...]` is optional and `{m-n}` stands for m to n words of any kind, such as a
holder's name. Templates are compiled to automata over words. A text is accepted where its words match the mandatory
wording exactly; the fullest match counts. Plain phrases are looked up beside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import NOT_ALPHANUMERIC, small_batches, word_hashes

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Parts of the BSD licences.
BSD_GRANT = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "[1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "[2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution "
)
BSD_ADVERTISING = (
    "[3] all advertising materials mentioning features or use of this software must display the following acknowledgement "
    "this product includes software developed by {1-20} "
)
BSD_ENDORSEMENT = (
    "[3|4] neither the name of {1-12} nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission "
)
BSD_DISCLAIMER = (
    "this software is provided by {1-8} as is and any express or implied warranties including but not limited to the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed in no event shall {1-8} be liable for any direct indirect incidental "
    "special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or "
    "profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including "
    "negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"
)

MIT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
    "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
    "the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions "
    "of the software the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
    "merchantability fitness for a particular purpose and [non infringement|noninfringement] in no event shall the authors or copyright holders be "
    "liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with "
    "the software or the use or other dealings in the software"
)
ISC = (
    "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided that the above "
    "copyright notice and this permission notice appear in all copies the software is provided as is and {1-6} disclaims all warranties with regard "
    "to this software including all implied warranties of merchantability and fitness in no event shall {1-6} be liable for any special direct "
    "indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract "
    "negligence or other tortious action arising out of or in connection with the use or performance of this software"
)
ZLIB = (
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it "
    "freely subject to the following restrictions [1] the origin of this software must not be misrepresented you must not claim that you wrote the "
    "original software if you use this software in a product an acknowledgment in the product documentation would be appreciated but is not required "
    "[2] altered source versions must be plainly marked as such and must not be misrepresented as being the original software "
    "[3] this notice may not be removed or altered from any source distribution"
)

#: Whole texts of short licences, and the notices by which files refer to a licence, by label.
TEMPLATES = (
    ("mit", MIT),
    ("mit", "[is] [released|licensed|distributed] under the [terms of the] mit license"),
    ("isc", ISC),
    ("zlib", ZLIB),
    ("bsd-2-clause", BSD_GRANT + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD_GRANT + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("bsd-4-clause", BSD_GRANT + BSD_ADVERTISING + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("apache-2", "licensed under the apache license version 2 [0] [the license]"),
    ("gpl-2", "under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 2 [of the license] [or at your option any later version]"),
    ("gpl-3", "under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 3 [of the license] [or at your option any later version]"),
    ("lgpl", "under the [terms of the] gnu lesser general public license [as published by the free software foundation]"),
    ("mpl-2", "subject to the terms of the mozilla public license v [version] 2 [0]"),
    ("cc-by-nc", "licensed under [a] [creative commons] cc by nc [4 0]"),
    ("cc-by-sa", "licensed under [a] [creative commons] cc by sa [4 0]"),
    ("all-rights-reserved", "[copyright {1-8}] all rights reserved"),
)

SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


@lru_cache
def hash_of(word: str) -> int:
    return int(word_hashes(pa.array([word]), NOT_ALPHANUMERIC)[0][0])


class Automaton:
    """States are numbers; `steps[s]` has the next states by word, `free[s]` those that any word leads to."""

    def __init__(self, template: str):
        self.steps: list[dict[int, set[int]]] = [{}]
        self.free: list[set[int]] = [set()]
        ends = self.compiled(re.findall(r"\[|\]|\||\{\d+-\d+\}|[^\s\[\]|{}]+", template), {0})
        self.accepting = ends
        self.size = max(len(part) for part in [re.sub(r"[\[\]]|\{.*?\}|\|\S+", " ", template).split()])
        self.first = {word for word in self.steps[0]}

    def new_state(self) -> int:
        self.steps.append({})
        self.free.append(set())
        return len(self.steps) - 1

    def compiled(self, parts: list[str], ends: set[int]) -> set[int]:
        """Appends the parts to what leads to `ends`, up to a closing bracket; returns where they lead."""
        start, finished = set(ends), set()
        while parts:
            part = parts.pop(0)
            if part == "[":
                ends = ends | self.compiled(parts, ends)
            elif part == "]":
                break
            elif part == "|":
                finished, ends = finished | ends, set(start)
            elif part[0] == "{":
                least, most = map(int, part[1:-1].split("-"))
                reached = set(ends) if not least else set()
                for n in range(1, most + 1):
                    state = self.new_state()
                    for end in ends:
                        self.free[end].add(state)
                    ends = {state}
                    reached |= ends if n >= least else set()
                ends = reached
            else:
                state = self.new_state()
                for end in ends:
                    self.steps[end].setdefault(hash_of(part), set()).add(state)
                ends = {state}
        return finished | ends

    def longest_match(self, words: np.ndarray) -> tuple[int, int]:
        """Words in the longest match at the start of `words`, and how many of them are the template's own; 0 if none."""
        states, best = {0: 0}, (0, 0)
        for n, word in enumerate(words.tolist(), 1):
            following: dict[int, int] = {}
            for state, own in states.items():
                for target in self.steps[state].get(word, ()):
                    following[target] = max(following.get(target, 0), own + 1)
                for target in self.free[state]:
                    following[target] = max(following.get(target, 0), own)
            if not following:
                break
            states = following
            if accepted := [own for state, own in states.items() if state in self.accepting]:
                best = n, max(accepted)
        return best


@lru_cache
def automata(templates: tuple[tuple[str, str], ...]) -> tuple[tuple[str, Automaton], ...]:
    return tuple((label, Automaton(template)) for label, template in templates)


def phrase_places(words: np.ndarray, phrase: str) -> np.ndarray:
    """Positions where the words of a phrase stand one after the other."""
    hashes = [np.uint64(hash_of(word)) for word in phrase.split()]
    at = np.flatnonzero(words[: len(words) - len(hashes) + 1] == hashes[0]) if len(words) >= len(hashes) else np.zeros(0, np.int64)
    for i, value in enumerate(hashes[1:], 1):
        at = at[words[at + i] == value]
    return at


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES, column: str = "text"
) -> DataFrame:
    """Licence phrases and template matches of each document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased, counted from 0. n_base, first_word,
    last_word and base_labels describe the places of the phrases; labels adds those of the templates. Labels are distinct,
    sorted and joined by commas. score is 1 where a phrase stands, else the largest share of a template's wording,
    optional parts included, that the text holds; 0 without a match. A null text counts as empty: no words, no labels.
    Other columns of `docs` are ignored.
    """

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = automata(templates)
        for batch in small_batches(batches):
            words, firsts = word_hashes(batch.column("text"), NOT_ALPHANUMERIC)
            n = batch.num_rows
            count, first, last, score = np.zeros(n, np.int64), np.full(n, -1), np.full(n, -1), np.zeros(n)
            base: list[set[str]] = [set() for _ in range(n)]
            more: list[set[str]] = [set() for _ in range(n)]
            for phrase, label in phrases.items():
                at = phrase_places(words, phrase)
                doc = np.searchsorted(firsts, at, "right") - 1
                inside = at + len(phrase.split()) <= firsts[doc + 1]
                for d, place in zip(doc[inside].tolist(), (at - firsts[doc])[inside].tolist()):
                    count[d] += 1
                    first[d] = place if first[d] < 0 else min(first[d], place)
                    last[d] = max(last[d], place)
                    score[d] = 1
                    base[d].add(label)
            starts = np.fromiter({word for _, automaton in compiled for word in automaton.first}, np.uint64)
            for at in np.flatnonzero(np.isin(words, starts)).tolist():
                d = int(np.searchsorted(firsts, at, "right")) - 1
                for label, automaton in compiled:
                    if int(words[at]) in automaton.first:
                        own = automaton.longest_match(words[at : min(firsts[d + 1], at + len(automaton.steps))])[1]
                        if own:
                            more[d].add(label)
                            score[d] = max(score[d], min(1.0, own / automaton.size))
            joined = [",".join(sorted(labels)) for labels in base]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(firsts)), pa.array(count),
                    pa.array(first, pa.int64(), mask=first < 0), pa.array(last, pa.int64(), mask=last < 0),
                    pa.array(joined, pa.string()), pa.array([",".join(sorted(a | b)) for a, b in zip(base, more)], pa.string()), pa.array(score),
                ],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select("doc_id", F.col(column).alias("text")).mapInArrow(scanned, SCHEMA)
