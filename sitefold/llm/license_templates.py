"""Find licence wording in whole texts by templates with optional and replaceable regions.

A template is a row of words. ``[these words]`` may be missing, ``{2-5}`` stands for two to five
words of any kind, everything else is mandatory and must match word for word. Each template is
compiled into a small automaton over words; a place is accepted where it reaches its end.

Words are runs of digits, letters a-z (A-Z are read as these) and any non-ASCII characters, so
punctuation and line breaks between them never matter.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitefold.llm.words import slices

_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met {0-1} redistributions of source code must retain the above copyright notice "
    "this list of conditions and the following disclaimer {0-1} redistributions in binary form must reproduce the "
    "above copyright notice this list of conditions and the following disclaimer in the documentation and or other "
    "materials provided with the distribution ")
_BSD_NAMES = (
    "{0-1} neither the name of {1-20} nor the names of {0-2} contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission ")
_BSD_DISCLAIMER = (
    "this software is provided by {3-24} and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall "
    "{1-20} be liable for any direct indirect incidental special exemplary or consequential damages including but "
    "not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
    "however caused and on any theory of liability whether in contract strict liability or tort including negligence "
    "or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage")
_GPL = ("[licensed] under the [terms of the] gnu general public license [as published by the free software foundation] "
        "[either] version {} [of the license] [or {{0-4}} later version]")

# Notices and whole licences as they stand in documents, with their usual variants. Names follow the SPDX
# list. Whole ones go to their last mandatory word: an added or missing condition makes another licence.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0 [the license]",
    "gpl-3.0": _GPL.format(3),
    "gpl-2.0": _GPL.format(2),
    "mit": "[released] [licensed] [distributed] under the [terms of the] mit license",
    # {1-1} and {2-2}: words in quotation marks, which may be typographic ones
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                "associated documentation files the {1-1} to deal in the software without restriction including "
                "without limitation the rights to use copy modify merge publish distribute [sublicense] [sub license] "
                "and or sell copies of the software and to permit persons to whom the software is furnished to do so "
                "subject to the following conditions the above copyright notice and this permission notice [including "
                "the next paragraph] shall be included in all copies or substantial portions of the software the "
                "software is provided {2-2} without warranty of any kind express or implied including but not limited "
                "to the warranties of merchantability fitness for a particular purpose and [noninfringement] [non "
                "infringement] in no event shall {1-20} be liable for any claim damages or other liability whether in "
                "an action of contract tort or otherwise arising from out of or in connection with the software or the "
                "use or other dealings in the software",
    "bsd-3-clause": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    "bsd-2-clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "cc-by-4.0": "licensed under [a] [the] [creative commons] cc by 4 0",
    "cc-by-nc-4.0": "licensed under [a] [the] [creative commons] cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under [a] [the] [creative commons] cc by sa 4 0",
    "copyright-reserved": "copyright {1-10} all rights reserved",
}

_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90
              else 32 for b in range(256))
_PARTS = re.compile(r"\[|\]|\{(\d+)-(\d+)\}|[^\s\[\]{}]+")

SCHEMA = ("{id} long, n_words long, score double, "
          "places array<struct<label: string, start: long, end: long>>")


class Automaton:
    """States 0 to ``end``. Each goes to the next one on its word (None: any word) or for free."""

    def __init__(self, template: str):
        self.word: dict[int, bytes | None] = {}
        self.free: dict[int, list[int]] = defaultdict(list)
        self.needle = b""
        state, opened = 0, []
        for part in _PARTS.finditer(template):
            if part[0] == "[":
                opened.append(state)
            elif part[0] == "]":
                self.free[opened.pop()].append(state)
            elif part[1]:
                least, most = int(part[1]), int(part[2])
                for k in range(most):
                    self.word[state + k] = None
                    if k >= least:
                        self.free[state + k].append(state + most)
                state += most
            else:
                self.word[state] = part[0].lower().encode()
                if not opened and len(self.word[state]) > len(self.needle):
                    self.needle = self.word[state]
                state += 1
        self.end = state
        first = self._reach({0})
        self.first = {self.word[s] for s in first if s in self.word}
        if opened or self.end in first or None in self.first or not self.needle:
            raise ValueError(f"a template needs closed brackets and a mandatory word, and can't "
                             f"start with a replaceable region: {template}")

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for other in self.free.get(todo.pop(), ()):
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return seen

    def match(self, words: list[bytes], start: int) -> int:
        """The end of the longest accepted run of words from ``start``, or -1."""
        states, found = self._reach({0}), -1
        for at in range(start, len(words)):
            here = words[at]
            states = self._reach({s + 1 for s in states
                                  if s in self.word and self.word[s] in (None, here)})
            if not states:
                break
            if self.end in states:
                found = at + 1
        return found


def outermost(found: list[tuple[int, str, int]], phrases: Collection[str] = ()) -> list[tuple[int, str, int]]:
    """Places (start, label, end) that lie in no longer one; those of ``phrases`` all stay and hide nothing."""
    kept, widest = [], (-1, -1)
    for start, label, end in sorted(found, key=lambda p: (p[0], -p[2])):
        if label in phrases:
            kept.append((start, label, end))
        elif end > widest[1] or (start, end) == widest:
            kept.append((start, label, end))
            widest = (start, end)
    return sorted(kept)


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = NOTICES, id_column: str = "doc_id",
                  text_column: str = "text", phrases: Collection[str] = ()) -> DataFrame:
    """Every place in ``docs`` that a template accepts and that lies in no longer one.

    Labels in ``phrases`` count wherever they occur, inside longer places as well.

    Returns per document its id, ``n_words``, ``places`` (label and word range, in order of start
    and label; ends are exclusive) and ``score``, the share of the words that lie in such places.
    A null text counts as empty and an empty one has score 0; repeated rows are each judged; an
    empty table gives an empty result. Other columns are not read.
    """
    automata = {label: Automaton(text) for label, text in templates.items()}

    def places(text: bytes) -> tuple[int, float, list[tuple[int, str, int]]]:
        folded = text.translate(_FOLD)
        words = folded.split()
        found, starts = [], {}
        for label, automaton in automata.items():
            if automaton.needle not in folded:
                continue
            for word in automaton.first:
                if word not in starts:
                    starts[word] = [i for i, w in enumerate(words) if w == word]
                for start in starts[word]:
                    if (end := automaton.match(words, start)) > 0:
                        found.append((start, label, end))
        found = outermost(found, phrases)
        covered = at = 0
        for start, _, end in found:
            covered += max(0, end - max(at, start))
            at = max(at, end)
        return len(words), covered / len(words) if words else 0.0, found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [places(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            each = [p for _, _, found in rows for p in found]
            structs = pa.StructArray.from_arrays(
                [pa.array([p[k] for p in each], kind) for k, kind in
                 ((1, pa.string()), (0, pa.int64()), (2, pa.int64()))], ["label", "start", "end"])
            ends = np.cumsum([0, *(len(found) for _, _, found in rows)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1] for r in rows], pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)],
                [id_column, "n_words", "score", "places"])

    return (docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
            .mapInArrow(scan, SCHEMA.format(id=id_column)))
