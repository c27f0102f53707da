"""Operators that judge each text by itself, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sitefold.llm.license_templates import Automaton, find_licenses
from sitefold.llm.personal_data import find_personal_data
from sitefold.llm.quality_rules import fit_rules, judge_quality, text_statistics
from sitefold.llm.words import runs, slices, whole_runs, words_of

WORD = re.compile("[^\x20\x09-\x0D]+")

ODD = [None, "", " \n\t ", "one", "a b", "É ß 日本 🙂 x", "a a a a a a", "line one\nline one\n\nline one\r\nother",
       "x" * 5000, "wörd " * 4000, "The End. the end, THE END", "a\x0bb\x0cc\x1cd", "a b", "* # $ | < > % &"]


def test_equal_words_have_equal_codes_wherever_they_stand():
    words = words_of(pa.array(ODD))
    seen, texts = {}, [w for t in ODD for w in WORD.findall(t or "")]
    assert len(words.codes) == len(texts)
    assert words.counts.tolist() == [len(WORD.findall(t or "")) for t in ODD]
    for code, word in zip(words.codes.tolist(), texts, strict=True):
        assert seen.setdefault(word, code) == code
    assert len(set(seen.values())) == len(seen)


def test_runs_stay_inside_their_text():
    texts = ["a b c d", None, "b c d", "c d"]
    words = words_of(pa.array(texts))
    at = whole_runs(words, 3)
    codes = runs(words.codes, 3)[at]
    assert words.text_of[at].tolist() == [0, 0, 2]
    assert codes[1] == codes[2] != codes[0]


def test_slices_keep_all_rows_in_order():
    batch = pa.RecordBatch.from_arrays([pa.array(["aa", None, "b" * 50, "", "cc"])], ["text"])
    parts = list(slices(iter([batch]), limit=10))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()
    assert len(parts) > 2


def plain_statistics(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    triples = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(triples)
    inside = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_text_statistics(documents):
    rows = text_statistics(documents(ODD)).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_statistics(ODD[r.doc_id]), ODD[r.doc_id]


def test_rules_learned_on_one_half_hold_on_the_other():
    rng = np.random.default_rng(3)
    values = {k: rng.random(4000) for k in ("symbols", "repeats", "words")}
    bad = (values["symbols"] > 0.8) | ((values["repeats"] > 0.6) & (values["words"] < 0.3))
    half = np.arange(4000) < 2000
    rules = fit_rules({k: v[half] for k, v in values.items()}, bad[half])
    caught = np.zeros(4000, dtype=bool)
    for rule in rules:
        hit = np.ones(4000, dtype=bool)
        for t in rule:
            hit &= t.holds(values)
        caught |= hit
    assert (caught == bad)[~half].mean() > 0.97


def test_quality_without_labels_applies_the_fixed_rules(spark, documents):
    good = " ".join(f"w{i}" for i in range(60))
    docs = documents([good, "too short", "a b c " * 40, None, good])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(docs, labels).collect()} == {
        0: (False, True), 1: (True, False), 2: (True, False), 3: (True, False), 4: (False, True)}
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_quality_learns_from_labels(spark, documents):
    clean = [" ".join(f"w{i * j}" for j in range(80)) for i in range(60)]
    marked = [" ".join(f"w{i * j}$$" for j in range(80)) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(120) if i % 4], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in judge_quality(documents(clean + marked), labels).collect()}
    assert all(kept[i] == (i < 60) for i in range(1, 120))


def test_templates_take_optional_and_replaceable_words():
    automaton = Automaton("licensed under [the terms of] the {1-3} license [version {1-1}]")
    match = lambda text: automaton.match(text.encode().split(), 0)
    assert match("licensed under the terms of the big free license") == 9
    assert match("licensed under the free license version 2 now") == 7
    assert match("licensed under the license") == -1
    assert match("licensed under a free license") == -1
    for wrong in ("{0-2} license", "[license]", "a [b"):
        with pytest.raises(ValueError):
            Automaton(wrong)


def test_license_places(documents):
    texts = ["Licensed under the Apache License, Version 2.0.", "All rights reserved. ALL RIGHTS, reserved!",
             None, "", "all rights", "é all\nrights - reserved"]
    found = find_licenses(documents(texts), {"reserved": "all rights reserved",
                                             "apache": "licensed under the apache license version 2 0"})
    rows = {r.doc_id: (r.n_words, [(p.label, p.start, p.end) for p in r.places], r.score) for r in found.collect()}
    assert rows == {0: (8, [("apache", 0, 8)], 1.0), 1: (6, [("reserved", 0, 3), ("reserved", 3, 6)], 1.0),
                    2: (0, [], 0.0), 3: (0, [], 0.0), 4: (2, [], 0.0), 5: (4, [("reserved", 1, 4)], 0.75)}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
%s
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
GPL = """you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free
Software Foundation, either version %d of the License, or (at your option) any later version."""


def test_whole_licenses_get_their_own_label_only(documents):
    texts = [MIT % "", MIT % "The Software shall be used for Good, not Evil.", BSD % "", BSD % THIRD, GPL % 3, GPL % 2,
             (MIT % "").replace('"Software"', "“Software”").replace('"AS IS"', "“AS IS”"), "Licensed under the MIT license"]
    found = {r.doc_id: [p.label for p in r.places] for r in find_licenses(documents(texts)).collect()}
    assert found == {0: ["mit-text"], 1: [], 2: ["bsd-2-clause"], 3: ["bsd-3-clause"], 4: ["gpl-3.0"], 5: ["gpl-2.0"],
                     6: ["mit-text"], 7: ["mit"]}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
    return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else False,
            "card": 16 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_equals_the_plain_patterns(documents):
    # made-up addresses and numbers, some of them deliberately broken
    texts = ["mail a.b@x.example.com_c@d.org, 🙂 z@y or q@w.example..", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.255 1.2.3.4",
             "card 4111 1111 1111 1111 and 4111-1111-1111-1112 x 4111111111111111", "+1 (555) 010-9999, +12, ++49 30 1234567.",
             None, "", "@" * 50, "1" * 3000, "a." * 3000 + "@b.c", "+1" + "(" * 2000, "x@" + "a." * 3000 + "b",
             "0.0.0.0 00.00.00.256 255.255.255.255"]
    rows = find_personal_data(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, texts[r.doc_id] or "")
                if confirmed(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in PATTERNS] == want, texts[r.doc_id]


def test_accounts_and_context(documents):
    # the standard's example account number, and one with a wrong digit
    texts = ["pay to IBAN GB82 WEST 1234 5698 7654 32 today", "GB82WEST12345698765432", "GB82WEST12345698765431",
             "ssn 123-45-6789", "part no 123-45-6789"]
    found = {r.doc_id: [(s.kind, round(s.score, 1)) for s in r.spans] for r in find_personal_data(documents(texts)).collect()}
    assert found == {0: [("iban", 1.0)], 1: [("iban", 0.8)], 2: [], 3: [("ssn", 0.6)], 4: []}



def test_credentials(documents):
    # credentials made up for the test, and values that only look like some
    texts = ['token = "0123abcd4567ef89aa01bb23cc45dd67ee89ff01"', "SECRET_KEY=aB3dE5fG7hI9jK1l/+==", "0123abcd4567ef89aa01bb23cc45dd67",
             "token = aaaaaaaaaaaaaaaaaaaaaaa1", "the key https://host.example/key/abcdef0123456789abcd", "password: tr0ub4dor&3, user x",
             "Password: required to enter", "mot de passe = 'x9x8y7z6'", "key " + "x1" * 300_000, None, ""]
    rows = find_personal_data(documents(texts)).collect()
    found = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start:s.end]) for s in r.spans if s.kind in ("key", "password")]
             for r in rows}
    assert found == {0: [("key", texts[0][9:-1])], 1: [("key", texts[1][11:])], 2: [], 3: [], 4: [], 5: [("password", "tr0ub4dor&3")],
                     6: [], 7: [("password", "x9x8y7z6")], 8: [], 9: [], 10: []}
    assert find_personal_data(documents(["x"]).limit(0)).collect() == []
