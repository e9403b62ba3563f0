"""Quality rules and licence scans."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENTS, ODD, documents, prose, split_words
from tidemark.llm.licenses import HINTS, RULES, SENTENCES, scan_licenses
from tidemark.llm.quality_rules import judge_documents


def counts(text):
    words = split_words(text)
    runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    repeated = {at for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for at in range(k, k + 8)}
    lines = [x for x in (text or "").split("\n") if split_words(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_base_counts(spark):
    run = prose(5, 9)
    texts = ODD[:-1] + [prose(6, 100), f"{run} x {run} y", run * 8, f"a\n{run}\n{run}\n \n\n{run} 𝒳é # <b>", " ".join(["so"] * 40)]
    rows = documents(spark, texts)
    got = judge_documents(rows)
    want = Counter((r.doc_id, *counts(r.text)) for r in rows.collect())
    assert Counter(map(tuple, got.select(got.columns[:7]).collect())) == want


def test_unusual_texts_are_rejected(spark):
    texts = [prose(k, 200) for k in range(20)] + [" ".join(w.upper() + "!!" for w in prose(90, 200).split())]
    kept = {r.doc_id: r.kept for r in judge_documents(documents(spark, texts)).collect()}
    assert kept == {k: k < 20 for k in range(21)}


@pytest.mark.parametrize("lang", ["fi", None])
def test_unusual_texts_of_any_language_are_rejected(spark, lang):
    texts = [prose(k, 200) for k in range(20)] + [" ".join(w.upper() + "!!" for w in prose(90, 200).split())]
    rows = documents(spark, texts).withColumn("lang", F.lit(lang).cast("string"))
    assert {r.doc_id: r.kept for r in judge_documents(rows).collect()} == {k: k < 20 for k in range(21)}


def test_every_known_sentence_has_a_hint():
    notices = {"under cc by", "under creative"}
    for sentence in SENTENCES:
        named = sentence if not any(sentence.startswith(x) for x in notices) else "licensed " + sentence
        assert any(h in named for h in HINTS), sentence
    names = {x.split(",")[1].split("[")[0].split(":")[0] for x, _ in RULES}
    assert names <= set(SENTENCES.values())


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
"""


@pytest.mark.parametrize("text, licenses", [
    ("Text.\nLicensed under the Apache License, Version 2.0.\nMore", ["Apache-2.0"]),
    ("This program is distributed under the terms of the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    ("Licensed under CC BY-NC 4.0. All rights reserved.", ["CC-BY-NC-4.0", "all-rights-reserved"]),
    ("Released under the MIT License.\nReleased under the MIT License.", ["MIT"]),
    ("A driving license is needed.", []), (BSD, []), (None, []), ("", []),
])
def test_licenses(spark, text, licenses):
    assert scan_licenses(documents(spark, [text])).first().licenses == licenses


FREE = """# This {0} is free software{1} you can redistribute it and/or modify
# it under the terms of the GNU {2}General Public License as published by
# the Free Software Foundation{3} version {4} of the License{5}.
#
# This {0} is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {2}General Public License for more details.
"""
LATER = ", or\n# (at your option) any later version"
APACHE = """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
   See the License for the specific language governing permissions and
   limitations under the License.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
BSD_2 = BSD + """2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."


@pytest.mark.parametrize("text, licenses", [
    (FREE.format("program", ":", "", ", either", "3", LATER), ["GPL-3.0-or-later"]),
    (FREE.format("program", ";", "", "; either", "2", LATER), ["GPL-2.0-or-later"]),
    (FREE.format("program", ";", "", ";", "2", ""), ["GPL-2.0-only"]),
    (FREE.format("library", ";", "Lesser ", "; either", "2.1", LATER), ["LGPL-2.1-or-later"]),
    (FREE.format("program", ":", "Affero ", ", either", "3", LATER), ["AGPL-3.0-or-later"]),
    (APACHE, ["Apache-2.0"]), (MPL, ["MPL-2.0"]), (MIT, ["MIT"]), (ISC, ["ISC"]), (BSD_2, ["BSD-2-Clause"]), (BSD_3, ["BSD-3-Clause"]),
    (CC.format(""), ["CC-BY-4.0"]), (CC.format("-ShareAlike"), ["CC-BY-SA-4.0"]), (CC.format("-NonCommercial"), ["CC-BY-NC-4.0"]),
    (CC.format("-NoDerivatives"), ["CC-BY-ND-4.0"]), (CC.format("-NonCommercial-ShareAlike"), ["CC-BY-NC-SA-4.0"]),
    (CC.format("-NonCommercial-NoDerivatives"), ["CC-BY-NC-ND-4.0"]),
    ("Released under the GNU General Public License, version 2.\nReleased under the GNU General Public License, version 3.\n"
     "Released under the GNU General Public License, version 2.", ["GPL-2.0-only", "GPL-3.0-only"]),
])
def test_published_headers(spark, text, licenses):
    assert scan_licenses(documents(spark, [text])).first().licenses == licenses


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert judge_documents(empty).count() == 0 and scan_licenses(empty).count() == 0
