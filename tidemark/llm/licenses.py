"""Licence scans: known sentences get identifiers, and ordered rules read licences from their sequence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table

# Sentences of common licences and of notices that name one, cut where SENTENCE_END
# cuts texts and normalised: lower case, words and numbers only, version numbers as
# "#", and a lead such as "this work is licensed under the" as "under".
SENTENCES = {
    "under mit license": "mit-name",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "under isc license": "isc-name",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "under bsd license": "bsd-name",
    "under bsd # clause license": "bsd-name",
    "under apache license version #": "apache-name",
    "under apache license #": "apache-name",
    "you may not use this file except in compliance with the license": "apache-comply",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-warranty",
    "under gnu general public license version #": "gpl-name",
    "under gnu general public license v#": "gpl-name",
    "under gnu lesser general public license version #": "lgpl-name",
    "under gnu affero general public license version #": "agpl-name",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl-terms",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version # of the license or at your option any later version": "gpl-later",
    "you can redistribute it and or modify it under the terms of the gnu general public license version # as published by the free software foundation": "gpl-name",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl-terms",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version # of the license or at your option any later version": "lgpl-later",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license version # as published by the free software foundation": "lgpl-name",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation": "agpl-terms",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version # of the license or at your option any later version": "agpl-later",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license version # as published by the free software foundation": "agpl-name",
    "either version # of the license or at your option any later version": "or-later",
    "version # of the license": "this-version",
    "this program is distributed in the hope that it will be useful but without any warranty": "gpl-warranty",
    "this library is distributed in the hope that it will be useful but without any warranty": "gpl-warranty",
    "without even the implied warranty of merchantability or fitness for a particular purpose": "gpl-fitness",
    "this source code form is subject to the terms of the mozilla public license v #": "mpl-name",
    "under mozilla public license version #": "mpl-name",
    "under cc by #": "cc-by",
    "under cc by sa #": "cc-by-sa",
    "under cc by nc #": "cc-by-nc",
    "under cc by nd #": "cc-by-nd",
    "under cc by nc sa #": "cc-by-nc-sa",
    "under cc by nc nd #": "cc-by-nc-nd",
    "under creative commons attribution # international license": "cc-by",
    "under creative commons attribution sharealike # international license": "cc-by-sa",
    "under creative commons attribution noncommercial # international license": "cc-by-nc",
    "under creative commons attribution noderivatives # international license": "cc-by-nd",
    "under creative commons attribution noncommercial sharealike # international license": "cc-by-nc-sa",
    "under creative commons attribution noncommercial noderivatives # international license": "cc-by-nc-nd",
    "all rights reserved": "reserved",
}

# Rules in order: a sequence of sentences, as a pattern over identifiers in commas,
# and the licence it shows. A sentence that one rule used is gone for later rules.
# "{version}" is the version that the sentences name; each version found counts.
RULES = [
    (",mit-grant[^,]*(,mit-notice[^,]*)?(,mit-warranty[^,]*)?(?=,)", "MIT"),
    (",isc-grant[^,]*(?=,)", "ISC"),
    (",bsd-grant[^,]*,bsd-source[^,]*,bsd-binary[^,]*,bsd-endorse[^,]*(?=,)", "BSD-3-Clause"),
    (",bsd-grant[^,]*,bsd-source[^,]*,bsd-binary[^,]*(?=,)", "BSD-2-Clause"),
    (",apache-name:([^,]*)(,apache-comply[^,]*)?(,apache-warranty[^,]*)?(?=,)", "Apache-{version}"),
    (",gpl-later:([^,]*)(,gpl-warranty[^,]*)?(,gpl-fitness[^,]*)?(?=,)", "GPL-{version}-or-later"),
    (",gpl-terms[^,]*,or-later:([^,]*)(,gpl-warranty[^,]*)?(,gpl-fitness[^,]*)?(?=,)", "GPL-{version}-or-later"),
    (",gpl-terms[^,]*,this-version:([^,]*)(,gpl-warranty[^,]*)?(,gpl-fitness[^,]*)?(?=,)", "GPL-{version}-only"),
    (",lgpl-later:([^,]*)(,gpl-warranty[^,]*)?(,gpl-fitness[^,]*)?(?=,)", "LGPL-{version}-or-later"),
    (",lgpl-terms[^,]*,or-later:([^,]*)(,gpl-warranty[^,]*)?(,gpl-fitness[^,]*)?(?=,)", "LGPL-{version}-or-later"),
    (",lgpl-terms[^,]*,this-version:([^,]*)(,gpl-warranty[^,]*)?(,gpl-fitness[^,]*)?(?=,)", "LGPL-{version}-only"),
    (",agpl-later:([^,]*)(,gpl-warranty[^,]*)?(,gpl-fitness[^,]*)?(?=,)", "AGPL-{version}-or-later"),
    (",agpl-terms[^,]*,or-later:([^,]*)(,gpl-warranty[^,]*)?(,gpl-fitness[^,]*)?(?=,)", "AGPL-{version}-or-later"),
    (",agpl-terms[^,]*,this-version:([^,]*)(,gpl-warranty[^,]*)?(,gpl-fitness[^,]*)?(?=,)", "AGPL-{version}-only"),
    (",gpl-name:([^,]*)(?=,)", "GPL-{version}-only"),
    (",lgpl-name:([^,]*)(?=,)", "LGPL-{version}-only"),
    (",agpl-name:([^,]*)(?=,)", "AGPL-{version}-only"),
    (",mpl-name:([^,]*)(?=,)", "MPL-{version}"),
    (",cc-by-nc-sa:([^,]*)(?=,)", "CC-BY-NC-SA-{version}"),
    (",cc-by-nc-nd:([^,]*)(?=,)", "CC-BY-NC-ND-{version}"),
    (",cc-by-nc:([^,]*)(?=,)", "CC-BY-NC-{version}"),
    (",cc-by-sa:([^,]*)(?=,)", "CC-BY-SA-{version}"),
    (",cc-by-nd:([^,]*)(?=,)", "CC-BY-ND-{version}"),
    (",cc-by:([^,]*)(?=,)", "CC-BY-{version}"),
    (",mit-name[^,]*(?=,)", "MIT"),
    (",isc-name[^,]*(?=,)", "ISC"),
    (",bsd-name[^,]*(?=,)", "BSD"),
    (",reserved[^,]*(?=,)", "all-rights-reserved"),
]

# Every known sentence holds one of these, so texts without them need no look-up.
HINTS = ["licen", "permi", "warrant", "redistribut", "copyright", "rights reserved", "cc by", "creative commons", "public license"]

SENTENCE_END = r"(?<=[.:;])(?<!\bv\.)\s+|\n[^\S\n]*\n"
NUMBER = r"\d+(?:\.\d+)*"
LEAD = (r"^(?:(?:this|the) [a-z]+ (?:[a-z]+ )?is |this is )?(?:re)?(?:licensed|released|distributed|available|published)"
        r" under (?:the |a )?(?:terms of )?(?:the )?")
TAIL = "(?<=#) the license$"  # as in: Version 2.0 (the "License")


def hinted(text: Column) -> Column:
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(h)) for h in HINTS])


def identify(sentence: Column) -> Column:
    """The sentence's identifier with the version it names, or null."""
    words = F.trim(F.regexp_replace(F.regexp_replace(F.translate(sentence, "#", " "), NUMBER, "#"), "[^a-z#]+", " "))
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    version = F.regexp_extract(sentence, NUMBER, 0)
    version = F.when(version.rlike(r"^\d+$"), F.concat(version, F.lit(".0"))).otherwise(version)
    return F.concat(known[F.regexp_replace(F.regexp_replace(words, LEAD, "under "), TAIL, "")],
                    F.when(version == "", "").otherwise(F.concat(F.lit(":"), version)))


def read_rules(sequence: Column) -> Column:
    """The licences that the ordered rules find in a sequence of identifiers."""
    rules = F.array(*[F.struct(F.lit(p).alias("pattern"), F.lit(name).alias("name")) for p, name in RULES])

    def step(state: Column, rule: Column) -> Column:
        matches = F.regexp_extract_all(state["rest"], rule["pattern"], F.lit(0))
        named = F.transform(matches, lambda m: F.replace(rule["name"], F.lit("{version}"), F.regexp_extract(m, ":([^,]*)", 1)))
        found = F.array_union(state["found"], named)
        return F.when(F.regexp_like(state["rest"], rule["pattern"]), F.struct(
            F.regexp_replace(state["rest"], rule["pattern"], F.lit("")).alias("rest"), found.alias("found"))).otherwise(state)

    start = F.struct(F.concat(F.lit(","), F.array_join(sequence, ","), F.lit(",")).alias("rest"),
                     F.array().cast("array<string>").alias("found"))
    return F.aggregate(rules, start, step, lambda state: state["found"])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, the licences it names or holds, and its licence sentences in text order.

    Sentences end at a full stop, colon or semicolon before white space, or at an
    empty line; where such a sentence isn't known, its lines are looked up one by
    one. Each identifier carries the version that the sentence names, as in
    "gpl-name:3.0".

    Odd input: a null or blank text has no sentences. Repeated rows and rows
    without doc_id are scanned like others. Other columns are ignored.
    """
    pieces = F.filter(F.split("lower", SENTENCE_END), hinted)
    looked_up = F.transform("pieces", lambda s: F.coalesce(
        F.when(identify(s).isNotNull(), F.array(identify(s))), F.transform(F.split(s, "\n"), identify)))
    return (documents.select("doc_id", F.lower("text").alias("lower"))
            .withColumn("pieces", F.when(hinted(F.col("lower")), pieces))
            .withColumn("sentences", F.coalesce(F.array_compact(F.flatten(looked_up)), F.array().cast("array<string>")))
            .select("doc_id", F.when(F.size("sentences") > 0, read_rules(F.col("sentences")))
                    .otherwise(F.array().cast("array<string>")).alias("licenses"), "sentences"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence sentences of every row of the documents table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
