"""Licence notices in whole texts, by MinHash lookup and exact containment.

Texts and notices are lists of hashed five-word shingles. Long notices are found
through overlapping windows: a window's MinHash bands are looked up among those
of windows of the notices. A window that lies inside an unchanged notice
always collides, and one of similarity 0.8 does with a chance of 0.998; of a whole
licence text, windows at sixteen places are enough. Notices
shorter than a window are looked up by single shingles, whose MinHash is the
shingle. Each hit is verified by the exact share of the notice's shingles that
stand around it.

Related licences share most of their words. A notice therefore counts only where
the words that tell it apart stand too, and where notices of several licences
match one place, the one with the most shingles there names the licence.

The notices are a small fixed set, so their hashes are constants of the plan and
only documents with a hit are joined with them.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
WINDOW, STRIDE = 16, 8      # shingles
BANDS = 4                   # one value each
PLACES = 16                 # of a long notice where windows are looked up
SLOTS = 1 << 13             # of the table of looked-up values
STRETCH = 512               # shingles within which notices are compared


def _whole(name: str) -> str:
    return (Path(__file__).parent / "licenses" / f"{name}.txt").read_text(encoding="utf-8")


def _gnu(kind: str, version: str) -> tuple[str, str]:
    """The one-line and the standard notice of a GNU licence."""
    return (f"This work is licensed under the {{GNU {kind}}} Public License, {{version {version}}}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {kind}}} Public "
            f"License as published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later version.")


def _creative_commons(kind: str) -> str:
    return f"This work is licensed under a Creative Commons {kind} 4.0 International License."


_MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
              "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
              "permit persons to whom the Software is furnished to do so")
_MIT_WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
                 "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE [...] BE LIABLE "
                 "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
                 "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                "the following conditions are met:")
_BSD_TWO = (_BSD_OPENING + " [...] Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer. [...] Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
            "and the following disclaimer in the documentation and/or other materials provided with the distribution. [...] ")
_BSD_ADVERTISING = ("All {advertising materials} mentioning features or use of this software must display the following acknowledgement: "
                    "This product includes software developed by [...] ")
_BSD_NAMES = "may be used to {endorse or promote products} derived from this software without specific prior written permission. [...] "
_BSD_WARRANTY = ("\"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
                 "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL [...] BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
                 "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
                 "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, "
                 "STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF "
                 "ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\" AND [...] DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
                 "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL [...] BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
                 "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
                 "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")

# Notices as their publishers word them, by SPDX identifier. [...] stands for words
# that differ from copy to copy, and {} marks words without which it is another licence.
NOTICES = {
    "MIT": ("Released under the MIT License.",
            _MIT_GRANT + ", {subject to the following conditions}:",
            _MIT_GRANT + ", subject to the following conditions: The {above copyright notice} and this permission notice shall be included in "
            "all copies or substantial portions of the Software. " + _MIT_WARRANTY,
            "Licensed under the MIT License."),
    "MIT-0": (_MIT_GRANT + ". " + _MIT_WARRANTY,),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                   "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
                   _whole("Apache-2.0")),
    "GPL-2.0": (*_gnu("General", "2"),
                "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU General} Public "
                "License {version 2} as published by the Free Software Foundation.",
                _whole("GPL-2.0")),
    # The Affero licence repeats nearly all of this text under its own name.
    "GPL-3.0": (*_gnu("General", "3"), _whole("GPL-3.0").replace("GNU General Public License is", "{GNU General Public License is}")),
    "LGPL-2.0": (_gnu("Library General", "2")[1], _whole("LGPL-2.0")),
    "LGPL-2.1": (*_gnu("Lesser General", "2.1"), _whole("LGPL-2.1")),
    "LGPL-3.0": (*_gnu("Lesser General", "3"), _whole("LGPL-3.0")),
    "AGPL-3.0": (*_gnu("Affero General", "3"),
                 "The {GNU Affero} General Public License is a free, copyleft license for software and other kinds of works, specifically "
                 "designed to ensure cooperation with the community in the case of network server software."),
    "BSD": (_BSD_OPENING,),  # the opening alone does not tell which clauses follow
    "BSD-2-Clause": (_BSD_TWO + _BSD_WARRANTY, "Licensed under the BSD 2-Clause License."),
    "BSD-3-Clause": (_BSD_TWO + _BSD_NAMES + _BSD_WARRANTY, "Licensed under the BSD 3-Clause License."),
    "BSD-4-Clause": (_BSD_TWO + _BSD_ADVERTISING + _BSD_NAMES + _BSD_WARRANTY,),
    "ISC": (_ISC_GRANT + ", provided that the {above copyright notice} and this permission notice appear in all copies. " + _ISC_WARRANTY,
            "Licensed under the ISC License."),
    "0BSD": (_ISC_GRANT + ". " + _ISC_WARRANTY,),
    "Unlicense": ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                  "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
                  "commercial or non-commercial, and by any means.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", _whole("MPL-2.0")),
    "CC0-1.0": (_whole("CC0-1.0"),),
    "CC-BY-4.0": (_creative_commons("Attribution"), "Licensed under CC BY 4.0."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", _creative_commons("Attribution-ShareAlike")),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", _creative_commons("Attribution-NonCommercial")),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0.", _creative_commons("Attribution-NoDerivatives")),
    "CC-BY-NC-SA-4.0": ("Licensed under CC BY-NC-SA 4.0.", _creative_commons("Attribution-NonCommercial-ShareAlike")),
    "CC-BY-NC-ND-4.0": ("Licensed under CC BY-NC-ND 4.0.", _creative_commons("Attribution-NonCommercial-NoDerivatives")),
}


def _wording(text: str) -> tuple[list[str], list[int], list[list[int]]]:
    """The words of a notice, its shingles that span no gap, and for each mark those that hold it whole (from 0)."""
    words, gaps, marks = [], [], []
    for token in re.findall(r"\[\.\.\.\]|[{}]|[^\W_]+", text.lower()):
        if token == "[...]":
            gaps.append(len(words))
        elif token == "{":
            marks.append([len(words)])
        elif token == "}":
            marks[-1].append(len(words))
        else:
            words.append(token)
    fixed = [i for i in range(len(words) - SHINGLE_WORDS + 1) if not any(i < gap < i + SHINGLE_WORDS for gap in gaps)]
    return words, fixed, [[i for i in fixed if i <= a and b <= i + SHINGLE_WORDS] for a, b in marks]


def _with_shingles(rows: DataFrame, text_col: str) -> DataFrame:
    """Add ``_shingles``: hashes of each five consecutive words, which are runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    many = F.size("_words") - (SHINGLE_WORDS - 1)
    hashed = F.transform(F.sequence(F.lit(1), many), lambda i: F.xxhash64(F.slice("_words", i, F.lit(SHINGLE_WORDS))))
    return (rows.withColumn("_words", words)
            .withColumn("_shingles", F.when(many > 0, hashed).otherwise(F.array().cast("array<bigint>"))).drop("_words"))


def _bands(start: Column) -> Column:
    """Band hashes of the window that begins at ``start``: its least value under each permutation."""
    window = F.slice("_shingles", start, F.lit(WINDOW))
    return F.array(*[F.xxhash64(F.lit(k), F.array_min(F.transform(window, lambda s, k=k: F.xxhash64(s, F.lit(k))))) for k in range(BANDS)])


def license_notices(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, containment: float = CONTAINMENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, license, notice, containment) for every notice that a document holds.

    ``notice`` counts the wordings of a licence from 0, and ``containment`` is the
    share of the wording's shingles found together, at its best place. Null texts
    and texts under five words hold none. Repeated rows are reported once each;
    other columns are ignored.
    """
    spark = docs.sparkSession
    wordings = [(name, k, *_wording(text)) for name, texts in notices.items() for k, text in enumerate(texts)]
    groups = {tuple(words[i:i + SHINGLE_WORDS]) for _, _, words, _, _ in wordings for i in range(len(words) - SHINGLE_WORDS + 1)}
    hashed = spark.createDataFrame([(list(group),) for group in groups], "words array<string>").select("words", F.xxhash64("words").alias("hash"))
    hashes = {tuple(r.words): r.hash for r in hashed.collect()}
    notice_rows, windows, single, slack, reach = [], [], set(), [], []
    for n, (name, k, words, fixed, marks) in enumerate(wordings):
        every = [hashes[tuple(words[i:i + SHINGLE_WORDS])] for i in range(len(words) - SHINGLE_WORDS + 1)]
        size = len(every)
        slack.append(size // 8 + 2 * WINDOW)  # what may have been put in or left out, and two windows
        reach.append(size + 2 * slack[n])
        wanted = [every[i] for i in fixed]
        if wanted:
            notice_rows.append((n, name, k, size, wanted, [[every[i] for i in mark] for mark in marks]))
        if size >= WINDOW + STRIDE:  # such a notice holds a whole window wherever it begins
            # Texts are looked up at every STRIDE-th shingle, so as many neighbouring windows stand for each place.
            apart = max(size // PLACES, STRIDE)
            windows += [(n, i // WINDOW * WINDOW, every[i:i + WINDOW]) for i in range(size - WINDOW + 1) if i % apart < STRIDE]
        else:
            single.update((every[i], n, i) for i in fixed)
    seen = {key for key, _, _ in single}.union(*[window for _, _, window in windows])
    bands = spark.createDataFrame(windows, "n int, offset int, _shingles array<bigint>").select("n", "offset", F.explode(_bands(F.lit(1))).alias("key"))
    banded = {(r.key, r.n, r.offset) for r in bands.distinct().collect()}
    # A constant hash table: each slot lists the keys that fall into it, with their notice and how far before a hit its surroundings begin.
    slots = [[] for _ in range(SLOTS)]
    for key, n, offset in sorted(single | banded):
        slots[key % SLOTS].append([key, n, offset + slack[n]])
    table = F.from_json(F.lit(json.dumps(slots)), "array<array<array<bigint>>>")
    notice_rows = spark.createDataFrame(notice_rows, "n int, license string, notice int, size int, wanted array<bigint>, marks array<array<bigint>>")

    rows = _with_shingles(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text")), "_text").drop("_text")
    hit = lambda key, at: F.struct(key.alias("key"), at.cast("int").alias("at"))
    starts = F.sequence(F.lit(1), F.size("_shingles"), F.lit(STRIDE))
    short_keys = F.transform("_shingles", lambda s, i: hit(s, i + 1))
    window_keys = F.flatten(F.transform(starts, lambda at: F.transform(_bands(at), lambda b: hit(b, at))))
    # A band's value is one of the window's shingles, so only texts that share a shingle with a looked-up window can collide.
    # The constants are passed as text, thousands in one call.
    shares = F.arrays_overlap("_shingles", F.split(F.lit(",".join(map(str, sorted(seen)))), ",").cast("array<bigint>"))
    # The row number also keeps Spark from computing the keys a second time to filter by them.
    keys = rows.select("doc_id", "_shingles", F.when(shares, F.concat(short_keys, window_keys)).alias("_keys"), F.monotonically_increasing_id().alias("_row"))
    known = ", ".join(f"{key}L" for key in sorted({key for key, _, _ in single | banded}))
    hits = keys.where("_keys IS NOT NULL").withColumn("_hits", F.expr(f"filter(_keys, h -> h.key IN ({known}))"))
    # Nearly all hits of one copy agree on where its notice begins, so each place is kept once, as one number.
    begin = lambda h, e: F.greatest(h["at"] - e[2], F.lit(1))
    places = F.flatten(F.transform("_hits", lambda h: F.transform(
        F.filter(F.get(table, F.pmod(h["key"], F.lit(SLOTS)).cast("int")), lambda e: e[0] == h["key"]), lambda e: F.shiftleft(e[1], 32) + begin(h, e))))
    cut = lambda n, base: F.struct(n.alias("n"), base.alias("base"), F.slice("_shingles", base, F.get(F.array(*map(F.lit, reach)), n)).alias("around"))
    around = F.transform(F.array_distinct(places), lambda p: cut(F.shiftright(p, 32).cast("int"), p.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")))
    place = lambda k: F.col("base") + F.array_position("around", F.try_element_at("shared", F.lit(k)))
    found = (hits.where(F.size("_hits") > 0).select("doc_id", "_row", F.explode(around).alias("_place")).select("doc_id", "_row", "_place.*")
             .join(F.broadcast(notice_rows), "n")
             .withColumn("shared", F.array_intersect("around", "wanted"))
             .withColumn("containment", F.size("shared") / F.size(F.array_distinct("wanted")))
             .where((F.col("containment") >= containment) & F.forall("marks", lambda m: F.arrays_overlap(m, "shared")))
             .select("doc_id", "_row", F.struct("license", "notice", "containment", F.size("shared").alias("found"), place(1).alias("first"), place(-1).alias("last")).alias("_one")))
    # A notice is kept where the strongest one that covers most of it is of the same licence.
    # Such a one stands at its middle too, so notices are compared within stretches of the text, in each that they touch.
    stretch = lambda at: F.floor(at / STRETCH)
    near = (found.withColumn("_stretch", F.explode(F.sequence(stretch(F.col("_one.first")), stretch(F.col("_one.last")))))
            .groupBy("doc_id", "_row", "_stretch").agg(F.collect_set("_one").alias("_all")))
    covers = lambda o, c: 2 * (F.least(o["last"], c["last"]) - F.greatest(o["first"], c["first"]) + 1) > c["last"] - c["first"] + 1
    strongest = lambda c: F.array_max(F.transform(F.filter("_all", lambda o: covers(o, c)), lambda o: F.struct(o["found"].alias("found"), (o["license"] == c["license"]).alias("own"))))
    here = F.filter("_all", lambda c: stretch(F.floor((c["first"] + c["last"]) / 2)) == F.col("_stretch"))
    related = F.size(F.array_distinct(F.col("_all.license"))) > 1
    return (near.select("doc_id", "_row", F.explode(F.when(related, F.filter(here, lambda c: strongest(c)["own"])).otherwise(here)).alias("_kept"))
            .groupBy("doc_id", "_row", "_kept.license", "_kept.notice").agg(F.max("_kept.containment").alias("containment")).drop("_row"))
