"""Find the licence of every file in a source tree.

An SPDX tag names a file's licence itself. Otherwise short lines, and passages across line
breaks, are compared with licence notices, titles and the sentences that tell full licence texts
apart, by the cosine of sparse TF-IDF vectors. A file whose best passage is similar enough has
that licence; other files take the licence of the nearest directory above them that has a
licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import land

SIMILARITY = 0.8
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
TERM = r"[a-z0-9][a-z0-9.]*[a-z0-9]|[a-z0-9]"

SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
SPDX_TAG = rf"(?i)SPDX-License-Identifier:\s*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"

# Notices and distinctive sentences of licence texts, under the licence's SPDX identifier. They
# count anywhere in a text.
NOTICES = [
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Licensed under the ISC License."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("proprietary", "All rights reserved."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    # The third clause stands between these two sentences where there is one.
    ("BSD-2-Clause", "other materials provided with the distribution. This software is provided by the copyright"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "CC0 1.0 Universal"),
]
NOTICES += [(name, f"{verb} under the {title} License") for verb in ("licensed", "distributed", "released", "available")
            for name, title in (("MIT", "MIT"), ("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"),
                                ("BSD-3-Clause", "BSD 3-Clause"))]
GNU = [("AGPL", "GNU Affero General Public License", ("3",)), ("GPL", "GNU General Public License", ("2", "3")),
       ("LGPL", "GNU Lesser General Public License", ("2.1", "3"))]
for _short, _title, _versions in GNU:
    for _version in _versions:
        _name = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        NOTICES += [(_name, f"{_title} version {_version}"), (_name, f"{_title} v{_version}"),
                    (_name, f"{_title} as published by the Free Software Foundation, either version {_version}"),
                    (_name, f"{_title} as published by the Free Software Foundation, version {_version}")]
for _short, _title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                       ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    NOTICES += [(f"CC-{_short}-4.0", f"{_title} 4.0 International"), (f"CC-{_short}-4.0", f"licensed under CC {_short} 4.0")]

# Titles are too short to count within a sentence: they must fill a line.
TITLES = [("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("MIT", "Released under MIT"),
          ("MIT", "Licensed under MIT"), ("ISC", "ISC License"), ("Apache-2.0", "Apache 2.0"),
          ("Apache-2.0", "Apache License 2.0"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"),
          ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
          *[(f"CC-{x}-4.0", f"CC {x} 4.0") for x in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")],
          ("AGPL-1.0-or-later", GNU[0][1]), ("GPL-1.0-or-later", GNU[1][1]), ("LGPL-2.0-or-later", GNU[2][1])]
TEMPLATES = NOTICES + TITLES
#: Words that most texts have; like words of up to three letters, they mark a notice only where others do not suffice.
COMMON = {"with", "without", "this", "name", "names", "free", "into", "either", "other", "work", "version"}
#: Licences that count only where no other is found; the last one least.
WEAK = ("AGPL-1.0-or-later", "GPL-1.0-or-later", "LGPL-2.0-or-later", "proprietary")


def _terms(text: str):
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"), 1)


def notice_vectors() -> tuple[dict[str, float], list[tuple[str, dict[str, float]]]]:
    """Each term's rarity over all notices, and each notice as licence and unit TF-IDF vector."""
    counts = [(name, Counter(re.findall(TERM, notice.lower()))) for name, notice in TEMPLATES]
    spread = Counter(term for _, terms in counts for term in terms)
    idf = {term: math.log(len(counts) / n) + 1 for term, n in spread.items()}
    vectors = []
    for name, terms in counts:
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in terms.items()))
        vectors.append((name, {t: n * idf[t] / norm for t, n in terms.items()}))
    return idf, vectors


def marks(vector: dict[str, float], similarity: float) -> list[str]:
    """Terms of which every text has one whose cosine with ``vector`` reaches ``similarity``.

    Without them, a text shares only the other terms, and its cosine is at most their norm.
    """
    left, found = 1.0, []
    for term in sorted(vector, key=lambda t: (len(t) < 4 or t in COMMON, -vector[t], -len(t), t)):
        if left < similarity ** 2 - 1e-9:
            break
        found.append(term)
        left -= vector[term] ** 2
    return found


def declared(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Columns id, license, similarity: files with an SPDX tag or a passage like a licence notice.

    Lines of up to twice the longest notice are compared whole, and every notice with all
    passages of its own length. Terms that no notice has weigh as much as the rarest ones, so
    other words in a passage lower its cosine. Of several notices in a file the most similar
    counts, then the shorter, then by name; titles without a version and reserved rights give
    way to any other.
    """
    idf, vectors = notice_vectors()
    rarest = max(idf.values())
    weight_of = F.create_map(*[F.lit(x) for pair in idf.items() for x in pair])
    sizes = [len(re.findall(TERM, notice.lower())) for _, notice in TEMPLATES]
    longest = max(sizes)
    rows = [(mark, i < len(NOTICES), name, WEAK.index(name) * -1 - 1 if name in WEAK else 0, sizes[i], vector)
            for i, (name, vector) in enumerate(vectors) for mark in marks(vector, similarity)]
    notices = F.broadcast(files.sparkSession.createDataFrame(
        rows, "mark string, anywhere boolean, license string, rank int, size int, vector map<string, double>"))

    def having(words: set[str]) -> str:
        return f"(?<![a-z0-9])(?:{'|'.join(map(re.escape, sorted(words)))})(?![a-z0-9])"

    found = ["id", "license", "rank", "size", "vector"]
    texts = files.select("id", F.lower("text").alias("text"))
    any_mark = having({r[0] for r in rows})
    lines = texts.where(F.col("text").rlike(any_mark)).select("id", F.explode(F.split("text", r"\R")).alias("line"))
    lines = lines.where(F.col("line").rlike(any_mark)).select("id", _terms("line").alias("terms"))
    lines = lines.where(F.size("terms") <= 2 * longest).select(
        "id", "terms", F.explode(F.array_distinct("terms")).alias("mark")).join(notices, "mark").select(*found, "terms")

    # Each place of a mark, with as many terms around it as the longest notice can take.
    inner = sorted({r[0] for r in rows if r[1]})
    words = texts.where(F.col("text").rlike(having(set(inner)))).select("id", _terms("text").alias("terms"))
    places = F.filter(F.transform("terms", lambda t, i: F.when(t.isin(inner), i + 1)), lambda i: i.isNotNull())
    around = F.transform(places, lambda i: F.struct(
        F.element_at("terms", i).alias("mark"), F.least(i, F.lit(longest)).alias("at"),
        F.slice("terms", F.greatest(i - longest + 1, F.lit(1)), F.lit(2 * longest)).alias("near")))
    around = words.select("id", F.explode(around).alias("p")).select("id", "p.*").join(notices.where("anywhere"), "mark")
    # No passage comes nearer to a notice than the norm of the notice's terms around the place.
    shared = F.aggregate(F.map_values(F.map_filter("vector", lambda t, w: F.array_contains("near", t))), F.lit(0.0),
                         lambda x, w: x + w * w)
    around = around.where(shared >= similarity ** 2 - 1e-9)
    starts = F.sequence(F.greatest(F.col("at") - F.col("size") + 1, F.lit(1)), F.col("at"))
    passages = around.select(*found, F.explode(F.transform(
        starts, lambda i: F.slice("near", i, F.col("size")))).alias("terms"))

    counted = lines.unionByName(passages).select("*", F.array_distinct("terms").alias("distinct"))
    counted = counted.select(*found, F.transform("distinct", lambda t: F.struct(
        t.alias("term"), (F.size(F.filter("terms", lambda u: u == t))
                          * F.coalesce(F.try_element_at(weight_of, t), F.lit(rarest))).alias("weight"))).alias("terms"))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    norm = F.sqrt(total(F.transform("terms", lambda t: t["weight"] * t["weight"])))
    cosine = total(F.transform("terms", lambda t: t["weight"] * F.coalesce(
        F.try_element_at("vector", t["term"]), F.lit(0.0)))) / norm
    alike = counted.select("id", "license", "rank", "size", F.round(cosine, 9).alias("similarity")).where(
        F.col("similarity") >= similarity)
    tagged = files.select("id", F.regexp_extract("text", SPDX_TAG, 1).alias("license")).where("license <> ''").select(
        "id", "license", F.lit(1).alias("rank"), F.lit(1).alias("size"), F.lit(1.0).alias("similarity"))
    order = F.struct("rank", "similarity", -F.col("size"), "license")
    return alike.unionByName(tagged).groupBy("id").agg(F.max_by("license", order).alias("license"),
                                                       F.max_by("similarity", order).alias("similarity"))


def scan(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text",
         similarity: float = SIMILARITY) -> DataFrame:
    """Columns: the id, license, similarity, and inherited_from, one row per file.

    A file's own notice counts first; inherited_from is null then. Other files take the licence
    of the nearest directory at or above their own that holds a licence file with a notice; of
    several such files in a directory the first by path counts. Where neither exists, and for
    null paths or texts without one, license is null.
    """
    files = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    own = land(declared(files, similarity), "licenses")  # read twice below
    placed = files.select("id", "path", F.regexp_replace("path", "/?[^/]*$", "").alias("directory"),
                          F.regexp_extract("path", "[^/]*$", 0).alias("name"))
    marked = placed.join(own, "id", "left")
    holders = marked.where(F.col("name").rlike(LICENSE_FILE) & F.col("license").isNotNull()).groupBy(
        "directory").agg(F.min_by("license", "path").alias("given"))
    # Directories are few against files: their ancestors are joined once for each directory.
    steps = F.split("directory", "/")
    above = placed.select("directory").where("directory IS NOT NULL").distinct().select(
        "directory", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
    above = above.withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/"))
    nearest = above.join(holders.withColumnRenamed("directory", "above"), "above").groupBy("directory").agg(
        F.max_by(F.struct("given", "above"), "depth").alias("from"))
    found = marked.join(nearest, "directory", "left")
    return found.select(F.col("id").alias(id_col), F.coalesce("license", "from.given").alias("license"),
                        "similarity", F.when(F.col("license").isNull(), F.col("from.above")).alias("inherited_from"))
