"""Find the licence of each file from its own notice or from the nearest licence file above it.

A file that declares an SPDX licence expression has that licence. Otherwise its notice is compared
with the full texts of licences, with the standard headers and with short wordings. The notice is
the whole text of a licence file; in another file it is the comment at its head, the paragraphs or
the lines that speak of a licence or copyright, whichever comes closest. Notices and templates
become sparse TF-IDF vectors; a notice has the licence of the template with the greatest cosine. A
file without a licence of its own inherits that of the licence file in its own folder, or else in
the nearest folder above.

Counts enter by their square root: with plain counts, the most common words make any two long legal
texts alike.

Everything is DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import settled

#: Full texts, each in a file named after the licence's identifier.
FULL_TEXTS = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}

AFFERO = """If you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer
network an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge."""
NONCOMMERCIAL = """NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation.
The exchange of the Licensed Material by digital file-sharing or similar means is NonCommercial provided there is no payment of monetary compensation.
Reproduce and Share the Licensed Material for NonCommercial purposes only. Produce, reproduce, and Share Adapted Material for NonCommercial purposes only."""
NO_DERIVATIVES = "Produce and reproduce, but not Share, Adapted Material. You do not have permission under this Public License to Share Adapted Material."


def sister(name: str, old: str, new: str, clause: str = "") -> str:
    """The text of a licence that differs from another one by its name and a clause."""
    return re.sub(re.escape(old).replace(r"\ ", r"\s+"), new, FULL_TEXTS[name], flags=re.IGNORECASE) + "\n" + clause


def gnu_header(name: str, version: str, thing: str = "program", later: bool = True) -> str:
    """The header that the GNU licences ask for at the start of each source file."""
    which = f"either version {version} of the License, or (at your option) any later version" if later else f"version {version} of the License"
    return (f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
            f"Foundation, {which}. This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the "
            f"{name} along with this {thing}. If not, see <https://www.gnu.org/licenses/>.")


GPL, LESSER, AFFERO_GPL = "GNU General Public License", "GNU Lesser General Public License", "GNU Affero General Public License"
#: Identifiers of licences with texts by which files state or name them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the Software without restriction."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it under the terms of the GNU General Public License, version 3 or later."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted; neither the name of the copyright holder may be used to endorse products."),
    ("BSD-2-Clause", "Licensed under the 2-clause BSD license."),
    ("ISC", "Released under the ISC License."),
    ("CC0-1.0", "To the extent possible under law, all copyright is waived under CC0 1.0 Universal."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
        with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((license, gnu_header(name, version, thing, later)) for license, name, version, thing in (
        ("GPL-2.0", GPL, "2", "program"), ("GPL-3.0", GPL, "3", "program"), ("AGPL-3.0", AFFERO_GPL, "3", "program"),
        ("LGPL-2.1", LESSER, "2.1", "library"), ("LGPL-3.0", LESSER, "3", "library")) for later in (True, False)),
    *FULL_TEXTS.items(),
    *(("BSD-3-Clause", f"{FULL_TEXTS['BSD-2-Clause']}\n{name} be used to endorse or promote products derived from this software without specific prior written permission.")
      for name in ("Neither the name of the copyright holder nor the names of its contributors may", "The name of the author may not")),
    ("AGPL-3.0", sister("GPL-3.0", "GNU General", "GNU Affero General", AFFERO)),
    ("CC-BY-4.0", sister("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution")),
    ("CC-BY-NC-4.0", sister("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NonCommercial", NONCOMMERCIAL)),
    ("CC-BY-ND-4.0", sister("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NoDerivatives", NO_DERIVATIVES)),
    ("CC-BY-NC-SA-4.0", sister("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NonCommercial-ShareAlike", NONCOMMERCIAL)),
    ("CC-BY-NC-ND-4.0", sister("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NonCommercial-NoDerivatives", NONCOMMERCIAL + NO_DERIVATIVES)),
]
LEAST_COSINE = 0.6
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
NOTICE_WORDS = r"(?i)licen[cs]|copyright|warrant"
LICENCE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying|notice)[^/]*$"
#: Who holds the rights says nothing about the licence.
HOLDER = r"(?im)\bcopyright[ \t]+(?:\(c\)|\u00a9|[0-9]{4}).*?(?:\.(?=\s)|$)|\ball rights reserved\b\.?"
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)"
#: A comment between marks at the start of a file, and the first character of a line outside comments.
OPENING_COMMENT = r'(?s)^(?:#![^\n]*\n)?\s*(/\*.*?\*/|<!--.*?-->|""".*?""")'
FIRST_CODE = r"(?m)^[ \t]*(?![#*;%]|//|/\*|--|<!--)\S"


def template_vectors(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> tuple[DataFrame, float]:
    """term, idf and its weight in each template's unit vector; and the idf of all other terms."""
    counts = [Counter(re.findall(TERM, re.sub(HOLDER, " ", text).lower())) for _, text in templates]
    held = Counter(term for c in counts for term in c)
    idf = {term: 1 + math.log((1 + len(counts)) / (1 + n)) for term, n in held.items()}
    norms = [math.sqrt(sum(n * idf[t] ** 2 for t, n in c.items())) for c in counts]
    rows = [(t, idf[t], [math.sqrt(c[t]) * idf[t] / norm for c, norm in zip(counts, norms)]) for t in sorted(held)]
    return spark.createDataFrame(rows, "term string, idf double, weights array<double>"), 1 + math.log(1 + len(counts))


def notices(path: Column, text: Column) -> Column:
    """The parts of a file that can state its licence; null if there are none."""
    lines = F.array_join(F.regexp_extract_all(text, F.lit(rf"(?m)^.*(?:{NOTICE_WORDS}).*$"), F.lit(0)), "\n")
    paragraphs = F.array_join(F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: p.rlike(NOTICE_WORDS)), "\n")
    code = F.regexp_instr(text, F.lit(FIRST_CODE))
    head = F.coalesce(F.nullif(F.regexp_extract(text, OPENING_COMMENT, 1), F.lit("")), F.when(code > 0, F.substring(text, F.lit(1), code - 1)).otherwise(text))
    return F.when(path.rlike(LICENCE_FILE), F.array(text)).when(text.rlike(NOTICE_WORDS), F.array(lines, paragraphs, head))


def declared_licenses(files: DataFrame) -> DataFrame:
    """path and license of the files with an SPDX licence expression; the first one counts.

    The GNU licences are named without `-only` and `-or-later`, as in the templates.
    """
    expression = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"(GPL-[0-9.]*[0-9]|GFDL-[0-9.]*[0-9])(?:-only|-or-later|\+)", "$1")
    return files.select("path", expression.alias("license")).where("license != ''").groupBy("path").agg(F.min("license").alias("license"))


def own_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """path, license and similarity of the files that declare a licence or whose notice is close enough to a template."""
    vectors, other = template_vectors(files.sparkSession, templates)
    parts = files.select("path", F.posexplode(notices(F.col("path"), F.col("text"))).alias("part", "notice"))
    bare = F.lower(F.regexp_replace("notice", HOLDER, " "))
    terms = parts.select("path", "part", F.explode(F.regexp_extract_all(bare, F.lit(TERM), F.lit(0))).alias("term"))
    terms = terms.groupBy("path", "part", "term").agg(F.count("*").alias("n")).join(F.broadcast(vectors), "term", "left")
    weight = F.sqrt("n") * F.coalesce("idf", F.lit(other))
    sums = terms.groupBy("path", "part").agg(F.sum(weight * weight).alias("square"), *(
        F.sum(F.coalesce(weight * F.col("weights")[i], F.lit(0.0))).alias(f"t{i}") for i in range(len(templates))))
    best = F.greatest(*(F.struct(F.col(f"t{i}").alias("dot"), F.lit(name).alias("license")) for i, (name, _) in enumerate(templates)))
    scored = sums.select("path", best.alias("best"), F.sqrt("square").alias("norm"))
    close = scored.select("path", F.round(F.col("best.dot") / F.col("norm"), 6).alias("similarity"), "best.license").where(F.col("similarity") >= LEAST_COSINE)
    found = close.withColumn("declared", F.lit(False)).unionByName(declared_licenses(files).withColumns({"similarity": F.lit(1.0), "declared": F.lit(True)}))
    return found.groupBy("path").agg(F.max(F.struct("declared", "similarity", "license")).alias("best")).select("path", "best.license", "best.similarity")


def folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan(files: DataFrame) -> DataFrame:
    """path, license, similarity, origin (own, inherited or none) and licensed_by, the folder whose
    licence file applies, for each distinct path.

    files: path and text. Rows of one path count as one file. A null or empty text has no notice,
    and a file without a path is left without a licence. If a folder has several licence files,
    the one closest to its template counts, then the last by the licence's name.
    """
    own = settled(own_licenses(files.where(F.col("path").isNotNull())), "licenses")
    by_folder = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder(F.col("path")).alias("above")).agg(
        F.max(F.struct("similarity", "license")).alias("given"))
    paths = files.select("path").distinct().withColumn("folder", folder(F.col("path")))
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(k.alias("depth"), F.array_join(F.slice(parts, 1, k), "/").alias("above")))
    nearest = paths.select("folder").where(F.col("folder").isNotNull()).distinct().select("folder", F.explode(ancestors).alias("a")).select("folder", "a.*")
    nearest = nearest.join(by_folder, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "given")).alias("from"))
    found = paths.join(own, "path", "left").join(nearest, "folder", "left")
    inherits = F.col("license").isNull()
    return found.select(
        "path", F.coalesce("license", "from.given.license").alias("license"), F.coalesce("similarity", "from.given.similarity").alias("similarity"),
        F.when(~inherits, "own").when(F.col("from").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(inherits, F.col("from.above")).alias("licensed_by"))
