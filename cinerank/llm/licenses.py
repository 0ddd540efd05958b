"""Licences of files: whole licence texts and headers, notice lines, then directory inheritance.

Everything is compared by the cosine of sparse TF-IDF vectors.  The terms of whole texts and headers
are runs of three words, and only those of the licence count, so comment marks, names of holders and the
code around a header don't matter.  Files without a whole text or header are searched for notice lines,
whose terms are single words.  A file named like a licence file also covers its directory; files without
a notice of their own inherit from the nearest ancestor directory that has one.  Only DataFrame
functions run.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import reliable_checkpoint

#: Short licence notices as they stand in file headers.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)(\..*)?$"
THRESHOLD = 0.7
WHOLE_THRESHOLD = 0.85
#: The full text of AGPL-3.0 is that of GPL-3.0 but for one section; its title tells it apart.
AGPL_TITLE = r"(?i)gnu\s+affero\s+general\s+public\s+licen[cs]e\W+version\s+3"
_TERM = "[a-z0-9]+"
#: Every licence text and standard header speaks of one of these, mostly many times.
_LEGAL = "(?i)licen[cs]e|warrant|liab"


def license_texts() -> list[tuple[str, str]]:
    """Names and words of the known licences: full texts and, for some, the standard file header."""
    folder = Path(__file__).with_name("license_texts")
    return [(path.name.removesuffix(".txt").removesuffix(".header"), path.read_text("utf-8"))
            for path in sorted(folder.glob("*.txt"))]


def template_vectors(templates: dict[str, str]) -> tuple[dict[str, dict[str, float]], dict[str, float], float]:
    """Unit TF-IDF vectors of the templates, the weight of each term, and that of any other term."""
    counts = {name: Counter(re.findall(_TERM, text.lower())) for name, text in templates.items()}
    held = Counter(term for c in counts.values() for term in c)
    rarity = {term: math.log((1 + len(templates)) / (1 + n)) + 1 for term, n in held.items()}
    vectors = {}
    for name, count in counts.items():
        norm = math.sqrt(sum((n * rarity[t]) ** 2 for t, n in count.items()))
        vectors[name] = {t: n * rarity[t] / norm for t, n in count.items()}
    return vectors, rarity, math.log(1 + len(templates)) + 1


def needed_terms(vectors: dict[str, dict[str, float]], threshold: float) -> list[str]:
    """Terms of which every line within ``threshold`` of some template holds at least one.

    Without these terms of a template, what is left of its vector is too short to reach the
    threshold whatever the line says.
    """
    def common(term: str) -> tuple[bool, int]:
        # very short words and those of many templates come last: most lines of any text hold one
        return len(term) < 3 and term.isalpha(), sum(term in v for v in vectors.values())

    needed = set()
    for vector in vectors.values():
        left = 1.0
        for term, weight in sorted(vector.items(), key=lambda x: (*common(x[0]), -x[1], x[0])):
            if left < threshold ** 2 - 1e-9:
                break
            needed.add(term)
            left -= weight ** 2
    return sorted(needed)


def notices(files: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD,
            path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The best matching template of each file that has a notice: _path, license, similarity."""
    spark = files.sparkSession
    vectors, rarity, other = template_vectors(templates)
    table = spark.createDataFrame(
        [(name, term, weight, rarity[term]) for name, v in vectors.items() for term, weight in v.items()],
        "license string, term string, weight double, rarity double")
    hint = rf"(?i)(?<![a-z0-9])(?:{'|'.join(needed_terms(vectors, threshold))})(?![a-z0-9])"
    lines = (files.where(F.col(text_col).rlike(hint))
             .select(F.col(path_col).alias("_path"), F.explode(F.array_distinct(F.filter(
                 F.split(text_col, "[\r\n]+"), lambda line: line.rlike(hint)))).alias("_line"))
             .where("_path IS NOT NULL").withColumn("_at", F.xxhash64("_line"))
             # lines move once, before they become words; a line of repeated rows keeps its cosine
             .repartition("_path", "_at")
             .select("_path", "_at",
                     F.explode(F.regexp_extract_all(F.lower("_line"), F.lit(f"({_TERM})"), 1)).alias("term"))
             .groupBy("_path", "_at", "term").agg(F.count("*").alias("n")))
    terms = F.broadcast(table.select("term", "rarity").distinct())  # a few words for each template
    weighed = (lines.join(terms, "term", "left")
               .withColumn("w", F.col("n") * F.coalesce("rarity", F.lit(other))))
    # the sum over each template comes with the line's own length in one aggregate
    dots = [F.sum(F.col("w") * _weight(vector)).alias(name) for name, vector in vectors.items()]
    scored = weighed.groupBy("_path", "_at").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("_norm"), *dots)
    best = F.greatest(*[F.struct((F.col(f"`{n}`") / F.col("_norm")).alias("s"), F.lit(n).alias("license"))
                        for n in vectors]) if len(vectors) > 1 else F.struct(
        (F.col(f"`{next(iter(vectors))}`") / F.col("_norm")).alias("s"), F.lit(next(iter(vectors))).alias("license"))
    return (scored.select("_path", best.alias("best")).where(F.col("best.s") >= threshold)
            .groupBy("_path").agg(F.max("best").alias("best"))
            .select("_path", F.col("best.license").alias("license"), F.col("best.s").alias("similarity")))


def _runs(texts: DataFrame, text_col: str) -> DataFrame:
    """The other columns of ``texts`` with the hash of every run of three words, as ``run``."""
    rest = [c for c in texts.columns if c != text_col]
    words = texts.select(*rest, F.regexp_extract_all(F.lower(text_col), F.lit(f"({_TERM})"), 1).alias("_words"))
    return words.select(*rest, F.explode(F.transform("_words", lambda word, i: F.xxhash64(
        word, F.get("_words", i + 1), F.get("_words", i + 2)))).alias("run"))


def whole_texts(files: DataFrame, threshold: float = WHOLE_THRESHOLD, path_col: str = "path",
                text_col: str = "text") -> DataFrame:
    """The licence text or header that each file comes within ``threshold`` of: _path, license, similarity.

    Of several, the one with most weight found and least missing counts, so a longer licence wins over
    a shorter one that it contains.
    """
    known = license_texts()
    runs = _runs(files.sparkSession.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(known)], "at int, license string, text string"), "text").distinct()
    rarity = runs.groupBy("run").agg((F.log((1 + len(known)) / (1 + F.count("*"))) + 1).alias("rarity"))
    runs = runs.join(rarity, "run").withColumn("weight", F.col("rarity") ** 2).drop("rarity")
    sizes = runs.groupBy("at").agg(F.sum("weight").alias("size"))
    legal = files.where(F.col(text_col).rlike(_LEGAL) & F.col(path_col).isNotNull())
    held = _runs(legal.select(F.col(path_col).alias("_path"), F.col(text_col).alias("_text"),
                              F.col(text_col).rlike(AGPL_TITLE).alias("affero")), "_text")
    # few of a file's runs stand in any licence, so the join comes before anything is shuffled
    affero = F.max("affero").alias("affero")
    held = (held.join(F.broadcast(runs), "run").groupBy("_path", "at", "license", "run", "weight").agg(affero)
            .groupBy("_path", "at", "license").agg(F.sum("weight").alias("found"), affero))
    name = F.when(F.col("affero") & (F.col("license") == "GPL-3.0"), "AGPL-3.0").otherwise(F.col("license"))
    # each run counts once, so the dot product is the weight found, which is also the file's squared length
    return (held.join(F.broadcast(sizes), "at").withColumn("similarity", F.sqrt(F.col("found") / F.col("size")))
            .where(F.col("similarity") >= threshold)
            .groupBy("_path").agg(F.max(F.struct((2 * F.col("found") - F.col("size")).alias("lead"),
                                                 name.alias("license"), "similarity")).alias("best"))
            .select("_path", "best.license", "best.similarity"))


def _weight(vector: dict[str, float]) -> Column:
    table = F.create_map(*[F.lit(x) for pair in vector.items() for x in pair])
    return F.coalesce(F.try_element_at(table, F.col("term")), F.lit(0.0))


def parent(path: Column) -> Column:
    """The directory of a path, without a slash at its end; the top is the empty text."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per file path: ``path_col``, license, similarity, found_in.

    ``found_in`` is the file itself, or the licence file of the nearest ancestor directory.  All
    three are null where neither has a notice.  Repeated paths count as one file; null paths are
    left out.  Directories are few next to files, so inheritance is settled between directories
    and then joined to files.
    """
    found = (whole_texts(files, path_col=path_col, text_col=text_col).withColumn("whole", F.lit(True))
             .unionByName(notices(files, templates, threshold, path_col, text_col).withColumn("whole", F.lit(False))))
    own = reliable_checkpoint(
        found.groupBy("_path").agg(F.max(F.struct("whole", "similarity", "license")).alias("best"))
        .select("_path", "best.license", "best.similarity"))
    folder = parent(F.col("_path"))
    covering = (own.where(F.regexp_extract("_path", "[^/]*$", 0).rlike(LICENCE_FILE))
                .groupBy(folder.alias("_above"))
                .agg(F.min(F.struct("_path", "license", "similarity")).alias("_given")))
    paths = files.select(F.col(path_col).alias("_path")).where("_path IS NOT NULL").distinct().withColumn("_dir", folder)
    steps = F.split("_dir", "/")
    above = (paths.select("_dir").distinct()
             .select("_dir", F.explode(F.transform(
                 F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("_above"))
             .distinct())
    nearest = (above.join(covering, "_above").groupBy("_dir")
               .agg(F.max_by("_given", F.length("_above")).alias("_given")))
    found = paths.join(own, "_path", "left").join(nearest, "_dir", "left")
    return found.select(
        F.col("_path").alias(path_col), F.coalesce("license", "_given.license").alias("license"),
        F.coalesce("similarity", "_given.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("_path")).otherwise(F.col("_given._path")).alias("found_in"))
