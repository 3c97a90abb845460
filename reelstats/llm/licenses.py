"""Find licence statements with ordered signature rules.

A rule is a regular expression that must start at an anchor word; the rules of
an anchor are tried only where that word stands, so texts without licence
vocabulary cost one set lookup. Detections are intervals of words. One that
lies inside another is suppressed, and of two on the same words the rule with
the higher priority wins, so "GNU General Public License version 3" reports
GPL-3.0 rather than the plain name inside it.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.expressions import let, split_words

# Everything but digits, letters and non-ASCII characters separates words.
WORD_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Label, first words and rest of each licence's name, as lower-case words.
NAMES = (
    ("agpl-3.0", "gnu", r"affero general public licen[cs]e( v| version) ?3( 0)?"),
    ("agpl", "gnu", r"affero general public licen[cs]e"),
    ("lgpl-2.1", "gnu", r"(lesser|library) general public licen[cs]e( v| version) ?2 1"),
    ("lgpl-3.0", "gnu", r"lesser general public licen[cs]e( v| version) ?3( 0)?"),
    ("lgpl", "gnu", r"(lesser|library) general public licen[cs]e"),
    ("gpl-2.0", "gnu", r"general public licen[cs]e( v| version) ?2( 0)?"),
    ("gpl-3.0", "gnu", r"general public licen[cs]e( v| version) ?3( 0)?"),
    ("gpl", "gnu", r"general public licen[cs]e"),
    ("gfdl", "gnu", r"free documentation licen[cs]e"),
    ("gpl-2.0", "gpl", r"v?2( 0)?"),
    ("gpl-3.0", "gpl", r"v?3( 0)?"),
    ("apache-1.1", "apache", r"(software )?licen[cs]e( v| version) ?1 1"),
    ("apache-2.0", "apache", r"((software )?licen[cs]e( v| version)? ?)?2 0"),
    ("apache", "apache", r"(software )?licen[cs]e"),
    ("mit", "mit", r"(x11 )?licen[cs]e"),
    ("mit", "expat", r"licen[cs]e"),
    ("isc", "isc", r"licen[cs]e"),
    ("zlib", "zlib", r"(libpng )?licen[cs]e"),
    ("bsl-1.0", "boost", r"software licen[cs]e"),
    ("bsd-2-clause", "bsd", r"2 clause"),
    ("bsd-2-clause", "simplified", r"bsd( licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"3 clause"),
    ("bsd-3-clause", "modified", r"bsd( licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"4 clause"),
    ("bsd", "bsd", r"(style )?licen[cs]e"),
    ("mpl-1.1", "mozilla", r"public licen[cs]e( v| version)? ?1 1"),
    ("mpl-2.0", "mozilla", r"public licen[cs]e( v| version)? ?2 0"),
    ("mpl", "mozilla", r"public licen[cs]e"),
    ("epl-1.0", "eclipse", r"public licen[cs]e( v| version)? ?1 0"),
    ("epl-2.0", "eclipse", r"public licen[cs]e( v| version)? ?2 0"),
    ("epl", "eclipse", r"public licen[cs]e"),
    ("cddl", "common", r"development and distribution licen[cs]e"),
    ("cpl", "common", r"public licen[cs]e"),
    ("eupl", "european", r"union public licen[cs]e"),
    ("artistic", "artistic", r"licen[cs]e"),
    ("ms-pl", "microsoft", r"public licen[cs]e"),
    ("ms-rl", "microsoft", r"reciprocal licen[cs]e"),
    ("ofl", "sil", r"open font licen[cs]e"),
    ("unlicense", "unlicense", r""),
    ("wtfpl", "wtfpl", r""),
    ("odbl", "open", r"database licen[cs]e"),
    ("odc-by", "open", r"data commons attribution licen[cs]e"),
    ("osl", "open", r"software licen[cs]e"),
    ("python", "python", r"software foundation licen[cs]e"),
    ("php", "php", r"licen[cs]e"),
    ("ruby", "ruby", r"licen[cs]e"),
    ("openssl", "openssl", r"licen[cs]e"),
    ("cc0", "cc0", r""),
    ("cc0", "creative", r"commons (zero|cc0)"),
    ("cc-by-nc-nd", "cc", r"by nc nd"),
    ("cc-by-nc-sa", "cc", r"by nc sa"),
    ("cc-by-nc", "cc", r"by nc"),
    ("cc-by-nd", "cc", r"by nd"),
    ("cc-by-sa", "cc", r"by sa"),
    ("cc-by", "cc", r"by"),
    ("cc-by-nc-nd", "creative", r"commons attribution non ?commercial no ?deriv(ative)?s"),
    ("cc-by-nc-sa", "creative", r"commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative", r"commons attribution non ?commercial"),
    ("cc-by-nd", "creative", r"commons attribution no ?deriv(ative)?s"),
    ("cc-by-sa", "creative", r"commons attribution share ?alike"),
    ("cc-by", "creative", r"commons attribution"),
    ("cc", "creative", r"commons licen[cs]e"),
    ("public-domain", "public", r"domain (dedication|work|mark)"),
)

# Identifiers as they follow "SPDX-License-Identifier:".
TAGS = (
    "agpl-3.0 apache-1.1 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause bsd-4-clause bsl-1.0 cc-by-4.0 cc-by-nc-4.0 "
    "cc-by-sa-4.0 cc0-1.0 cddl-1.0 epl-1.0 epl-2.0 eupl-1.2 gpl-2.0 gpl-3.0 isc lgpl-2.1 lgpl-3.0 mit mpl-1.1 mpl-2.0 "
    "ms-pl odbl-1.0 ofl-1.1 unlicense wtfpl zlib"
).split()

# Sentences that state terms without naming a licence.
NOTICES = (
    ("reserved", "all", r"rights reserved"),
    ("reserved", "alle", r"rechte vorbehalten"),
    ("reserved", "tous", r"droits réservés"),
    ("reserved", "todos", r"los derechos reservados"),
    ("copyright", "copyright", r"(c )?(19|20)[0-9]{2}"),
    ("mit", "permission", r"is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", r"to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"and use in source and binary forms with or without modification are permitted"),
    ("public-domain", "released", r"(in)?to the public domain"),
    ("proprietary", "proprietary", r"and confidential"),
    ("no-ai-training", "not", r"be used (for|to) train(ing)? (of )?(ai|machine learning|language models)"),
)

# Words that introduce a grant of the licence named next.
GRANTS = ("licensed", "licenced", "released", "distributed", "available", "published")
GRANT_WORDS = r"(to you )?(under|with) (the )?(terms of )?(the )?"

# Phrases of consecutive words, with their labels.
PHRASES = ((("cc", "by"), "cc-by"), (("general", "public", "license"), "gpl"), (("all", "rights", "reserved"), "reserved"))

# No rule matches more words than this.
RULE_WORDS = 24


def signature_rules() -> list[dict]:
    """All rules. ``start`` is the word a rule begins with, ``needs`` a word the text must hold."""
    rules = [
        {"start": "spdx", "needs": "identifier", "label": tag, "priority": 4, "confidence": 1.0,
         "pattern": f"spdx licen[cs]e identifier {tag.replace('-', ' ').replace('.', ' ')}"}
        for tag in TAGS
    ]
    for label, start, rest in NAMES:
        name = {"needs": start, "label": label}
        rules += [
            name | {"start": grant, "priority": 3, "confidence": 0.95, "pattern": f"{grant} {GRANT_WORDS}{start} {rest}"}
            for grant in GRANTS
        ]
        rules.append(name | {"start": start, "priority": 2, "confidence": 0.8, "pattern": f"{start} {rest}"})
    for label, start, rest in NOTICES:
        rules.append(
            {"start": start, "needs": start, "label": label, "priority": 1, "confidence": 0.6, "pattern": f"{start} {rest}"}
        )
    return [rule | {"pattern": f"^{rule['pattern'].rstrip()}(?= |$)"} for rule in rules]


def phrase_places(words: Column) -> Column:
    """(start, label) wherever the words of a phrase stand next to each other, in order."""

    def stands_at(list_: Column, start: Column, phrase: tuple[str, ...]) -> Column:
        return reduce(and_, [F.get(list_, start + k).eqNullSafe(word) for k, word in enumerate(phrase)])

    def label_at(list_: Column, start: Column) -> Column:
        return F.coalesce(*[F.when(stands_at(list_, start, phrase), F.lit(label)) for phrase, label in PHRASES])

    heads = [phrase[0] for phrase, _ in PHRASES]
    return let(
        words,
        lambda w: F.filter(
            F.transform(positions_of(w, heads), lambda i: F.struct(i.alias("start"), label_at(w, i).alias("label"))),
            lambda place: place["label"].isNotNull(),
        ),
    )


def positions_of(words: Column, wanted: list[str]) -> Column:
    """Places, from 0, of the wanted words."""
    return F.filter(F.transform(words, lambda w, i: F.when(w.isin(wanted), i)), lambda i: i.isNotNull())


def detections(words: Column, found: Column) -> Column:
    """Every rule's match as (start, before_end, below, label, confidence).

    ``found`` holds the rule words present in the text. ``before_end`` and
    ``below`` are the end and the priority, negated so that sorting puts longer
    and then stronger matches first.
    """
    rules = signature_rules()
    by_start = {start: [r for r in rules if r["start"] == start] for start in sorted({r["start"] for r in rules})}
    table = F.from_json(
        F.lit(json.dumps(by_start)),
        "map<string,array<struct<needs:string,label:string,priority:int,confidence:double,pattern:string>>>",
    )

    def match(start: Column, following: Column, rule: Column) -> Column:
        return let(
            F.regexp_substr(following, rule["pattern"]),
            lambda text: F.when(
                text.isNotNull(),
                F.struct(
                    start.alias("start"),
                    (-(start + F.size(F.split(text, " ")))).alias("before_end"),
                    (-rule["priority"]).alias("below"),
                    rule["label"].alias("label"),
                    rule["confidence"].alias("confidence"),
                ),
            ),
        )

    def matches_at(w: Column, start: Column) -> Column:
        possible = F.filter(F.try_element_at(table, F.get(w, start)), lambda rule: F.array_contains(found, rule["needs"]))
        following = F.array_join(F.slice(w, start + 1, RULE_WORDS), " ")
        return let(following, lambda text: F.transform(possible, lambda rule: match(start, text, rule)))

    starts = sorted(by_start)
    return let(
        words,
        lambda w: F.filter(
            F.flatten(F.transform(positions_of(w, starts), lambda i: matches_at(w, i))), lambda found_here: found_here.isNotNull()
        ),
    )


def outermost(matches: Column) -> Column:
    """Labels and best confidence of the matches that no other match contains.

    Sorted by start, a match lies inside an earlier one exactly if it ends no
    later than the furthest end so far.
    """
    state = F.struct(
        F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("confidence")
    )

    def step(acc: Column, m: Column) -> Column:
        return F.when(-m["before_end"] <= acc["end"], acc).otherwise(
            F.struct(
                (-m["before_end"]).alias("end"),
                F.array_union(acc["labels"], F.array(m["label"])).alias("labels"),
                F.greatest(acc["confidence"], m["confidence"]).alias("confidence"),
            )
        )

    return F.aggregate(F.sort_array(matches), state, step)


def scan_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its licence findings.

    ``base_labels`` are the labels of the plain phrases, ``labels`` also those of
    the signature rules (sorted, comma-joined, empty if none). ``n_base``,
    ``first_word`` and ``last_word`` count and locate the phrases. ``score`` is the
    confidence of the surest finding, 0 without one. Null and empty texts have
    no words and no findings. Columns with the names of the results are replaced.
    """
    results = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    others = [c for c in df.columns if c != text and c not in results]
    # Lower-casing other alphabets too changes no word's limits and no rule's match.
    words = split_words(F.lower(F.col(text)), WORD_SEPARATORS)
    vocabulary = sorted({r[k] for r in signature_rules() for k in ("start", "needs")} | {p[0] for p, _ in PHRASES})
    located = df.select(*others, words.alias("_words")).select(
        *others, "_words", F.array_intersect("_words", F.array(*[F.lit(w) for w in vocabulary])).alias("_found")
    )
    nothing = outermost(F.array().cast("array<struct<start:int,before_end:int,below:int,label:string,confidence:double>>"))
    scanned = located.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.when(F.size("_found") > 0, phrase_places(F.col("_words"))).alias("_places"),
        F.when(F.size("_found") > 0, outermost(detections(F.col("_words"), F.col("_found")))).otherwise(nothing).alias("_rules"),
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places = F.coalesce(F.col("_places"), F.array().cast("array<struct<start:int,label:string>>"))
    base = F.transform(places, lambda p: p["label"])
    starts = F.transform(places, lambda p: p["start"])
    return scanned.select(
        *others,
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.col("_rules.labels"))).alias("labels"),
        F.greatest(F.col("_rules.confidence"), F.when(F.size(places) > 0, 0.5).otherwise(0.0)).alias("score"),
    )
