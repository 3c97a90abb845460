"""Judge documents by how far their character and word use diverges from a language's norm.

Two histograms describe a document: its characters by class (lower-case and
other letters, capitals, digits, white space, sentence marks, other symbols) and its
function words. References are the summed histograms of all documents of a
language. A document whose Jensen-Shannon distance to every reference is above
a limit is dropped; documents too short for a stable histogram are not judged
by it. All of it is computed inside the row with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.expressions import WHITE_SPACE, let, split_words
from reelstats.session import scratch_path

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that it was for on are as with be by this from or at not have an which he she they you we "
    "de la le les et des en un une du dans que qui par pour au sur pas est plus avec ce il ne se son "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als auch es an werden aus hat dass "
    "el y a los del las por con no una su para al lo como más pero sus o este si porque"
).split()

REPEAT_WINDOW = 8
CHARACTER_CLASSES = ("letters", "capitals", "digits", "spaces", "marks", "symbols")


def _joined(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on."""
    return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))


def repeated_word_count(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words lying in a window of ``window`` words that occurs twice or more in the list.

    ``window`` is a power of two: each round joins the hashes of two neighbouring
    spans into that of a span twice as long. The last spans run past the end;
    they hold fewer hashes and equal no whole window.
    """

    def covered(hashes: Column) -> Column:
        """Windows as (hash, start), sorted: equal neighbours are repeats."""
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(
            ordered,
            lambda s: F.filter(s, lambda e, k: (F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"])),
        )
        starts = F.sort_array(F.transform(repeats, lambda e: e["i"]))
        return let(
            starts,
            lambda p: F.aggregate(
                F.transform(p, lambda s, k: F.coalesce(F.least(F.get(p, k + 1) - s, F.lit(window)), F.lit(window))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    span = 1
    while span < window:
        hashes = _joined(hashes, span)
        span *= 2
    repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) <= window, 0).otherwise(repeated).cast("long")


def _counted(sorted_words: Column) -> Column:
    """A sorted word list as (word, n) entries, one for each distinct word."""
    run_ends = let(
        sorted_words,
        lambda s: F.filter(
            F.transform(s, lambda w, i: F.struct(w.alias("word"), i.alias("i"))),
            lambda e: ~F.get(s, e["i"] + 1).eqNullSafe(e["word"]),
        ),
    )
    return let(
        run_ends,
        lambda r: F.transform(
            r,
            lambda e, k: F.struct(
                e["word"].alias("word"), (e["i"] - F.coalesce(F.get(r, k - 1)["i"], F.lit(-1))).cast("double").alias("n")
            ),
        ),
    )


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its counts: words, symbols, repeats and the two histograms.

    Null and empty texts have zero counts. ``common`` lists (word, n) for the
    function words present; ``classes`` counts characters by class.
    """
    results = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "common", "classes")
    others = [c for c in df.columns if c != text and c not in results]
    words = F.col("_words")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = (
        df.select(*others, F.coalesce(F.col(text), F.lit("")).alias("_text"), split_words(F.col(text), WHITE_SPACE).alias("_words"))
        .select(
            *others,
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_word_count(words).alias("n_repeat_words"),
            _counted(F.sort_array(F.filter(words, lambda w: w.isin(COMMON_WORDS)))).alias("common"),
            F.char_length("_text").alias("_chars"),
            F.regexp_replace("_text", r"[\p{Ll}\p{Lo}\p{M}\s]+", "").alias("_rest"),
        )
    )
    count = lambda pattern: F.regexp_count("_rest", F.lit(pattern)).cast("long")
    classes = counts.select(
        "*",
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}").alias("_capitals"),
        count(r"\p{Nd}").alias("_digits"),
        count(r"[.,;:!?'\"()\-\u2018-\u201D]").alias("_marks"),
    )
    rest = F.char_length("_rest")
    histogram = {
        "letters": F.greatest(F.lit(0), F.col("word_chars") - rest),
        "capitals": F.col("_capitals"),
        "digits": F.col("_digits"),
        "spaces": F.col("_chars") - F.col("word_chars"),
        "marks": F.col("_marks"),
        "symbols": rest - F.col("_capitals") - F.col("_digits") - F.col("_marks"),
    }
    return classes.select(
        *others, *results[:-1], F.array(*[histogram[name].cast("double") for name in CHARACTER_CLASSES]).alias("classes")
    )


def language_references(measures: DataFrame, lang: str = "lang") -> list[dict]:
    """Per language, shares by character class and by function word, over all its documents.

    Documents that fail the base rule or name no language are left out. The
    result has one entry for each language, with one share per listed word and
    one, under the empty string, for all other words.
    """
    known = measures.where(F.col(lang).isNotNull() & ~F.col("base_failed"))
    sums = known.groupBy(lang).agg(
        F.sum("n_words").alias("_all"), *[F.sum(F.col("classes")[i]).alias(name) for i, name in enumerate(CHARACTER_CLASSES)]
    )
    words = known.select(lang, F.explode("common").alias("entry")).groupBy(lang, "entry.word").agg(F.sum("entry.n").alias("n"))
    references = {}
    for row in sums.collect():
        chars = sum(row[name] for name in CHARACTER_CLASSES)
        references[row[lang]] = {"classes": [row[name] / chars for name in CHARACTER_CLASSES], "words": {"": 1.0}, "n": row["_all"]}
    for row in words.collect():
        share = row["n"] / references[row[lang]]["n"]
        references[row[lang]]["words"][row["word"]] = share
        references[row[lang]]["words"][""] -= share
    return [references[name] for name in sorted(references)]


def _term(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, in bits times two."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return part(p, q) + part(q, p)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def class_distance(classes: Column, reference: dict) -> Column:
    """Jensen-Shannon distance (0 to 1) of a character-class histogram to a reference."""
    total = F.greatest(_sum(classes), F.lit(1.0))
    terms = [_term(classes[i] / total, F.lit(float(q))) for i, q in enumerate(reference["classes"])]
    return F.sqrt(F.greatest(F.lit(0.0), sum(terms[1:], terms[0]) / 2))


def word_distance(common: Column, n_words: Column, reference: dict) -> Column:
    """Jensen-Shannon distance (0 to 1) of function-word shares to a reference.

    All other words form one bin. Function words absent from the document add
    their whole reference share, so only those present are looked up.
    """
    shares = F.create_map(*[F.lit(x) for pair in sorted(reference["words"].items()) for x in pair])
    total = F.greatest(n_words.cast("double"), F.lit(1.0))
    others = F.struct(F.lit("").alias("word"), (total - _sum(F.transform(common, lambda e: e["n"]))).alias("n"))
    terms = F.aggregate(
        F.array_append(common, others),
        F.lit(1.0),
        lambda acc, e: acc
        + let(F.coalesce(F.try_element_at(shares, e["word"]), F.lit(0.0)), lambda q: _term(e["n"] / total, q) - q),
    )
    return F.sqrt(F.greatest(F.lit(0.0), terms / 2))


def judge_documents(
    df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_class_distance: float = 0.25,
    max_word_distance: float = 0.3,
    min_words: int = 60,
) -> DataFrame:
    """Replace ``text`` by its counts, both distances, ``base_failed`` and ``kept``.

    A document fails the base rule with fewer than 20 words or more than 30 %
    of them in repeated windows. Otherwise it is kept unless a distance to the
    nearest language reference is above its limit; documents under
    ``min_words`` words have no stable histogram and are not judged by distance,
    nor is any document if none names its language. Null and empty texts fail
    the base rule.

    The counts are written to the shared scratch folder once, because the
    references need all documents before any can be judged. Columns of ``df``
    with the names of the results are replaced.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "text-measures")
    counted = text_measures(df, text).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    counted.write.parquet(path)
    measures = spark.read.schema(counted.schema).parquet(path)
    references = language_references(measures, lang)
    nearest = lambda distances: F.array_min(F.array(*distances)) if distances else F.lit(0.0)
    judged = measures.withColumn("class_distance", nearest([class_distance(F.col("classes"), r) for r in references])).withColumn(
        "word_distance", nearest([word_distance(F.col("common"), F.col("n_words"), r) for r in references])
    )
    diverges = (F.col("class_distance") > max_class_distance) | (F.col("word_distance") > max_word_distance)
    return judged.withColumn("kept", ~F.col("base_failed") & ~(diverges & (F.col("n_words") >= min_words))).drop("classes", "common")
