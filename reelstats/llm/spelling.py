"""Spelling variants in a corpus: words one edit apart, and the form each stands for.

Two words are near if one inserted, deleted or replaced code point makes them
equal. An edit leaves one half of a word as it is, so two searches find all near
words: one matches the first half exactly and extends to the right, the other
matches the second half and extends to the left, each allowing one edit on its
way. Both run on suffix-rank intervals of an FM-index over the delimited
vocabulary: of the mirrored text for the first search, of the text itself for
the second. As the halves start at a word's ends, neither search changes direction.

Equal first (or last) letters bring words to the same index, which Spark deals
out; a crowded index is split and every part of its words meets every part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import small_side, written

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters in one index, and queries searched at once.
INDEX_LETTERS = 400_000
QUERY_BLOCK = 4096
_END, _BREAK = 0, 1
_NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


class SuffixRanks:
    """FM-index of a text of codes: intervals of suffixes that start with a pattern."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, _END)
        self.size = n = len(text)
        ranks, step = text.astype(np.int64), 1
        while True:
            following = np.zeros(n, dtype=np.int64)
            following[:-step] = ranks[step:] + 1
            keys = ranks * (n + 2) + following
            self.suffixes = np.argsort(keys, kind="stable")
            ordered = keys[self.suffixes]
            ranks[self.suffixes] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            if ranks[self.suffixes[-1]] == n - 1:
                break
            step *= 2
        before = text[self.suffixes - 1].astype(np.int64)
        self.places = np.sort(before * n + np.arange(n))

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after ``code`` is put in front of their patterns."""
        first = code.astype(np.int64) * self.size
        return np.searchsorted(self.places, first + low), np.searchsorted(self.places, first + high)


def _delimited(words: list[str], mirrored: bool) -> np.ndarray:
    text = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le"), dtype=np.uint32)
    return text[::-1] if mirrored else text


def near_words(words: list[str], queries: list[str], mirrored: bool) -> Iterator[tuple[int, int]]:
    """Positions of queries and of ``words`` that equal them but for one edit outside the exact half.

    The exact half is the second one, or the first one if ``mirrored``. ``words`` are distinct.
    """
    text, asked = _delimited(words, mirrored), _delimited(queries, mirrored)
    alphabet = np.unique(np.concatenate([text, asked]))  # the line break comes first
    index = SuffixRanks(np.searchsorted(alphabet, text) + _BREAK)
    pattern = np.searchsorted(alphabet, asked) + _BREAK
    letters = np.arange(_BREAK + 1, len(alphabet) + _BREAK)
    breaks, stops = np.flatnonzero(text == 10), np.flatnonzero(asked == 10)
    for block in range(0, len(queries), QUERY_BLOCK):
        start, end = stops[:-1][block : block + QUERY_BLOCK], stops[1:][block : block + QUERY_BLOCK]
        length = end - start - 1
        free_below = end - (length // 2 if mirrored else length - length // 2)
        # Searches read their pattern backwards from the break at its end.
        query = np.arange(len(start))
        clean = (query, end, np.zeros(len(start), np.int64), np.full(len(start), index.size))
        edited = tuple(np.empty(0, np.int64) for _ in range(4))
        while len(clean[0]) or len(edited[0]):
            query, at, low, high = edited
            low, high = index.extend(pattern[at], low, high)
            found = (at == start[query]) & (low < high)
            for q, row in zip(query[found], low[found], strict=True):
                q, word = block + q, np.searchsorted(breaks, index.suffixes[row])
                yield (len(queries) - 1 - q, len(words) - 1 - word) if mirrored else (q, word)
            on = (at > start[query]) & (low < high)
            edited = (query[on], at[on] - 1, low[on], high[on])

            query, at, low, high = clean
            free = at < free_below[query]
            edited = tuple(map(np.concatenate, zip(edited, *_edits(index, pattern, letters, *(x[free] for x in clean)), strict=True)))
            low, high = index.extend(pattern[at], low, high)
            on = (at > start[query]) & (low < high)
            clean = (query[on], at[on] - 1, low[on], high[on])


def _edits(index: SuffixRanks, pattern: np.ndarray, letters: np.ndarray, query, at, low, high) -> list[tuple]:
    """The states after each possible edit at the next letter: left out, replaced, or one put before it.

    In a run of equal letters only its last place counts, so that no result comes twice.
    """
    inside = pattern[at] != _BREAK
    last = inside & (pattern[at - 1] != pattern[at])
    states = [(query[last], at[last] - 1, low[last], high[last])]
    wide = len(letters)
    code, place = np.tile(letters, len(at)), np.repeat(at, wide)
    new_low, new_high = index.extend(code, np.repeat(low, wide), np.repeat(high, wide))
    kept = (new_low < new_high) & (code != pattern[place])
    query, place, inside, new_low, new_high = np.repeat(query, wide)[kept], place[kept], np.repeat(inside, wide)[kept], new_low[kept], new_high[kept]
    states.append((query[inside], place[inside] - 1, new_low[inside], new_high[inside]))
    states.append((query, place, new_low, new_high))
    return states


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n`` of the words of ``text``: runs of Latin letters, A-Z in lower case."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    long_ones = F.filter(words, lambda w: F.char_length(w) >= min_length)
    return docs.select(F.explode(long_ones).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def find_near_words(words: DataFrame, min_length: int = 6) -> DataFrame:
    """``word, near, near_n`` for every pair of near words of the table ``word, n``, in both orders."""
    half = min_length // 2
    letters = F.char_length("word")
    total = words.agg(F.sum(letters)).head()[0] or 0
    side = lambda mirrored, end: F.struct(F.lit(mirrored).alias("mirrored"), end.alias("end"))
    ends = F.explode(F.array(side(True, F.substring("word", 1, half)), side(False, F.substring("word", -half, half))))
    indexes = max(words.sparkSession.sparkContext.defaultParallelism, 2 * total // INDEX_LETTERS)
    dealt = words.select("word", "n", ends.alias("e")).select("word", "n", "e.mirrored", F.pmod(F.hash("e.end"), F.lit(indexes)).alias("index"))
    parts = dealt.groupBy("mirrored", "index").agg(F.ceil(F.sum(letters) / INDEX_LETTERS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    split = dealt.join(small_side(parts), ["mirrored", "index"]).select("*", own.alias("own"), other.alias("other"))
    role = lambda part, asking, listed, asked: F.struct(part.alias("part"), asking.alias("asking"), F.lit(listed).alias("listed"), F.lit(asked).alias("asked"))
    own, other = F.col("own"), F.col("other")
    roles = F.when(own == other, F.array(role(own, own, True, True))).otherwise(F.array(role(own, other, True, False), role(other, own, False, True)))
    met = split.select("mirrored", "index", "word", "n", F.explode(roles).alias("r")).select("mirrored", "index", "word", "n", "r.*")
    return met.groupBy("mirrored", "index", "part", "asking").applyInArrow(_search, "word string, near string, near_n long")


def _search(table: pa.Table) -> pa.Table:
    mirrored = table["mirrored"][0].as_py()
    listed, asked = table.filter(table["listed"]), table.filter(table["asked"])
    if not len(listed) or not len(asked):
        return _NEAR.empty_table()
    words, queries, counts = listed["word"].to_pylist(), asked["word"].to_pylist(), listed["n"].to_pylist()
    pairs = [(queries[q], words[w], counts[w]) for q, w in near_words(words, queries, mirrored)]
    if not mirrored:  # those with an equal first half come from the other search
        pairs = [p for p in pairs if not p[1].startswith(p[0][: len(p[0]) // 2])]
    return pa.table([pa.array(c, t.type) for c, t in zip(zip(*pairs, strict=True), _NEAR, strict=True)], schema=_NEAR) if pairs else _NEAR.empty_table()


def group_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of ``text`` in ``docs``.

    A word's form is its most frequent near word (of equals the first in
    code-point order), if that is at least ``ratio`` times as frequent; root
    follows forms to the last. Words have at least ``min_length`` letters and
    ``min_count`` occurrences, repeated rows included. Null and empty texts have
    no words, an empty table gives no rows, and other columns are not read.
    """
    words = written(count_words(docs, min_length, min_count), "words")
    near = find_near_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.n"))
    has_form = F.col("form_n") >= ratio * F.col("n")
    forms = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n")
    )
    forms = written(forms, "word_forms")
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for the words with a form. Each round doubles the way that is followed."""
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        links = written(links, "word_roots")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
