"""Text operators against brute force, exact round trips and odd rows.

All texts here are made up for the tests, corrupted and chat-like ones included.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstats.llm import chat, compression_quality, licenses, mixing, near_duplicates, quality_rules, repeats, sharding, token_counts
from tests.conftest import small_dir, spark

__all__ = ["small_dir", "spark"]

SENTENCE = "the old river runs past seven quiet mills and a bridge of grey stone before it meets the northern sea in late spring"
ODD = [None, "", " ", "\n\n", "one", "a\tb  c", "é ü ß 漢字 🎉", "x " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, a repeated row, a null key, and columns named like results."""
    texts = [*ODD, SENTENCE, SENTENCE, SENTENCE.replace("grey", "brown"), SENTENCE.upper()]
    rows = [(i, t, "en", 0.5, -1) for i, t in enumerate(texts)] + [(0, None, None, None, None), (None, SENTENCE, "en", 1.0, 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, shard int")


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


def test_a_new_shard_only_takes_rows_and_slots_have_no_gaps(spark):
    keys = spark.range(5000).withColumn("shard", sharding.rendezvous_shard(F.col("id"), [1.0] * 8))
    grown = keys.withColumn("grown", sharding.rendezvous_shard(F.col("id"), [1.0] * 9))
    assert grown.where("grown != shard and grown != 8").isEmpty()
    slots = sharding.with_slots(keys).groupBy("shard").agg(F.collect_set("slot").alias("slots"), F.count("*").alias("n")).collect()
    assert all(sorted(r["slots"]) == list(range(r["n"])) and 500 < r["n"] < 750 for r in slots)


def test_shard_sizes_follow_the_weights(spark):
    shards = spark.range(20000).select(sharding.rendezvous_shard(F.col("id"), [3.0, 1.0, 0.0]).alias("s")).groupBy("s").count()
    counts = {r["s"]: r["count"] for r in shards.collect()}
    assert set(counts) == {0, 1} and abs(counts[0] - 15000) < 400


def test_inner_license_names_are_suppressed(spark):
    texts = [
        "Released under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        "nothing to see",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(df).collect()}
    assert [rows[i]["labels"] for i in range(5)] == ["gpl,gpl-3.0", "apache-2.0", "cc-by,cc-by-nc,reserved", "", ""]
    assert (rows[2]["n_base"], rows[2]["first_word"], rows[2]["last_word"]) == (2, 2, 7)
    assert rows[4]["n_words"] == 0 and rows[3]["score"] == 0.0


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\|end|>", "<<|end|>", "a\\b\n<|turn|>user\n", ""])
def test_rendered_turns_read_back(text):
    formatted, start, end = chat.render_turn("assistant", text)
    assert chat.parse_turn(formatted) == ("assistant", text)
    assert chat.unescape(formatted[start:end]) == text
    assert not any(control in chat.escape(text) for control in chat.CONTROLS)


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 1, "message", "user", "hi"),
        (1, 1, 1, "message", "assistant", "draft"),
        (1, 1, 2, "regenerate", None, None),
        (1, 1, 4, "delta", None, "lo"),
        (1, 1, 3, "delta", None, "hel"),
        (1, 0, 2, "edit", None, "hey"),
        (None, 0, 1, "message", "user", None),
    ]
    events = spark.createDataFrame(log, "conv_id long, message int, seq int, kind string, role string, text string")
    rows = {r["conv_id"]: r for r in chat.read_back(chat.render_conversations(events)).collect()}
    assert rows[1]["turns_sha256"] == hashlib.sha256(b"user\nhey\nassistant\nhello\n").hexdigest()
    assert (rows[1]["loss_chars"], rows[1]["loss_sha256"]) == (5, hashlib.sha256(b"hello").hexdigest())
    assert rows[None]["n_turns"] == 1


def test_repeated_windows_match_brute_force(documents):
    measured = {r["doc_id"]: r for r in quality_rules.text_measures(documents).collect()}
    for row in documents.select("doc_id", "text").collect():
        words = (row["text"] or "").split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        assert measured[row["doc_id"]]["n_repeat_words"] == len(covered)


def test_quality_rules_accept_odd_rows(docs):
    rows = quality_rules.judge_documents(docs).collect()
    assert len(rows) == docs.count() and not any(r["kept"] for r in rows if r["n_words"] < 20)


def smallest_reachable(docs):
    """The smallest doc_id that links on two-word shingles lead to, from comparing all pairs."""
    sets = {}
    for row in docs.select("doc_id", "text").collect():
        words = (row["text"] or "").encode().lower().split()
        sets[row["doc_id"]] = frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)
    smallest = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= low != max(smallest[a], smallest[b])
            smallest[a] = smallest[b] = low
    return smallest


def test_near_duplicates_match_all_pairs(documents):
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(documents, size=2).collect()}
    assert got == smallest_reachable(documents)


def test_large_groups_of_related_texts_lose_no_link(spark):
    """Texts from one template whose similarities lie on both sides of the limit."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = [f"w{k}" for k in range(120)]
        for _ in range(rng.choice([4, 8, 9, 10, 12])):
            words[rng.randrange(120)] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = smallest_reachable(docs)
    assert 10 < len(set(expected.values())) < 390
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs, size=2).collect()}
    assert {i: (c, expected[i]) for i, c in got.items() if c != expected[i]} == {}


def test_pairs_above_the_limit_are_found_among_texts_just_below_it(spark):
    """Texts share 170 of 200 words with all others (similarity 0.74) and 9 more with their partner (0.81)."""
    common = [f"c{k}" for k in range(170)]
    rows = [(i, " ".join([*common, *(f"p{i // 2}_{k}" for k in range(9)), *(f"u{i}_{k}" for k in range(21))])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs, size=1).collect()}
    assert {i: c for i, c in got.items() if c != i - i % 2} == {}


def test_blocks_of_a_large_group_keep_every_connection(spark, monkeypatch):
    """Texts drawn from few words have no rare shingles, so all of them are compared."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 64)
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{k} ." for k in sorted(rng.sample(range(44), 38)))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = smallest_reachable(docs)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs, size=2).collect()}
    assert got == expected


def test_near_duplicates_accept_odd_rows(docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    assert {r["component_id"] for r in rows if r["doc_id"] in (8, 9, 11)} == {8}


def test_token_counts_equal_the_library(docs, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = token_counts.Tokenizer.from_file(path)
    table = docs.select("doc_id", "text").union(documents.select("doc_id", "text").limit(60)).withColumn("n", F.xxhash64("text"))
    counts = {(r["doc_id"], r["n"]): r["n_tokens"] for r in token_counts.count_tokens(table, path).collect()}
    for row in table.collect():
        assert counts[row["doc_id"], row["n"]] == len(tokenizer.encode(row["text"] or "", add_special_tokens=False))


@pytest.mark.parametrize("suffix_array_snippets", [500, 2])
def test_repeat_removal_matches_brute_force(documents, monkeypatch, suffix_array_snippets):
    monkeypatch.setattr(repeats, "SUFFIX_ARRAY_SNIPPETS", suffix_array_snippets)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(documents).collect()}
    seen = set()
    for row in sorted(documents.select("doc_id", "text").collect()):
        text = (row["text"] or "").encode()
        covered = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                covered[i : i + 100] = b"\1" * 100
            seen.add(text[i : i + 100])
        assert got[row["doc_id"]] == bytes(b for b, c in zip(text, covered, strict=True) if not c)


def test_repeat_removal_accepts_odd_rows(docs):
    assert repeats.remove_repeats(docs).count() == docs.count()


def test_quality_scores_tell_held_out_text_apart(spark, docs):
    good = [(i, " ".join(SENTENCE.split()[i % 7 :: 1 + i % 3]) * 3, 1) for i in range(60)]
    bad = [(100 + i, " ".join(w + "###$$" for w in SENTENCE.split()[i % 7 :: 1 + i % 3]) * 3, 0) for i in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = compression_quality.fit_compression_model(table, table.where("doc_id % 5 != 0"))
    scores = compression_quality.score_quality(table.where("doc_id % 5 = 0"), model).collect()
    assert sum((r["score"] >= 0.5) == bool(r["quality"]) for r in scores) >= 0.9 * len(scores)
    assert all(0 <= r["score"] <= 1 for r in compression_quality.score_quality(docs, model).collect())
    unlabelled = compression_quality.fit_compression_model(table, table.limit(0))
    assert compression_quality.score_quality(docs, unlabelled).count() == docs.count()


def test_rates_reach_the_target_shares(documents, docs):
    weights = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2}
    model = mixing.fit_domain_model(documents.select("text", F.col("lang").alias("domain")), list(weights))
    mixed = mixing.mix_to_weights(documents, model, weights)
    totals = mixed.agg(*[F.sum(F.expr(f"n_words * rate * membership[{k}]")) for k in range(4)]).head()
    assert [t / sum(totals) for t in totals] == pytest.approx(list(weights.values()), abs=1e-3)
    assert mixing.mix_to_weights(docs, model, weights).count() == docs.count()
    assert mixing.mix_to_weights(docs.limit(0), model, weights).count() == 0
