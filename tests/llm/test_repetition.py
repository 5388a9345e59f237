"""Runs of repeated words against a search over every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm.repetition import find_runs, lyndon_lengths, word_runs


def every_run(words, least_words, least_periods):
    """All runs, period by period; a stretch that a smaller period explains is not one."""
    runs = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start : start + length]
            smaller = any(part[d:] == part[:-d] for d in range(1, period))
            if length >= max(least_words, least_periods * period) and not smaller:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    letters = "abcd"[: rng.randint(1, 4)]
    words = [rng.choice(letters) for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 2)):
        at = rng.randint(0, len(words))
        words[at:at] = [rng.choice(letters) for _ in range(rng.randint(1, 5))] * rng.randint(2, 7)
    return words


def test_lyndon_lengths_reach_to_the_next_smaller_suffix():
    rng = random.Random(5)
    for _ in range(1000):
        ranks = np.unique([*made_up_words(rng), "a"], return_inverse=True)[1]
        suffixes = [ranks[i:].tolist() for i in range(len(ranks))]
        smaller = lambda i: next((j for j in range(i + 1, len(suffixes)) if suffixes[j] < suffixes[i]), len(suffixes))
        assert lyndon_lengths(ranks).tolist() == [smaller(i) - i for i in range(len(ranks))]


@pytest.mark.parametrize(("least_words", "least_periods"), [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_a_search_over_every_period(least_words, least_periods):
    rng = random.Random(6)
    for _ in range(1500):
        words = made_up_words(rng)
        assert word_runs([w.encode() for w in words], least_words, least_periods) == every_run(words, least_words, least_periods)


def test_long_repetitive_texts_end_in_time():
    rng = random.Random(7)
    assert word_runs([b"same"] * 300_000, 6, 4) == [(0, 300_000, 1)]
    assert word_runs([b"%d" % (i % 500) for i in range(200_000)], 6, 4) == [(0, 200_000, 500)]
    word_runs([rng.choice([b"a", b"b"]) for _ in range(100_000)], 6, 4)


def test_odd_documents(spark):
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "no no no no no no"), (4, "no no no no no no"), (5, "a b a b a b a b c"),
        (None, "x y x y\x0bx y x y x y x y end"), (6, "plain  text"),
    ]
    docs = spark.createDataFrame([(k, t, "r") for k, t in rows], "doc_id long, text string, runs string")
    found = sorted(([r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed] for r in find_runs(docs).collect()), key=lambda r: r[0])
    assert found == [
        [0, [(0, 6, 1)], "x y end"], [1, [], ""], [2, [], ""], [3, [], ""], [4, [(0, 6, 1)], "no"], [4, [(0, 6, 1)], "no"],
        [5, [(0, 8, 2)], "a b c"], [6, [], "plain text"],
    ]
    assert find_runs(docs.limit(0)).collect() == []
