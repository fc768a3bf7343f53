"""Spelling variants equal a comparison of every pair of words."""

import random
import zlib
from collections import Counter

import pytest

from ebbflow.llm import spellings


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None))
    return sorted(rows)


def made_up_words(count, letters="abé"):
    """Random words with many near ones, repeated letters and chains of forms."""
    random.seed(3)
    words = {"".join(random.choices(letters, k=random.randint(6, 9))) for _ in range(count)}
    counts = {w: random.choice([5, 6, 30, 200, 5000]) for w in words}
    return counts | {"aaaaaaa": 5, "aaaaaaaa": 25, "aaaaaaaaa": 125, "aaaaaaaaaa": 625, "aaaaaaaaaaa": 3125, "z" * 300: 9,
                     "z" * 299: 900}


@pytest.mark.parametrize("index_words", [2048, 40])
def test_forms_equal_a_comparison_of_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spellings, "INDEX_WORDS", index_words)
    counts = made_up_words(500)
    out = spellings.spelling_forms(spark.createDataFrame(sorted(counts.items()), "word string, n long"))
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == expected(counts)


def test_no_words(spark):
    assert spellings.spelling_forms(spark.createDataFrame([], "word string, n long")).isEmpty()


def test_words_are_counted_in_whole_texts_and_slips_drop_a_letter(documents):
    text = "Letters, LETTERS letter's ÉTÉÉTÉ×a short " * 40
    rows = [(k, text + "x" * 70_000 * (k < 6), "en", "s") for k in range(400)] + [(None, "letters " * 9, None, None), (1, None, None, None), (2, "", "", "")]
    want = Counter()
    for doc, body, *_ in rows:
        for run in "".join(c if c.isalpha() or c == "×" else " " for c in body or "").split():
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            want[run[:mark % len(run)] + run[mark % len(run) + 1:] if mark % 199 == 0 else run] += 1
    want = {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    assert len(want) > 4
    assert dict(map(tuple, spellings.word_counts(documents(rows), slips=True).collect())) == want
