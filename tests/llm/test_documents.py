"""Operators on document texts, held against brute force on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbflow.llm import decontamination, languages, near_duplicates, quality, rans, token_files, toxicity
from ebbflow.llm.components import components

WORDS = [a + b for a in "ka lo mi nu re si to va".split() for b in "bar den fil gor hun jet kol".split()]
ODD = [None, "", " \n\t ", "one", "Ünï Σ ßtraße, naïve; 你好 🙂", "a\x00b", "same words here", "same words here"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for k in rng.sample(range(len(words)), edits):
        words[k] = f"new{seed}{k}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)  # so that large groups meet in blocks
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    base = prose(1, 120)
    texts = ODD + [base] * 3 + [edited(base, k, 1 + k % 9) for k in range(40)] + [prose(k, 60) for k in range(9, 25)]
    rows = [(k, t, "en", "s") for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(rows), 2, 80).collect()}

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()}
    sets, owner = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((owner[a], owner[b]))
                owner = [low if x == high else x for x in owner]
    assert [got[k].component_id for k in range(len(texts))] == owner
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_one_row_of_each_group_stays_whatever_its_id(documents):
    base, other, third = prose(1, 120), prose(2, 120), prose(3, 120)
    rows = [(1, base), (5, edited(base, 1, 1)), (5, other), (6, other), (7, third), (7, third), (None, third),
            (None, prose(4, 90)), (None, prose(4, 90)), (8, None), (9, "")]
    docs = documents([(k, text, "en", "s") for k, text in rows])
    got = near_duplicates.without_near_duplicates(docs)
    assert got.columns == docs.columns
    expected = [(1, base), (5, other), (7, third), (None, prose(4, 90)), (8, None), (9, "")]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(expected, key=str)


def test_near_duplicates_of_nothing(documents):
    assert near_duplicates.near_duplicates(documents([])).collect() == []


def test_estimate_is_close_to_the_similarity():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(0, 2**64, 4000, np.uint64))
    b = np.unique(np.concatenate([a[:3000], rng.integers(0, 2**64, 1000, np.uint64)]))
    x, y = near_duplicates.registers(a), near_duplicates.registers(b)
    assert abs(near_duplicates.estimate(x, y, len(a), len(b)) - 0.6) < 0.15


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 50), (61, 60)], "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(31), 0), 50: 50, 60: 60, 61: 60}


def test_benchmark_items_are_found_despite_edits(spark, documents):
    items = [(k, prose(100 + k, 30)) for k in range(20)] + [(20, None), (21, "too short"), (22, prose(7, 9))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    inside = lambda text: f"{prose(3, 50)} {text.upper()}! {prose(4, 50)}"
    rows = [(k, inside(edited(t, k, k % 4)), "en", "s") for k, t in items[:20]]
    rows += [(22, inside(items[22][1]), "en", "s")] + [(100 + k, t, "en", "s") for k, t in enumerate([*ODD, prose(5, 900)])]
    docs = documents(rows)
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated(docs, benchmark).collect()}
    assert got == {(k, k): k % 4 for k in range(20)} | {(22, 22): 0}
    kept = decontamination.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(100, 109))
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(rows)


def test_short_benchmark_items_are_found_wherever_edits_fall():
    items = [prose(300 + n, n) for n in range(1, 22)]
    index = decontamination.ItemIndex(list(range(1, 22)), items)
    texts, expected = [], []
    for n, item in enumerate(items, 1):
        for seed in range(30):
            edits = seed % (n // 5 + 1) if n >= 8 else 0
            texts.append(f"before it {edited(item, seed, edits)} after it")
            expected.append((n, edits))
    found = [{h["item_id"]: h["edits"] for h in own} for own in index.matches(pa.array(texts))]
    assert [(n, own.get(n)) for (n, _), own in zip(expected, found, strict=True)] == expected
    assert 7 not in {h["item_id"] for h in next(index.matches(pa.array([edited(items[6], 1, 1)])))}


def test_walks_find_edited_items_almost_surely():
    items = [prose(1000 + k, n) for k, n in enumerate((8, 9, 10, 12, 15, 25) * 60)]
    index = decontamination.ItemIndex(list(range(len(items))), items)
    texts = [f"before {edited(t, k, len(t.split()) // 5)} after" for k, t in enumerate(items)] + [*items, " ".join(items)]
    found = [{h["item_id"] for h in own} for own in index.matches(pa.array(texts))]
    n = len(items)
    assert sum(k in own for k, own in enumerate(found[:n])) > 0.99 * n
    assert all(k in own for k, own in enumerate(found[n:-1])) and found[-1] == set(range(n))


def test_edit_distance_equals_the_textbook_table():
    rng = random.Random(2)
    for _ in range(500):
        item, words = ([rng.randrange(4) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        row = [0] * (len(words) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(words, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        places = decontamination.word_places(np.array(item))
        assert decontamination.nearest_window(places, len(item), np.array(words))[0] == min(row)


@pytest.mark.parametrize("n", [0, 1, 5, rans.LANES * rans.CHECKPOINT_STEPS + 77])
def test_ids_survive_coding_from_any_checkpoint(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 5000
    table = rans.Table.from_bytes(rans.Table.of_counts(np.bincount(ids, minlength=1)).to_bytes())
    words, marks = rans.encode(ids, table)
    assert (rans.decode(words, marks, table, n) == ids).all()
    assert (rans.decode(words, marks, table, n, n - n // 50, n) == ids[n - n // 50:]).all()


def test_western_words_skip_the_full_tokenizer():
    known = token_files.WordIds(token_files.tokenizer_path())
    # made-up words, some with marks that belong to contractions elsewhere
    words = ["Élanuße,", "straßen***", "ñandú's", "l'été", "ÿÀ'", "a×b", "Wort,&&&", "e\u0301", "$$$"]
    assert [known.of_text(w) for w in words] == [known._encoded(w) for w in words]
    want = known._encoded("Überschär***")
    known.tokenizer = None
    assert known.of_text("Überschär***") == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_what_the_tokenizer_gives(spark, documents, tmp_path, name):
    from tokenizers import Tokenizer
    path = token_files.tokenizer_path(name)
    assert token_files.splits_into_words(path) == name.startswith("word")
    texts = [*ODD, "Hello  hello", "It's 12,5% é don't", "Words, and more words.\r\nx y", prose(1, 3000)]
    token_files.write_token_files(documents([(9 - k, t, "en", "s") for k, t in enumerate(texts)]), str(tmp_path / "t"), path)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(9 - k for k in range(len(texts)))
    start = 0
    for row in got:
        own = Tokenizer.from_file(path).encode(texts[9 - row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, own)
        start += len(own)
    token_files.write_token_files(documents([]), str(tmp_path / "none"), path)
    assert token_files.token_digests(spark, str(tmp_path / "none")).collect() == []


def test_languages_of_unseen_and_mixed_texts(documents):
    """Two invented languages; texts with ids that aren't held out teach them."""
    one, two = "der und nicht werden schule".split(), "los que para ciudad noche".split()
    speak = lambda words, seed, n: " ".join(random.Random(seed).choice(words) for _ in range(n))
    rows = [(k, speak((one, two)[k % 2], k, 40), "ab"[k % 2], None) for k in range(80)]
    rows += [(900 + k, t, None, None) for k, t in enumerate([*ODD[:3], "12 34", speak(one, 1, 60) + " " + speak(two, 2, 30)])]
    model = languages.LanguageModel(documents(rows))
    got = {r.doc_id: r for r in languages.label_languages(documents(rows), model).collect()}
    assert all(got[k].language.lang == "ab"[k % 2] for k in range(80))
    assert [got[900 + k].language.lang for k in range(5)] == ["und"] * 4 + ["a"]
    assert [(s.lang, s.first_word, s.n_words) for s in got[904].spans] == [("a", 0, 60), ("b", 60, 30)]
    empty = documents([])
    assert languages.label_languages(empty, languages.LanguageModel(empty)).collect() == []


def test_toxic_texts_score_higher(spark, documents):
    """The insults are made up for the test, but for the one that the fixed list knows."""
    rows = [(k, prose(k, 40) + (" you idiot zorgul" if k % 3 == 0 else ""), "en", "s") for k in range(240)]
    rows += [(900 + k, t, "en", "s") for k, t in enumerate(ODD)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(240)] + [(900, None)], "doc_id long, toxic int")
    docs = documents(rows)
    model = toxicity.ToxicityModel(docs, labels)
    got = {r.row.doc_id: r.score for r in model.score(docs).collect()}
    held = [k for k in range(240) if zlib.crc32(str(k).encode()) % 3 == 1]
    assert min(got[k] for k in held if k % 3 == 0) >= toxicity.THRESHOLD > max(got[k] for k in held if k % 3)
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == len(rows)
    assert toxicity.without_toxic(docs, labels.limit(0)).columns == docs.columns


def test_quality_counts_equal_brute_force(documents):
    texts = [*ODD, "a b c a b c a b c d", "x x x x", "l1 a\nl1 a\n\n \nl2", "#tag & <b>", prose(1, 80), "the end of it " * 30]
    got = {r.doc_id: r for r in quality.judge(documents([(k, t, "en", "s") for k, t in enumerate(texts)])).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(grams)
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = len({i + j for i, g in enumerate(grams) if often[g] > 1 for j in range(3)})
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeated)
        assert got[k].base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (got[k].base_failed and got[k].kept)


def test_letter_case_and_bounds_of_words():
    from ebbflow.llm.words import word_hashes
    texts = pa.array(["Ab c", None, "", "c ab", "ab"])
    ((_, words, bounds),) = word_hashes(texts)
    assert bounds.tolist() == [0, 2, 2, 2, 4, 5]
    assert words[0] == words[3] == words[4] and words[1] == words[2] and words[0] != words[1]


def test_tokenizer_folder_comes_from_the_environment():
    assert token_files.tokenizer_path("x.json") == os.path.join(os.environ["TOKENIZER_DIR"], "x.json")
