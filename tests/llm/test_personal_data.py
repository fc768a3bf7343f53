"""Personal data equals a plain search with Python's re; all addresses, numbers and names are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ebbflow.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(x) <= 255 for x in match.split(".") if kind == "ip"),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def expected(text):
    return {kind: [m.span() for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
            for kind, pattern in PATTERNS.items()}


def odd_texts():
    random.seed(11)
    pieces = ["a@b.c", "_d@e.f", "x.y+z@mail.example.com", "10.0.0.255", "1.2.3.256", "001.02.3.4", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "+1 (212) 555-0100", "+12 34", "é", "😀", " ", "\n", ".", "@", "-", "7", "000", "+", "0.0.0.0",
              "00.0.00.0", "word"]
    texts = ["".join(random.choices(pieces, k=random.randint(1, 40))) for _ in range(400)]
    return [*texts, None, "", "a@b.c " * 700]


#: Long runs that must not take quadratic time, and the IP addresses in them.
RUNS = {"1" * 300_000: [], "a" * 300_000 + "@": [], "+1" + ")" * 300_000: [],
        "1." * 100_000 + "x": [(8 * k, 8 * k + 7) for k in range(25_000)]}


def test_spans_equal_a_plain_search(documents):
    texts = odd_texts() + list(RUNS)
    found = personal_data.find_personal_data(documents([(k, t, None, None) for k, t in enumerate(texts)]))
    assert {r.doc_id for r in found.where(F.size("word") > 0).collect()} == set()
    rows = found.select("doc_id", "row", *PATTERNS).collect()
    assert len(rows) == len(texts) and {r.row for r in rows} == {"r"}
    for row in rows:
        text = texts[row.doc_id]
        want = expected("") | {"ip": RUNS[text]} if text in RUNS else expected(text)
        assert {k: [(s.start, s.end) for s in row[k]] for k in PATTERNS} == want, text


@pytest.fixture
def letters():
    """Made-up letters: one name always stands near one address, another mostly; one page is copied."""
    random.seed(2)
    prose = lambda n: " ".join("".join(random.choices("abcdefghij", k=5)) for _ in range(n))
    rows = [f"{prose(9)} Quillon writes from quil@example.com {prose(9)}" for _ in range(6)]
    rows += [f"{prose(9)} Brandel or quil@example.com {prose(9)}" for _ in range(4)] + [f"{prose(9)} brandel {prose(5)}" for _ in range(8)]
    rows += [f"ask Tomsen at tom@example.com about {prose(12)}"] * 1 + ["the same page by Marlit, mar@example.com, for all of you"] * 9
    return rows + [f"{prose(30)} writes from home or" for _ in range(400)]


def test_words_that_give_an_address_away_are_taken_out(documents, letters):
    docs = documents([(k, t, None, None) for k, t in enumerate(letters)])
    words, _ = personal_data.revealing_words(docs.select("text"))
    assert {r.term: r.generalise for r in words.collect()} == {"quillon": False, "brandel": True}
    clean = personal_data.sanitise(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert " " + texts[0].split("  ")[1][:18] == " writes from [email"[:19]
    assert " B. or [email] " in texts[6] and " b. " in texts[12] and "Marlit, [email], for" in texts[20]
    assert texts[100] == letters[100]


def test_texts_stay_in_place_if_few_have_revealing_words(documents, letters):
    found = personal_data.find_personal_data(documents([(k, t, None, None) for k, t in enumerate(letters)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert found.where(F.size("word") > 0).count() == 18


def test_overlapping_spans_go_together(documents):
    text = "call +4111 1111 1111 1111 or x"
    assert [r.text for r in personal_data.sanitise(documents([(1, text, None, None), (2, None, None, None)])).orderBy("doc_id").collect()] \
        == ["call +[card] or x", ""]


def test_query_lists_spans_in_order(spark, documents, tmp_path):
    text = "😀 a@10.0.0.1 +1 (212) 555-0100"
    documents([(1, text, None, None), (2, None, None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    spans = "email:2:12,ip:4:12,phone:13:30"
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone, rows[1].spans) == (1, 1, 0, 1, spans)
    assert rows[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (rows[2].spans, rows[2].base_sha256) == ("", hashlib.sha256(b"").hexdigest())
