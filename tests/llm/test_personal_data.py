"""Personal data compared with plain regular expressions; all identifiers here are made up for the test."""

from __future__ import annotations

import random
import re
import time

from changeflow.llm.personal_data import document_spans, find_personal_data, words_after_email_contexts


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def expected(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, (rx, ok)) in enumerate(FORMATS.items())
             for m in re.finditer(rx, text or "") if ok(m.group())]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    # What contexts add is tested below.
    got = {r.doc_id: [tuple(s) for s in r.spans if not s.kind.startswith("like_")] for r in find_personal_data(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_random_texts(spark):
    rng = random.Random(11)
    parts = ["a.b@c.de", "x@y", "@", ".", "-", " ", "  ", "+", "1", "12", "255.1.2.3", "256.1.1.1", "4111 1111 1111 1111",
             "4111111111111111", "+1 (476) 555-6291", "+49", "(", "é", "😀", "_q@r.s.t@u.v", "0", "\n", "a", "b.c", "%"]
    check(spark, ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(700)])


def test_odd_texts(spark):
    check(spark, [None, "", "7" * 100_000, "1 " * 50_000, "a" * 100_000 + "@b.c", "x@" + "y." * 20_000 + "z", "é" * 50_000 + " 1.2.3.4"])


def test_many_numbers_take_time_in_proportion(spark):
    """A text of 100,000 numbers; the time of a quadratic search would exceed that of all other tests."""
    text = " ".join(str(100_000 + i) for i in range(100_000)) + " mail a@b.cd"
    begin = time.monotonic()
    check(spark, [text])
    assert time.monotonic() - begin < 120


def test_single_words_are_contexts(spark):
    texts = [f"Phone: +1 (476) 555-62{i:02d}" for i in range(20)] + ["Phone: 476/555/6299"]
    assert learned(spark, texts) == {("476/555/6299", "like_phone")}


def test_contexts_reveal_other_identifiers(spark):
    texts = [f"call customer phone +1 (476) 555-62{i:02d} today" for i in range(20)]
    texts += ["write customer phone 476/555/6299 down", "room number 12345678 is free"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = {r.doc_id: [s for s in r.spans if s.kind.startswith("like_")] for r in find_personal_data(docs).collect()}
    assert {i for i, spans in learned.items() if spans} == {20}
    (span,) = learned[20]
    assert (texts[20][span.start:span.end], span.kind) == ("476/555/6299", "like_phone")


def learned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(texts[r.doc_id][s.start:s.end], s.kind) for r in find_personal_data(docs).collect() for s in r.spans if s.kind.startswith("like_")}


def test_contexts_of_addresses_reveal_words_of_any_form(spark):
    texts = [f"Your contact e-mail: user{i}@example.com or write to b{i}@example.com" for i in range(30)]
    texts += ["Your contact E-Mail: anna(at)example.com now", "so write to us"] + ["we write to them"] * 20
    assert learned(spark, texts) == {("anna(at)example.com", "like_email")}


def test_common_words_before_addresses_by_chance_are_not_listed(spark):
    texts = [f"it was u{i}@mail.test there" for i in range(5)] + ["so it was good and it was late"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert words_after_email_contexts(docs, document_spans(docs, "doc_id", "text"), "doc_id", "text") is None


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
