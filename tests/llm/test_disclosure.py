"""Personal data against the plain patterns, and words that give it away. All data is made up for the test."""

import random
import re

from opslake.llm.disclosure import find_disclosures, luhn, personal_data, sanitised

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {"email": [m.span() for m in re.finditer(EMAIL, text)],
            "ip": [m.span() for m in re.finditer(IP, text) if all(int(x) <= 255 for x in m[0].split("."))],
            "card": [m.span() for m in re.finditer(CARD, text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))],
            "phone": [m.span() for m in re.finditer(PHONE, text) if 9 <= len(digits(m)) <= 15]}


def test_spans_match_the_plain_patterns():
    rng = random.Random(7)
    parts = ["a", "@", ".", "-", "b.c", "1", "22", "+4", " ", "4111111111111111", "1.2.3.4", "é", "(0)", "300", "x@y.z", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert personal_data(text) == plain(text), text
    assert personal_data("1.2.3." + "0" * 5_000 + "7 and 1.2.3." + "9" * 5_000)["ip"] == [(0, 5_007)]
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_words_that_go_with_an_entity(spark):
    rng = random.Random(8)
    filler = lambda: " ".join(f"w{rng.randrange(200)}" for _ in range(30))
    rows = [(i, f"{filler()} Zorblatt anna@mail.example {filler()}") for i in range(12)]
    rows += [(i, filler()) for i in range(12, 60)] + [(60, None), (61, ""), (62, "one@time.example only"), (None, "10.0.0.1")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, row int")
    got = {r.doc_id: r for r in find_disclosures(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows[:12]:
        at = text.index("Zorblatt")
        assert got[i].spans == f"{got[i].base},term:{at}:{at + 8}" and got[i].n_email == 1
        assert sanitised(text, got[i].spans) == text.replace("Zorblatt anna@mail.example", " [email]")
    assert all(got[i].spans == got[i].base for i in (*range(12, 63), None))
    assert got[None].base == "ip:0:8" and find_disclosures(docs.limit(0)).count() == 0


def test_revealing_words_are_found_away_from_the_entity(spark):
    rng = random.Random(9)
    filler = lambda: " ".join(f"w{rng.randrange(400)}" for _ in range(30))
    texts = [f"{filler()} Zorblatt anna@mail.example {filler()}" for _ in range(20)]
    texts[0] += " é zorblatt left"
    texts += [filler() for _ in range(60)] + ["ask\nZORBLATT for it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.spans for r in find_disclosures(docs).collect()}
    for i, text in enumerate(texts):
        assert [s for s in got[i].split(",") if s.startswith("term")] == [
            f"term:{m.start()}:{m.end()}" for m in re.finditer("zorblatt", text, re.I)]


def test_entities_seen_a_few_times_are_judged(spark):
    rng = random.Random(10)
    filler = lambda: " ".join(f"w{rng.randrange(300)}" for _ in range(100))
    beside = [("Quorvane", "q@mail.example")] * 2 + [("Brindlow", "+49 30 1234567")] * 3 + [("Onceling", "once@mail.example")]
    texts = [f"{filler()} {name} {entity} {filler()}" for name, entity in beside] + [filler() for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.spans for r in find_disclosures(docs).collect()}
    terms = {texts[i][int(a):int(b)] for i in got for kind, a, b in (s.split(":") for s in got[i].split(",") if s) if kind == "term"}
    assert terms == {"Quorvane", "Brindlow"}
