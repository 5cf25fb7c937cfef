"""Personal data against plain patterns, and identifiers that only their context gives away. All of it is made up for the tests."""

import random
import re

from tessera.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, kind string, start int"


def check_digit_is_right(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and check_digit_is_right(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def plain(text):
    return [(k, m.start(), m.end()) for k, p in FORMS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_equals_plain_patterns_on_random_texts(spark):
    rng = random.Random(11)
    parts = ["a", "b.c", "@", ".", "x-y", "+", "4", "255", "10.0.0.1", " ", " ", "-", "(", ")", "\n", "\x01", "é", "𝒳", "4111 1111 1111 1111", "+49 30 1234567", "me@mail.org", "00"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 25))), "", 0) for i in range(3000)]
    rows += [(None, "me@mail.org", "", 0), (1, "me@mail.org", "", 0), (1, "me@mail.org", "", 0), (5000, None, "", 0), (5001, "", "", 0)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted((r.doc_id or -1, [(s.kind, s.start, s.end) for s in r.found if not s.kind.startswith("likely")]) for r in found)
    assert got == sorted((r[0] or -1, plain(r[1])) for r in rows)


def test_long_runs_take_no_longer(spark):
    texts = ["a" * 400_000, "1" * 400_000, "1." * 200_000, "1 " * 200_000, "+1" + " " * 400_000, "a.b@" * 100_000, "0" * 400_000 + ".1.1.1"]
    found = personal_data.find_personal_data(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    sizes = {r.doc_id: len(r.found) for r in found}
    assert sizes[0] == sizes[1] == sizes[3] == sizes[4] == 0
    assert sizes[2] == 50_000 and sizes[6] == 1


def test_context_gives_unseen_identifiers_away(spark):
    texts = [f"Please call me on +49 30 55512{i:02}, thanks" for i in range(12)]
    texts += ["Please call me on 030 5551299, thanks", "The parcel has number 030 5551299 on it", "The parcel has number 77551299 on it", "Call me on Monday"]
    found = personal_data.find_personal_data(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.found] for r in found}
    assert found[12] == [("likely_phone", "030 5551299")]
    assert found[3] == [("phone", "+49 30 5551203")]
    assert found[13] == found[14] == found[15] == []


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
