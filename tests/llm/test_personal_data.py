"""Personal data against plain patterns, and unseen identifiers. All values are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from lotpulse.llm import personal_data


def luhn(value: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", luhn),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
]
TEXTS = [
    None, "", "a@b.co, x.y+z@sub.example.org. a@b @c.d a@b..c", "a@b.c@d.e a@b.c_x@d.e a@b.c.%x@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255",
    "1.2.3 1.2.3.4.", "4111 1111 1111 1111", "4111-1111-1111-1111 5", "4111111111111111", "4111111111111112", "0 0 0 0 0 0 0 0 0 0 0 0 0 0",
    "+1 (555) 010-9999", "+44 20 7946 0958.", "+1", "++15550109999 +1 2 3", "+1 555 010 9999 +1 555 010 9998", "é中\U0001f600 a@b.co \U0001f600 9.9.9.9",
    "7" * 50_000, "+1" * 9000, "a." * 40_000, "1.1.1." * 9000, "x" * 70_000 + "@y.z", "+1" + " 2" * 30_000, "4111 1111 1111 1111\n4111 1111 1111 1111",
]


def expected(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), kind, m.end()) for kind, (pattern, good) in enumerate(PATTERNS)
                  for m in re.finditer(pattern, text or "") if good(m[0]))


def spans_of(docs):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}


def test_base_spans_equal_plain_patterns(documents, small_documents):
    got = spans_of(documents(list(enumerate(TEXTS))))
    for i, text in enumerate(TEXTS):
        assert [s for s in got[i] if s[1] < 4] == expected(text), (text or "")[:80]
    got = spans_of(small_documents)
    for row in small_documents.collect():
        assert [s for s in got[row.doc_id] if s[1] < 4] == expected(row.text), row.doc_id


def test_contexts_of_seeds_find_unseen_identifiers(documents):
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = [(i, f"text {i} please contact: +1 555 {digits(3)} {digits(4)} end") for i in range(60)]
    rows += [(100, "write, please contact: 5550109999x today"), (101, "and 5550109999x once more"), (102, "part no: 8881234567x")]
    got = spans_of(documents(rows))
    assert got[100] == [(23, 4, 34)] and got[101] == [(4, 4, 15)]
    assert got[102] == []


def test_values_of_any_form_behind_a_learned_label(documents):
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = [(i, f"w{i} phone: +1 555 {digits(3)} {digits(4)} end") for i in range(60)]
    values = ["555 010 9999", "(555) 010-9999", "1234 5678 9012 3456", "AB-12", "QXZRT", "5550109999"]
    rows += [(100 + i, f"my phone: {value}, thanks") for i, value in enumerate(values)]
    rows += [(200, "call 555 010 9999, or AB-12 and QXZRT"), (201, "page: AB-12 and colour: QXZRT")]
    got = spans_of(documents(rows))
    for i, value in enumerate(values):
        assert got[100 + i] == [(10, 4, 10 + len(value))], value
    assert got[200] == [(5, 4, 17)] and got[201] == []


def test_plain_words_in_front_of_seeds_introduce_long_numbers(documents):
    rng = random.Random(6)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = [(i, f"w{i} please call me on +1 555 {digits(3)} {digits(4)} today") for i in range(60)]
    rows += [(100, "just call me on 5550109999 today"), (101, "he sat me on 12 chairs"), (102, "parts made in 8881234567 pieces")]
    got = spans_of(documents(rows))
    assert got[100] == [(16, 4, 26)] and got[101] == got[102] == []


def test_text_with_very_many_matches(documents):
    """Far more matches than a block of running positions holds, base matches among them."""
    text = " ".join(f"{i:06d} id: {i:07d}" + (f" 10.0.{i // 256 % 256}.{i % 256}" if i % 3 == 0 else "") for i in range(50_000))
    started = time.monotonic()
    got = spans_of(documents([(1, text)]))[1]
    assert time.monotonic() - started < 60
    assert [s for s in got if s[1] < 4] == expected(text)


def test_candidates_inside_and_around_base_matches(spark):
    """Every candidate is kept that touches no base match, however base matches overlap."""
    rng = random.Random(8)
    for _ in range(20):
        base = sorted((a := rng.randrange(3000), rng.randrange(4), a + rng.randrange(1, 40), "", "") for _ in range(rng.randrange(60)))
        edges = sorted(rng.sample(range(3000), 600))
        found = [(a, 4, b, "", "") for a, b in zip(edges[::2], edges[1::2])]
        kind = "array<struct<start:int,kind:int,end:int,value:string,label:string>>"
        row = spark.createDataFrame([(base, found)], f"base {kind}, found {kind}")
        got = row.select(personal_data.without_overlaps(row.base, row.found)).first()[0]
        assert [tuple(m) for m in got] == [c for c in found if not any(b[0] < c[2] and c[0] < b[2] for b in base)]


def test_empty_table_repeated_rows_and_clashing_columns(documents):
    assert personal_data.find_personal_data(documents([])).count() == 0
    docs = documents([(1, "a@b.co"), (1, "a@b.co"), (None, "1.1.1.1")]).selectExpr("*", "1 as label", "2 as value", "3 as score")
    rows = personal_data.find_personal_data(docs, keep=("doc_id", "label", "value", "score")).collect()
    assert sorted((str(r.doc_id), r.label, r.value, len(r.spans)) for r in rows) == [("1", 1, 2, 1), ("1", 1, 2, 1), ("None", 1, 2, 1)]


def test_counts_of_each_kind(documents, spark, tmp_path):
    rows = [(1, "a@b.co, c@d.org and 10.0.0.1"), (2, "4111 1111 1111 1111"), (3, "call +1 (555) 010-9999"), (4, None)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone)
             for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert found == {1: (2, 1, 0, 0), 2: (0, 0, 1, 0), 3: (0, 0, 0, 1), 4: (0, 0, 0, 0)}
