"""Personal data found by form and by context. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import re

import pytest

from tablewatch.llm import personal_data
from tablewatch.llm.personal_data import KINDS, find_personal_data, known_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "write to a.b@c.example_d@e.example or @f.example, g@h and i@j.example@k.example",
    "1.2.3.4.5.6.7.8 and 1.2.3.256 and 0001.002.3.4 and 1.2.3",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 4111111111111111",
    "+1 (555) 010-0199, +44 20 7946 0000.+49 30 1234, +12, ++49-30-1234567-",
    "ünï ä+1 555 010 0199 é x@é.example y@z.example",
    "", " ", "@", "+", "1" * 5000, "a" * 5000 + "@", "1." * 3000, "+1" + " " * 3000,
]


def _plain(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            odd = [int(d) for d in digits[::-1]]
            luhn = sum(odd[::2]) + sum(2 * d - 9 * (d > 4) for d in odd[1::2])
            fits = {
                "email": True,
                "ip": name == "ip" and all(len(p) < 99 and int(p) <= 255 for p in match[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[name]:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_known_forms_equal_plain_patterns(text):
    assert known_spans(text) == _plain(text)


def test_contexts_of_known_values_give_away_unseen_ones(spark):
    rows = [(i, f"text {i}: please call me on +1 555 01{i:02} 0{i:03} tomorrow", "clash") for i in range(15)]
    rows += [(100 + i, f"well {i} my e-mail address is p{i}@mail.example thanks", "clash") for i in range(15)]
    hidden = {200: ("phone", "555 0199 777"), 201: ("email", "ann (at) mail.example"), 202: ("phone", "555-0199-777")}
    rows += [
        (200, "so please call me on 555 0199 777 tomorrow", None),
        (201, "hm my e-mail address is ann (at) mail.example thanks", None),
        (202, "elsewhere stands 555-0199-777 without a hint", None),
        (203, "the part number is 777 0199 555 here", None),
        (204, None, None),
        (205, "", None),
        (None, "call +1 555 010 0199", None),
        (0, rows[0][1], "clash"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    found = find_personal_data(docs).collect()
    assert len(found) == len(rows)
    texts = {i: text for i, text, _ in rows}
    for row in found:
        new = [span for span in row.spans if span not in row.known]
        assert [span for span in row.spans if span in row.known] == row.known
        wanted = hidden.get(row.doc_id)
        assert [(KINDS[s.kind], texts[row.doc_id][s.start : s.end]) for s in new] == ([wanted] if wanted else []), row


def test_mixed_contexts_give_nothing_away(spark):
    rows = [(i, f"see the 555 0{100 + i} {i:02}") for i in range(20)]
    rows += [(100 + i, f"see the +1 555 0{100 + i} {i:02}") for i in range(20)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(row.spans == row.known for row in found)
    assert sum(len(row.known) for row in found) == 20


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(none).collect() == []


def test_spans_are_written_by_kind_and_place(spark):
    docs = spark.createDataFrame([(1, "a@b.example 10.0.0.1"), (2, "nothing")], "doc_id long, text string")
    found = find_personal_data(docs).select("doc_id", personal_data.written_spans("spans").alias("spans"))
    assert {r.doc_id: r.spans for r in found.collect()} == {1: "email:0:11,ip:12:20", 2: ""}
