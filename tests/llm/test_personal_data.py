"""Personal data: patterns against plain searches, and the model on data that no pattern finds. All data is made up."""

from __future__ import annotations

import random
import re

import pytest

from shopfloor.llm.personal_data import KINDS, find_personal_data, fit, known_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0 and bool(doubled)


def plain_search(text: str) -> list[tuple[int, int, str]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c in "0123456789")
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def test_patterns_equal_a_plain_search():
    pick = random.Random(5)
    parts = ["@", ".", "a", "b1", "-", "+", "1", "25", "255", "256", "007", " ", "  ", "(", ")", "4111 1111 1111 1111", "4111111111111111",
             "+1 (692) 555-0100", "x.1@mail.example.com", "10.0.0.1", "é", "\n", "٣"]
    for _ in range(20000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(1, 14)))
        assert known_spans(text) == plain_search(text), text


@pytest.mark.parametrize("text", ["a" * 400_000, "1" * 400_000, "1." * 200_000, "a.b@" * 100_000, "+1 " * 150_000, "1 " * 200_000, "@" * 300_000])
def test_long_texts_take_linear_time(text):
    known_spans(text)


def card(pick: random.Random) -> str:
    start = "4" + "".join(str(pick.randrange(10)) for _ in range(14))
    return next(start + str(d) for d in range(10) if luhn(start + str(d)))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    pick, made = random.Random(7), []
    for i in range(400):
        data = [f"+1 ({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)}", f"ann.{pick.randrange(99)}@mail{i % 9}.example.com", card(pick),
                ".".join(str(pick.randrange(256)) for _ in range(4)), f"version {i % 9}.0", f'token = "{pick.randrange(1 << 80):x}"',
                str(pick.randrange(10 ** 15, 10 ** 16))][i % 7]
        made.append(f"Some words, {data} and more of them.")
    return made


def test_model_finds_slips_and_leaves_other_numbers(texts):
    model = fit(texts)

    def found(text: str) -> list[tuple[str, str]]:
        return [(text[s:e], kind) for s, e, kind in model.find(text, known_spans(text))]

    assert found("call (212) 555-7788 now") == [("(212) 555-7788", "phone")]
    assert found("card 4111.1111.1111.1111, thanks") == [("4111.1111.1111.1111", "card")]
    assert found("write to bob.7@mail3,example.com today") == [("bob.7@mail3,example.com", "email")]
    for text in ["on 2025-11-30 at 10:15:00", "it cost 3,400,000.00 in all", "License, Version 2.0.", "no numbers", "number 4111111111111112", 'token = "9b8e90e7e8c9575180f595"']:
        assert found(text) == []


def test_every_row_keeps_its_known_spans(spark, texts):
    rows = [(i, t, "e") for i, t in enumerate(texts)] + [(None, "10.0.0.1", None), (1, None, None), (2, "", None), (2, "", None), (5, "x " * 50000 + "10.0.0.1", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    found = sorted((str(r.doc_id), [(s.start, s.end, s.kind) for s in r.spans if s.known]) for r in find_personal_data(docs).collect())
    assert found == sorted((str(i), plain_search(t or "")) for i, t, _ in rows)


def test_empty_table_has_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
