"""Personal data: the certain kinds agree with plain pattern matching on made-up text."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardcast.llm.personal_data import certain_spans, find_personal_data, passes_luhn, passes_mod97, personal_data

# Straightforward patterns, scanned from left to right.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = {}
    for kind, pattern in PLAIN.items():
        keep = []
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, m[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                keep.append(m.span())
        out[kind] = keep
    return out


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a@._-+ 0123456789(é%", max_size=60))
def test_certain_spans_equal_plain_matching(text):
    assert certain_spans(text) == plain_spans(text)


# Made-up contact lines.
@pytest.mark.parametrize(
    "text",
    [
        "mail a.b@x-y.example.org_c@d.example, 4111 1111 1111 1111 and +1 (456) 555-2186",
        "10.0.0.256 10.0.0.25 1.2.3.4.5.6.7.8 é 000001.2.3.4",
        "@@ a@b a@b. a@b.c. +49-30-1234567-",
    ],
)
def test_examples_equal_plain_matching(text):
    assert certain_spans(text) == plain_spans(text)


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97("GB82WEST12345698765431")


def test_context_decides_uncertain_spans():
    assert [s[0] for s in find_personal_data("call me: 555-123-4567")] == ["local_phone"]
    assert find_personal_data("part 555-123-4567 fits") == []
    assert [s[0] for s in find_personal_data("GB82 WEST 1234 5698 7654 32")] == ["account"]
    assert find_personal_data("GB82 WEST 1234 5698 7654 31") == []


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "y"), (2, "a@b.example " * 3000, None), (None, "a@b.example", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = [(r.doc_id, len(r.spans)) for r in personal_data(df).collect()]
    assert sorted(out, key=str) == sorted([(1, 0), (1, 0), (2, 3000), (None, 1)], key=str)
    assert personal_data(df.limit(0)).count() == 0
