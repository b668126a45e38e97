"""Personal data: plain and disguised identifiers. All names, numbers and addresses are made up for the tests."""

import pytest

from footfall.llm.personal_data import find_spans, mask, mask_personal_data, personal_data


def found(text):
    plain, every = find_spans(text)
    cut = lambda by: {k: [text[a:b] for a, b in spans] for k, spans in by.items() if spans}
    return cut(plain), cut(every)


@pytest.mark.parametrize("text, kind, source", [
    ("write to ann.b [at] mail [dot] example [dot] com now", "email", "ann.b [at] mail [dot] example [dot] com"),
    ("ann at mail dot example dot com", "email", "ann at mail dot example dot com"),
    ("mail ａnn＠mail．example．com ok", "email", "ａnn＠mail．example．com"),
    ("аnn@mаil.example.com", "email", "аnn@mаil.example.com"),
    ("call plus one two six two five five five three seven five two", "phone", "plus one two six two five five five three seven five two"),
    ("pay ４１１１ 1111 1111 1111 x", "card", "４１１１ 1111 1111 1111"),
    ("to аnn@mail.example.com now", "email", "аnn@mail.example.com"),
    ("to ann@mail.example [dot] com now", "email", "ann@mail.example [dot] com"),
    ("call +1 262 555 37５２ now", "phone", "+1 262 555 37５２"),
    ("call +1 262 555 37 five two one now", "phone", "+1 262 555 37 five two one"),
])
def test_disguised(text, kind, source):
    plain, every = found(text)
    assert source in every[kind] and mask(text) == text.replace(source, f"<{kind}>")
    for k, spans in plain.items():
        assert set(spans) <= set(every[k])


def test_plain_rules():
    plain, _ = found("a.b+c@x-1.example.com, 10.0.0.255 and 10.0.0.256, +1 (262) 555-3752, 4111-1111-1111-1111 or 4111111111111112")
    assert plain == {
        "email": ["a.b+c@x-1.example.com"], "ip": ["10.0.0.255"], "phone": ["+1 (262) 555-3752"], "card": ["4111-1111-1111-1111"]
    }


@pytest.mark.parametrize("address", [
    *(f"ann at example dot {e}" for e in ("pl", "se", "jp", "br", "in", "me", "xyz", "com")), "ann at mail dot example dot pl",
    "ann dot b at mail dot example dot internal", "ann arobase exemple point be", "ann at mail.example dot se",
])
def test_spoken_addresses(address):
    assert mask(f"write to {address}, please") == "write to <email>, please" and mask(f"{address} is mine") == "<email> is mine"


@pytest.mark.parametrize("text", [
    "Look at the dot in the middle.", "It was at some point in time.", "We are at boiling point in May.", "She looked at polka dot dresses.",
    "", "Look at the dot on the map.", "one two buckle my shoe", "meet me at noon (at the gate)", "ratio 3.5",
])
def test_ordinary_text(text):
    assert found(text) == ({}, {}) and mask(text) == text


def test_tables(spark):
    rows = [(1, None, 0), (2, "", 0), (2, "x@y.example.com", 15), (None, "é x@y.example.com", 17)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    spans = {(r.doc_id, tuple(tuple(s) for s in r.spans)) for r in personal_data(docs).collect()}
    assert spans == {(1, ()), (2, ()), (2, (("email", 0, 15),)), (None, (("email", 2, 17),))}
    assert [r.text for r in mask_personal_data(docs).orderBy("kind", "doc_id").collect()] == [None, "", "<email>", "é <email>"]
    assert personal_data(docs.limit(0)).count() == 0
