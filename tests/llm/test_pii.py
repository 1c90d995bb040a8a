"""All personal data here is invented for the tests."""

import re

from logloom.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def of_kind(text, kind):
    return [(s.start, s.end) for s in pii.find_spans(text) if s.kind == kind]


def test_spans_equal_plain_patterns_on_random_text(rng):
    for _ in range(3000):
        text = "".join(rng.choice("ab1.2@-_ é") for _ in range(rng.randrange(60)))
        assert of_kind(text, "email") == [m.span() for m in EMAIL.finditer(text)]
        addresses = [m.span() for m in IP.finditer(text) if all(int(x) <= 255 for x in m.group().split("."))]
        assert of_kind(text, "ip") == addresses


def test_checks_confirm_cards_and_accounts():
    assert of_kind("pay 4111 1111 1111 1111 now", "card") == [(4, 23)]
    assert of_kind("pay 4111 1111 1111 1112 now", "card") == []
    assert of_kind("GB82 WEST 1234 5698 7654 32", "iban") == [(0, 27)]
    assert of_kind("GB83 WEST 1234 5698 7654 32", "iban") == []
    assert of_kind("+1 (555) 010-9999, +12", "phone") == [(0, 17)]


def test_context_decides_unspecific_numbers():
    assert of_kind("order 555-010-9999", "local_phone") == []
    assert of_kind("call 555-010-9999", "local_phone") == [(5, 17)]


def test_long_runs_take_linear_time():
    assert pii.find_spans("a" * 300_000 + "1" * 300_000 + "@" * 300_000) == []


def test_redaction(spark, documents):
    docs = documents([(1, "Ask é@x.org or bo@x.org, 10.0.0.1!"), (2, None), (3, ""), (None, "no data"), (3, "")])
    rows = {(r.doc_id, r.text) for r in pii.redacted(docs).collect()}
    assert rows == {(1, "Ask é@x.org or <EMAIL>, <IP>!"), (2, None), (3, ""), (None, "no data")}
    assert pii.redacted(docs).columns == docs.columns
    found = pii.personal_data(docs).collect()
    assert len(found) == 5 and sum(len(r.spans) for r in found) == 2
    assert pii.personal_data(docs.limit(0)).count() == 0


def kinds(text):
    return [(s.kind, text[s.start : s.end]) for s in pii.find_spans(text)]


def test_account_numbers_end_where_their_country_says():
    for text in ("DE89370400440532013000 BIC XYZ", "pay DE89 3704 0044 0532 0130 00 12 times", "(GB82 WEST 1234 5698 7654 32)"):
        assert [kind for kind, _ in kinds(text)] == ["iban"]
    assert kinds("DE89370400440532013000 BIC XYZ") == [("iban", "DE89370400440532013000")]
    assert kinds("DE893704004405320130001") == [] and kinds("DE88370400440532013000") == [] and kinds("ZZ89370400440532013000") == []


def test_context_words_stand_alone():
    assert kinds("The hotel basically sold 555 123 4567 rooms") == []
    assert kinds("Syntax of part 123-45-6789") == []
    assert kinds("Call me: 555 123 4567") == [("local_phone", "555 123 4567")]
    assert kinds("123-45-6789 is on both passports") == [("id_number", "123-45-6789")]
