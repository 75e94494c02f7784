"""Spans of personal data compared with plain regular expressions."""

import random
import re

from newsgrid.llm import personal_data

EXPRESSIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in found.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def by_expressions(text):
    return [(kind, m.start(), m.end()) for kind, e in EXPRESSIONS.items() for m in re.finditer(e, text) if valid(kind, m[0])]


#: Made-up pieces that join to addresses and numbers, or nearly do.
PIECES = ["a", "é", "b.c", "@", "x@y.z", "@@", ".", "-", " ", "  ", "+", "(", ")", "%", "_", "1", "12", "255", "256", "007", "4111 1111 1111 1111",
          "4111111111111111", "1.2.3.4", "10.0.0.", "+49 30 1234567", "+1", ":", "\n", "5500-0000-0000-0004", "://", "iban", "account"]


def test_base_kinds_equal_plain_expressions():
    rng, automaton = random.Random(3), personal_data.anchors()
    for _ in range(20_000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(12)))
        found = [s for s in personal_data.find_spans(automaton, text) if s[0] in EXPRESSIONS]
        assert found == by_expressions(text), text


def test_logins_and_account_numbers():
    # Made-up credentials and the published example of an IBAN.
    texts = {
        "see https://me:secret@host.example/x": [("login", "me:secret")],
        "https://host.example:80/a@b": [],
        "IBAN: DE89 3704 0044 0532 0130 00 AND MORE": [("iban", "DE89 3704 0044 0532 0130 00")],
        "iban DE88 3704 0044 0532 0130 00": [],
        "Account no. 1234-5678-90, please": [("account", "1234-5678-90")],
        "accounting 12345678 and subaccount 12345678": [],
        "konto 1234567": [],
    }
    automaton = personal_data.anchors()
    for text, wanted in texts.items():
        assert [(k, text[a:b]) for k, a, b in personal_data.find_spans(automaton, text) if k not in EXPRESSIONS] == wanted


def test_every_document_gets_its_spans(spark, odd_documents, no_documents):
    # Made-up texts, a long one among them.
    rows = [(2 ** 60 + 1, "x" * 300_000 + " a@b.cd"), (None, None), (7, ""), (7, "+49 30 1234567"), (7, "+49 30 1234567")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r[0]), [tuple(s) for s in r[1]]) for r in personal_data.find_personal_data(documents).collect())
    phone = [("phone", 0, 14)]
    assert found == [(str(2 ** 60 + 1), [("email", 300_001, 300_007)]), ("7", []), ("7", phone), ("7", phone), ("None", [])]
    masked = {r["text"] for r in personal_data.mask_personal_data(documents).collect()}
    assert masked == {"x" * 300_000 + " <email>", None, "", "<phone>"}
    assert personal_data.find_personal_data(odd_documents).count() == odd_documents.count()
    assert personal_data.find_personal_data(no_documents).count() == 0
