"""Personal data in texts, found by anchors and expanded by local parsers.

One Aho-Corasick automaton passes over a text and stops only at at-signs, URL
schemes, joined digits and words that announce an account.  At each such anchor
a small parser for its kind finds where the address or number begins and ends
and checks it, so the rest of the text is never parsed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed; the last three are logins in URLs, IBANs and numbers named as accounts.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

#: Words before an account number.
ACCOUNT_CUES = ("account", "acct", "konto", "kontonummer", "compte")

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++").match
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+").match
_NUMBER = re.compile("[0-9]+")
_JOINED = re.compile("[0-9](?:[ -]?[0-9])++").match
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match
_LOGIN = re.compile(r"://([^\s/?#@:]++:[^\s/?#@]++)@").match
_IBAN = re.compile("[ :]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})").match
_ACCOUNT = re.compile(r"(?: (?:number|no|nr)\b\.?)?[ :#]*([0-9](?:[ -]?[0-9]){7,33})(?![A-Za-z0-9])").match


def anchors() -> ahocorasick.Automaton:
    """Finds ``(kind, length)`` of every anchor.  A card's chain of digits and an IP address start at their first anchor."""
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("://", ("login", 3))
    for a in string.digits:
        found.add_word("+" + a, ("phone", 2))
        for b in string.digits:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for joint in ("", " ", "-"):
                found.add_word(a + joint + b, ("card", 2 + len(joint)))
    for kind, cues in (("iban", ("iban",)), ("account", ACCOUNT_CUES)):
        for cue in cues:
            for written in (cue, cue.upper(), cue.capitalize()):
                found.add_word(written, (kind, len(cue)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def _iban_end(text: str, start: int, end: int) -> int:
    """End of the longest IBAN from ``start``; words in capitals may follow it before ``end``.  0 if there is none."""
    while end - start >= 15:
        plain = text[start:end].replace(" ", "")
        if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
        end = text.rfind(" ", start, end)
    return 0


def find_spans(automaton: ahocorasick.Automaton, text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by kind and then start; spans of one kind do not overlap."""
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in automaton.iter(text):
        at = last + 1 - length
        if at < done[kind]:
            continue
        start = end = 0
        if kind == "email":
            domain = _DOMAIN(text, at)
            if domain:
                start = at
                while start > done[kind] and text[start - 1] in _LOCAL:
                    start -= 1
                end = domain.end() if start < at else 0
        elif kind == "ip":
            while at > done[kind] and text[at - 1] in string.digits:
                at -= 1
            chain = _DOTTED(text, at)
            parts = list(_NUMBER.finditer(text, at, chain.end()))
            for i in range(0, len(parts) - 3, 4):
                if all(_is_byte(p[0]) for p in parts[i:i + 4]):
                    found[kind].append((kind, parts[i].start(), parts[i + 3].end()))
            done[kind] = chain.end()
        elif kind == "card":
            done[kind] = _JOINED(text, at).end()
            if done[kind] - at < 40:
                digits = "".join(_NUMBER.findall(text, at, done[kind]))
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    start, end = at, done[kind]
        elif kind == "phone":
            number = _PHONE(text, at)
            if number and 8 <= sum(map(len, _NUMBER.findall(number[0]))) <= 15:
                start, end = number.span()
        elif kind == "login":
            login = _LOGIN(text, at)
            start, end = login.span(1) if login else (0, 0)
        elif at == 0 or not text[at - 1].isalnum():
            number = (_IBAN if kind == "iban" else _ACCOUNT)(text, last + 1)
            if number:
                start, end = number.span(1)
                end = _iban_end(text, start, end) if kind == "iban" else end
        if end:
            found[kind].append((kind, start, end))
            done[kind] = end
    return [span for kind in KINDS for span in found[kind]]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``doc_id, text``.

    ``spans`` lists ``kind, start, end`` in characters (code points), by kind in
    the order of ``KINDS`` and then by start.  Spans of different kinds may
    overlap.  Null and empty texts have none; repeated rows each get their own
    result, and other columns are not read.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, names = anchors(), ("kind", "start", "end")
        for batch in batches:
            spans = [[dict(zip(names, s)) for s in find_spans(automaton, text or "")] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(apply, f"doc_id {kind}, spans {SPANS}")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` with each span replaced by its kind in angle brackets; of overlapping spans the first, longest one counts."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            masked = []
            for text in batch.column("text").to_pylist():
                parts, at = [], 0
                for kind, start, end in sorted(find_spans(automaton, text or ""), key=lambda s: (s[1], -s[2])):
                    if start >= at:
                        parts += text[at:start], f"<{kind}>"
                        at = end
                masked.append(None if text is None else "".join(parts) + text[at:])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(masked, pa.string())], ["doc_id", "text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(apply, f"doc_id {kind}, text string")
