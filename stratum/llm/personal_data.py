"""Find personal data in texts, and mask it.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, URL schemes
and words that announce an account number.  From each anchor a small
deterministic parser expands to the left and right and checks what it finds.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import digest, per_text, span_text, struct_columns

KINDS = ("email", "ip", "card", "phone", "login", "account")
CUES = ("iban", "account", "acct", "ssn")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT_RUN = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/:@]+:[^\s/@]+(?=@[A-Za-z0-9])")
ACCOUNT = re.compile(
    r"(?:\s+(?:number|no\.?|is))?[\s:#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){7,16})(?![A-Za-z0-9])",
    re.IGNORECASE,
)


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for mark in ("@", "+", "://"):
        found.add_word(mark, (mark, len(mark)))
    for cue in CUES:
        for word in (cue, cue.upper(), cue.capitalize()):
            found.add_word(word, ("cue", len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def valid_account(text: str) -> bool:
    """Whether an IBAN's check digits hold; plain numbers need no check."""
    text = re.sub("[ -]", "", text).upper()
    if text[:1].isdigit():
        return True
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def left_of(text: str, start: int, end: int) -> int:
    """Where the run of mailbox characters that stops at ``end`` begins."""
    reach = 64
    while True:
        low = max(start, end - reach)
        at = low + len(text[low:end].rstrip(LOCAL))
        if at > low or low == start:
            return at
        reach *= 4


def personal_spans(text: str | None, automaton: ahocorasick.Automaton) -> list[tuple]:
    """(kind, start, end) in the order of ``KINDS``, then by start."""
    if not text:
        return []
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on
    run_end = 0
    for last, (anchor, size) in automaton.iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= run_end or done["ip"] > at:
                run_end = DIGIT_RUN.match(text, at).end()
                if at >= done["ip"] and (m := IP.match(text, at)):
                    done["ip"] = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                        found["ip"].append(m.span())
            if at >= done["card"] and (m := CARD.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append(m.span())
        elif anchor == "@":
            start = left_of(text, done["email"], at) if at > done["email"] else at
            if start < at and (m := DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                found["email"].append((start, m.end()))
        elif anchor == "+":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                done["phone"] = m.end()
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found["phone"].append(m.span())
        elif anchor == "://":
            if m := LOGIN.match(text, at + 3):
                found["login"].append(m.span())
        elif (m := ACCOUNT.match(text, at + size)) and valid_account(m[1]):
            if m.start(1) >= done["account"]:
                done["account"] = m.end(1)
                found["account"].append(m.span(1))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


RESULT = (
    "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: counts of each common kind and all spans, in code points.

    ``base_sha256`` digests the spans of the first four kinds.  NULL and empty
    texts have none.  Spans of different kinds may overlap.
    """

    def prepare():
        automaton = anchors()

        def of(text):
            spans = personal_spans(text, automaton)
            base = [s for s in spans if s[0] in KINDS[:4]]
            counts = (sum(s[0] == kind for s in base) for kind in KINDS[:4])
            return *counts, digest(span_text(base)), span_text(spans)

        return of

    found = docs.select("doc_id", per_text(prepare, RESULT)("text").alias("found"))
    return found.select("doc_id", *struct_columns(found, "found", RESULT))


def masked(text: str | None, spans: list[tuple]) -> str | None:
    """The text with each span, or run of overlapping spans, named instead of shown."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join(out) + text[end:] if out else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``[EMAIL]``."""

    def prepare():
        automaton = anchors()
        return lambda text: masked(text, personal_spans(text, automaton))

    return docs.withColumn("text", per_text(prepare, "string")("text"))
