"""Personal data by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, schemes
and words that announce an identifier.  Around each anchor a small parser
expands as far as the kind's characters go, cuts the match out and checks
it.  All positions are code points, ends exclusive.

======== ===================================================================
email    an address around an at-sign
ip       four numbers up to 255
card     16 to 19 digits, single blanks or hyphens between, that pass Luhn
phone    a plus sign and 8 to 15 digits with usual separators
login    the user and password in front of a URL's host
account  an IBAN with right check digits, a cloud access key, or the value that
         a word such as token, password or account announces with = or a colon:
         8 to 256 characters without blanks, a digit among them
======== ===================================================================

Matches of a kind don't overlap.  A match that fails its check is dropped
and its text isn't tried again for that kind.  NULL and empty texts have no
spans, repeated rows are treated alike.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.files import batches
from tidewater.llm.text import documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
Span = tuple[int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP_RUN = re.compile(r"[0-9.]+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b")
ACCESS_KEY = re.compile(r"A[KS]IA([A-Z0-9]{16})\b")
ANNOUNCED = re.compile(r"""(?:token|secret|passw(?:or)?d|api[ _-]?key|account)[\w -]{0,20}?["']?\s{0,3}[=:]\s{0,3}["']?"""
                       r"([\w+/.=~!@#$%^&*-]{7,255}[\w+/=~#$%^&*-])(?![\w+/=~#$%^&*-])", re.ASCII | re.IGNORECASE)
CUES = ("iban", "akia", "asia", "token", "secret", "password", "passwd", "apikey", "api key", "api_key", "api-key", "account")
NOT_DIGIT = re.compile(r"[^0-9]")


def luhn(digits: str) -> bool:
    """Whether the digits' checksum is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_valid(code: str) -> bool:
    plain = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _email(text: str, at: int, free: int) -> tuple[int, Span | None]:
    match = DOMAIN.match(text, at)
    start = at
    while match and start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    return (match.end(), (start, match.end())) if match and start < at else (free, None)


def _ips(text: str, at: int) -> tuple[int, list[Span]]:
    end = IP_RUN.match(text, at).end()
    found = [m.span() for m in IP.finditer(text, at, end) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    return end, found


def _card(text: str, at: int) -> tuple[int, Span | None]:
    match = CARD.match(text, at)
    if not match:
        return at + 1, None
    digits = NOT_DIGIT.sub("", match[0]) if match.end() - at < 40 else ""
    return match.end(), match.span() if 16 <= len(digits) <= 19 and luhn(digits) else None


def _phone(text: str, at: int) -> tuple[int, Span | None]:
    match = PHONE.match(text, at)
    if not match:
        return at + 1, None
    return match.end(), match.span() if 8 <= len(NOT_DIGIT.sub("", match[0])) <= 15 else None


def _login(text: str, at: int) -> tuple[int, Span | None]:
    match = LOGIN.match(text, at)
    return (match.end(), match.span(1)) if match else (at + 1, None)


def _account(text: str, at: int) -> tuple[int, Span | None]:
    if match := ACCESS_KEY.match(text, at):
        return match.end(), match.span()
    match = ANNOUNCED.match(text, at)
    if match and any(c.isdigit() for c in match[1]):
        return match.end(), match.span(1)
    match = IBAN.match(text, at + 4)
    return (match.end(), match.span(1)) if match and iban_valid(match[1]) else (at + 1, None)


@lru_cache(1)
def anchors() -> ahocorasick.Automaton:
    """Anchor strings, in small letters, with the kinds they may start and their length."""
    found = ahocorasick.Automaton()
    kinds = {"@": ("email",), "+": ("phone",), "://": ("login",)} | dict.fromkeys("0123456789", ("ip", "card"))
    kinds |= dict.fromkeys(CUES, ("account",))
    for word, value in kinds.items():
        found.add_word(word, (len(word) - 1, value))
    found.make_automaton()
    return found


def find_spans(text: str) -> dict[str, list[Span]]:
    """The spans of each kind, in order."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start
    parsers: dict[str, Callable] = {"card": _card, "phone": _phone, "login": _login, "account": _account}
    lower = text.lower()
    if len(lower) != len(text):  # a few letters become two
        lower = "".join(c.lower()[0] for c in text)
    for last, (back, kinds) in anchors().iter(lower):
        at = last - back
        for kind in kinds:
            if at < free[kind]:
                continue
            if kind == "ip":
                free[kind], more = _ips(text, at)
                spans[kind] += more
                continue
            free[kind], span = _email(text, at, free[kind]) if kind == "email" else parsers[kind](text, at)
            if span:
                spans[kind].append(span)
    return spans


def redact(text: str) -> str:
    """``text`` with each span replaced by its kind in brackets; of spans
    that overlap, the first counts."""
    out, done = [], 0
    for start, end, kind in sorted((s, e, kind) for kind, spans in find_spans(text).items() for s, e in spans):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
            done = end
    return "".join([*out, text[done:]])


def _joined(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


SCHEMA = pa.schema([("doc_id", pa.int64()), *[(f"n_{k}", pa.int64()) for k in BASE_KINDS],
                    ("base_sha256", pa.string()), ("spans", pa.string())])


def _report(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for part in parts:
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                spans = find_spans(text.as_py())
                yield (doc_id, *[len(spans[k]) for k in BASE_KINDS],
                       hashlib.sha256(_joined(spans, BASE_KINDS).encode()).hexdigest(), _joined(spans, KINDS))

    yield from batches(rows(), SCHEMA)


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per document, how many spans of each base kind, their digest, and all
    spans as kind:start:end."""
    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in BASE_KINDS) + ", base_sha256 string, spans string"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_report, schema)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; NULL stays NULL."""
    replace = F.udf(lambda text: None if text is None else redact(text), "string", useArrow=True)
    return docs.withColumn("text", replace("text"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_spans(documents(spark, data_dir))
