"""Personal data in texts: well-formed spans by pattern, further ones by gradient-boosted trees.

E-mail addresses, IPv4 addresses, card numbers and telephone numbers in their
usual form are always found.  Generators with high recall also propose looser
spans, several kinds for one span if need be.  Boosted trees judge each
proposal by its format and context, with a threshold calibrated for each kind.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.tables import add_columns
from budgetlens.llm.trees import BoostedTrees, fit_trees

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: An address starts where a run of its characters does, or right after another address.
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++" + _DOMAIN)
_NEXT_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++" + _DOMAIN)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]++ ?[\[({] ?at ?[\])}] ?[\w-]++(?: ?(?:\.|[\[({] ?dot ?[\])}]) ?[\w-]++)+", re.I)
_LOOSE_NUMBER = re.compile(r"(?<![\w.])\(?[0-9](?:[\x20().\-/]{0,2}[0-9]){6,}(?!\w)")

#: Words that often stand before a number of the kind.
_CUES = {
    "card": ("card", "visa", "mastercard", "amex", "credit", "carte", "karte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "cell", "fax", "whatsapp", "téléphone", "telefon", "teléfono"),
    "email": ("mail", "contact", "write", "address"),
}


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fits_byte(digits: str) -> bool:
    """Whether a number is at most 255, however many zeros it starts with."""
    rest = digits.lstrip("0")
    return len(rest) < 4 and int(rest or 0) < 256


def well_formed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in their usual form: leftmost, not overlapping within a kind, ordered by kind and start."""
    spans = []
    if "@" in text:
        found = _EMAIL.search(text)
        while found:
            spans.append(("email", *found.span()))
            found = _NEXT_EMAIL.match(text, found.end()) or _EMAIL.search(text, found.end())
    numbers = [(m.span(), _digits(m[0])) for m in _CARD.finditer(text)]
    if "." in text:
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_fits_byte(p) for p in m[0].split("."))]
    spans += [("card", *span) for span, digits in numbers if 16 <= len(digits) <= 19 and passes_luhn(digits)]
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def proposed_spans(text: str) -> list[tuple[str, int, int]]:
    """Everything that might be personal data in a looser form; kinds may share a span."""
    spans = []
    if re.search(r"[\[({] ?at ?[\])}]", text, re.I):
        spans += [("email", *m.span()) for m in _LOOSE_EMAIL.finditer(text)]
    for m in _LOOSE_NUMBER.finditer(text):
        n = len(_digits(m[0]))
        spans += [("phone", *m.span())] * (7 <= n <= 15) + [("card", *m.span())] * (13 <= n <= 19)
    return spans


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of one proposed span."""
    span, before, after = text[start:end], text[max(0, start - 30):start].lower(), text[end:end + 2]
    digits, groups = _digits(span), [len(g) for g in re.findall("[0-9]+", span)]
    return [
        KINDS.index(kind), len(span), len(digits), len(groups), *(groups + [0] * 4)[:4], max(groups, default=0),
        passes_luhn(digits) if digits else 0, span.startswith("("), span.count("-"), span.count("."), span.count("/"), span.count(" "),
        any(w in before for w in _CUES.get(kind, ())), any(w in before for k, cues in _CUES.items() if k != kind for w in cues),
        before[-1:] in "$€£#=", after[:1] in ("%", "/"), sum(c.isdigit() for c in before), int(digits[:4] or 0) in range(1900, 2100),
        len(re.findall(r"[\[({]", span)), span.rsplit(".", 1)[-1].isalpha(),
    ]


@dataclass
class SpanModel:
    """Boosted trees and, for each kind, the log odds from which a proposal counts."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def _example(rng: np.random.Generator) -> tuple[str, str, int, int, bool]:
    """One invented text with a proposal that is personal data or only looks like it."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: options[int(rng.integers(len(options)))]
    kind, real = pick("email", "phone", "card"), bool(rng.random() < 0.5)
    if kind == "email":
        at, dot = pick((" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), ("{at}", "."))
        span = f"user{number(2)}{at}site{number(1)}{dot}{pick('com', 'org', 'net')}" if real else f"it{at}{number(3)}.{number(2)}"
        cue = pick("mail", "contact", "", "") if real else ""
    elif kind == "phone":
        area, mid, last = number(3), number(3), number(4)
        if real:
            span, cue = pick(f"({area}) {mid}-{last}", f"{area}-{mid}-{last}", f"{area}.{mid}.{last}", f"{area} {mid} {last}"), pick("phone", "tel", "call", "")
        else:
            span = pick(f"{pick('19', '20')}{number(2)}-{number(2)}-{number(2)}", f"{number(2)}/{number(2)}/20{number(2)} {number(2)}", number(int(rng.integers(7, 16))),
                        f"{number(1)}.{number(2)}.{number(3)}.{number(2)}", f"{number(5)} {number(5)}", f"{number(3)} {number(1)} {number(2)} {number(3)}")
            cue = pick("order", "no.", "", "version")
    else:
        digits = number(15)
        digits += next(str(d) for d in range(10) if passes_luhn(digits + str(d)) == real)
        groups = [digits[i:i + 4] for i in range(0, 16, 4)]
        span, cue = pick(".", "/", " - ", "  ").join(groups) if real else pick(digits, " ".join(groups), ".".join(groups)), pick("card", "visa", "")
    lead = f"lorem ipsum {cue} " if cue else "lorem ipsum dolor "
    text = lead + span + pick(" sit", ".", ", amet", "")
    return text, kind, len(lead), len(lead) + len(span), real


@cache
def fit_span_model(examples: int = 6000, precision: float = 0.995, seed: int = 5) -> SpanModel:
    """Fit on ``examples`` invented proposals; half of them calibrate the thresholds to the wanted precision."""
    rng = np.random.default_rng(seed)
    rows = [_example(rng) for _ in range(examples)]
    x = np.array([features(*row[:4]) for row in rows], float)
    y = np.array([row[4] for row in rows], float)
    half = examples // 2
    trees, thresholds = fit_trees(x[:half], y[:half]), {}
    margin = trees.margin(x[half:])
    for k, kind in enumerate(KINDS):
        own = x[half:, 0] == k
        order = np.argsort(-margin[own])
        right = np.cumsum(y[half:][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = max(1.0, float(margin[own][order][good[-1]])) if len(good) else np.inf
    return SpanModel(trees, thresholds)


def _added(texts: list[str], known: list[list[tuple[str, int, int]]], model: SpanModel) -> list[list[tuple[str, int, int]]]:
    """Proposals that the model accepts, best first, where they touch no other span."""
    rows = [(i, *span) for i, text in enumerate(texts) for span in proposed_spans(text) if not any(a < span[2] and span[1] < b for _, a, b in known[i])]
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if rows:
        margin = model.trees.margin(np.array([features(texts[i], *span) for i, *span in rows], float))
        for k in np.argsort(-margin, kind="stable").tolist():
            i, kind, start, end = rows[k]
            if margin[k] >= model.thresholds[kind] and not any(a < end and start < b for _, a, b in out[i]):
                out[i].append((kind, start, end))
    return out


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def with_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add base_spans, the well-formed personal data of each whole text, and all_spans, with those that the model adds.

    Spans have a kind, a start and an end (exclusive) in characters, ordered
    by kind and start.  A null text has none.  Existing columns of the two
    names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model or fit_span_model())

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        base = [well_formed_spans(t) for t in texts]
        every = [sorted(a + b, key=lambda s: (KINDS.index(s[0]), s[1])) for a, b in zip(base, _added(texts, base, sent.value))]
        rows = lambda spans: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans], _SPAN_TYPE)
        return [rows(base), rows(every)]

    return add_columns(docs.withColumn("text", F.col("text").cast("string")), f"base_spans {_SPANS}, all_spans {_SPANS}", compute)


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace all personal data in text by its kind in brackets; n_chars, if there, follows the new text."""
    sent = docs.sparkSession.sparkContext.broadcast(model or fit_span_model())

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column("text").to_pylist()
        filled = [t or "" for t in texts]
        base, out = [well_formed_spans(t) for t in filled], []
        for text, known, added in zip(texts, base, _added(filled, base, sent.value)):
            end, parts = 0, []
            for kind, a, b in sorted(known + added, key=lambda s: (s[1], -s[2])):
                if b > end:
                    parts += [text[end:a], f"[{kind}]"] if a >= end else []
                    end = b
            out.append("".join(parts) + text[end:] if parts else text)
        return [pa.array(out, pa.string())]

    redacted = add_columns(docs, "text string", compute)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)
