"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is written in the usual way.  Beyond them, generous
generators propose spans that may overlap: spelt-out addresses, and every run of
neighbouring groups of digits.  Boosted trees judge each by its format and its
surroundings, and those above a threshold calibrated for their kind are added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.boosted_trees import BoostedTrees
from shelfwise.llm.frames import with_arrays, with_fields
from shelfwise.llm.personal_examples import compose

KINDS = ("email", "ip", "card", "phone")

#: Share of the added spans that must be right among held-out examples.
PRECISION = 0.98

_SPAN = {"kind": T.StringType(), "start": T.IntegerType(), "end": T.IntegerType(), "added": T.BooleanType()}
SPANS = T.ArrayType(T.StructType([T.StructField(name, kind) for name, kind in _SPAN.items()]))

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Without the first condition, a long run of digits would be read once per digit.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HAS_DIGIT = re.compile("[0-9]")
_NO_DIGIT = re.compile("[^0-9]")

_AT = re.compile(r"\x20?(?:@|[(\[][aA][tT][)\]])\x20?|\x20at\x20(?=[\w-]{1,63} dot )")
_SPELT_DOMAIN = re.compile(r"[\w-]{1,63}(?:(?:\.|\x20?[(\[][dD][oO][tT][)\]]\x20?|\x20dot\x20)[\w-]{1,63}){1,4}")
_SPELT_LOCAL = re.compile(r"[\w.%+-]{1,64}\Z")
_ISLAND = re.compile(r"[0-9]++(?:[\x20().\-/]{1,3}[0-9]++)*+")
_GROUP = re.compile("[0-9]+")
_DATE = re.compile(r"(?:19|20)[0-9]{2}[-./ ][01]?[0-9][-./ ][0-3]?[0-9]|[0-3]?[0-9][-./ ][0-3]?[0-9][-./ ](?:19|20)[0-9]{2}")
#: Words that often stand before each kind, and before other numbers, in four languages.
_CUES = (
    re.compile(r"e-?mail|contact|kontakt|correo|courriel|write to", re.I),
    re.compile(r"\bip\b|server|host|client|servidor|serveur", re.I),
    re.compile(r"card|visa|karte|tarjeta|carte", re.I),
    re.compile(r"phone|\btel|call|mobile|fax|\bcell|telefon|tel[eé]fono|t[eé]l[eé]phone|handy|m[oó]vil", re.I),
)
_OTHER = re.compile(r"order|invoice|version|release|isbn|\bid\b|\bno\b|number|page|code|token|rechnung|factura|facture|pedido|seite", re.I)


class Span(NamedTuple):
    start: int
    kind: int  # index in KINDS
    end: int


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans in the usual forms, by start and kind.  Spans of one kind do not
    overlap; a match that fails its kind's test is not tried again."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        size = 64
        while (run := len(part := text[max(last, at - size) : at]) - len(part.rstrip(_LOCAL))) == size:
            size *= 2
        if run and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append(Span(at - run, 0, last))
        at = text.find("@", at + 1)
    if _HAS_DIGIT.search(text):
        for match in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                found.append(Span(match.start(), 1, match.end()))
        for match in _CARD.finditer(text):
            if match.end() - match.start() >= 12:
                digits = _NO_DIGIT.sub("", match[0])
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    found.append(Span(match.start(), 2, match.end()))
        for match in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
                found.append(Span(match.start(), 3, match.end()))
    return sorted(found)


def candidates(text: str, strict: list[Span]) -> Iterator[tuple[Span, tuple[float, ...]]]:
    """Spans that may be personal data beside the ``strict`` ones, each with the
    features by which it is judged."""
    taken = sorted((s.start, s.end) for s in strict)
    starts, reach = [start for start, _ in taken], np.maximum.accumulate([end for _, end in taken] or [0]).tolist()

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)  # spans that start before the end
        return not before or reach[before - 1] <= start

    for at in _AT.finditer(text):
        local = _SPELT_LOCAL.search(text, max(0, at.start() - 64), at.start())
        domain = _SPELT_DOMAIN.match(text, at.end())
        if local and domain and free(local.start(), domain.end()):
            label = re.split(r"[\W_]", domain[0])[-1]
            own = (float("@" in at[0]), len(at[0]), len(local[0]), len(label), float(label.isalpha()))
            span = Span(local.start(), 0, domain.end())
            yield span, (0.0, *_surroundings(text, span), *own, *[0.0] * 13)
    if not _HAS_DIGIT.search(text):
        return
    for island in _ISLAND.finditer(text):
        if island.end() - island.start() < 7:
            continue
        groups = [m.span() for m in _GROUP.finditer(text, island.start(), island.end())]
        for i, (start, _) in enumerate(groups):
            total = 0
            for j in range(i, min(i + 7, len(groups))):
                end = groups[j][1]
                total += end - groups[j][0]
                if total > 19:
                    break
                if total < 4 or not free(start, end):
                    continue
                opened = start - (text[max(0, start - 1) : start] == "(")
                opened -= text[max(0, opened - 1) : opened] == "+"
                # Unmarked numbers with others on both sides are those of tables.
                phone = 8 <= total <= 15 and j <= i + 5 and (opened < start or i == 0 or j + 1 == len(groups))
                ip = j == i + 3 and end - start == total + 3 and text.count(".", start, end) == 3
                if not phone and not ip and total < 12:
                    continue
                digits = _NO_DIGIT.sub("", text[start:end])
                sizes = [b - a for a, b in groups[i : j + 1]]
                if ip:
                    yield _number(text, Span(start, 1, end), digits, sizes, i > 0, j + 1 < len(groups))
                if 12 <= total and _luhn(digits):
                    yield _number(text, Span(start, 2, end), digits, sizes, i > 0, j + 1 < len(groups))
                if phone:
                    yield _number(text, Span(opened, 3, end), digits, sizes, i > 0, j + 1 < len(groups))


def _surroundings(text: str, span: Span) -> tuple[float, ...]:
    before, after = text[max(0, span.start - 30) : span.start], text[span.end : span.end + 1]
    touched = before[-1:]
    return (
        float(bool(_CUES[span.kind].search(before))),
        float(bool(_OTHER.search(before))),
        float(touched.isalnum() or touched in "_\"'=#$€£.,-:/" and touched != ""),
        float(after.isalnum() or after in "_\"'%°€£" and after != ""),
    )


def _number(text: str, span: Span, digits: str, sizes: list[int], more_before: bool, more_after: bool) -> tuple[Span, tuple[float, ...]]:
    part = text[span.start : span.end]
    form = (
        len(digits), len(sizes), sizes[0], sizes[-1], max(sizes), min(sizes), float(part[0] == "+"), float("(" in part),
        part.count("."), part.count("-"), part.count("/"), float(more_before) + 2 * float(more_after), float(bool(_DATE.search(part))),
    )  # fmt: off
    return span, (float(span.kind), *_surroundings(text, span), *[0.0] * 5, *form)


class Judge:
    """The trees and, for each kind, the score from which a span counts."""

    def __init__(self, lines: int = 8000, seed: int = 11):
        random, rows, labels, held_out = Random(seed), [], [], []
        for line in range(lines):
            text, planted = compose(random)
            planted = {Span(start, KINDS.index(kind), end) for kind, start, end in planted}
            for span, features in candidates(text, strict_spans(text)):
                rows.append(features)
                labels.append(span in planted)
                held_out.append(line % 4 == 0)
        x, y, held_out = np.array(rows), np.array(labels, float), np.array(held_out)
        self.trees = BoostedTrees().fit(x[~held_out], y[~held_out])
        self.borders = np.array([_border(self.trees.predict(x[held_out & (x[:, 0] == k)]), y[held_out & (x[:, 0] == k)]) for k in range(len(KINDS))])

    def added(self, text: str, strict: list[Span]) -> list[Span]:
        """The candidates that count, the likelier of overlapping ones."""
        found = list(candidates(text, strict))
        if not found:
            return []
        scores = self.trees.predict(np.array([features for _, features in found]))
        kept: dict[int, Span] = {}  # by a character that they cover
        for i in np.argsort(-scores, kind="stable"):
            span = found[i][0]
            if scores[i] >= self.borders[span.kind] and not any(c in kept for c in range(span.start, span.end)):
                kept.update(dict.fromkeys(range(span.start, span.end), span))
        return sorted(set(kept.values()))


def _border(scores: np.ndarray, right: np.ndarray) -> float:
    """The lowest score from which PRECISION of the spans are right."""
    order = np.argsort(-scores, kind="stable")
    precision = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(precision >= PRECISION)
    return float(max(scores[order[good[-1]]], 0.5)) if len(good) else 2.0


@lru_cache(maxsize=1)
def trained_judge() -> Judge:
    return Judge()


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans", redacted_col: str | None = None) -> DataFrame:
    """``docs`` with ``spans`` in place of the text: kind, start and end (code
    points, end exclusive) of personal data, by start and kind, and whether the
    trees ``added`` the span.

    With ``redacted_col``, the text comes back under that name with each span
    replaced by its kind in brackets.  A null or empty text has no spans, and a
    null text stays null.  Repeated rows stay.  Columns that bear a new column's
    name are replaced."""
    judge = docs.sparkSession.sparkContext.broadcast(trained_judge())
    new = {spans_col: SPANS, **({redacted_col: T.StringType()} if redacted_col else {})}
    fields = T.StructType([f for f in with_fields(docs.schema, new) if f.name != text_col or f.name in new])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_col].to_pylist()
            spans = [personal_spans(judge.value, text or "") for text in texts]
            listed = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "added": added} for s, added in row] for row in spans]
            arrays = {spans_col: pa.array(listed, _SPANS_ARROW)}
            if redacted_col:
                arrays[redacted_col] = pa.array([text and redacted(text, [s for s, _ in row]) for text, row in zip(texts, spans)], pa.string())
            yield with_arrays(batch, arrays, drop=() if text_col in new else (text_col,))

    return docs.mapInArrow(find, fields)


_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())]))


def personal_spans(judge: Judge, text: str) -> list[tuple[Span, bool]]:
    """Strict and added spans of a text, with whether each was added."""
    strict = strict_spans(text)
    return sorted([(s, False) for s in strict] + [(s, True) for s in judge.added(text, strict)])


def redacted(text: str, spans: list[Span]) -> str:
    parts, last = [], 0
    for span in spans:
        if span.start >= last:
            parts += [text[last : span.start], f"[{KINDS[span.kind]}]"]
        last = max(last, span.end)
    return "".join(parts) + text[last:]
