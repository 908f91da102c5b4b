import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.personal_data import KINDS, Span, find_personal_data, strict_spans, trained_judge
from shelfwise.llm.personal_examples import compose


def checksum_is_right(digits: str) -> bool:
    doubled = [2 * int(d) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 12 <= len(d := re.sub("[^0-9]", "", found)) <= 19 and checksum_is_right(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(re.sub("[^0-9]", "", found)) <= 15),
}


def plain_spans(text: str) -> list[Span]:
    found = [Span(m.start(), KINDS.index(k), m.end()) for k, (form, test) in PLAIN.items() for m in re.finditer(form, text) if test(m[0])]
    return sorted(found)


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("0123459a.@- +()é"), max_size=60))
def test_usual_forms_are_found_as_the_patterns_say(text):
    assert strict_spans(text) == plain_spans(text)


def test_usual_forms_in_composed_lines():
    draw = random.Random(1)
    for _ in range(3000):
        text, _ = compose(draw)
        assert strict_spans(text) == plain_spans(text)


def test_added_spans_are_right_in_new_lines():
    draw, judge, found, wrong, missed = random.Random(5), trained_judge(), 0, 0, 0
    for _ in range(2000):
        text, planted = compose(draw)
        planted = {Span(start, KINDS.index(kind), end) for kind, start, end in planted}
        strict = strict_spans(text)
        added = set(judge.added(text, strict))
        assert not any(a.start < s.end and s.start < a.end for a in added for s in strict)
        found, wrong, missed = found + len(added & planted), wrong + len(added - planted), missed + len(planted - added - set(strict))
    assert found > 500 and wrong < 0.03 * found and missed < 0.06 * found


def test_texts_are_redacted_and_odd_rows_stay(spark):
    # Made-up addresses and numbers.
    rows = [(1, "Write to ann.lee(at)mail(dot)org or +1 (555) 010-0199 10.0.0.1 now"), (2, None), (3, ""), (3, ""), (4, "7" * 100_000)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, SPANS string")
    found = {r.doc_id: r for r in find_personal_data(docs, redacted_col="clean").collect()}
    assert found[1].clean == "Write to [email] or [phone] [ip] now"
    assert [(s.kind, s.added) for s in found[1].spans] == [("email", True), ("phone", True), ("ip", False)]
    assert (found[2].clean, found[3].clean, found[2].spans, found[4].spans) == (None, "", [], [])
    assert find_personal_data(docs).count() == 5 and find_personal_data(docs.limit(0)).count() == 0
