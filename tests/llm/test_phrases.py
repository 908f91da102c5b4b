import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import phrases
from shelfwise.llm.phrases import collocations


def plain_collocations(rows, longest, min_count, covered_percent, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = set()
    for lang, f in counts.items():
        frequent, found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}, []
        for phrase, a in frequent.items():
            if any(len(p) > len(phrase) and 100 * b >= covered_percent * a and f" {' '.join(phrase)} " in f" {' '.join(p)} " for p, b in frequent.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase), f[phrase[:k]], f[phrase[k:]]))
        found.sort(key=lambda x: (x[0], x[1], x[2].encode()))
        result |= {(lang, i + 1, p, -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(found[:top])}
    return result


@pytest.mark.parametrize("run_bits, percent", [(1 << 26, 100), (1 << 15, 80)])
def test_equals_the_plain_statement(spark, monkeypatch, run_bits, percent):
    # With few bits, most runs share theirs with a frequent one.
    monkeypatch.setattr(phrases, "RUN_BITS", run_bits)
    monkeypatch.setattr(phrases, "SLICE", 3000)
    draw = random.Random(3)
    fixed = ["new york city", "New York", "as well as", "on the other hand side", "the", "a\tb", "é ß", "one, two", "one two;"]
    texts = [draw.choice([" ", "\n", "  "]).join(draw.choices(fixed, k=draw.randint(1, 40))) for _ in range(300)]
    rows = [(text, draw.choice(["en", "de", None])) for text in texts] + [(None, "en"), ("", "fr"), (" . ", "fr"), ("word " * 3000, "xx")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = collocations(docs, min_count=6, covered_percent=percent, top=30).collect()
    plain = plain_collocations(rows, 5, 6, percent, 30)
    assert len(found) == len(plain) > 50 and {tuple(row) for row in found} == plain
    assert collocations(docs.limit(0)).count() == 0
