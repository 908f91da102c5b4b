import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import source_terms
from shelfwise.llm.source_terms import share, source_divergence


def plain_divergence(rows, min_docs, top):
    groups, in_docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
        langs[lang or ""].update(words)
    result = set()
    for (lang, source), counts in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        p, usual = shares(counts), shares(langs[lang])
        pairs = []
        for (other_lang, other), found in groups.items():
            if other_lang == lang and other != source:
                q = shares(found)
                pairs.append((sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other))
        terms = [((p[t] - usual[t]) ** 2 // usual[t], t) for t in kept if counts[t] and p[t] > usual[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            result |= {(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(found) if part == "pair" or k < top}
    return result


@pytest.mark.parametrize("shard_rows, block", [(500_000, 1 << 20), (200, 64)])
def test_equals_the_plain_statement(docs, rows, no_docs, monkeypatch, shard_rows, block):
    monkeypatch.setattr(source_terms, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(source_terms, "BLOCK", block)
    monkeypatch.setattr(source_terms, "SLICE_CHARS", 5000)
    found = source_divergence(docs, min_docs=3, top=20).collect()
    plain = plain_divergence([(row[1], row[2], row[3]) for row in rows], 3, 20)
    assert len(found) == len(plain) and {tuple(row) for row in found} == plain
    assert source_divergence(no_docs).count() == 0


def test_sources_without_common_terms_are_compared(spark):
    docs = spark.createDataFrame([(None, "en", "a"), ("12 !", "en", "b"), ("one", None, None)], "text string, lang string, source string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_shares_of_very_large_counts_are_exact():
    n, total = np.array([0, 10**12, 7 * 10**14]), np.array([3, 10**15 - 7, 9 * 10**14])
    assert share(n, total).tolist() == [1 + 10**9 * (a + 1) // b for a, b in zip(n.tolist(), total.tolist())]
