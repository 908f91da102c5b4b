"""A small made-up corpus with copies, near copies, shared passages and lines,
and odd rows; and plain statements of what the operators should find in it."""

import random
import re
from collections import Counter

from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        # The operators' own column names, to see that they do not clash.
        T.StructField("kept_text", T.StringType()),
        T.StructField("n_words", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("band", T.StringType()),
    ]
)

ODD_TEXTS = [None, "", " ", "\n\n", "\t word \x0b", "é ß 中文 \U0001f600", "a", "A b", "a B c"]
ODD_TEXTS += ["x " * 300, "word" * 5000, "\n".join(["menu"] * 40)]


def make_rows(n: int = 120, seed: int = 1) -> list[tuple]:
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeABÉß", k=draw.randint(2, 7))) for _ in range(3000)]

    def prose(size: int) -> list[str]:
        return draw.choices(vocabulary, k=size)

    passage, base = prose(70), prose(160)
    texts = list(ODD_TEXTS)
    for i in range(n):
        words = prose(draw.randint(3, 200))
        if i % 5 == 0:
            at = draw.randint(0, len(words))
            words[at:at] = passage[: draw.randint(45, 70)]
        if i % 4 == 0:
            words = list(base)
            for _ in range(draw.randint(0, 9)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
        text = " ".join(words).replace(" ", "\n", i % 3)
        texts.append(text + "\n  Read More \r" * (i % 3 == 1))
        if i % 10 == 0:
            texts.append(texts[-1])
    ids = draw.sample(range(10_000), len(texts))
    return [(i, text, draw.choice(["en", "de", None]), draw.choice(["a", "b", None]), "x", "x", "x", None) for i, text in zip(ids, texts)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeated_passages(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        words = words_of(texts[i])
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k : k + size]), i)
    result = {}
    for i, text in texts.items():
        words = words_of(text)
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < i for j in range(size)}
        result[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return result


def fold(text: str) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def without_common_lines(texts: dict[int, str | None], min_docs: int, keep_first: bool) -> dict[int, tuple[int, int, str]]:
    def key(line: str) -> str:
        return fold(line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    keys = {i: {key(line) for line in (text or "").split("\n")} - {""} for i, text in texts.items()}
    held = Counter(k for found in keys.values() for k in found)
    first = {k: min(i for i in keys if k in keys[i]) for k, n in held.items() if n >= min_docs}
    result = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        stay = [line for line in lines if key(line) not in first or (keep_first and first[key(line)] == i)]
        result[i] = len(lines), len(lines) - len(stay), "\n".join(stay)
    return result


def near_copies(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for i, text in texts.items():
        words = words_of(fold(text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in texts}
    for i in texts:
        for k in texts:
            if i < k and sets[i] and 100 * len(sets[i] & sets[k]) >= percent * len(sets[i] | sets[k]):
                low, high = sorted((component[i], component[k]))
                component = {j: low if c == high else c for j, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in texts}
