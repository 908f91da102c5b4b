import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus import words_of
from shelfwise.llm import outliers
from shelfwise.llm.gated_network import GatedNetwork, WordTable, windows
from shelfwise.llm.outliers import judge_quality
from shelfwise.llm.preferences import N_FEATURES, pair_blocks, score_quality
from shelfwise.llm.toxicity import score_toxicity
from shelfwise.llm.words import TextSlice, byte_slices


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = words_of(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if words_of(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counts(docs, texts, no_docs):
    for row in judge_quality(docs).collect():
        counts = plain_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert row.kept == (not row.base_failed and row.distance <= 150)
    assert judge_quality(no_docs).count() == 0


def _prose(draw: random.Random, size: int) -> str:
    return " ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(size)).capitalize() + "."


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: a tenth in capitals, a quarter with made-up slurs."""
    draw, rows = random.Random(4), []
    for i in range(1500):
        text, low, toxic = _prose(draw, draw.randint(60, 300)), i % 10 == 0, i % 4 == 1
        if toxic:
            words = text.split(" ")
            for _ in range(1 + len(words) // 40):
                words[draw.randrange(len(words))] = draw.choice(["zblorg", "quixnar"])
            text = " ".join(words)
        rows.append((i, text.upper() if low else text, "en", f"s{i % 3}", int(not low), int(toxic)))
    odd = [(5000, None, None, None, None, None), (5001, "", "en", "s0", None, None), (5002, "short", None, "s0", None, None)]
    schema = "doc_id long, text string, lang string, source string, quality int, toxic int"
    return spark.createDataFrame(rows + odd, schema).repartition(4).persist()


def test_unusual_documents_are_rejected_and_usual_ones_kept(labelled):
    kept = {r.doc_id: r.kept for r in judge_quality(labelled).collect()}
    assert np.mean([kept[i] for i in range(1500) if i % 10]) > 0.995
    assert not any(kept[i] for i in range(0, 1500, 10))
    assert not any(kept[i] for i in (5000, 5001, 5002))


def test_copies_do_not_make_other_documents_unusual(labelled):
    copies = labelled.where("doc_id = 1").selectExpr("explode(sequence(10000, 14999)) as doc_id", "text", "lang", "'s0' as source", "quality", "toxic")
    kept = {r.doc_id: r.kept for r in judge_quality(labelled.where("source = 's0'").union(copies)).collect()}
    assert np.mean([kept[i] for i in range(0, 1500, 3) if i % 10]) > 0.995
    assert not any(kept[i] for i in range(0, 1500, 30)) and all(kept[i] for i in range(10_000, 15_000))


def plain_usual_form(x: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    low, center, high = np.quantile(x, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf")
    precision = np.diag(1 / np.maximum((high - low) / 1.349, 0.04) ** 2)
    for _ in range(steps):
        distance = np.einsum("ni,ij,nj->n", x - center, precision, x - center)
        near = x[distance <= np.quantile(distance, 0.75, method="inverted_cdf")]
        center, precision = near.mean(axis=0), np.linalg.inv(np.cov(near.T, bias=True) + np.eye(5) * 0.04**2)
    return center, precision


@pytest.mark.parametrize("few", [True, False])
def test_usual_forms_are_the_plain_estimates(spark, few):
    random, rows = np.random.default_rng(3), {}
    for cell, n in (("many", 300), ("some", 40)):
        x = random.normal(size=(n, 5)) @ random.normal(size=(5, 5)) / 4
        x[: n // 6] += 9  # junk
        rows[cell] = x
    form = spark.createDataFrame([(cell, x.tolist()) for cell, xs in rows.items() for x in xs], "cell string, x array<double>")
    found = {r.cell: (r.center, np.reshape(r.precision, (5, 5))) for r in outliers.usual_forms(form, few, steps=3).collect()}
    for cell, x in rows.items():
        center, precision = plain_usual_form(x, steps=3)
        assert found[cell][0] == pytest.approx(center, rel=1e-6, abs=1e-9)
        assert found[cell][1] == pytest.approx(precision, rel=1e-6, abs=1e-6)


def test_documents_of_small_groups_are_judged(labelled):
    # A whole table of few documents, and few documents of a rare source or language beside many.
    few = labelled.where("doc_id < 150")
    rare = labelled.withColumn("source", F.expr("if(doc_id < 100, 'rare', source)")).withColumn("lang", F.expr("if(doc_id < 50, 'xx', lang)"))
    for docs in (few, rare):
        kept = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
        assert np.mean([kept[i] for i in range(150) if i % 10]) > 0.99
        assert not any(kept[i] for i in range(0, 150, 10))


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_held_out_documents_are_told_apart(labelled, score, label):
    labels = labelled.where("doc_id % 5 <> 3").selectExpr("doc_id", f"{label} as label")
    scores = {r.doc_id: r.score for r in score(labelled.drop("quality", "toxic"), labels).collect()}
    truth = {r.doc_id: r[label] for r in labelled.where("doc_id < 1500 and doc_id % 5 = 3").collect()}
    assert len(scores) == 1503 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == bool(y) for i, y in truth.items()]) > 0.97


@pytest.mark.parametrize("rare", [3, 400])
def test_every_label_is_paired(spark, rare):
    x = F.array(*(F.col("id").cast("double") for _ in range(N_FEATURES)))
    known = spark.range(3000).select("id", (F.col("id") >= rare).cast("int").alias("label"), x.alias("x"))
    blocks = pair_blocks(known, {0: rare, 1: 3000 - rare}).collect()
    assert len(blocks) > 5 and all(row.better and row.worse for row in blocks)
    assert sorted(v for row in blocks for v in row.better[::N_FEATURES]) == list(range(rare, 3000))
    assert {v for row in blocks for v in row.worse} == set(range(rare))


def test_toxicity_is_learnt_from_long_texts(spark):
    # Every text is of 1500 to 3000 words; the made-up slurs stand anywhere in it.
    draw, rows = random.Random(8), []
    for i in range(300):
        words = _prose(draw, draw.randint(1500, 3000)).split(" ")
        for _ in range(25 * (i % 2)):
            words[draw.randrange(len(words))] = draw.choice(["zblorg", "quixnar"])
        rows.append((i, " ".join(words), i % 2))
    rows += [(0, rows[0][1], 0), (1, rows[1][1], 1), (900, "word" * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(4)
    scored = score_toxicity(docs.drop("label"), docs.where("doc_id % 5 <> 3"), max_windows=20_000).collect()
    assert len(scored) == len(rows)
    assert np.mean([(r.score >= 0.3) == r.doc_id % 2 for r in scored if r.doc_id % 5 == 3]) > 0.95


def test_scores_without_labels_or_documents(labelled, no_docs):
    one_kind = labelled.selectExpr("doc_id", "1 as label")
    few = labelled.where("doc_id < 20 or doc_id >= 5000")
    assert {r.score for r in score_toxicity(few, one_kind).collect()} == {0.0}
    assert {round(r.score, 6) for r in score_quality(few, one_kind).collect()} == {0.3}
    assert score_toxicity(no_docs, one_kind).count() == score_quality(no_docs, one_kind.limit(0)).count() == 0


def test_gradients_are_slopes_of_the_loss():
    texts = pa.array(["one two three", " ".join(f"w{i}" for i in range(40)), "two w7"])
    _, data, offsets = next(byte_slices(texts))
    part = TextSlice(data, offsets, fold_case=True)
    network = GatedNetwork(np.sort(part.word_hash[:9]))
    network.weights = {name: weight.astype(float) for name, weight in network.weights.items()}
    table = WordTable(part, network.vocabulary)
    text, at = windows(part.n_words, part.first_word[:-1])
    assert set(at[at >= 0].tolist()) == set(range(len(part.start)))
    rows, labels = np.where(at < 0, -1, table.word[at]), (text % 2).astype(float)

    def loss() -> float:
        logits = network.logits(network.gate_inputs(network.word_vectors(table)[0]), rows)
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    for name, slope in network.gradients(table, rows, labels).items():
        weight, i = network.weights[name], np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, step = weight[i], 1e-3
        weight[i] = before + step
        above = loss()
        weight[i] = before - step
        measured = (above - loss()) / (2 * step)
        weight[i] = before
        assert measured == pytest.approx(slope[i], rel=1e-3)
