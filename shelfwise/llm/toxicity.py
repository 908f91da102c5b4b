"""Toxicity scores of whole documents, from their most toxic window.

Labels belong to documents, but a few words make one toxic.  Training therefore
alternates: the network scores all windows of the sample, and then learns from
each document's highest window, with the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.gated_network import Adam, GatedNetwork, WordTable, windows
from shelfwise.llm.words import TextSlice, byte_slices, slices

#: Windows that are scored at once.
BATCH_WINDOWS = 2048

#: Bytes of a word that the training sample holds at most.
LONGEST_WORD = 200


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 3000, max_windows: int = 60_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and ``score``, the probability of label 1.

    ``labels`` has the ids and the label (0 or 1) in a column ``label``.  The
    network learns from at most ``max_labels`` of these documents, half of them
    toxic as far as there are any, chosen by a hash of their ids, and from at most
    ``max_windows`` windows of theirs.  These are dealt in turn, spread over each
    whole text, so only the longest texts give fewer than all.  Scoring reads every
    text whole.  Repeated rows are scored each.  A text without words, or a null
    one, has the score 0; without labels of both kinds, so has every text.
    """
    known = labels.where("label in (0, 1)").select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label")).distinct()
    rates = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    by_hash = F.xxhash64("id"), "id"
    picked = [known.where(F.col("label") == side).orderBy(*by_hash).limit(max_labels) for side in (0, 1)]
    # At most twice max_labels ids are broadcast, and half of them again.
    found = texts.select("id").join(F.broadcast(picked[0].union(picked[1])), "id").distinct()
    chosen = [found.where(F.col("label") == side).orderBy(*by_hash).limit(max_labels // 2) for side in (0, 1)]
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id")
    dealt = sample.select(F.xxhash64("id").alias("document"), "label", "text").mapInArrow(sample_windows, SAMPLE)
    rows = dealt.orderBy("turn", "document", "words").limit(max_windows).toArrow()
    rows = rows.sort_by([("document", "ascending"), ("turn", "ascending"), ("words", "ascending")])
    network = fit(rows["words"], rows["document"].to_numpy(), rows["label"].to_numpy(), rates) if len(rates) == 2 else None
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [document_scores(shared.value, part) for _, part in slices(batch["text"], fold_case=True)]
            yield pa.RecordBatch.from_pydict({id_col: batch["id"], "score": np.concatenate(scores) if scores else np.zeros(0)})

    return texts.mapInArrow(score, f"{id_col} {dict(docs.dtypes)[id_col]}, score double")


def document_scores(network: GatedNetwork | None, part: TextSlice) -> np.ndarray:
    scores = np.zeros(part.rows)
    if network is None or not len(part.start):
        return scores
    text, words = windows(part.n_words, part.first_word[:-1])
    table = WordTable(part, network.vocabulary)
    logits = _logits(network, table, np.where(words < 0, -1, table.word[words]))
    with_words, starts = np.unique(text, return_index=True)
    scores[with_words] = 1 / (1 + np.exp(-(np.maximum.reduceat(logits, starts) + network.shift)))
    return scores


def _logits(network: GatedNetwork, table: WordTable, words: np.ndarray) -> np.ndarray:
    gates = network.gate_inputs(network.word_vectors(table)[0])
    return np.concatenate([network.logits(gates, words[i : i + BATCH_WINDOWS]) for i in range(0, len(words), BATCH_WINDOWS)]).astype(float)


SAMPLE = "document long, label int, turn long, words string"


def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the texts as a text of its own.  ``turn`` numbers those of
    one text so that any first few are spread over it.  Only the first LONGEST_WORD
    bytes of a word are kept."""
    for batch in batches:
        for first, part in slices(batch["text"], fold_case=True):
            text, words = windows(part.n_words, part.first_word[:-1])
            if not len(text):
                continue
            starts = np.unique(text, return_index=True)[1]
            place = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
            order = np.lexsort((place * 0.6180339887498949 % 1, text))
            turn = np.empty_like(place)
            turn[order] = place
            data, start, end = part.data.tobytes(), part.start, np.minimum(part.end, part.start + LONGEST_WORD)
            joined = [b" ".join(data[start[w] : end[w]] for w in row if w >= 0).decode(errors="ignore") for row in words]
            columns = {c: batch[c].take(pa.array(text + first)) for c in ("document", "label")}
            yield pa.RecordBatch.from_pydict({**columns, "turn": turn, "words": joined})


def fit(
    texts: pa.ChunkedArray,
    document: np.ndarray,
    labels: np.ndarray,
    rates: dict[int, int],
    rounds: int = 14,
    batch: int = 64,
    vocabulary_size: int = 4000,
) -> GatedNetwork | None:
    """A network trained on windows, those of one ``document`` side by side, with
    the ``labels`` of their documents; ``rates`` are the numbers of either label
    where the documents come from."""
    if len(np.unique(labels)) < 2:
        return None
    _, data, offsets = next(byte_slices(texts, limit=1 << 40))
    part = TextSlice(data, offsets, fold_case=True)
    words = windows(part.n_words, part.first_word[:-1])[1]
    text = np.unique(document, return_inverse=True)[1]
    network = GatedNetwork(_common_words(part, text, vocabulary_size))
    table = WordTable(part, network.vocabulary)
    words = np.where(words < 0, -1, table.word[words])
    random, learner = np.random.default_rng(5), Adam(network.weights, rate=0.01)
    starts = np.unique(text, return_index=True)[1]
    ends = np.append(starts[1:], len(text))
    chosen = random.integers(starts, ends)
    for turn in range(rounds):
        if turn == rounds * 2 // 3:
            learner.rate /= 4
        order = random.permutation(chosen)
        for i in range(0, len(order), batch):
            some = order[i : i + batch]
            learner.step(network.gradients(table, words[some], labels[some]))
        if turn > 1:
            logits = _logits(network, table, words)
            chosen = np.lexsort((logits, text))[ends - 1]
        else:
            chosen = random.integers(starts, ends)
    toxic = labels[chosen].mean()
    network.shift = float(np.log(rates[1] / rates[0]) - np.log(toxic / (1 - toxic)))
    return network


def _common_words(part: TextSlice, text: np.ndarray, size: int, min_docs: int = 3) -> np.ndarray:
    """Sorted hashes of the words that most documents hold; ``text`` numbers the
    document of each row."""
    words, index = np.unique(part.word_hash, return_inverse=True)
    n_texts = text.max() + 1
    pairs = np.unique(index * n_texts + text[part.row_of_word()])
    docs = np.bincount(pairs // n_texts, minlength=len(words))
    common = np.argsort(-docs, kind="stable")[:size]
    return np.sort(words[common[docs[common] >= min_docs]])
