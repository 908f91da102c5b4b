import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm.byte_pairs import PATTERN, decode_ids, encode_texts, encoder_of, read_vocabulary
from shelfwise.llm.packing import hilbert_key, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
MANY_LANGUAGES = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
ENGLISH = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
ENCODER = encoder_of(read_vocabulary(MANY_LANGUAGES))
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ENCODER.ranks, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'abst9é")), max_size=80))
def test_ids_are_those_of_the_library(text):
    ids = list(ENCODER.encode(text))
    assert ids == LIBRARY.encode_ordinary(text)
    assert ENCODER.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 3000, "ab" * 9000, "\n" * 4000, "é" * 5000, "".join(random.Random(2).choices("abcde", k=20_000))])
def test_seams_of_long_pieces_settle(text):
    assert list(ENCODER.encode(text)) == LIBRARY.encode_ordinary(text)


def test_whole_texts_survive_the_round_trip(docs, no_docs, texts):
    tokens = encode_texts(docs.select("doc_id", "text", "band"), MANY_LANGUAGES)
    for row in decode_ids(tokens, MANY_LANGUAGES).collect():
        assert row.ids == LIBRARY.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    assert decode_ids(encode_texts(no_docs, MANY_LANGUAGES), MANY_LANGUAGES).count() == 0


def test_packed_pieces_hold_every_id_once(docs, texts):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, ENGLISH, length=256).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in texts.items():
        mine = sorted(pieces[i], key=lambda row: row.start)
        ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in mine])
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [row.start for row in mine] == np.cumsum([0, *(row.length for row in mine)])[:-1].tolist()
        assert {row.doc_tokens for row in mine} == {len(ids)}
    for rows in sequences.values():
        rows.sort(key=lambda row: row.offset)
        ends = np.cumsum([0, *(row.length for row in rows)]).tolist()
        assert [row.offset for row in rows] == ends[:-1]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_long_runs_of_white_space_are_packed_whole(spark):
    text = "a" + " " * 1_100_000 + "b" + "\n" * 150_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = [i for r in pack_documents(docs, ENGLISH).orderBy("start").collect() for i in np.frombuffer(r.ids, "<u4").tolist()]
    assert ids[-1] == 1 and encoder_of(read_vocabulary(ENGLISH)).decode(ids[:-1]) == text.encode()


def test_packing_of_odd_tables(spark, no_docs):
    assert pack_documents(no_docs, ENGLISH).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.length) for r in pack_documents(docs, ENGLISH).collect()) == [(0, 3), (1, 1), (1, 1)]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = np.linspace(-0.99, 0.99, 16)
    points = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    keys = hilbert_key(points)
    assert len(set(keys.tolist())) == len(points)
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert steps.max() < 1.01 * (side[1] - side[0])
