"""Packing: every token in one piece, full sequences, balanced cost."""

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import packing

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
IDS = packing.TokenIds(WORDS)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 300), max_size=60))
def test_sequences_are_full_and_hold_each_token_once(lengths):
    docs, sequences = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in packing.assign(lengths, 64, 32):
        docs[doc].append((start, length))
        sequences[sequence].append((offset, length))
    for parts, want in [(docs[d], n) for d, n in enumerate(lengths)] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == want if want else at <= 64 and at & (at - 1) == 0


def test_costs_are_balanced():
    rng = np.random.default_rng(2)
    lengths = rng.integers(20, 1500, 600).tolist()
    cost = defaultdict(float)
    for _, _, n, sequence, _ in packing.assign(lengths, 2048, 64):
        cost[sequence] += n + n * n / 384
    full = sorted(cost.values())[12:]
    in_order, seq, free = defaultdict(float), 0, 2048
    for n in lengths:
        seq, free = (seq, free) if n <= free else (seq + 1, 2048)
        in_order[seq] += n + n * n / 384
        free -= n
    assert np.std(full) < 0.7 * np.std(list(in_order.values())[:-1])


@settings(max_examples=80, deadline=None)
@given(st.text(st.characters(codec="utf-8"), max_size=60))
def test_ids_by_word_equal_those_of_the_text(text):
    want = IDS.tokenizer.encode(text, add_special_tokens=False).ids
    assert IDS.by_word and np.frombuffer(IDS([text.encode()])[0], "<u4").tolist() == want


@settings(max_examples=300, deadline=None)
@given(st.text("aZéßİıΣςǅ日ऀ\u0301\u0307\u1100\u1161\u212a.,!$'<|>5² ", max_size=8))
def test_ids_of_odd_letters_and_marks(text):
    want = IDS.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(IDS([text.encode()])[0], "<u4").tolist() == want


def test_new_words_of_letters_skip_the_search_for_words():
    class Counting:
        """The vocabulary's tokenizer; counts the texts in which it looks for words."""

        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    ids = packing.TokenIds(WORDS)
    ids.tokenizer = counting = Counting(ids.tokenizer)
    # Made-up words.
    text = "Anblewh, sttible$$$ oueûtrier lächwerd. жизн!! sttible."
    want = IDS.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids([text.encode()])[0], "<u4").tolist() == want
    assert counting.texts <= 4  # the marks alone


def test_words_in_use_are_tokenised_once(monkeypatch):
    monkeypatch.setattr(packing, "MOST_WORDS", 3)
    ids, seen = packing.TokenIds(WORDS), []
    encode = ids._encode
    monkeypatch.setattr(ids, "_encode", lambda texts: seen.extend(texts) or encode(texts))
    # Made-up words: two come in every text, the others once.
    for i in range(30):
        text = f"common, words and{i} other{i} ones{i}."
        want = ids.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids([text.encode()])[0], "<u4").tolist() == want
    assert seen.count("common") == seen.count("words") == 1
    assert len(ids.known) + len(ids.older) < 30


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 3000)
    rows = [(i, f"Some text, it's no. {i} über <|endoftext|> " * (i % 40), i) for i in range(90)]
    rows += [(5, rows[5][1], 1), (None, "no id", 1), (200, None, None), (201, " \n", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids long").repartition(3)
    for path in (WORDS, BYTES):
        encode = Tokenizer.from_file(path).encode
        got = packing.pack_sequences(df, path, 128).collect()
        sequences, texts = defaultdict(list), defaultdict(list)
        for r in got:
            assert len(r.ids) == 4 * r.length
            sequences[r.sequence_id].append((r.offset, r.length))
            texts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        for parts in sequences.values():
            total = sum(n for _, n in parts)
            assert total <= 128 and total & (total - 1) == 0
        for doc, text, _ in rows:
            if doc != 5:
                ids = [x for _, part in sorted(texts[doc]) for x in part]
                assert ids == encode(text or "", add_special_tokens=False).ids + [1]
    assert packing.pack_sequences(df.limit(0), WORDS).collect() == []
