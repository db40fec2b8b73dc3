"""Token alignment against a plain version with both tokenizer libraries.  The texts are made up for the tests."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from mirrorcheck.llm import alignment
from mirrorcheck.llm.pieces import piece_model

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", "b", " ", "  ", "\n", "é", "日", "😀", " the", " and", "<|endoftext|>", "<s>", ".", "'s", "1", "\t", " ", "　", "ing", "\r\n", "ß", "-"]


def plain_alignments(rows):
    """Walk through the tokens of both libraries text by text."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spelled = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printed)}

    def walk(text):
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        one = [bytes(spelled[c] for c in first.id_to_token(k)) for k in a]
        other = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or {b"".join(one), b"".join(other)} != {(" " + text).encode()}:
            return [], [], [], []
        ends = [np.cumsum([*map(len, x)]).tolist() for x in (one, other)]
        begins = [[0, *x[:-1]] for x in ends]
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if begins[0][i] < ends[1][j] and begins[1][j] < ends[0][i]]
        cuts = sorted({*ends[0]} & {*ends[1]})
        groups = [[",".join(str(k) for k, e in zip(ids, x) if low < e <= high) for ids, x in zip((a, b), ends)] for low, high in zip([0, *cuts], cuts)]
        return a, b, links, groups

    found = {key: walk(text) for key, text in rows}
    counts = Counter(pair for x in found.values() for pair in {*x[2]})
    best = {}
    for (one, _), n in counts.items():
        best[one] = max(n, best.get(one, 0))
    return {
        key: (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), sha256(";".join(map("|".join, groups)).encode()).hexdigest() if a else "")
        for key, (a, b, links, groups) in found.items()
    }


@pytest.fixture(scope="module")
def tokenizer():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("table_bytes", [alignment.TABLE_BYTES, 1000])  # all counts at once, and one block at a time
def test_alignment(spark, tokenizer, table_bytes):
    rng = random.Random(1)
    rows = [(k, "".join(rng.choices(PARTS, k=rng.randint(0, 40)))) for k in range(800)] + [(900, None), (901, "a ▁ b"), (902, "the same"), (903, "the same")]
    docs = spark.createDataFrame([(k, t, k, "x") for k, t in rows], "doc_id long, text string, key long, n_a string").repartition(70)
    got = {r[0]: tuple(r[1:]) for r in alignment.align(docs, tokenizer, piece_model(), table_bytes=table_bytes).collect()}
    assert got == plain_alignments(rows)
    assert got[900] == got[901] == (0, 0, 0, 0, 0, 0, "")


def test_repeated_rows_long_texts_and_none(spark, tokenizer):
    docs = spark.createDataFrame([(1, "twice"), (1, "twice"), (2, "word of " * 50_000)], "doc_id long, text string")
    for size in (alignment.TABLE_BYTES, 1):
        rows = alignment.align(docs, tokenizer, piece_model(), table_bytes=size).orderBy("doc_id").collect()
        assert len(rows) == 3 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links and rows[2].n_groups >= 100_000
    assert alignment.align(docs.limit(0), tokenizer, piece_model()).isEmpty()


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000).astype(np.uint64))
    numbers = alignment.PerfectHash(keys).find(keys)
    assert (np.sort(numbers) == np.arange(len(keys))).all()
    counts = alignment.PairCounts(keys[np.argsort(numbers)].astype(np.int64), np.arange(len(keys)), 1 << 20)
    assert not counts.find(keys.astype(np.int64) + (1 << 41))[0].any()  # keys that it doesn't hold
