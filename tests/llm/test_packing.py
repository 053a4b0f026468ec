"""Packing: ids as the tokenizer gives them, whole documents, gapless and well filled sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterwise.llm import tokens
from meterwise.llm.packing import packed, pieces, plan
from meterwise.llm.tokens import WordTokenizer
from meterwise.sources.tables import read_table


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def direct(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers(vocabulary):
    r = random.Random(2)
    odd = [None, "", "  ", "It's John's, they'LL go...", "İstanbul ΣΑΣ Éa éa, ß!?", "a\xa0b c\x85d ́x", "<|endoftext|> 12ab,3.", "a<|endoftext|>B<|startoftext|>. <|ENDOFTEXT|>", "x" * 5000, "\tlead\vand\ftrail\r\n"]
    odd += ["".join(r.choices("abcXYZéÉßΣσς'.,! \n\t12<|>ﬁ́İ", k=60)) for _ in range(400)]
    ids, bounds = WordTokenizer(vocabulary).encode(pa.array(odd))
    encode = direct(vocabulary)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encode(t) for t in odd]


def test_words_are_tokenized_once(vocabulary, monkeypatch):
    encode, words = direct(vocabulary), []
    coder = WordTokenizer(vocabulary)
    one = coder._word
    monkeypatch.setattr(coder, "_word", lambda word: words.append(word) or one(word))
    texts = ["The cat, the CAT; été", "THE cat. été 12"]
    for text in texts + texts:
        assert coder.encode(pa.array([text]))[0].tolist() == encode(text)
    assert len(words) == len(set(words)) and "the" in words and "The" not in words


def test_ids_after_words_are_forgotten(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED", 50)
    encode, coder, r = direct(vocabulary), WordTokenizer(vocabulary), random.Random(4)
    letters = [chr(c) for c in range(0x20, 0x3000)] + list("中文字한국어ﬁＡ😀𝐀")
    for _ in range(40):
        texts = ["".join(r.choice(letters) if r.random() < 0.2 else r.choice("abTHE é.,'$") for _ in range(50)) for _ in range(20)]
        ids, bounds = coder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encode(t) for t in texts]
        assert len(coder._known) < 1000


def test_documents_come_back_whole(spark, small_dir, vocabulary):
    docs = read_table(spark, small_dir, "documents")
    extra = spark.createDataFrame([(10**9, None), (10**9 + 1, ""), (10**9 + 2, "one two " * 9000)], "doc_id bigint, text string")
    docs = docs.unionByName(extra, allowMissingColumns=True)
    rows = packed(pieces(docs, vocabulary)).collect()
    encode = direct(vocabulary)
    want = {r.doc_id: encode(r.text) + [1] for r in docs.collect()}
    parts, places = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = want[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        parts[r.doc_id].append((r.piece, r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    for doc, ids in want.items():
        assert sorted(parts[doc]) == [(i, i * 4096, min(4096, len(ids) - i * 4096)) for i in range(-(-len(ids) // 4096))]
    for items in places.values():
        items.sort()
        assert [o for o, _ in items] == [sum(n for _, n in items[:i]) for i in range(len(items))] and sum(n for _, n in items) <= 4096
    assert len(places) <= -(-sum(map(len, want.values())) // 4096) + 1


def test_plan_fills_as_few_as_possible():
    assert sum(n for _, n in plan({6: 1, 5: 2, 4: 1, 3: 1, 2: 1}, 10)) == 3
    assert plan({}, 10) == []
    r = random.Random(1)
    counts = {r.randint(1, 4096): r.randint(1, 900) for _ in range(3000)}
    found = plan(counts, 4096)
    for length, n in counts.items():
        assert sum(taken.get(length, 0) * times for taken, times in found) == n
    assert all(sum(x * n for x, n in taken.items()) <= 4096 for taken, _ in found)
    # No packing needs fewer sequences than the tokens fill, or than there are pieces over half a sequence.
    least = max(sum(x * n for x, n in counts.items()) / 4096, sum(n for x, n in counts.items() if x > 2048))
    assert sum(n for _, n in found) <= 1.005 * least


def test_empty_table_and_repeated_rows(spark, vocabulary):
    schema = "doc_id bigint, text string, length string"
    assert packed(pieces(spark.createDataFrame([], schema), vocabulary)).collect() == []
    rows = packed(pieces(spark.createDataFrame([(None, "a", ""), (1, "a b", ""), (1, "a b", "")], schema), vocabulary, with_ids=True)).collect()
    assert sorted(r.offset for r in rows)[0] == 0 and len({r.sequence_id for r in rows}) == 1 and len({r.offset for r in rows}) == 3
