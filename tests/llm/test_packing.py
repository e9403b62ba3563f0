"""Packing: every id once and in place, tight windows."""

import os
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import DOCUMENTS, ODD, documents, prose
from tidemark.llm.packing import WordTokenizer, best_fit_decreasing, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", [
    "", "the!!. 12ab34 ___ ΟΔΟΣ. ½. ²", "don't DON'T it's'll dogs' dogs's. a's x're.", "a\x85b\xa0c \x1c e…. —. é.",
    "İİ ΑΣ <|endoftext|> x<|ENDOFTEXT|>y", "İ. Å, 日本語。 ok"])
def test_word_cache_gives_the_tokenizers_ids(text):
    encode = WordTokenizer(VOCABULARY)
    for _ in range(2):
        assert np.frombuffer(encode(text), "<u4").tolist() == plain_ids(text)


def test_pieces_rebuild_every_document(spark):
    rows = documents(spark, ODD + [(50 + k, prose(k, 40 * k)) for k in range(30)]).coalesce(1)
    pieces = pack_documents(rows, VOCABULARY, size=256, held_tokens=5000).collect()
    used, rebuilt = defaultdict(int), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id] and len(p.ids) == 4 * p.length
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 256 and sum(used.values()) > 0.97 * 256 * len(used)
    for p in sorted((p for p in pieces if p.doc_id is not None and p.doc_id >= 50), key=lambda p: p.start):
        rebuilt[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert rebuilt == {50 + k: plain_ids(prose(k, 40 * k)) + [1] for k in range(30)}
    assert sum(p.start == 0 for p in pieces) == rows.count()


def test_best_fit_takes_the_tightest_window():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths, space, count = rng.integers(1, 31, 80), [], 0
        for n in sorted(lengths, reverse=True):
            fits = [s for s in space if s >= n]
            if fits:
                space.remove(min(fits))
                space.append(min(fits) - n)
            else:
                space.append(32 - n)
                count += 1
        assert best_fit_decreasing(lengths, 32)[2] == count


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], DOCUMENTS), VOCABULARY).count() == 0
