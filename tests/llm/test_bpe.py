"""Token ids against the tokenizers library, word by word and text by text."""

import os
import random

import numpy as np
import pytest

from flowlens.llm import bpe


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _texts(names):
    draw = random.Random(1)
    odd = [None, "", " ", "a", "Don't  stop<|endoftext|>NOW x᠎y\x1cz\u0085 ΑΣ ςΣ É é ́x", "<|startoftext|><|endoftext|>",
           "a" * 40 + " " + "ab" * 500, "\n\t\n", "😀😀😀 ……… ====== ½ ² 漢字仮名 ß İ"]
    parts = ["a", "b", "an", "th", "e", "in", "!", "'s", " ", "é", "aa", "on", "<", "|"]
    return odd + ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(300)] + [
        " ".join("".join(draw.choices(names, k=3)).replace("</w>", "") for _ in range(20)) for _ in range(200)]


def test_ids_and_decoded_texts_equal_the_library(spark, definition, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 500)  # so that texts are cut and the memory is cleared
    monkeypatch.setattr(bpe, "REMEMBERED", 300)
    encoder, names = bpe.Encoder(definition), bpe.token_names(definition)
    texts = _texts(sorted(encoder.library.get_vocab()))
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        want = encoder.library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert bpe.decode(ids, names) == encoder.library.decode(want, skip_special_tokens=False)


def test_documents_with_odd_rows(spark, documents, definition):
    rows = [(1, "Hello, hello"), (1, None), (None, "hello"), (2, "")]
    got = bpe.encode_texts(documents(rows), definition).collect()
    assert sorted((r["doc_id"] or 0, len(r["ids"]) // 4, r["decoded"]) for r in got) == [
        (0, 1, "hello</w>"), (1, 0, ""), (1, 3, "hello</w> ,</w> hello</w>"), (2, 0, "")]
    assert bpe.encode_texts(documents(rows).limit(0), definition).collect() == []


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe.Encoder(bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
