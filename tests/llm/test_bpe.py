import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from newslake.llm.bpe import Codec, encoded_documents, tokenizer_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def codec():
    with open(tokenizer_path(), encoding="utf-8") as file:
        return Codec(file.read())


def made_up_texts():
    rng = random.Random(1)
    yield from ("", " ", "Hi <|endoftext|> x<|startoftext|>y", "ΣΑΣ İstanbul ǅ ß é \x1c\x1f a\x85b​c ½ ² ٣ 中文 🙂🏽",
                "it's WE'LL 'tis !!!??? a_b", "a" * 3000, "ha" * 2000, "ﬁ Å \x00 ﻿ x", "=" * 500)
    for _ in range(150):
        yield "".join(rng.choice("abcdehinorst'") for _ in range(200))
        yield "".join(chr(rng.choice((rng.randint(32, 0x2ff), rng.randint(0x300, 0xd7ff), 0x1f600, 32))) for _ in range(80))


def test_same_ids_and_text_as_the_library(codec, library):
    for text in made_up_texts():
        want = library.encode(text, add_special_tokens=False).ids
        assert list(codec.encode(text)) == want, text[:60]
        assert codec.decode(want) == library.decode(want, skip_special_tokens=False)


def test_memory_starts_afresh_when_full(library, monkeypatch):
    monkeypatch.setattr("newslake.llm.bpe.REMEMBERED", 3)
    with open(tokenizer_path(), encoding="utf-8") as file:
        small = Codec(file.read())
    text = "some words that are more than three different ones some words"
    assert list(small.encode(text)) == library.encode(text, add_special_tokens=False).ids
    assert len(small) <= 3


def test_documents(spark, library):
    rows = [(1, "One two", 5), (1, "One two", 5), (2, None, 5), (None, "", 5), (3, "word " * 40000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = encoded_documents(docs, tokenizer_path()).collect()
    assert len(got) == len(rows)
    for r in got:
        text = {1: "One two", 3: "word " * 40000}.get(r.doc_id, "")
        ids = library.encode(text, add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert encoded_documents(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
