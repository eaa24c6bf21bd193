import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sentrylake.llm import bpe, queries
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def definition():
    return queries.tokenizer_definition()


def test_ids_and_text_match_the_library(spark, definition):
    odd = [None, "", " \n\t", "x<|startoftext|>y <|endoftext|>", "Σας ΟΔΟΣ İx ﬁ é ́a", "a\x1cb\x85c d e",
           "don't I'LL 123,45 !!??", "中文字符 كلمة", "word " * 3000, "​ ﻿", "same text", "same text"]
    docs = [(i if i % 5 else None, text, "clash") for i, text in enumerate(odd)]
    table = spark.createDataFrame(docs, "doc_id long, text string, tokens string").repartition(3, "doc_id")
    stored = [(r.doc_id, r.text) for r in table.collect()]
    got = bpe.decode(bpe.encode(table, definition, parts=5, block_bytes=300), definition).collect()
    library = Tokenizer.from_str(definition)
    want = []
    for key, text in stored:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((key, ids, library.decode(ids, skip_special_tokens=False)))
    rows = [(r.doc_id, np.frombuffer(r.tokens, "<u4").tolist(), r.decoded) for r in got]
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_job_over_a_whole_table(spark, definition):
    library = Tokenizer.from_str(definition)
    texts = {r.doc_id: r.text for r in spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet").collect()}
    rows = queries.bpe_round_trip(spark, sf_dir("sf0.01")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table_and_unfit_tokenizer(spark, definition):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0
    with pytest.raises(ValueError):
        bpe.check_tokenizer(queries.tokenizer_definition(name="byte_bpe_50k.json"))
