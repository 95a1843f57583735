import numpy as np
import pytest

from tonality.llm.tokens import (LONG_BLANK, decode_ids, default_rank_path, encode_text,
                                 encode_texts, load_encoding, safe_chunks, share_ranks)


def test_round_trip_equals_the_library(spark, docs, texts):
    ranks = share_ranks(spark, default_rank_path())
    encoding = load_encoding(ranks.value)
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    found = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded))
                   for r in rows)
    assert found == sorted((i or -1, encoding.encode_ordinary(text or ""), (text or "").encode())
                           for i, text in texts)


def test_chunks_do_not_change_ids():
    encoding = load_encoding(open(default_rank_path(), "rb").read())
    text = "It's   12 <|endoftext|> naïve\n\n  東京   x\x1c y  z don't  " * 40
    for size in range(1, 60):
        chunks = list(safe_chunks(text, size))
        assert "".join(chunks) == text and len(chunks) > 1
        assert sum(map(encoding.encode_ordinary, chunks), []) == encoding.encode_ordinary(text)


@pytest.mark.parametrize("blank", [" ", "\n", " \n", "\u3000 ", "\x85"])
@pytest.mark.parametrize("before, after", [("", ""), ("a", " b"), ("don't ", "x"), ("?", "12"),
                                           ("a\x1c", "\x1cb")])
def test_long_white_space(blank, before, after):
    encoding = load_encoding(open(default_rank_path(), "rb").read())
    text = before + blank * LONG_BLANK + after
    assert sum(encode_text(encoding, text), []) == encoding.encode_ordinary(text)


def test_white_space_beyond_the_pattern_engine():
    encoding = load_encoding(open(default_rank_path(), "rb").read())
    text = "a" + " " * 2_000_000 + "b" + "\n" * 2_000_000
    ids = sum(encode_text(encoding, text), [])
    assert encoding.decode(ids) == text


def test_no_rows(spark, no_docs):
    ranks = share_ranks(spark, default_rank_path())
    assert decode_ids(encode_texts(no_docs, ranks), ranks).count() == 0
