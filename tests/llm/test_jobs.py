"""The jobs over a folder of tables, digests included, and the pipeline that chains five stages."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from conftest import prose
from tonality.llm import secrets, simhash, substring_dedup, suffix_dedup, tokens
from tonality.sources.workspace import new_folder

CLEAN, TOXIC = range(100, 700), range(1000, 1120)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, texts):
    """Documents with texts of all kinds, every third of which is labelled."""
    rude = "you awful nasty idiot "  # made up for the tests
    rows = [*texts, *((i, prose(i, 60)) for i in CLEAN),
            *((i, f"{prose(i, 30)} {rude * 8}") for i in TOXIC),
            (2000, f"{prose(2000, 70)} pwd = 'r7#Kq!92xWz' token: abcdefghijkl0123 {prose(8, 30)}")]
    path = new_folder(spark, "test-tables")
    spark.createDataFrame([(i, t, "en", f"s{n % 3}" if n % 7 else None, len(t or ""))
                           for n, (i, t) in enumerate(rows)], COLUMNS).write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in TOXIC)) for i in (*CLEAN, *TOXIC) if i % 3],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, rows


@pytest.fixture(scope="module")
def empty_folder(spark, folder):
    path = new_folder(spark, "test-tables")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder[0]}/{name}.parquet").where("false").write.parquet(
            f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job, kept", [
    (substring_dedup.passage_dedup_job, lambda spark, docs: [
        (r.doc_id, r.kept_text.encode()) for r in substring_dedup.drop_repeated_passages(docs).collect()]),
    (suffix_dedup.byte_dedup_job, lambda spark, docs: [
        (r.doc_id, bytes(r.kept)) for r in suffix_dedup.drop_repeated_bytes(docs).collect()])])
def test_digests_of_what_is_kept(spark, folder, job, kept):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    assert Counter((r.doc_id, r.kept_sha256) for r in job(spark, folder[0]).collect()) == Counter(
        (doc_id, sha(text)) for doc_id, text in kept(spark, docs))


def test_tokens_job(spark, folder):
    encoding = tokens.load_encoding(open(tokens.default_rank_path(), "rb").read())
    found = Counter(map(tuple, tokens.tokenize_job(spark, folder[0]).collect()))
    ids = [(i, encoding.encode_ordinary(text or ""), text or "") for i, text in folder[1]]
    assert found == Counter((i, len(some), sha(np.array(some, "<u4").tobytes()), sha(text.encode()))
                            for i, some, text in ids)


def test_secrets_job(spark, folder):
    def plain(text):
        assign = re.finditer(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                             r"([A-Za-z0-9+/_.=-]+)", text)
        spans = [(m.start(), 0, m.end()) for m in assign if len(m[1]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
                  if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = ("assign", "access", "hex")
        listed = ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        return (*(sum(kind == each for _, kind, _ in spans) for each in range(3)), sha(listed.encode()))

    rows = secrets.secrets_job(spark, folder[0]).collect()
    assert Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows) == Counter(
        (i, *plain(text or "")) for i, text in folder[1])
    assert {r.doc_id for r in rows if r.spans} == {2000}


def test_simhash_job(spark, folder):
    rows = simhash.simhash_job(spark, folder[0]).collect()
    assert len(rows) == len(folder[1]) and all(len(r.fingerprint) == 16 for r in rows)
    for a in rows:
        for b in rows:
            bits = (int(a.fingerprint, 16) ^ int(b.fingerprint, 16)).bit_count()
            assert bits > 3 or a.component_id == b.component_id


def test_pipeline_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder[0]), name)
        seen[name] = docs.collect()
        assert name == "tokens" or docs.schema.simpleString() == "struct<" + ",".join(
            each.replace(" ", ":").replace("long", "bigint") for each in COLUMNS.split(", ")) + ">"
    ids = {name: {r.doc_id for r in rows} for name, rows in seen.items()}
    assert len(ids["toxicity"] & set(CLEAN)) > 0.97 * len(CLEAN)
    assert len(ids["toxicity"] & set(TOXIC)) < 0.1 * len(TOXIC)
    assert len({3, 5, 9} & ids["near_duplicates"]) == 1
    redacted = {r.doc_id: r.text for r in seen["secrets"]}
    assert "pwd = '[secret]' token: [secret] " in redacted[2000]
    assert len(seen["tokens"]) == len(seen["mixing"]) > 60
    assert len(corpus_pipeline.run(spark, folder[0]).collect()) == len(seen["tokens"])


def test_pipeline_of_no_documents(spark, empty_folder):
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
