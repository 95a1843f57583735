"""Encoder passes against plain-loop references on tiny seeded weights."""

import math

import numpy as np
import pytest

from tonality.operators.encoders import (attention, embed_pretrained, encoder_backbone,
                                         encoder_hidden, erf, explode_tokens, masked_mean_np,
                                         score_transformer, tanh_head)


def tiny(seed=0, vocab=11, positions=6, d=4, layers=2):
    rng = np.random.default_rng(seed)
    p = {"wte": rng.normal(0, 0.5, (vocab, d)), "wpe": rng.normal(0, 0.5, (positions, d))}
    for i in range(layers):
        p[f"h.{i}.ln_1.weight"], p[f"h.{i}.ln_1.bias"] = rng.normal(1, .1, d), rng.normal(0, .1, d)
        p[f"h.{i}.attn.c_attn.weight"] = rng.normal(0, .5, (3 * d, d))
        p[f"h.{i}.attn.c_attn.bias"] = rng.normal(0, .1, 3 * d)
        p[f"h.{i}.attn.c_proj.weight"] = rng.normal(0, .5, (d, d))
        p[f"h.{i}.attn.c_proj.bias"] = rng.normal(0, .1, d)
        p[f"h.{i}.ln_2.weight"], p[f"h.{i}.ln_2.bias"] = rng.normal(1, .1, d), rng.normal(0, .1, d)
        p[f"h.{i}.mlp.c_fc.weight"] = rng.normal(0, .5, (4 * d, d))
        p[f"h.{i}.mlp.c_fc.bias"] = rng.normal(0, .1, 4 * d)
        p[f"h.{i}.mlp.c_proj.weight"] = rng.normal(0, .5, (d, 4 * d))
        p[f"h.{i}.mlp.c_proj.bias"] = rng.normal(0, .1, d)
    p["ln_f.weight"], p["ln_f.bias"] = rng.normal(1, .1, d), rng.normal(0, .1, d)
    p["dense.weight"], p["dense.bias"] = rng.normal(0, .5, (d, d)), rng.normal(0, .1, d)
    p["out.weight"], p["out.bias"] = rng.normal(0, .5, (3, d)), rng.normal(0, .1, 3)
    return p


def loop_forward(p, ids, n_heads):
    """One sequence, position by position, with Python loops and math functions."""
    d = p["wte"].shape[1]
    hd = d // n_heads

    def ln(v, w, b):
        mu = sum(v) / d
        var = sum((x - mu) ** 2 for x in v) / d
        return [(v[j] - mu) / math.sqrt(var + 1e-5) * w[j] + b[j] for j in range(d)]

    def lin(v, w, b):
        return [sum(w[o][j] * v[j] for j in range(len(v))) + b[o] for o in range(len(w))]

    xs = [[p["wte"][t][j] + p["wpe"][i][j] for j in range(d)] for i, t in enumerate(ids)]
    layer = 0
    while f"h.{layer}.ln_1.weight" in p:
        def g(n, layer=layer):
            return p[f"h.{layer}.{n}"]
        qkv = [lin(ln(x, g("ln_1.weight"), g("ln_1.bias")), g("attn.c_attn.weight"),
                   g("attn.c_attn.bias")) for x in xs]
        out = []
        for i in range(len(xs)):
            y = []
            for h in range(n_heads):
                q = qkv[i][h * hd:(h + 1) * hd]
                scores = [sum(q[a] * qkv[j][d + h * hd + a] for a in range(hd)) / math.sqrt(hd)
                          for j in range(len(xs))]
                m = max(scores)
                e = [math.exp(s - m) for s in scores]
                tot = sum(e)
                y += [sum(e[j] / tot * qkv[j][2 * d + h * hd + a] for j in range(len(xs)))
                      for a in range(hd)]
            out.append(y)
        xs = [[x[j] + v for j, v in enumerate(lin(y, g("attn.c_proj.weight"), g("attn.c_proj.bias")))]
              for x, y in zip(xs, out)]
        new = []
        for x in xs:
            hid = lin(ln(x, g("ln_2.weight"), g("ln_2.bias")), g("mlp.c_fc.weight"), g("mlp.c_fc.bias"))
            hid = [0.5 * v * (1 + math.erf(v / math.sqrt(2))) for v in hid]
            new.append([x[j] + v for j, v in enumerate(lin(hid, g("mlp.c_proj.weight"),
                                                           g("mlp.c_proj.bias")))])
        xs = new
        layer += 1
    return [ln(x, p["ln_f.weight"], p["ln_f.bias"]) for x in xs]


def test_erf_approximation():
    xs = np.linspace(-5, 5, 2001)
    assert np.max(np.abs(erf(xs) - np.array([math.erf(x) for x in xs]))) < 2e-7


def test_encoder_matches_plain_loop():
    p = tiny()
    ids = np.array([[1, 5, 10, 0, 3, 3], [2, 2, 2, 7, 9, 4]])
    got = encoder_hidden(p, ids, 2)
    for r in range(2):
        want = np.array(loop_forward(p, list(ids[r]), 2))
        assert np.allclose(got[r], want, atol=1e-6)


def test_last_layer_leaves_out_places_that_are_not_needed():
    p = tiny()
    ids = np.array([[1, 5, 10, 0, 3, 3], [2, 2, 2, 7, 9, 4], [0, 1, 2, 3, 4, 5]])
    needed = np.array([[1, 1, 0, 1, 0, 0], [1] * 6, [0] * 6])
    every, some = encoder_hidden(p, ids, 2), encoder_hidden(p, ids, 2, needed)
    assert np.allclose(some, every * needed[..., None], atol=1e-12)


def test_score_transformer_and_pretrained(spark):
    p = tiny()
    rows = [(1, [1, 5, 10, 0, 3, 3], [1, 1, 1, 1, 0, 0]), (2, [2, 2, 2, 7, 9, 4], [1, 1, 1, 1, 1, 1]),
            (3, [0, 0, 0, 0, 0, 0], [0, 0, 0, 0, 0, 0])]
    df = spark.createDataFrame(rows, "conv_key bigint, input_ids array<int>, attention_mask array<int>")
    scored = {r.conv_key: r for r in score_transformer(spark, df, p, 2, batch_size=2).collect()}
    pooled = embed_pretrained(spark, df, encoder_backbone(spark.sparkContext.broadcast(p), 2))
    vecs = {r.conv_key: r.vec for r in pooled.collect()}
    for k, ids, mask in rows:
        h = np.array(loop_forward(p, ids, 2))
        mean = h.mean(axis=0)
        assert np.allclose(scored[k].pooled, mean, atol=1e-6)
        assert np.allclose(scored[k].logits, tanh_head(p, mean[None, :])[0], atol=1e-6)
        want = masked_mean_np(h[None], np.array([mask]))[0]
        assert np.allclose(vecs[k], want, atol=1e-6)
    assert np.allclose(vecs[3], 0.0)


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_tokens_keep_their_places_in_chunks_of_any_size(spark, chunk):
    rows = [(1, [5, 6, 7]), (2, []), (3, None), (4, list(range(20))), (5, [5]), (6, [9, 9])]
    df = spark.createDataFrame(rows, "conv_key bigint, input_ids array<int>").coalesce(1)
    got = sorted(tuple(r) for r in explode_tokens(df, 4, "conv_key", "input_ids", chunk).collect())
    assert got == [(key, i, token) for key, ids in rows for i, token in enumerate(ids or ())]


def test_long_sequences_are_read_to_their_end(spark):
    p = tiny()
    n = len(p["wpe"])
    a = [i % 11 for i in range(2 * n + 3)]
    df = spark.createDataFrame([(1, a), (2, [*a[:-1], (a[-1] + 1) % 11]), (3, a[:n])],
                               "conv_key bigint, input_ids array<int>")
    got = {r.conv_key: np.array(r.pooled) for r in score_transformer(spark, df, p, 2).collect()}
    states = [h for low in range(0, len(a), n) for h in loop_forward(p, a[low:low + n], 2)]
    assert np.allclose(got[1], np.mean(states, axis=0), atol=1e-6)
    assert not np.allclose(got[1], got[2], atol=1e-6)
    masked = df.selectExpr("*", "transform(input_ids, x -> 1) AS attention_mask")
    vecs = embed_pretrained(spark, masked, encoder_backbone(spark.sparkContext.broadcast(p), 2),
                            window=n)
    assert all(np.allclose(r.vec, got[r.conv_key], atol=1e-6) for r in vecs.collect())


def test_sequences_of_one_length_are_read_together(spark):
    """The backbone returns the size of its batch, which is full although two lengths alternate."""
    rows = [(i, [1] * (3 + i % 2), [1] * (3 + i % 2)) for i in range(64)]
    df = spark.createDataFrame(rows, "conv_key bigint, input_ids array<int>, attention_mask array<int>")

    def backbone():
        return lambda ids, mask: np.full((*ids.shape, 1), len(ids))
    vecs = embed_pretrained(spark, df.coalesce(1), backbone, batch_size=16).collect()
    assert len(vecs) == 64 and all(r.vec == [16.0] for r in vecs)


@pytest.mark.parametrize("scale", [0.1, 30.0])
def test_attention_weighs_by_softmax_of_small_and_large_scores(scale):
    qkv = np.random.default_rng(5).normal(0, scale, (3, 7, 3, 2, 4))
    q, k, v = (qkv[:, :, i].transpose(0, 2, 1, 3) for i in range(3))
    scores = q @ k.transpose(0, 1, 3, 2) / 2
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    expected = weights / weights.sum(axis=-1, keepdims=True) @ v
    assert np.allclose(attention(qkv.copy()), expected.transpose(0, 2, 1, 3), atol=1e-9)
