"""Token embeddings and encoder passes over tokenised conversations.

``embed_tokens`` lists token ids with their positions, sorted in chunks, and joins them to the
token and position tables. ``score_transformer`` runs a bidirectional
transformer encoder from supplied weights, and ``embed_pretrained`` runs any user-supplied
frozen backbone; both work inside Python workers on small batches of equal length (weights are
broadcast once per worker) and pool before returning, so hidden states never leave the worker.

Encoder weights use the model-table layout (name, shape (out, in), one row per matrix row):
``wte`` (vocab x width), ``wpe`` (positions x width), per layer ``h.{i}.ln_1.*``,
``h.{i}.attn.c_attn.*`` (3 width x width), ``h.{i}.attn.c_proj.*``, ``h.{i}.ln_2.*``,
``h.{i}.mlp.c_fc.*`` (4 width x width), ``h.{i}.mlp.c_proj.*``, then ``ln_f.*`` and a tanh
head ``dense.*``, ``out.*``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.sources.workspace import ship_package

#: Tokens that are sorted at once before they get their vectors.
SORTED_TOKENS = 4_000_000


def load_weights(table: DataFrame, model_name: str,
                 max_values: int = 50_000_000) -> dict[str, np.ndarray]:
    """A model's parameters from a model table, with at most ``max_values`` numbers, as every worker
    gets them all."""
    rows = table.where(F.col("model_name") == model_name)
    total = rows.agg(F.sum(F.size("vals"))).first()[0] or 0
    if total > max_values:
        raise ValueError(f"{model_name} has {total} values, more than {max_values}")
    out: dict[str, dict[int, list]] = {}
    shapes: dict[str, list[int]] = {}
    for r in rows.select("param", "shape", "row_idx", "vals").collect():
        out.setdefault(r["param"], {})[r["row_idx"]] = r["vals"]
        shapes[r["param"]] = list(r["shape"])
    params = {}
    for name, by_row in out.items():
        shape = shapes[name]
        if len(shape) == 1:
            params[name] = np.asarray(by_row[0], dtype=np.float32)
        else:
            params[name] = np.asarray([by_row[i] for i in range(shape[0])], dtype=np.float32)
    return params


# --------------------------------------------------------------------------- token embeddings
def _sorted_tokens(keys: list[pa.Array], ids: list[pa.ListArray], places: int) -> pa.RecordBatch:
    """Key, position and token id of every token of some sequences, in order of the position's place
    in its window and then the token id."""
    lengths = np.concatenate([each.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                              for each in ids])
    tokens = np.concatenate([each.flatten().to_numpy(zero_copy_only=False) for each in ids])
    rows = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.argsort((positions % places << 32) + tokens, kind="stable")
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays(keys).take(pa.array(rows[order])),
         pa.array(positions[order].astype(np.int32)), pa.array(tokens[order])],
        ["key", "position", "token_id"])


def explode_tokens(encoded: DataFrame, places: int, key_col: str, ids_col: str,
                   chunk: int = SORTED_TOKENS) -> DataFrame:
    """One row per token: key, position and token_id.

    Tokens that will have the same vector, as token and place in the window are equal, stand next to
    each other within chunks of about ``chunk`` tokens, so that files of vectors compress well."""
    ship_package(encoded.sparkSession)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for batch in batches:
            start = 0
            ends = np.cumsum(batch.column(1).value_lengths().fill_null(0).to_numpy(
                zero_copy_only=False))
            while start < len(ends):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + chunk - held, "right")))
                keys.append(batch.column(0).slice(start, stop - start))
                ids.append(batch.column(1).slice(start, stop - start))
                held += int(ends[stop - 1] - before)
                start = stop
                if start < len(ends) or held >= chunk:
                    yield _sorted_tokens(keys, ids, places)
                    keys, ids, held = [], [], 0
        if keys:
            yield _sorted_tokens(keys, ids, places)

    key, token = encoded.schema[key_col].dataType, encoded.schema[ids_col].dataType.elementType
    return encoded.select(key_col, ids_col).mapInArrow(
        explode, f"key {key.simpleString()}, position int, token_id {token.simpleString()}"
    ).withColumnRenamed("key", key_col)


def embed_tokens(encoded: DataFrame, token_table: DataFrame, position_table: DataFrame,
                 key_col: str = "conv_key", ids_col: str = "input_ids",
                 broadcast_limit: int = 5_000_000, windows: bool = False) -> DataFrame:
    """One row per (key, position): token id and ``token vector + position vector``.

    With ``windows``, position vectors start again every time the position table ends, as in a
    model that reads a long text window by window.

    Both tables have (row_idx, vals): row_idx is the token id or the 0-based position. A
    sequence longer than the position table fails. The token table is broadcast only when its
    size (rows x width) is below ``broadcast_limit``; otherwise it is joined by a shuffle."""
    n_pos = position_table.count()
    tok = token_table.select(F.col("row_idx").alias("token_id"), F.col("vals").alias("_t"))
    pos = position_table.select(F.col("row_idx").alias("position"), F.col("vals").alias("_p"))
    size = token_table.agg(F.sum(F.size("vals"))).first()[0] or 0
    if size <= broadcast_limit:
        tok = F.broadcast(tok)
    place = F.col("position") % n_pos if windows else F.when(
        F.col("position") < n_pos, F.col("position")).otherwise(
        F.raise_error(F.lit(f"sequence longer than {n_pos} positions")).cast("int"))
    exploded = explode_tokens(encoded, max(n_pos, 1), key_col, ids_col).withColumn("_place", place)
    pos = pos.withColumnRenamed("position", "_place")
    return (exploded.join(tok, "token_id").join(F.broadcast(pos), "_place")
            .select(key_col, "position", "token_id",
                    F.zip_with("_t", "_p", lambda a, b: a + b).alias("vector")))


# --------------------------------------------------------------------------- encoder maths
def erf(x: np.ndarray) -> np.ndarray:
    """Error function (Abramowitz and Stegun 7.1.26, absolute error below 1.5e-7)."""
    a = np.abs(x)
    t = 0.3275911 * a
    t += 1.0
    np.reciprocal(t, out=t)
    y = 1.061405429 * t
    for term in (-1.453152027, 1.421413741, -0.284496736, 0.254829592):
        y += term
        y *= t
    a *= a
    np.negative(a, out=a)
    y *= np.exp(a, out=a)
    np.subtract(1.0, y, out=y)
    return np.copysign(y, x, out=y)


def gelu(x: np.ndarray) -> np.ndarray:
    """Exact (erf) GELU."""
    y = erf(x * (1 / math.sqrt(2.0)))
    y += 1.0
    y *= x
    y *= 0.5
    return y


def layer_norm(x, w, b, eps: float = 1e-5):
    mean = np.full((x.shape[-1], 1), 1 / x.shape[-1], x.dtype)
    y = x - x @ mean
    y /= np.sqrt((y * y) @ mean + eps)
    y *= w
    y += b
    return y


def encoder_hidden(p: dict[str, np.ndarray], ids: np.ndarray, n_heads: int,
                   needed: np.ndarray | None = None) -> np.ndarray:
    """Hidden states (batch x length x width) of a bidirectional encoder: token plus position
    embeddings, then pre-norm layers of full (unmasked) self-attention and a GELU MLP, then a
    final layer norm. No causal or padding mask is applied.

    If only the states of some places are ``needed`` (batch x length, true or 1), those of the others
    are zero. Such places still take part in attention, but the last layer computes nothing for them."""
    b, length = ids.shape
    x = p["wte"][ids] + p["wpe"][np.arange(length)][None, :, :]
    width = x.shape[-1]
    x = x.reshape(-1, width)
    every = np.ones(ids.shape, bool)
    needed = every if needed is None else needed.astype(bool)
    i = 0
    while f"h.{i}.ln_1.weight" in p:
        last = f"h.{i + 1}.ln_1.weight" not in p
        h = layer_norm(x, p[f"h.{i}.ln_1.weight"], p[f"h.{i}.ln_1.bias"])
        qkv = h @ p[f"h.{i}.attn.c_attn.weight"].T + p[f"h.{i}.attn.c_attn.bias"]
        places = needed if last else every
        y = attention(qkv.reshape(b, length, 3, n_heads, width // n_heads), places)
        if not places.all():
            x, y = x[places.ravel()], y[places]
        x = x + y.reshape(-1, width) @ p[f"h.{i}.attn.c_proj.weight"].T
        x += p[f"h.{i}.attn.c_proj.bias"]
        h = layer_norm(x, p[f"h.{i}.ln_2.weight"], p[f"h.{i}.ln_2.bias"])
        m = gelu(h @ p[f"h.{i}.mlp.c_fc.weight"].T + p[f"h.{i}.mlp.c_fc.bias"])
        x += m @ p[f"h.{i}.mlp.c_proj.weight"].T
        x += p[f"h.{i}.mlp.c_proj.bias"]
        i += 1
    x = layer_norm(x, p["ln_f.weight"], p["ln_f.bias"])
    if len(x) == b * length:
        return x.reshape(b, length, width)
    states = np.zeros((b, length, width), x.dtype)
    states[needed] = x
    return states


def attention(qkv: np.ndarray, needed: np.ndarray | None = None, safe: float = 40.0) -> np.ndarray:
    """Full self-attention of queries, keys and values (batch x length x 3 x heads x head width), for
    the ``needed`` places (batch x length) or all; the others get zeros.

    Scores are shifted by their maximum only if they could pass ``safe``, as exponentials of smaller
    ones neither overflow nor vanish. Sequences are taken one by one, so that scores stay in the
    processor's cache."""
    b, length, _, n_heads, hd = qkv.shape
    q = qkv[:, :, 0].transpose(0, 2, 1, 3) * (1 / math.sqrt(hd))
    k = np.ascontiguousarray(qkv[:, :, 1].transpose(0, 2, 3, 1))
    # A last column of ones makes the product with the values add up the weights as well.
    v = np.ones((b, n_heads, length, hd + 1), qkv.dtype)
    v[..., :hd] = qkv[:, :, 2].transpose(0, 2, 1, 3)
    longest = [np.sqrt((part * part).sum(axis=axis).max()) for part, axis in ((q, 3), (k, 2))]
    shift = not longest[0] * longest[1] < safe
    out = np.zeros((b, length, n_heads, hd), qkv.dtype)
    for i in range(b):
        some = slice(None) if needed is None or needed[i].all() else np.flatnonzero(needed[i])
        scores = q[i][:, some] @ k[i]
        if shift:
            scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        sums = scores @ v[i]
        out[i, some] = (sums[..., :hd] / sums[..., hd:]).transpose(1, 0, 2)
    return out


def tanh_head(p: dict[str, np.ndarray], pooled: np.ndarray) -> np.ndarray:
    h = np.tanh(pooled @ p["dense.weight"].T + p["dense.bias"])
    return h @ p["out.weight"].T + p["out.bias"]


def masked_mean_np(hidden: np.ndarray, mask: np.ndarray | None) -> np.ndarray:
    """Mean over positions; with a mask, over unmasked ones (an all-zero mask gives zeros)."""
    if mask is None:
        return hidden.mean(axis=1)
    m = mask[:, :, None].astype(hidden.dtype)
    return (hidden * m).sum(axis=1) / np.maximum(m.sum(axis=1), 1e-9)


# --------------------------------------------------------------------------- jobs
def pool_windows(hidden: Callable[[np.ndarray, np.ndarray], np.ndarray], ids: list[np.ndarray],
                 masks: list[np.ndarray], window: int | None, batch_size: int) -> np.ndarray:
    """Masked mean of the hidden states over every token of each sequence.

    A sequence is read in consecutive windows of ``window`` tokens (whole when None). Windows of one
    length are gathered from all sequences and read ``batch_size`` at a time; only sums are kept, so
    long sequences need no more memory."""
    parts: dict[int, list[tuple[int, int]]] = {}
    for row, seq in enumerate(ids):
        step = window or max(1, len(seq))
        for start in range(0, len(seq), step):
            parts.setdefault(min(step, len(seq) - start), []).append((row, start))
    total, weight = None, np.zeros(len(ids))
    for length, places in parts.items():
        for low in range(0, len(places), batch_size):
            some = places[low:low + batch_size]
            own = np.array([row for row, _ in some])
            x = np.stack([ids[row][start:start + length] for row, start in some])
            mask = np.stack([masks[row][start:start + length] for row, start in some])
            states = np.asarray(hidden(x, mask), dtype=np.float64)
            total = np.zeros((len(ids), states.shape[-1])) if total is None else total
            np.add.at(total, own, (states * mask[..., None]).sum(axis=1))
            np.add.at(weight, own, mask.sum(axis=1))
    return total / np.maximum(weight, 1e-9)[:, None]


def _arrays(column: pd.Series) -> list[np.ndarray]:
    return [np.asarray(v, dtype=np.int64) for v in column]


def score_transformer(spark: SparkSession, encoded: DataFrame, weights: dict[str, np.ndarray],
                      n_heads: int, key_col: str = "conv_key", ids_col: str = "input_ids",
                      batch_size: int = 16) -> DataFrame:
    """Per row: the encoder's pooled vector (mean over all positions, padding included, as the
    model was trained) and the tanh head's logits and prediction. A sequence longer than the
    position table is read in windows of that length and pooled over all of them. Weights are
    float32 and broadcast once; ``batch_size`` windows are scored at a time."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights)

    def run(chunks):
        p = shared.value
        for pdf in chunks:
            ids = _arrays(pdf[ids_col])
            pooled = pool_windows(lambda x, _: encoder_hidden(p, x, n_heads), ids,
                                  [np.ones_like(x) for x in ids], len(p["wpe"]), batch_size)
            logits = tanh_head(p, pooled)
            yield pd.DataFrame({key_col: pdf[key_col].to_numpy(),
                                "pooled": list(pooled),
                                "logits": list(logits.astype(np.float64)),
                                "prediction": logits.argmax(axis=1).astype("int32")})
    schema = (f"{key_col} bigint, pooled array<double>, logits array<double>, "
              "prediction int")
    return encoded.select(key_col, ids_col).mapInPandas(run, schema)


def embed_pretrained(spark: SparkSession, encoded: DataFrame,
                     backbone: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]],
                     key_col: str = "conv_key", ids_col: str = "input_ids",
                     mask_col: str = "attention_mask", batch_size: int = 16,
                     window: int | None = None) -> DataFrame:
    """Masked-mean pooled vectors from a frozen backbone. ``backbone`` is a factory called once
    per task in the worker that returns ``f(ids, mask) -> hidden states`` (batch x length x
    width), for example ``onnx_backbone(path)`` or a closure over broadcast weights. A backbone
    that reads ``window`` tokens at most gets longer sequences in windows of that length."""
    ship_package(spark)

    def run(chunks):
        model = backbone()
        for pdf in chunks:
            pooled = pool_windows(model, _arrays(pdf[ids_col]), _arrays(pdf[mask_col]), window,
                                  batch_size)
            yield pd.DataFrame({key_col: pdf[key_col].to_numpy(), "vec": list(pooled)})
    return encoded.select(key_col, ids_col, mask_col).mapInPandas(
        run, f"{key_col} bigint, vec array<double>")


def onnx_backbone(path: str, output: str | None = None):
    """Backbone factory for an ONNX model taking ``input_ids`` and ``attention_mask`` and
    returning hidden states first (or ``output``). The session is created once per task."""
    def make():
        import onnxruntime as ort
        session = ort.InferenceSession(path, providers=["CPUExecutionProvider"])

        def run(ids, mask):
            outs = session.run([output] if output else None,
                               {"input_ids": ids, "attention_mask": mask})
            return outs[0]
        return run
    return make


def encoder_backbone(shared, n_heads: int):
    """Backbone factory over broadcast encoder weights (``spark.sparkContext.broadcast``). Masked places
    take part in attention; their own states are left out."""
    def make():
        p = shared.value
        return lambda ids, mask: encoder_hidden(p, ids, n_heads, mask)
    return make
