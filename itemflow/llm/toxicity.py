"""Toxicity of whole texts by a small recurrent network.

A text is read in overlapping windows of words. Each word is given by learned
numbers for itself, for the characters it begins and ends with, and for the most
telling character sequences anywhere in it; a gated
recurrent network reads the window in both directions, attention pools its
states, and the text's score is that of its worst window. Everything is numpy:
the network is fitted on a bounded sample of labelled texts and its few hundred
kilobytes travel with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.common import release, text_of
from itemflow.llm.hashing import BASE, codes, mix, runs, text_bytes, word_hashes, words

WINDOW, STRIDE = 32, 16
HIDDEN, ATTENTION = 8, 8
#: Inputs of a word: itself, its first 3, 4 and 5 bytes, its last 3, and its most telling sequence of each
#: length in ``GRAMS``; each has so many numbers.
GRAMS = (4, 6)
INPUTS, DIM, ROWS = 5 + len(GRAMS), 4, 1 << 18
#: Longer words are read in parts, such as text without spaces; sequences run across the parts.
PART = 48
#: Bytes of text that are read at once.
STRETCH = 1 << 19
#: Rows that are scored and passed on at once.
ROWS_AT_ONCE = 500

#: Letters, digits and all non-ASCII bytes make words; case is folded for ASCII.
_BREAKS = np.array([not (c >= 128 or chr(c).isalnum()) for c in range(256)])
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def _row(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - 18)).astype(np.int32)


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word or part, the end of its whole word, and the index of each text's first part."""
    starts, ends, begin = words(data, offsets, _BREAKS)
    parts = -(-(ends - starts) // PART)
    first = np.concatenate([[0], np.cumsum(parts)])
    word = np.repeat(np.arange(len(starts)), parts)
    at = starts[word] + (np.arange(len(word)) - first[word]) * PART
    return at, np.minimum(at + PART, ends[word]), ends[word], first[begin]


def _sequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each part, the table row of the ``size`` bytes from there, and whether the word is that long."""
    lengths = ends - starts
    at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    code, h = codes(3), np.zeros(len(at), np.uint64)
    for k in range(size):
        h = h * np.uint64(BASE) + code[data[np.minimum(at + k, len(data) - 1)]]
    return _row(mix(h + np.uint64(100 + size))), at + size <= np.repeat(whole, lengths)


def read_words(data: np.ndarray, offsets: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word's inputs, and the index of each text's first word, with the end last.

    ``telling`` says for each length and row how much more often that sequence is in toxic texts.
    """
    data = _FOLD[data]
    starts, ends, whole, begin = _parts(data, offsets)
    rows = [_row(word_hashes(data, starts, ends))]
    code, edge = codes(3), np.zeros(len(starts), np.uint64)
    for k in range(5):
        at = starts + k
        edge = edge * np.uint64(BASE) + np.where(at < ends, code[data[np.minimum(at, len(data) - 1)]], np.uint64(7))
        if k >= 2:
            rows.append(_row(mix(edge + np.uint64(k))))
    edge = np.zeros(len(starts), np.uint64)
    for k in range(1, 4):
        at = ends - k
        edge = edge * np.uint64(BASE) + np.where(at >= starts, code[data[at]], np.uint64(7))
    rows.append(_row(mix(edge + np.uint64(9))))
    lengths = ends - starts
    for size, value in zip(GRAMS, telling):
        chosen = np.zeros(len(starts), np.int32)
        if len(starts):
            found, fits = _sequences(data, starts, ends, whole, size)
            v = np.where(fits, value[found], -np.inf)
            best = np.repeat(np.maximum.reduceat(v, np.cumsum(lengths) - lengths), lengths)
            hit = np.flatnonzero((v == best) & fits)[::-1]
            # The first of equals is written last.
            chosen[np.repeat(np.arange(len(starts)), lengths)[hit]] = found[hit]
        rows.append(chosen)
    return np.stack(rows, 1), begin


def telling_sequences(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, least_texts: int) -> np.ndarray:
    """How much more often each sequence of bytes is in toxic texts, as a logarithm; 0 if it is in few texts."""
    toxic, both = (np.zeros((len(GRAMS), ROWS), np.int64) for _ in range(2))
    for a, b in runs(offsets, STRETCH):
        part = _FOLD[data[offsets[a] : offsets[b]]]
        starts, ends, whole, begin = _parts(part, offsets[a : b + 1] - offsets[a])
        text = np.repeat(np.repeat(np.arange(a, b), np.diff(begin)), ends - starts)
        for i, size in enumerate(GRAMS):
            found, fits = _sequences(part, starts, ends, whole, size)
            seen = np.unique(text[fits] * ROWS + found[fits])
            both[i] += np.bincount(seen % ROWS, minlength=ROWS)
            toxic[i] += np.bincount(seen[labels[seen // ROWS] == 1] % ROWS, minlength=ROWS)
    share = labels.mean()
    return np.where(both >= least_texts, np.log((toxic + 3 * share) / ((both + 3) * share)), 0).astype(np.float32)


def windows(text_begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word indices of all windows of all texts, -1 where a text has ended, and each window's text."""
    n = np.diff(text_begin)
    count = np.where(n > 0, np.maximum(1, -(-(n - WINDOW) // STRIDE) + 1), 0)
    text = np.repeat(np.arange(len(n)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (text_begin[:-1][text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < text_begin[1:][text][:, None], at, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional gated recurrent network with attention pooling, with its own gradients."""

    def __init__(self, seed: int = 1):
        r, d = np.random.default_rng(seed), INPUTS * DIM
        normal = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {
            "table": np.zeros((ROWS, DIM), np.float32),
            "in": normal(d, 6 * HIDDEN),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "there": normal(HIDDEN, 3 * HIDDEN),
            "back": normal(HIDDEN, 3 * HIDDEN),
            "key": normal(2 * HIDDEN, ATTENTION),
            "query": normal(ATTENTION),
            "out": normal(2 * HIDDEN),
            "out_bias": np.zeros(1, np.float32),
        }
        self.telling = np.zeros((len(GRAMS), ROWS), np.float32)

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        """One row per word, and a row of zeros at the end for what follows a text."""
        x = np.zeros((len(rows) + 1, INPUTS * DIM), np.float32)
        x[:-1] = self.p["table"][rows].reshape(len(rows), -1)
        return x

    def _read(self, gates: np.ndarray, at: np.ndarray, recurrent: np.ndarray, keep: list | None) -> np.ndarray:
        h, states = np.zeros((len(at), HIDDEN), np.float32), np.empty((at.shape[1], len(at), HIDDEN), np.float32)
        for t in range(at.shape[1]):
            g, u = gates[at[:, t]], h @ recurrent
            zr = _sigmoid(g[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r, c = zr[:, :HIDDEN], zr[:, HIDDEN:], u[:, 2 * HIDDEN :]
            n = np.tanh(g[:, 2 * HIDDEN :] + r * c)
            if keep is not None:
                keep.append((h, z, r, c, n))
            h = n + z * (h - n)
            states[t] = h
        return states

    def _unread(self, kept: list, recurrent: np.ndarray, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_gates, d_recurrent = np.empty((len(kept), *d_states.shape[1:2], 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
        d_h = np.zeros_like(d_states[0])
        for t in range(len(kept) - 1, -1, -1):
            h, z, r, c, n = kept[t]
            d_h = d_h + d_states[t]
            d_n = d_h * (1 - z) * (1 - n * n)
            d_u = np.concatenate([d_h * (h - n) * z * (1 - z), d_n * c * r * (1 - r), d_n * r], 1)
            d_gates[t, :, : 2 * HIDDEN], d_gates[t, :, 2 * HIDDEN :] = d_u[:, : 2 * HIDDEN], d_n
            d_recurrent += h.T @ d_u
            d_h = d_h * z + d_u @ recurrent.T
        return d_gates, d_recurrent

    def gates(self, x: np.ndarray) -> np.ndarray:
        return x @ self.p["in"] + self.p["bias"]

    def logits(self, gates: np.ndarray, at: np.ndarray, x: np.ndarray | None = None, labels: np.ndarray | None = None) -> tuple[np.ndarray, dict | None]:
        """A logit per window; with inputs and labels, also the gradients of the mean cross-entropy ("x": of the inputs)."""
        p, learn = self.p, labels is not None
        there, back = ([], []) if learn else (None, None)
        s = np.concatenate(
            [self._read(gates[:, : 3 * HIDDEN], at, p["there"], there), self._read(gates[:, 3 * HIDDEN :], at[:, ::-1], p["back"], back)[::-1]], 2
        )
        a = np.tanh(s @ p["key"])
        e = np.where(at.T >= 0, a @ p["query"], -1e9)
        e = np.exp(np.maximum(e - e.max(0), -40))
        e /= e.sum(0)
        pooled = np.einsum("tn,tnh->nh", e, s)
        logit = pooled @ p["out"] + p["out_bias"]
        if not learn:
            return logit, None
        error = _sigmoid(logit) - labels
        # What is learnt already no longer counts; its tiny gradients would only be slow.
        d_logit = (np.where(np.abs(error) > 1e-3, error, 0) / len(labels)).astype(np.float32)
        d_pooled = d_logit[:, None] * p["out"]
        d_e = np.einsum("nh,tnh->tn", d_pooled, s)
        d_e = e * (d_e - (e * d_e).sum(0))
        d_a = d_e[:, :, None] * p["query"] * (1 - a * a)
        d_s = e[:, :, None] * d_pooled + d_a @ p["key"].T
        g_there, d_there = self._unread(there, p["there"], d_s[:, :, :HIDDEN])
        g_back, d_back = self._unread(back, p["back"], d_s[::-1, :, HIDDEN:])
        d_gates = np.concatenate([g_there, g_back[::-1]], 2).reshape(-1, 6 * HIDDEN)
        flat = at.T.reshape(-1)
        return logit, {
            "in": x[flat].T @ d_gates,
            "bias": d_gates.sum(0),
            "there": d_there,
            "back": d_back,
            "key": np.einsum("tnh,tnk->hk", s, d_a),
            "query": np.einsum("tn,tnk->k", d_e, a),
            "out": pooled.T @ d_logit,
            "out_bias": d_logit.sum(keepdims=True),
            "x": (flat, d_gates @ p["in"].T),
        }

    def window_logits(self, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A logit per window, holding the gates of some windows' words at a time."""
        out = []
        for i in range(0, len(at), 1024):
            some = at[i : i + 1024]
            first = some[0, 0]
            gates = self.gates(self.inputs(rows[first : some.max() + 1]))
            out.append(self.logits(gates, np.where(some >= 0, some - first, -1))[0])
        return np.concatenate(out)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score of each text: its highest window's; 0 for texts without words."""
        out = np.zeros(len(offsets) - 1)
        for a, b in runs(offsets, STRETCH):
            part = data[offsets[a] : offsets[b]]
            if len(part) > STRETCH:
                out[a] = self._score_long(part)
                continue
            rows, begin = read_words(part, offsets[a : b + 1] - offsets[a], self.telling)
            gates, (at, text) = self.gates(self.inputs(rows)), windows(begin)
            for i in range(0, len(at), 1024):
                np.maximum.at(out, text[i : i + 1024] + a, _sigmoid(self.logits(gates, at[i : i + 1024])[0].astype(np.float64)))
        return out

    def _score_long(self, data: np.ndarray) -> float:
        """The score of one text, read in stretches; its windows are those of the whole text."""
        best, rows, at = -np.inf, np.zeros((0, INPUTS), np.int32), 0
        while at < len(data):
            stretch = data[at : at + STRETCH]
            if at + STRETCH < len(data):
                breaks = np.flatnonzero(_BREAKS[stretch[-4096:]])
                # Within a longer word, the next stretch takes up the sequences that this one cuts.
                stretch = stretch[: len(stretch) - 4096 + breaks[-1] + 1] if len(breaks) else stretch
                at += len(stretch) - (0 if len(breaks) else max(GRAMS) - 1)
            else:
                at = len(data)
            rows = np.concatenate([rows, read_words(stretch, np.array([0, len(stretch)]), self.telling)[0]])
            whole = max(0, (len(rows) - WINDOW) // STRIDE + 1)
            if whole:
                best = max(best, self.window_logits(rows, np.arange(whole)[:, None] * STRIDE + np.arange(WINDOW)).max())
                rows = rows[whole * STRIDE :]
        if len(rows) > (WINDOW - STRIDE if best > -np.inf else 0):
            best = max(best, self.window_logits(rows, np.where(np.arange(WINDOW) < len(rows), np.arange(WINDOW), -1)[None]).max())
        return float(_sigmoid(np.float64(best))) if best > -np.inf else 0.0


def fit(texts: list[str], labels: np.ndarray, seed: int = 1, passes: int = 8, batch: int = 128, least_texts: int = 4) -> Network:
    """Fit the network on whole texts.

    A toxic text need not be toxic throughout, so each pass learns from the
    window that decides a text's score, and from random windows of texts that
    aren't toxic. At first the windows with the most telling inputs decide.
    Inputs seen in fewer than ``least_texts`` texts stay zero, so that rare words
    are judged by their letters.
    """
    net, r = Network(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    if len(set(labels.tolist())) < 2:
        net.p["out"][:] = 0
        net.p["out_bias"][:] = 4 if labels.any() else -4
        return net
    encoded = text_bytes(pa.array(texts, pa.large_string()))
    data, offsets = encoded
    net.telling = telling_sequences(data, offsets, labels, least_texts)
    read = [read_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], net.telling) for a, b in runs(offsets, STRETCH)]
    rows, begin = np.concatenate([r for r, _ in read]), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in read]))])
    at, text = windows(begin)
    table = net.p["table"]
    owner = np.repeat(np.arange(len(texts)), np.diff(begin)).astype(np.int64) * ROWS
    toxic, both = np.zeros(ROWS, np.int64), np.zeros(ROWS, np.int64)
    for column in rows.T:
        seen = np.sort(owner + column)
        seen = seen[np.append(True, seen[1:] != seen[:-1])[: len(seen)]]
        both += np.bincount(seen % ROWS, minlength=ROWS)
        toxic += np.bincount(seen[labels[seen // ROWS] == 1] % ROWS, minlength=ROWS)
    used, share = both >= least_texts, labels.mean()
    used[0] = False  # words too short for a sequence
    table[used] = 0.05 * r.standard_normal((int(used.sum()), DIM))
    # The first number starts as how much more often the input is in toxic texts.
    table[used, 0] = np.log((toxic[used] + 3 * share) / ((both[used] + 3) * share))
    value = np.append(table[rows, 0].max(1), -9)[at].max(1)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.p.items()}
    step = 0
    for turn in range(passes):
        if turn >= 2 and turn % 2 == 0:
            value = net.window_logits(rows, at)
        order = np.lexsort((value, text))
        worst = order[np.append(text[order][1:] != text[order][:-1], True)]
        others = r.permutation(len(at))[: len(worst)]
        chosen = r.permutation(np.concatenate([worst, others[labels[text[others]] == 0]]))
        rate = 0.02 * (1 - turn / passes)
        for i in range(0, len(chosen), batch):
            some = chosen[i : i + batch]
            here = at[some]
            inputs = rows[np.maximum(here, 0).reshape(-1)]
            local = np.where(here >= 0, np.arange(here.size).reshape(here.shape), -1)
            x = net.inputs(inputs)
            _, d = net.logits(net.gates(x), local, x, labels[text[some]])
            flat, d_x = d.pop("x")
            step += 1
            # Of the table, only the rows in use change.
            real = flat >= 0
            into, which = np.unique(inputs[flat[real]], return_inverse=True)
            g = d_x[real].reshape(-1, DIM)
            d["table"] = np.stack([np.bincount(which.reshape(-1), g[:, k], len(into)) for k in range(DIM)], 1) * used[into][:, None]
            for k, g in d.items():
                rows_of = into if k == "table" else slice(None)
                m, v = (x[rows_of] for x in moments[k])
                m, v = 0.9 * m + 0.1 * g + 1e-12, 0.99 * v + 0.01 * g * g + 1e-20
                moments[k][0][rows_of], moments[k][1][rows_of] = m, v
                net.p[k][rows_of] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept for measuring: crc32 of the id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, most_texts: int = 3000, most_bytes: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> Network:
    """Fit on a sample of the labelled texts that are not held out.

    At most about ``most_texts`` texts of up to ``most_bytes`` bytes are gathered,
    half of them toxic if there are as many; which ones depends on their ids only.
    """
    marked = labels.select(F.col("doc_id").alias("__id"), F.col("toxic").cast("int").alias("toxic")).filter("toxic is not null").dropDuplicates(["__id"])
    rows = docs.select(F.col(id_col).alias("__id"), text_of(text_col).alias("text"), held_out(id_col).alias("held"))
    rows = rows.filter(~F.col("held") & (F.octet_length("text") <= most_bytes)).join(marked, "__id")
    have = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    part = F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) / 1_000_000
    wanted = [(F.col("toxic") == k) & (part < most_texts / 2 / n) for k, n in have.items()]
    if not wanted:
        return fit([], np.zeros(0))
    keep = wanted[0] if len(wanted) == 1 else wanted[0] | wanted[1]
    sample = rows.filter(keep).select("__id", "text", "toxic").toPandas().sort_values("__id")
    return fit(sample["text"].tolist(), sample["toxic"].to_numpy())


def _parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in small batches, so that few texts are copied at a time, in a worker that holds nothing else."""
    release()
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _score(net: Network):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts_of(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(net.score(*text_bytes(batch.column(2))))], names=["doc_id", "held_out", "score"]
            )

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **fit_options) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on).

    Null and empty texts, and texts without letters or digits, score 0. Repeated
    rows are each scored. Labels without a document, null and repeated labels
    don't hurt; without both kinds of labels every text gets the same score. An
    empty table gives an empty result; other columns are ignored.
    """
    net = fit_on(docs, labels, id_col=id_col, text_col=text_col, **fit_options)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out(id_col).alias("held_out"), text_of(text_col).alias("text"))
    scored = rows.mapInArrow(_score(net), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _keep_clean(net: Network, text_col: str):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts_of(batches):
            texts = batch.column(text_col).fill_null("")
            yield batch.filter(pa.array(net.score(*text_bytes(texts)) < 0.5))

    return keep


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **fit_options) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic, unchanged, with all their columns."""
    net = fit_on(docs, labels, id_col=id_col, text_col=text_col, **fit_options)
    return docs.mapInArrow(_keep_clean(net, text_col), docs.schema)
