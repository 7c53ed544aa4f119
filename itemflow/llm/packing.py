"""Pack tokenised documents into training sequences of several lengths.

Documents are routed to context-size tiers by their token count. Each tier's
documents open windows of that size, and what they leave free is filled from
shorter tiers, cutting a document where needed. Full windows need no padding at
any tier. Sequences are then dealt to step groups of nearly equal token counts.

Packing works on runs of documents as they are read: nothing is shuffled, and a
task holds the tokens of one run only.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.common import kept, text_of

TIERS = (256, 512, 1024, 2048)


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    Tokenizers whose vocabulary marks word ends treat each word by itself: every
    distinct word is then encoded once, many at a time, and remembered. Others
    encode whole texts.
    """

    #: Control characters that Python takes for white space and tokenizers don't.
    _ODD = re.compile("[\x1c-\x1f]")
    _STOPS = frozenset(".,;:!?")

    def __init__(self, path: str, remembered: int = 1_500_000):
        from tokenizers import Tokenizer

        self._tokenizer, self._words, self._most = Tokenizer.from_file(path), {}, remembered
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        known = self._words
        # A letter may get a mark in lower case (as İ does), which would go with the stop.
        stopped = [w for w in words if w[-1] in self._STOPS and w[:-1].isalpha() and w[:-1].lower().isalpha()]
        letters = list({w for w in words if w.isalpha()} | {w[:-1] for w in stopped if w[:-1] not in known})
        for i in range(0, len(letters), 5000):
            some = letters[i : i + 5000]
            whole = self._ids([" ".join(some)])[0]
            ids = np.frombuffer(whole, "<u4")
            ends = (4 * (np.flatnonzero(self._ends[np.minimum(ids, len(self._ends) - 1)]) + 1)).tolist()
            if len(ends) == len(some):  # else a letter became several in lower case
                known.update(zip(some, map(whole.__getitem__, map(slice, [0, *ends[:-1]], ends))))
            else:
                known.update(zip(some, self._ids(some)))
        for stop in self._STOPS:
            mark = self._ids([stop])[0]
            known.update((w, known[w[:-1]] + mark) for w in stopped if w[-1] == stop)
        others = [w for w in words if w not in known]
        known.update(zip(others, self._ids(others)))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self._ends.any():
            return self._ids(texts)
        odd = {i for i, t in enumerate(texts) if self._ODD.search(t)}
        split = [[] if i in odd else t.split() for i, t in enumerate(texts)]
        distinct = set().union(*split)
        if new := [w for w in distinct if w not in self._words]:
            if len(self._words) > self._most:
                self._words.clear()
                new = list(distinct)
            self._learn(new)
        known = self._words.__getitem__
        return [self._ids([texts[i]])[0] if i in odd else b"".join(map(known, words)) for i, words in enumerate(split)]


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token once.

    All sequences are exactly as long as a tier but for the last one, which may be shorter.
    """
    window = tiers[-1]
    pools: dict[int, list[tuple[int, int, int]]] = {t: [] for t in tiers}
    done: list[list[tuple[int, int, int]]] = []
    route = lambda n: next(t for t in tiers if n <= t)
    for doc, n in enumerate(lengths):
        for start in range(0, n - window + 1, window):
            done.append([(doc, start, window)])
        if n % window:
            pools[route(n % window)].append((doc, n - n % window, n % window))
    partial: list[tuple[int, int, int]] = []
    for k in range(len(tiers) - 1, -1, -1):
        shorter = [pools[t] for t in reversed(tiers[: max(k, 1)])]
        while pools[tiers[k]]:
            pieces = [pools[tiers[k]].pop()]
            gap = tiers[k] - pieces[0][2]
            for pool in shorter:
                while pool and pool[-1][2] <= gap:
                    pieces.append(pool.pop())
                    gap -= pieces[-1][2]
            if gap and (pool := next((p for p in reversed(shorter) if p), None)):
                doc, start, n = pool.pop()
                pieces.append((doc, start, min(gap, n)))
                if n > gap:
                    pools[route(n - gap)].append((doc, start + gap, n - gap))
                gap -= min(gap, n)
            if gap:
                partial += pieces  # no shorter document is left to fill it
            else:
                done.append(pieces)
    # Windows that stayed open are laid end to end in the longest size.
    open_, free = [], window
    for doc, start, n in partial:
        while n:
            take = min(n, free)
            open_.append((doc, start, take))
            start, n, free = start + take, n - take, free - take
            if not free:
                done.append(open_)
                open_, free = [], window
    return done + [open_] * bool(open_)


def step_groups(lengths: list[int], step_tokens: int) -> list[int]:
    """Deal sequences to groups of about ``step_tokens``: the longest first, each to the emptiest group."""
    groups = [(0, g) for g in range(max(1, round(sum(lengths) / step_tokens)))]
    out = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        filled, g = groups[0]
        heapq.heapreplace(groups, (filled + lengths[i], g))
        out[i] = g
    return out


def _pack_batches(path: str, end_id: int, run_tokens: int, tiers: tuple[int, ...], step_tokens: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = kept(path, lambda: WordTokenizer(path)), end_id.to_bytes(4, "little")
        base = TaskContext.get().partitionId() << 36
        sequences = steps = held = 0
        ids: list[int | None] = []
        tokens: list[bytes] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequences, steps, held
            packed = pack([len(t) // 4 for t in tokens], tiers)
            fill = [sum(n for *_, n in s) for s in packed]
            padded = [n if n & (n - 1) == 0 else tiers[-1] for n in fill]
            groups = step_groups(padded, step_tokens)
            rows = []
            for k, pieces in enumerate(packed):
                offset = 0
                for doc, start, n in pieces:
                    crc = zlib.crc32(memoryview(tokens[doc])[4 * start : 4 * (start + n)])
                    rows.append((ids[doc], start, n, crc, len(tokens[doc]) // 4, base + sequences + k, offset, padded[k], base + steps + groups[k]))
                    offset += n
            sequences, steps, held = sequences + len(packed), steps + max(groups, default=-1) + 1, 0
            ids.clear()
            tokens.clear()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=PACKED)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for doc_id, encoded in zip(some.column(0).to_pylist(), tokenizer(some.column(1).to_pylist())):
                    ids.append(doc_id)
                    tokens.append(encoded + end)
                    held += len(tokens[-1]) // 4
                    if held >= run_tokens:
                        yield from flush()
        yield from flush()

    return work


PACKED = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group"]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    tiers: tuple[int, ...] = TIERS,
    run_tokens: int = 1_000_000,
    step_tokens: int = 65536,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document in a sequence; every token lies in exactly one piece.

    A document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone. Columns: doc_id, start (the document's tokens before the
    piece), length, ids_crc32 (of the ids as little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset (in the sequence), sequence_length (with
    padding), step_group. Repeated rows are packed as documents of their own.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    return rows.mapInArrow(_pack_batches(tokenizer_path, end_id, run_tokens, tiers, step_tokens), ", ".join(f"{c} long" for c in PACKED))
