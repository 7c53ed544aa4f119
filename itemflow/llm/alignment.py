"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut at every space that follows a word, so a text is a row of
pieces whose alignments stand side by side, and each distinct piece of a run of
documents is encoded and aligned once. Alignment divides and conquers: a common
token end near the middle of an interval, found by bisection, cuts it into two
halves; an interval without one is a group. All open intervals of a run go one
step at a time, in numpy.

How often two ids are linked in the whole corpus is counted from the runs' distinct
id pairs. The counts return to the runs by a join, so no task holds them all.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.common import kept, text_of
from itemflow.workspace import materialize

#: A space after a character that isn't white space: both tokenizers begin a token there.
_CUT = re.compile(r"(?<=\S)(?= )")
_WHITE_THEN_SPACE = re.compile(r"\s ")


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file and the bytes of each of its tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        self.tokens = [b""] * self._tokenizer.get_vocab_size()
        for token, i in vocabulary.items():
            if all(c in byte for c in token):
                self.tokens[i] = bytes(map(byte.__getitem__, token))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with their own space."""
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokenizer:
    """A sentencepiece model and the bytes of each of its pieces."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [
            bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else b"" if self._model.is_control(i) or self._model.is_unknown(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self._space = [pieces.index("▁")]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space, which the model itself puts before what it is given."""
        return [ids or self._space for ids in self._model.encode([t[1:] for t in texts], num_threads=1)]


def split_text(text: str) -> list[str]:
    """Pieces of a text with a space put before it. Each begins with a space, which is left out here."""
    if text[-1:] == " " or text[:1] == " " or _WHITE_THEN_SPACE.search(text):
        return [p[1:] for p in _CUT.split(" " + text)]
    return text.split(" ")


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte, the highest bytes last, so that they compress well."""
    return pa.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n).T.copy().view("<i4")[:, 0]


def common_cuts(a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> np.ndarray:
    """Ends that two rows of increasing token ends share, by divide and conquer.

    ``a_at`` and ``b_at`` hold the indices after the last token of each piece in
    either row, where both end alike.
    """
    found = [a[a_at - 1]]
    low, high = np.append(0, a_at[:-1]), a_at - 1  # tokens of a whose ends may still cut an interval
    b_low, b_high = np.append(0, b_at[:-1]), b_at - 1
    while True:
        live = np.flatnonzero((low < high) & (b_low < b_high))
        if not len(live):
            return np.sort(np.concatenate(found))
        low, high, b_low, b_high = low[live], high[live], b_low[live], b_high[live]
        middle = (low + high) // 2
        # Look for the middle token's end, and then for its neighbours', ever further out.
        cut, at = np.full(len(live), -1), np.zeros(len(live), np.int64)
        seeking, away = np.arange(len(live)), 0
        while len(seeking):
            for try_ in (middle[seeking] + away, middle[seeking] - away)[: 1 + (away > 0)]:
                inside = (try_ >= low[seeking]) & (try_ < high[seeking]) & (cut[seeking] < 0)
                mine, try_ = seeking[inside], try_[inside]
                place = np.searchsorted(b, a[try_])
                same = (place < b_high[mine]) & (b[place] == a[try_])
                cut[mine[same]], at[mine[same]] = try_[same], place[same]
            away += 1
            seeking = seeking[(cut[seeking] < 0) & ((middle[seeking] + away < high[seeking]) | (middle[seeking] - away >= low[seeking]))]
        done = cut >= 0
        found.append(a[cut[done]])
        low, high = np.concatenate([low[done], cut[done] + 1]), np.concatenate([cut[done], high[done]])
        b_low, b_high = np.concatenate([b_low[done], at[done] + 1]), np.concatenate([at[done], b_high[done]])


class Aligned:
    """Alignment of distinct pieces: per piece its tokens, groups and links, and the groups as text."""

    def __init__(self, pieces: list[str], a: ByteLevelTokenizer, b: PieceTokenizer):
        ends = np.cumsum([len(p.encode()) for p in pieces])
        a_ids, b_ids, self.equal = self._encode(pieces, a, b)
        a_end = np.cumsum(_sizes(a)[a_ids])
        b_end = np.cumsum(_sizes(b)[b_ids])
        if not self.equal.all():  # pieces whose bytes changed have no tokens
            ends = np.cumsum(np.where(self.equal, np.diff(ends, prepend=0), 0))
        a_at, b_at = np.searchsorted(a_end, ends, "right"), np.searchsorted(b_end, ends, "right")
        some = np.flatnonzero(self.equal)
        cuts = common_cuts(a_end, b_end, a_at[some], b_at[some]) if len(some) else np.zeros(0, np.int64)
        self.n_a, self.n_b = np.diff(a_at, prepend=0), np.diff(b_at, prepend=0)
        self.n_groups = np.diff(np.searchsorted(cuts, ends, "right"), prepend=0)
        # Each stretch between neighbouring ends of either tokenizer lies in one token of both: a link.
        stretch = np.union1d(a_end, b_end)
        self.n_links = np.diff(np.searchsorted(stretch, ends, "right"), prepend=0)
        self.pairs = (a_ids[np.searchsorted(a_end, stretch)] << 32) | b_ids[np.searchsorted(b_end, stretch)]
        self.groups = self._text(a_ids, b_ids, a_end, b_end, cuts, a_at, b_at)

    @staticmethod
    def _encode(pieces: list[str], a: ByteLevelTokenizer, b: PieceTokenizer, most: int = 300) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and whether each piece's bytes come back; if not, it has no ids."""
        # Pieces are encoded some at a time, end to end. A piece that ends in white space comes last
        # there, since the next one's space would be read with it; one with B's sign for a space stands alone.
        ends = {*range(0, len(pieces), most), len(pieces)}
        ends.update(i + 1 for i, p in enumerate(pieces) if p[-1].isspace())
        if "▁" in "".join(pieces):
            ends.update(j for i, p in enumerate(pieces) if "▁" in p for j in (i, i + 1))
        ends = sorted(ends)
        ids, equal = [(np.zeros(0, np.int64),) * 2], np.ones(len(pieces), bool)
        for k in range(0, len(ends) - 1, 50):
            stretches = [slice(i, j) for i, j in zip(ends[k:], ends[k + 1 : k + 51])]
            texts = ["".join(pieces[s]) for s in stretches]
            for s, text, *both in zip(stretches, texts, a.encode(texts), b.encode(texts)):
                if all(b"".join(map(t.tokens.__getitem__, found)) == text.encode() for t, found in zip((a, b), both)):
                    ids.append(tuple(np.array(found, np.int64) for found in both))
                elif s.stop == s.start + 1:
                    equal[s] = False
                else:
                    *single, equal[s] = Aligned._encode(pieces[s], a, b, 1)
                    ids.append(tuple(single))
        return *(np.concatenate(x) for x in zip(*ids)), equal

    @staticmethod
    def _text(a_ids, b_ids, a_end, b_end, cuts, a_at, b_at) -> list[bytes]:
        """Each piece's groups, like ``1,2|3;4|5,6;``."""
        numbers = kept("decimal", lambda: [[b"%d%s" % (i, mark) for i in range(1 << 17)] for mark in (b",", b"|", b";")])
        last_a, last_b = np.isin(a_end, cuts, assume_unique=True), np.isin(b_end, cuts, assume_unique=True)
        parts = np.empty(len(a_ids) + len(b_ids), object)
        # A group's tokens of a stand before those of b.
        group_a, group_b = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        at_a = np.arange(len(a_ids)) + np.searchsorted(group_b, group_a)
        at_b = np.arange(len(b_ids)) + np.searchsorted(group_a, group_b, "right")
        for at, ids, last, mark in ((at_a, a_ids, last_a, 1), (at_b, b_ids, last_b, 2)):
            for kind, which in ((0, ~last), (mark, last)):
                parts[at[which]] = np.array([*map(numbers[kind].__getitem__, ids[which].tolist()), None], object)[:-1]
        parts, first = parts.tolist(), np.append(0, a_at + b_at).tolist()
        return [b"".join(parts[i:j]) for i, j in zip(first, first[1:])]


def _sizes(tokenizer: ByteLevelTokenizer | PieceTokenizer) -> np.ndarray:
    return np.array([len(t) for t in tokenizer.tokens])


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
#: Rows for a run's documents (up to pieces), for its distinct id pairs (pair to links), and one for the pieces that hold each pair.
_ALIGNED = "run long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pieces binary, n_pieces long, pair long, a long, b long, links long, holders binary, held binary, n_pairs long"


def _align(a_path: str, b_path: str, run_bytes: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = kept(a_path, lambda: ByteLevelTokenizer(a_path)), kept(b_path, lambda: PieceTokenizer(b_path))
        run = TaskContext.get().partitionId() << 32
        number: dict[str, int] = {}
        ids: list[int | None] = []
        texts: list[np.ndarray] = []

        def finish() -> Iterator[pa.RecordBatch]:
            nonlocal run
            aligned = Aligned([" " + p for p in number], a, b)
            uses = np.zeros(len(number), np.int64)
            for i in range(0, len(ids), 1000):
                rows = []
                for doc_id, at in zip(ids[i : i + 1000], texts[i : i + 1000]):
                    if not aligned.equal[at].all():
                        at = at[:0]
                    sha = hashlib.sha256(b"".join(map(aligned.groups.__getitem__, at.tolist()))[:-1]).hexdigest() if len(at) else ""
                    np.add.at(uses, at, 1)
                    rows.append((doc_id, *(int(getattr(aligned, c)[at].sum()) for c in COUNTS), sha, _pack(at), len(at)))
                yield _batch(run, dict(zip(["doc_id", *COUNTS, "groups_sha256", "pieces", "n_pieces"], zip(*rows))))
            piece = np.repeat(np.arange(len(number)), aligned.n_links)
            order = np.argsort(aligned.pairs, kind="stable")
            pairs, piece = aligned.pairs[order], piece[order]
            first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
            if len(first):
                links = np.add.reduceat(uses[piece], first)
                yield _batch(run, {"pair": np.arange(len(first)), "a": pairs[first] >> 32, "b": pairs[first] & 0xFFFFFFFF, "links": links})
                held = np.diff(np.append(first, len(piece)))
                yield _batch(run, {"holders": [_pack(piece)], "held": [_pack(held)], "n_pieces": [len(piece)], "n_pairs": [len(first)]})
            run += 1
            number.clear()
            ids.clear()
            texts.clear()

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                ids += some.column(0).to_pylist()
                for text in some.column(1).to_pylist():
                    texts.append(np.array([number.setdefault(p, len(number)) for p in split_text(text)] if text else [], np.int32))
                size += some.column(1).nbytes
                if size >= run_bytes:
                    yield from finish()
                    size = 0
        if ids:
            yield from finish()

    return align


def _batch(run: int, columns: dict) -> pa.RecordBatch:
    """A batch of the given columns; the others are null."""
    types = [(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in _ALIGNED.split(", ")]
    n = len(next(iter(columns.values())))
    columns = {"run": np.full(n, run)} | columns
    return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in types], names=[c for c, _ in types])


def _sum_counts(run: pa.Table, counts: pa.Table) -> pa.Table:
    """Best links and summed counts of a run's documents from its pairs' counts in the corpus."""
    docs = run.filter(run.column("pieces").is_valid())
    names = ["n_best", "count_sum"]
    value = {c: np.zeros(1, np.int64) for c in names}
    for row in run.filter(run.column("holders").is_valid()).to_pylist():
        piece, held = _unpack(row["holders"], row["n_pieces"]), _unpack(row["held"], row["n_pairs"])
        for c in names:
            pair, value[c] = np.zeros(len(held), np.int64), np.zeros(int(piece.max()) + 1, np.int64)
            pair[counts.column("pair").to_numpy()] = counts.column(c).to_numpy()
            np.add.at(value[c], piece, np.repeat(pair, held))
    at = [_unpack(p, n) for p, n in zip(docs.column("pieces").to_pylist(), docs.column("n_pieces").to_pylist())]
    sums = {c: pa.array([int(value[c][w].sum()) for w in at], pa.int64()) for c in names}
    return pa.table({c: docs.column(c) for c in ["doc_id", *COUNTS]} | sums | {"groups_sha256": docs.column("groups_sha256")})


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, run_bytes: int = 10_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a sentencepiece model (B) lie over each text.

    One row per document: doc_id, n_a and n_b (tokens), n_groups (the finest groups
    that end alike in both), n_links (pairs of an A and a B token that share bytes), n_best
    (links whose id pair is the most linked of its B id in the corpus, ties
    included), count_sum (the links' counts in the corpus), groups_sha256 (of the groups as
    ``a1,a2|b1;a3|b2,b3``). A has a space put before the text, as B does by itself.

    Null and empty texts, and texts that a tokenizer doesn't give back byte by byte, have no
    tokens: zeros and an empty text. Repeated rows each count. An empty table
    gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    aligned = materialize(rows.mapInArrow(_align(byte_level_path, piece_path, run_bytes), _ALIGNED), "aligned-tokens")
    pairs = aligned.filter("links > 0").select("run", "pair", "a", "b", "links")
    counts = materialize(pairs.groupBy("a", "b").agg(F.sum("links").alias("n")), "linked-ids")
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    judged = counts.join(highest, "b").select("a", "b", F.col("n").alias("count_sum"), (F.col("n") == F.col("most")).cast("long").alias("n_best"))
    known = pairs.join(judged, ["a", "b"]).select(F.col("run").alias("of_run"), "pair", "n_best", "count_sum")
    runs = aligned.filter("pair is null").select("run", "doc_id", *COUNTS, "groups_sha256", "pieces", "n_pieces", "holders", "held", "n_pairs")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return runs.groupBy("run").cogroup(known.groupBy("of_run")).applyInArrow(_sum_counts, schema)
