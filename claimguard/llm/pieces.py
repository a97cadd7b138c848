"""SentencePiece encoding and decoding, with giant texts split over tasks.

A model of the BPE kind splits a text into pieces by merges. A sequence of
pieces is its encoding exactly if each two neighbours are what their joined
text encodes to. So an encoding is the one path through the lattice of
vocabulary pieces on which every step scores zero, and all others score minus
infinity: a max-plus system.

A text longer than one chunk is cut at fixed places. A state at a cut is the
piece that covers the last character before it. Each chunk, alone, gives a
matrix with the best score from every state at its start to every state at
its end. These matrices combine under the associative max-plus product, which
settles the states at all cuts; each chunk is then traced back on its own.
Inside a chunk, pieces never run over the start of a word, so the lattice is
walked only from a cut to the nearest word; whole words between are encoded by
the library.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

from claimguard.llm.text import small_batches
from claimguard.session import shared_dir

SPACE = "▁"  # SentencePiece writes a space so
CHUNK_CHARS = 1 << 15
TEXTS_AT_ONCE = 256  # lists of Python numbers are large, so few are held at a time
State = tuple[int, int]  # start and end of a piece in the text


class PieceModel:
    """A BPE model with byte fallback that keeps texts as they are but for a
    space put in front."""

    def __init__(self, path: str):
        self.lib = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self.lib.get_piece_size()
        special = lambda i: self.lib.is_control(i) or self.lib.is_unknown(i) or self.lib.is_byte(i) or self.lib.is_unused(i)
        self.ids = {self.lib.id_to_piece(i): i for i in range(n) if not special(i)}
        self.score = {p: self.lib.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        # What each id adds to a decoded text, in bytes.
        self.spelled = [b"" if self.lib.is_control(i) else bytes([int(self.lib.id_to_piece(i)[3:5], 16)]) if self.lib.is_byte(i)
                        else self.lib.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        self._follows: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, left: str | None, right: str) -> bool:
        """Whether ``right`` can come after ``left`` in an encoding."""
        if left is None or left not in self.ids or right not in self.ids:
            return True
        key = left, right
        if key not in self._follows:
            if len(self._follows) > 1_000_000:
                self._follows.clear()
            self._follows[key] = self._merged(left + right) == [left, right]
        return self._follows[key]

    def walk(self, text: str, state: State | None, start: int, stop: int) -> dict[int, int]:
        """Ends of all pieces on the zero-score path from ``state`` (or from a
        word's start) that begin before ``stop``, with where each begins."""
        begins: dict[int, int | None] = {start: state[0] if state else None}
        for i in range(start, stop):
            if i not in begins:
                continue
            left = None if begins[i] is None else text[begins[i]:i]
            for j in range(i + 1, min(i + self.longest, len(text)) + 1):
                if j > i + 1 and text[j - 1] == SPACE and text[j - 2] != SPACE:
                    break
                piece = text[i:j]
                if (piece in self.ids or j == i + 1) and j not in begins and self.follows(left, piece):
                    begins[j] = i
        return begins

    def states(self, text: str, cut: int) -> list[State]:
        """Pieces that cover the character before ``cut``."""
        if cut <= 0:
            return [(0, 0)]
        return [(s, e) for s in range(max(0, cut - self.longest), cut) for e in range(cut, min(len(text), s + self.longest) + 1)
                if text[s:e] in self.ids or e == s + 1]

    def _words(self, text: str, low: int, high: int) -> tuple[int, int] | None:
        """First and last word start in [low, high)."""
        starts = (i for i in range(max(low, 1), high) if text[i] == SPACE and text[i - 1] != SPACE)
        first = 0 if low <= 0 else next(starts, None)
        if first is None:
            return None
        last = next((i for i in range(high - 1, first, -1) if text[i] == SPACE and text[i - 1] != SPACE), first)
        return first, last

    def transfer(self, text: str, low: int, high: int) -> np.ndarray:
        """Best scores from the states at ``low`` to those at ``high``."""
        into, out = self.states(text, low), self.states(text, high)
        score = np.full((len(into), len(out)), -np.inf)
        words = self._words(text, low, high)
        tail = self.walk(text, None, words[1], high) if words else {}
        for i, s in enumerate(into):
            at = None if low <= 0 else s
            if words and s[1] <= words[0]:
                if words[0] not in self.walk(text, at, s[1], words[0]):
                    continue
                ends = tail
            else:
                ends = self.walk(text, at, s[1], high)
                ends.setdefault(s[1], s[0])
            score[i, [k for k, (b, e) in enumerate(out) if ends.get(e, -1) == b]] = 0.0
        return score

    def _trace(self, text: str, begins: dict[int, int], start: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > start:
            piece = text[begins[end]:end]
            ids += [self.ids[piece]] if piece in self.ids else [self.lib.piece_to_id(f"<0x{b:02X}>") for b in reversed(piece.encode())]
            end = begins[end]
        return ids[::-1]

    def backtrace(self, text: str, low: int, high: int, entry: State, leave: State) -> list[int]:
        """Ids of the pieces after ``entry``, up to and with ``leave``."""
        words = self._words(text, low, high)
        at = None if low <= 0 else entry
        if not words or entry[1] > words[0]:
            return self._trace(text, self.walk(text, at, entry[1], high), entry[1], leave[1])
        first, last = words
        head = self._trace(text, self.walk(text, at, entry[1], first), entry[1], first)
        body = self.lib.encode(text[first + 1:last].replace(SPACE, " ")) if last > first else []
        return head + body + self._trace(text, self.walk(text, None, last, high), last, leave[1])


@lru_cache(maxsize=2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product: best sums over the states between."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def settle(matrices: list[np.ndarray]) -> list[int]:
    """The state at each cut on the best path, by products from both ends."""
    ahead = list(accumulate(matrices, max_plus))
    behind = list(accumulate(reversed(matrices), lambda a, b: max_plus(b, a)))[::-1]
    last = int(ahead[-1][0].argmax())
    return [0, *[int((a[0] + b[:, last]).argmax()) for a, b in zip(ahead, behind[1:])], last]


def _encode_long(texts: DataFrame, model_path: str, chunk: int) -> DataFrame:
    """``key`` and ``token_ids`` of each distinct text, chunk by chunk."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = 2 * _model(model_path).longest
        for b in batches:
            for key, text in zip(b.column("key").to_pylist(), b.column("text").to_pylist()):
                text = SPACE + text.replace(" ", SPACE)
                for n, low in enumerate(range(0, len(text), chunk)):
                    start, high = max(0, low - margin), min(len(text), low + chunk)
                    yield pa.RecordBatch.from_pylist([{
                        "key": key, "n": n, "low": low - start, "high": high - start, "text": text[start:high + margin]}])

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                m = _model(model_path).transfer(r["text"], r["low"], r["high"])
                yield pa.RecordBatch.from_pylist([{"key": r["key"], "n": r["n"], "wide": m.shape[1], "open": (m.ravel() == 0).tolist()}])

    def cuts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n")
        at = settle([np.where(np.array(o), 0.0, -np.inf).reshape(-1, w) for o, w in zip(rows["open"], rows["wide"])])
        return pd.DataFrame({"key": key[0], "n": rows["n"].to_numpy(), "entry": at[:-1], "leave": at[1:]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            model = _model(model_path)
            for r in b.to_pylist():
                text, low, high = r["text"], r["low"], r["high"]
                ids = model.backtrace(text, low, high, model.states(text, low)[r["entry"]], model.states(text, high)[r["leave"]])
                yield pa.RecordBatch.from_pydict({"key": pa.array([r["key"]]), "n": pa.array([r["n"]], pa.int32()), "ids": pa.array([ids], pa.list_(pa.int32()))})

    chunks = (texts.mapInArrow(windows, "key string, n bigint, low bigint, high bigint, text string")
              .repartition("key", "n").checkpoint())
    states = (chunks.mapInArrow(transfers, "key string, n bigint, wide bigint, open array<boolean>")
              .groupBy("key").applyInPandas(cuts, "key string, n bigint, entry bigint, leave bigint"))
    traced = chunks.join(states, ["key", "n"]).mapInArrow(trace, "key string, n int, ids array<int>")
    return traced.groupBy("key").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("n", "ids"))), lambda r: r.ids)).alias("token_ids"))


def encode(docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Adds ``token_ids``, what the model's library gives for the whole
    ``text``. A null or empty text has none. A ``token_ids`` column already
    there is replaced; all rows and other columns stay as they are."""
    small_batches()
    shared_dir(docs.sparkSession)
    docs = docs.drop("token_ids")

    @F.arrow_udf("array<int>")
    def whole(texts: pa.Array) -> pa.Array:
        lib, kind = _model(model_path).lib, pa.list_(pa.int32())
        parts = (texts[i:i + TEXTS_AT_ONCE].to_pylist() for i in range(0, len(texts), TEXTS_AT_ONCE))
        return pa.concat_arrays([pa.array([], kind), *(pa.array([lib.encode(t or "") for t in p], kind) for p in parts)])

    is_long = F.coalesce(F.length("text") >= chunk_chars, F.lit(False))
    long = docs.filter(is_long).withColumn("_key", F.sha2(F.col("text").cast("binary"), 256))
    distinct = long.select(F.col("_key").alias("key"), "text").dropDuplicates(["key"])
    coded = _encode_long(distinct, model_path, chunk_chars).withColumnRenamed("key", "_key")
    return docs.filter(~is_long).withColumn("token_ids", whole("text")).unionByName(long.join(coded, "_key").drop("_key"))


def decode(token_ids: Column, model_path: str) -> Column:
    """The text of an array of ids; an empty text for none."""
    small_batches()
    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        spelled = _model(model_path).spelled
        flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        return pa.array([b"".join([spelled[i] for i in flat[a:b].tolist()]).decode("utf-8", "replace")[1:]
                         for a, b in zip([0, *ends], ends)], pa.string())

    return text(token_ids)
