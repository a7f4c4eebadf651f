"""SentencePiece encoding with the n best segmentations, and exact decoding.

All ways to cut a text into pieces of a vocabulary form a lattice. A forward
Viterbi pass gives the best score up to each position; a backward search from
the end then uses those scores as exact estimates of what is left, so it
visits little more than the paths it returns, best first.

No piece reaches from a word into the space or line break behind it. The
lattice thus falls apart into words. Each is searched once and remembered for the
texts that follow, and the n best segmentations of a text combine those of its words.

Scores are log-probabilities. A vocabulary made by merging pairs only ranks
its pieces, so they get Zipf's probabilities by rank. Characters outside the
vocabulary, and the mark that stands for a space in it, are spelt in bytes,
which makes decoding exact for every text.

Defined results: an empty or null text has no pieces, one segmentation of
score 0, and decodes to the empty text; repeated rows are encoded one by one.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.text import STEP, flat_bytes, mixed, owners, span_hashes, text_slices, tokenizer_file

SPACE = "▁"
N_BEST = 3
# Text that a task encodes at one time; its lattice takes several hundred times as much memory.
SLICE_BYTES = 1 << 20
# Words that a task remembers with their best segmentation, and with their n best; it starts afresh beyond that.
REMEMBERED = 1 << 19
RANKED = 1 << 16
SEGMENT = "struct<score:double,changes:array<struct<at:int,length:int,ids:array<int>>>>"


@dataclass
class Searched:
    """The lattices of many words after the forward pass.

    Best ids end to end with their number per word, the score and the gap to
    the second best per word; the best score ahead of each node, the first and
    last node of each word, and the edges (from, to, score, id) cut by word.
    """

    ids: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    gaps: np.ndarray
    ahead: np.ndarray
    first: np.ndarray
    last: np.ndarray
    edges: tuple[np.ndarray, ...]
    cuts: np.ndarray


@dataclass
class Remembered:
    """Best segmentations of words by the hash of the word, in ascending order: score, gap to the second best, and place of the ids in `ids`."""

    hashes: np.ndarray
    scores: np.ndarray
    gaps: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    ids: np.ndarray

    @classmethod
    def nothing(cls) -> Remembered:
        whole, real = np.zeros(0, np.int64), np.zeros(0)
        return cls(np.zeros(0, np.uint64), real, real, whole, whole, np.zeros(0, np.int32))

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Indexes of the `hashes` that are not remembered."""
        if not len(self.hashes):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] != hashes)

    def with_words(self, hashes: np.ndarray, found: Searched) -> Remembered:
        starts = len(self.ids) + np.cumsum(found.counts) - found.counts
        added = (hashes, found.scores, found.gaps, starts, found.counts)
        columns = [np.concatenate(x) for x in zip((self.hashes, self.scores, self.gaps, self.starts, self.counts), added, strict=True)]
        order = np.argsort(columns[0], kind="stable")
        return Remembered(*[x[order] for x in columns], np.concatenate([self.ids, found.ids]))


class PieceLattice:
    """Pieces of a model file with their scores, and searches over them.

    Characters are 32-bit numbers here. `hashes` holds every beginning of a
    piece, in ascending order, with `ids` and `scores` where it is a whole one.
    """

    def __init__(self, path: str, n_best: int = N_BEST):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        scores = [model.get_score(i) for i in range(self.size)]
        if any(s < -1000 for s in scores):
            for rank, i in enumerate(sorted(range(self.size), key=lambda i: -scores[i])):
                scores[i] = -math.log(rank + 10)
        self.n_best = n_best
        self.known: dict[str, tuple[int, float]] = {}
        self.bytes = np.zeros(256, np.int32)
        self.spelt = [b""] * self.size
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.spelt[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                piece = piece.replace(SPACE, " ")
                self.known[piece] = (i, scores[i])
                self.spelt[i] = piece.encode()
        self.byte_score = -math.log(2 * self.size)
        self.longest = max(map(len, self.known))
        self._index()
        self.words = Remembered.nothing()
        self.ranked: dict[int, list[tuple[float, list[int]]]] = {}

    def _index(self) -> None:
        starts = sorted({piece[:n] for piece in self.known for n in range(1, len(piece) + 1)})
        found = [self.known.get(s, (-1, 0.0)) for s in starts]
        hashes = np.zeros(len(starts), np.uint64)
        for n in range(self.longest):
            longer = np.array([i for i, s in enumerate(starts) if len(s) > n])
            hashes[longer] = mixed(hashes[longer] * STEP + np.array([ord(starts[i][n]) for i in longer], np.uint64))
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array([f[0] for f in found])[order]
        self.scores = np.array([f[1] for f in found])[order]
        self.first = np.searchsorted(self.hashes, np.arange((1 << 20) + 1, dtype=np.uint64) << np.uint64(44)).astype(np.int32)[:-1]
        self.crowd = int(np.bincount((self.hashes >> np.uint64(44)).astype(np.int64)).max())

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash among the beginnings of pieces, or -1."""
        at = self.first[(hashes >> np.uint64(44)).astype(np.int64)]
        out = np.full(len(hashes), -1)
        for k in range(self.crowd):
            here = np.minimum(at + k, len(self.hashes) - 1)
            hit = self.hashes[here] == hashes
            out[hit] = here[hit]
        return out

    def _edges(self, chars: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in words given end to end: first character, length, id and score.

        A character outside the vocabulary gets the id `size` + its number.
        """
        at, hashes = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        edges = []
        for n in range(1, self.longest + 1):
            hashes = mixed(hashes * STEP + chars[at + n - 1])
            found = self._find(hashes)
            whole = found >= 0
            whole[whole] = self.ids[found[whole]] >= 0
            edges.append((at[whole], np.full(whole.sum(), n), self.ids[found[whole]], self.scores[found[whole]]))
            if n == 1:
                odd = ~whole
                wide = 1 + (chars[odd] > 0x7F) + (chars[odd] > 0x7FF) + (chars[odd] > 0xFFFF)
                edges.append((at[odd], np.ones(odd.sum(), int), self.size + chars[odd].astype(np.int64), self.byte_score * wide))
            on = (found >= 0) & (at + n < len(chars))
            on[on] = word[at[on] + n] == word[at[on]]
            at, hashes = at[on], hashes[on]
        start, length, ids, scores = (np.concatenate(x) for x in zip(*edges, strict=True))
        order = np.argsort(start, kind="stable")
        return start[order], length[order], ids[order], scores[order]

    def search(self, chars: np.ndarray, lengths: np.ndarray) -> Searched:
        """Viterbi over many words at once, given end to end."""
        n_words = len(lengths)
        word = np.repeat(np.arange(n_words), lengths)
        begin = np.cumsum(lengths) - lengths
        start, length, ids, score = self._edges(chars, word)
        owner = word[start]
        # A word of n characters has n + 1 nodes.
        tail, head = start + owner, start + owner + length
        first, last = begin + np.arange(n_words), begin + lengths + np.arange(n_words)
        ahead, behind = np.full(len(chars) + n_words, -np.inf), np.full(len(chars) + n_words, -np.inf)
        ahead[first], behind[last] = 0, 0
        for best, source, target, step in ((ahead, tail, head, head - first[owner]), (behind, head, tail, last[owner] - tail)):
            step = step.astype(np.uint16) if len(step) and step.max() < 1 << 16 else step
            order = np.argsort(step, kind="stable")
            cuts = np.flatnonzero(np.diff(step[order].astype(np.int64), prepend=-1))
            for i, j in zip(cuts, [*cuts[1:], len(order)], strict=True):
                part = order[i:j]
                np.maximum.at(best, target[part], best[source[part]] + score[part])
        tight = np.flatnonzero(ahead[tail] + score == ahead[head])
        into = np.zeros(len(ahead), np.int64)
        into[head[tight]] = tight
        taken, at, turn, used = [], last.copy(), 0, np.zeros(len(start), bool)
        active = np.arange(n_words)
        while len(active := active[at[active] > first[active]]):
            edge = into[at[active]]
            used[edge] = True
            taken.append(edge)
            at[active] = tail[edge]
            turn += 1
        path = np.sort(np.concatenate(taken)) if taken else np.zeros(0, np.int64)
        path = path[np.argsort(tail[path])]
        total = ahead[last]
        second = np.full(n_words, -np.inf)
        np.maximum.at(second, owner[~used], (ahead[tail] + score + behind[head])[~used])
        best, counts = self._in_bytes(ids[path], owner[path], n_words)
        cuts = np.searchsorted(owner, np.arange(n_words + 1))
        return Searched(best, counts, total, np.maximum(total - second, 0), ahead, first, last, (tail, head, score, ids), cuts)

    def _in_bytes(self, ids: np.ndarray, owner: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        odd = np.flatnonzero(ids >= self.size)
        if len(odd):
            spelt = [self.bytes[list(chr(c).encode())] for c in (ids[odd] - self.size).tolist()]
            wide = np.ones(len(ids), np.int64)
            wide[odd] = [len(s) for s in spelt]
            ids, owner = np.repeat(ids, wide), np.repeat(owner, wide)
            ids[ids >= self.size] = np.concatenate(spelt)
        return ids.astype(np.int32), np.bincount(owner, minlength=n_words)

    def segmentations(self, found: Searched, word: int) -> list[tuple[float, list[int]]]:
        """The n best (score, ids) of a word, best first, by backward search with the forward scores as estimates."""
        first, last = int(found.first[word]), int(found.last[word])
        begin, end = found.cuts[word], found.cuts[word + 1]
        edges: list[list[tuple[int, float, int]]] = [[] for _ in range(last - first + 1)]
        for tail, head, score, i in zip(*[x[begin:end].tolist() for x in found.edges], strict=True):
            edges[head - first].append((tail - first, score, i))
        best = found.ahead[first : last + 1].tolist()
        result: list[tuple[float, list[int]]] = []
        count, heap = 0, [(-best[-1], 0, last - first, 0.0, None)]
        # No position is on more than n of the n best, so further ways to reach it never count.
        reached = [0] * len(best)
        while heap and len(result) < self.n_best:
            _, _, at, behind, path = heapq.heappop(heap)
            reached[at] += 1
            if reached[at] > self.n_best:
                continue
            if not at:
                ids = []
                while path:
                    ids += [path[0]] if path[0] < self.size else self.bytes[list(chr(path[0] - self.size).encode())].tolist()
                    path = path[1]
                result.append((behind, ids))
                continue
            for start, score, i in edges[at]:
                count += 1
                heapq.heappush(heap, (-(best[start] + score + behind), count, start, score + behind, (i, path)))
        return result

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
        """Ids of the best segmentations end to end, their number per text, and the n best of each text.

        Each of the n best has its score and its changes against the best.
        """
        data, offsets = flat_bytes(pa.array([f" {t}" if t else "" for t in texts], pa.large_string()))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64), [[{"score": 0.0, "changes": []}] for _ in texts]
        space, line = data == 32, data == 10
        new = line.copy()
        new[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
        new[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        hashes, example, same = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.words.hashes) > REMEMBERED:
            self.words = Remembered.nothing()
        if len(self.ranked) > RANKED:
            self.ranked = {}
        if len(new := self.words.missing(hashes)):
            self.words = self.words.with_words(hashes[new], self._search_spans(data, starts[example[new]], ends[example[new]]))
        words, at = self.words, np.searchsorted(self.words.hashes, hashes)
        counts, scores, gaps, word_at = words.counts[at], words.scores[at], words.gaps[at], words.starts[at]

        taken = counts[same]
        before = np.cumsum(taken) - taken
        place = np.repeat(word_at[same] - before, taken) + np.arange(taken.sum())
        text = owners(starts, offsets)
        n_ids = np.bincount(text, taken, len(texts)).astype(np.int64)
        total = np.bincount(text, scores[same], len(texts))
        nearest = self._nearest(gaps[same], text, len(texts))
        first_id = np.cumsum(n_ids) - n_ids
        keys = hashes.tolist()
        unranked = np.array(sorted({w for places in nearest for w in same[places].tolist() if keys[w] not in self.ranked}), np.int64)
        if len(unranked):
            found = self._search_spans(data, starts[example[unranked]], ends[example[unranked]])
            self.ranked |= {keys[w]: self.segmentations(found, k) for k, w in enumerate(unranked.tolist())}
        result = []
        for t, places in enumerate(nearest):
            combined: list[tuple[float, list[dict]]] = [(0.0, [])]
            for i in places:
                w = int(same[i])
                best = words.ids[word_at[w] : word_at[w] + counts[w]].tolist()
                others = [(scores[w] - s, x) for s, x in self.ranked[keys[w]] if x != best]
                at = int(before[i] - first_id[t])
                changed = [(gap + more, [*c, {"at": at, "length": len(best), "ids": x}]) for gap, c in combined for more, x in others]
                combined = sorted(combined + changed, key=lambda c: c[0])[: self.n_best]
            result.append([{"score": float(total[t] - gap), "changes": c} for gap, c in combined])
        return words.ids[place], n_ids, result

    def _search_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Searched:
        """`search` over the words at these byte spans of UTF-8 text."""
        lengths = ends - starts
        before = np.cumsum(lengths) - lengths
        whole = data[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]
        letters = np.add.reduceat(((whole & 0xC0) != 0x80).astype(np.int64), before)
        return self.search(np.frombuffer(whole.tobytes().decode().encode("utf-32-le"), np.uint32), letters)

    def _nearest(self, gaps: np.ndarray, text: np.ndarray, n_texts: int) -> list[list[int]]:
        """For each text, the words whose second best segmentations cost least, as many as the n best can change."""
        out: list[list[int]] = [[] for _ in range(n_texts)]
        gaps = gaps.copy()
        begin = np.flatnonzero(np.diff(text, prepend=-1))
        for _ in range(self.n_best - 1):
            least = np.minimum.reduceat(gaps, begin)
            hit = np.flatnonzero((gaps == np.repeat(least, np.diff(np.append(begin, len(text))))) & np.isfinite(gaps))
            _, one = np.unique(text[hit], return_index=True)
            for i in hit[one].tolist():
                out[text[i]].append(i)
            gaps[hit[one]] = np.inf
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation, without the space put before it when it was encoded."""
        return b"".join([self.spelt[i] for i in ids])[1:].decode()


def encode_texts(docs: DataFrame, text: str = "text", model: str | None = None, n_best: int = N_BEST, check: bool = False) -> DataFrame:
    """`docs` with `piece_ids` (best segmentation) and `segmentations` in place of `text`.

    `segmentations` lists the n best by score, each as its changes to the best:
    at token `at`, `length` tokens give way to `ids`. With `check`, a column
    `decodes` tells whether the ids give the very text back. Columns of `docs`
    with these names are replaced. `model` is the path of a SentencePiece model,
    by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = model or tokenizer_file("piece_bpe_32k.model")
    made = ["piece_ids", "segmentations", "decodes"][: 3 if check else 2]
    kept = [c for c in docs.columns if c not in (text, *made)]
    rows = docs.select(F.col(text).alias("text"), F.struct(*[F.col(f"`{c}`") for c in kept] or [F.lit(0).alias("none")]).alias("row"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(path, n_best)
        change = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
        kind = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))
        for part in text_slices(batches, limit=SLICE_BYTES):
            texts = pc.fill_null(part.column("text"), "").to_pylist()
            ids, counts, best = lattice.encode(texts)
            ends = np.concatenate([[0], np.cumsum(counts)])
            columns = [part.column("row"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(best, kind)]
            if check:
                columns.append(pa.array([lattice.decode(ids[i:j].tolist()) == t for i, j, t in zip(ends, ends[1:], texts, strict=False)]))
            yield pa.RecordBatch.from_arrays(columns, ["row", *made])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, piece_ids array<int>, segmentations array<{SEGMENT}>" + ", decodes boolean" * check
    return rows.mapInArrow(encode, schema).select(*[F.col(f"row.`{c}`") for c in kept], *made)


def decode_texts(encoded: DataFrame, ids: str = "piece_ids", model: str | None = None) -> DataFrame:
    """`encoded` with a column `text` decoded from `ids`."""
    path = model or tokenizer_file("piece_bpe_32k.model")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(path)
        for batch in batches:
            texts = [lattice.decode(x or []) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    kept = [c for c in encoded.columns if c != "text"]
    rows = encoded.select(F.col(ids).alias("ids"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    return rows.mapInArrow(decode, f"row {rows.schema['row'].dataType.simpleString()}, text string").select(*[F.col(f"row.`{c}`") for c in kept], "text")
