"""SentencePiece encoding by sampling from the lattice of pieces, and lossless decoding.

For each stretch of text a forward pass sums the weights of all its segmentations; backward
sampling then draws one of them with its exact probability. Random numbers come from the
row's key and the place in the text, so a rerun on any cluster draws the same pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from dosewise.llm.texts import slices

SPACE = "▁"

# No piece crosses these cuts: before each run of spaces, and around each line break.
STRETCH = re.compile(r"\n| *[^ \n]+| +")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceModel:
    """The pieces of a SentencePiece model with byte fallback, with their log weights.

    A unigram model has log probabilities. A BPE model has merge ranks instead; they become
    log probabilities by Zipf's law. ``sharpness`` multiplies all of them: 0 draws from all
    segmentations alike, high values come close to the best one.
    """

    def __init__(self, path: str, sharpness: float = 1.0) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.byte_ids = np.zeros(256, np.int32)
        self.outputs: list[bytes] = [b""] * size
        scores, pieces = np.zeros(size), {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.outputs[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[piece.replace(SPACE, " ")] = i
                scores[i] = model.get_score(i)
                self.outputs[i] = piece.replace(SPACE, " ").encode()
        if not self.byte_ids.any():
            raise ValueError("lossless encoding needs a model with byte fallback")
        if any(len(p) > 1 and STRETCH.match(p).end() < len(p) for p in pieces):
            raise ValueError("the model has pieces that go on after a space or line break")
        ids = np.array(sorted(pieces.values()))
        if (np.sort(scores[ids]) == np.round(np.sort(scores[ids]))).all():
            ranks = np.argsort(np.argsort(-scores[ids], kind="stable"))
            scores[ids] = -np.log(ranks + 2.7)
        self.weights = np.append(scores * sharpness, [-20.0 * sharpness])  # the last is for fallback
        self._build_trie(pieces)

    def _build_trie(self, pieces: dict[str, int]) -> None:
        ends, steps = [-1], {}
        for piece, number in pieces.items():
            at = 0
            for char in piece:
                key = (at << 21) | ord(char)
                if key not in steps:
                    steps[key] = len(ends)
                    ends.append(-1)
                at = steps[key]
            ends[at] = number
        self.keys = np.array(sorted(steps))
        self.targets = np.array([steps[k] for k in self.keys.tolist()])
        self.ends = np.array(ends)
        # Most steps start at the root, where a table by character is faster than a search.
        self.first = np.full(0x110000, -1, np.int32)
        root = self.keys < 0x110000
        self.first[self.keys[root]] = self.targets[root]

    def arcs(self, chars: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, piece) of all pieces in the text; ``stops`` is the end of each
        character's stretch. A character that is no piece gets the fallback's number."""
        at = np.arange(len(chars))
        node = self.first[chars]
        starts, lengths, found = [], [], []
        piece = np.where(node >= 0, self.ends[node], -1)
        starts.append(at)
        lengths.append(np.ones(len(at), np.int64))
        found.append(np.where(piece >= 0, piece, len(self.weights) - 1))
        length = 1
        at, node = at[node >= 0], node[node >= 0]
        while len(at):
            inside = at + length < stops[at]
            at, node = at[inside], node[inside]
            wanted = (node.astype(np.int64) << 21) | chars[at + length]
            place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[place] == wanted
            at, node = at[hit], self.targets[place[hit]]
            length += 1
            piece = self.ends[node]
            whole = piece >= 0
            starts.append(at[whole])
            lengths.append(np.full(whole.sum(), length))
            found.append(piece[whole])
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(found)

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.outputs.__getitem__, ids)).decode()[1:]


class Lattice:
    """Segmentations of distinct stretches, ready for sampling."""

    def __init__(self, model: PieceModel, stretches: list[str]) -> None:
        sizes = np.array([len(s) for s in stretches])
        self.chars = np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        begin = np.repeat(self.starts, sizes)
        start, length, piece = model.arcs(self.chars, np.repeat(self.ends, sizes))
        last = start + length - 1  # a state is the last character of a prefix
        # Forward: a state needs all earlier ones of its stretch, so go by place in the stretch.
        order = np.lexsort((last, last - begin[last]))
        start, last, piece = start[order], last[order], piece[order]
        total = np.zeros(len(self.chars) + 1)  # log weight of all segmentations up to a state
        place = last - begin[last]
        levels = np.flatnonzero(np.diff(place, prepend=-1))
        weights = model.weights[piece]
        for a, b in zip(levels, np.append(levels[1:], len(place))):
            into = last[a:b]
            first = np.flatnonzero(np.diff(into, prepend=-1))
            weights[a:b] += np.where(start[a:b] > begin[into], total[start[a:b] - 1], 0.0)
            total[into[first]] = np.logaddexp.reduceat(weights[a:b], first)
        # Backward: the arcs into a state, side by side, with running shares from s to s + 1.
        order = np.argsort(last, kind="stable")
        self.arc_start, self.arc_piece, state = start[order], piece[order], last[order]
        shares = np.cumsum(np.exp(weights[order] - total[state]))
        first = np.flatnonzero(np.diff(state, prepend=-1))
        before = np.repeat(np.append(0.0, shares)[first], np.diff(np.append(first, len(state))))
        self.upto = state + np.minimum(shares - before, 1.0)
        self.upto[np.append(first[1:], len(state)) - 1] = np.unique(state) + 1.0

    def sample(self, chosen: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draws a segmentation for each chosen stretch: pieces, the characters that they
        start with, and the number of pieces per stretch."""
        active, state = np.arange(len(chosen)), self.ends[chosen] - 1
        floor = self.starts[chosen]
        drawn, step = [], 0
        while len(active):
            random = _mixed(seeds[active] + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)
            arc = np.searchsorted(self.upto, state + random * 2.0 ** -53, side="right")
            drawn.append((active, arc))
            state = self.arc_start[arc] - 1
            more = state >= floor[active]
            active, state = active[more], state[more]
            step += 1
        counts = np.zeros(len(chosen), np.int64)
        for number, (active, _) in enumerate(drawn):
            counts[active] = number + 1
        ends = np.cumsum(counts)
        arcs = np.empty(counts.sum(), np.int64)
        for number, (active, arc) in enumerate(drawn):
            arcs[ends[active] - 1 - number] = arc
        return self.arc_piece[arcs], self.chars[self.arc_start[arcs]], counts


def encode(model: PieceModel, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
    """Piece numbers of each text, drawn by its key. As usual with such models, a space is
    put before the text; decoding takes it away again."""
    numbers: dict[str, int] = {}
    stretches = [STRETCH.findall(" " + t) for t in texts]
    chosen = np.array([numbers.setdefault(s, len(numbers)) for s in chain.from_iterable(stretches)], np.int64)
    sizes = np.array([len(s) for s in stretches])
    place = np.arange(len(chosen)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    seeds = _mixed(np.repeat(_mixed(keys.view(np.uint64)), sizes) + place.astype(np.uint64))
    pieces, firsts, counts = Lattice(model, list(numbers)).sample(chosen, seeds)
    # A character without a piece becomes its UTF-8 bytes.
    missing = np.flatnonzero(pieces == len(model.weights) - 1)
    spelled = [chr(c).encode() for c in firsts[missing].tolist()]
    widths = np.ones(len(pieces), np.int64)
    widths[missing] = [len(s) for s in spelled]
    out = np.repeat(pieces, widths)
    out[np.repeat(np.isin(np.arange(len(pieces)), missing), widths)] = model.byte_ids[
        np.frombuffer(b"".join(spelled), np.uint8)]
    ends = np.append(0, np.cumsum(widths))[np.append(0, np.cumsum(counts))][np.append(0, np.cumsum(sizes))]
    return [out[a:b].astype(np.int32) for a, b in zip(ends, ends[1:])]


def encode_pieces(docs: DataFrame, model_path: str, sharpness: float = 1.0) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, pieces (array of int), n_pieces,
    and lossless: whether decoding the pieces gives the text back.

    The same doc_id and text always give the same pieces. A null text has null pieces, an
    empty one has the piece of a space alone, and a null doc_id counts as 0. The model file
    is sent to all executors. Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(SparkFiles.get(name), sharpness)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            keys = np.array([k or 0 for k in batch.column("doc_id").to_pylist()], np.int64)
            ids = encode(model, [t or "" for t in texts], keys)
            same = [t is None or model.decode(i.tolist()) == t for t, i in zip(texts, ids)]
            gone = np.array([t is None for t in texts])
            sizes = np.where(gone, 0, [len(i) for i in ids])
            offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32), mask=np.append(gone, False))
            values = pa.array(np.concatenate([i for i, g in zip(ids, gone) if not g] or [np.empty(0, np.int32)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(offsets, values),
                 pa.array(sizes, pa.int64()), pa.array(same)], ["doc_id", "pieces", "n_pieces", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) from ``encoded(doc_id, pieces)``; null pieces give a null text."""
    encoded.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(SparkFiles.get(name))
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(scan, "doc_id long, text string")
