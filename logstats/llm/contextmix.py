"""A language model that predicts text bit by bit and mixes the predictions of several contexts.

Texts are lower-cased words with one space between them and a line feed at the end. Each byte is a path
through a binary code tree, short for common bytes. Every context (the last three and four bytes, the word so
far, and that with the word before) predicts every turn of the path from how often either turn was
taken after it in the training texts. These counts lie in hashed tables.

The predictions are weighed and added in the logistic domain. Each document starts with the same sets of
weights and corrects them as it goes; a gate picks the set by how well the last block of bits was predicted. A last
table corrects the mixed prediction for how often such predictions have come true in the document. All of
this changes after each block, so that many documents can be worked on at once, and a bit is
only ever predicted from what stands before it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from logstats.llm.textblocks import mix, span_hashes

CONTEXTS = 4
SLOT_BITS = 20
_SLOTS = 1 << SLOT_BITS
_GATES = 4  # sets of weights, by the cost of the last block in steps of a fifth of a bit
_BLOCK_BITS = 1024
_LEVELS = 48  # steps of the table that corrects mixed predictions
_PAD = b"\0" * 4
_FACTORS = mix(np.arange(1, CONTEXTS + 1, dtype=np.uint64)) | np.uint64(1)
#: Texts are worked on in groups of about this many bytes; a longer text takes several.
GROUP_BYTES = 1 << 19

_FIRST_WEIGHT = 0.35
_WEIGHT_RATE = 0.002
_LEVEL_PRIOR = 50.0


def normalized(text: bytes) -> bytes:
    return b" ".join(text.lower().split()) + b"\n"


@dataclass
class CodeTree:
    """Binary codes of the 256 bytes: byte ``b`` takes ``length[b]`` turns from ``start[b]`` on in ``node`` and ``turn``."""

    counts: np.ndarray
    start: np.ndarray = field(init=False)
    length: np.ndarray = field(init=False)
    node: np.ndarray = field(init=False)
    turn: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        heap = [(int(count) + 1, byte, byte) for byte, count in enumerate(self.counts)]
        heapq.heapify(heap)
        parent: dict[int, tuple[int, int]] = {}
        for made in range(256, 511):  # join the two rarest until one is left
            (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left], parent[right] = (made, 0), (made, 1)
            heapq.heappush(heap, (a + b, made, made))
        paths = []
        for byte in range(256):
            path, at = [], byte
            while at in parent:
                at, turn = parent[at]
                path.append((at, turn))
            paths.append(path[::-1])
        self.length = np.array([len(p) for p in paths])
        self.start = np.cumsum(self.length) - self.length
        self.node, self.turn = np.array([step for path in paths for step in path]).T
        self.node = self.node.astype(np.uint32) * np.uint32(0x9E3779B1)
        self.turn = self.turn.astype(np.uint8)


@dataclass
class Bits:
    """The bits of a group of texts: where each text begins, turns taken, and slots in each context's table."""

    first: np.ndarray
    turn: np.ndarray
    slots: list[np.ndarray]


def groups(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Numbers and pieces of texts, in order, with about ``GROUP_BYTES`` together; a text is cut only where a group is full."""
    numbers, pieces, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text), GROUP_BYTES):
            piece = text[at : at + GROUP_BYTES]
            if pieces and size + len(piece) > GROUP_BYTES:
                yield numbers, pieces
                numbers, pieces, size = [], [], 0
            numbers.append(number)
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield numbers, pieces


def bits_of(pieces: list[bytes], tree: CodeTree) -> Bits:
    raw = np.frombuffer(_PAD + _PAD.join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    at = np.arange(sizes.sum()) + np.repeat(len(_PAD) * np.arange(1, len(sizes) + 1), sizes)

    # where the word that each byte belongs to begins, and the word before it
    separates = (raw == 32) | (raw == 0)
    begin = np.zeros(len(raw) + 1, np.int64)
    np.maximum.accumulate(np.where(separates, np.arange(1, len(raw) + 1), 0), out=begin[1:])
    begin = begin[at]
    word = span_hashes(raw, begin, at)
    whole = np.zeros(len(raw), np.uint64)
    whole[at] = word
    wide = raw.astype(np.uint64)
    last3 = wide[at - 1] | wide[at - 2] << np.uint64(8) | wide[at - 3] << np.uint64(16)
    contexts = [last3, last3 | wide[at - 4] << np.uint64(24), word, word * np.uint64(3) + whole[np.maximum(begin - 1, 0)]]

    symbols = raw[at]
    lengths = tree.length[symbols]
    ends = np.cumsum(lengths)
    step = np.arange(ends[-1]) - np.repeat(ends - lengths - tree.start[symbols], lengths)
    node, slots = tree.node[step], []
    for context, factor in zip(contexts, _FACTORS, strict=True):
        short = ((context + np.uint64(1)) * factor >> np.uint64(32)).astype(np.uint32)
        slots.append(((np.repeat(short, lengths) ^ node) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS))
    return Bits(np.concatenate([[0], ends[np.cumsum(sizes) - 1]]), tree.turn[step], slots)


def count_turns(total: np.ndarray, texts: list[bytes], tree: CodeTree) -> None:
    """Add the turns taken in ``texts`` to ``total``, which has two counts for each slot of each context."""
    for _, pieces in groups(texts):
        bits = bits_of(pieces, tree)
        for i, slots in enumerate(bits.slots):
            table = total[2 * i * _SLOTS : 2 * (i + 1) * _SLOTS]
            table += np.bincount(2 * slots + bits.turn, minlength=len(table))


def evidence(total: np.ndarray) -> np.ndarray:
    """The prediction of each slot in the logistic domain; zero where nothing was counted."""
    counts = total.reshape(CONTEXTS, _SLOTS, 2).astype(np.float32) + np.float32(0.4)
    return np.log(counts[:, :, 1] / counts[:, :, 0])


def log10_probabilities(texts: list[bytes], tree: CodeTree, tables: np.ndarray) -> np.ndarray:
    """The model's log10 probability of each normalized text."""
    n = len(texts)
    weights = np.full((n, _GATES, CONTEXTS), _FIRST_WEIGHT, np.float32)
    gate = np.full(n, _GATES // 2)
    middle = (np.arange(_LEVELS) - _LEVELS / 2 + 0.5) / 2
    hits, tries = np.tile(_LEVEL_PRIOR / (1 + np.exp(-middle)), (n, 1)), np.full((n, _LEVELS), _LEVEL_PRIOR)
    out = np.zeros(n)
    for numbers, pieces in groups(texts):
        bits = bits_of(pieces, tree)
        # every text begins a row of its own, so that a block is a row
        sizes = np.diff(bits.first)
        rows = -(-sizes // _BLOCK_BITS)
        row = np.cumsum(rows) - rows
        cell = np.arange(len(bits.turn)) + np.repeat(row * _BLOCK_BITS - bits.first[:-1], sizes)
        shape = rows.sum(), _BLOCK_BITS
        known = np.zeros((CONTEXTS, shape[0] * shape[1]), np.float32)
        turn, real = np.zeros(shape[0] * shape[1], np.float32), np.zeros(shape[0] * shape[1], np.float32)
        for i, slots in enumerate(bits.slots):
            known[i, cell] = tables[i].take(slots)
        turn[cell], real[cell] = bits.turn, 1
        known, turn, real = known.reshape(CONTEXTS, *shape), turn.reshape(shape), real.reshape(shape)

        text, last = np.array(numbers), row + rows
        while len(text):
            x, y, is_bit, w = known[:, row], turn[row], real[row], weights[text, gate[text]]
            mixed = np.clip(np.einsum("ctb,tc->tb", x, w), -11, 11)
            p = 1 / (1 + np.exp(-mixed))
            level = (2 * mixed + np.float32(_LEVELS / 2)).astype(np.int32) + (_LEVELS * np.arange(len(text), dtype=np.int32))[:, None]
            final = (p + (hits[text] / tries[text]).astype(np.float32).take(level)) / 2
            cost = -(np.log2(1 - y + (2 * y - 1) * final) * is_bit).sum(axis=1, dtype=np.float64)
            out[text] -= cost
            weights[text, gate[text]] += _WEIGHT_RATE * np.einsum("ctb,tb->tc", x, (y - p) * is_bit)
            tried = np.bincount(level.ravel(), is_bit.ravel(), len(text) * _LEVELS)
            hit = np.bincount(level.ravel(), (y * is_bit).ravel(), len(text) * _LEVELS)
            tries[text] += tried.reshape(-1, _LEVELS)
            hits[text] += hit.reshape(-1, _LEVELS)
            gate[text] = np.minimum(5 * cost / _BLOCK_BITS, _GATES - 1).astype(np.int64)
            row = row + 1
            going = row < last
            text, row, last = text[going], row[going], last[going]
    return out * np.log10(2)
