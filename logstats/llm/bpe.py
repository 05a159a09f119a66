r"""Byte-level BPE encoding as a tree reduction, and decoding.

A text is split by the vocabulary's pattern, and each piece is encoded on its
own. A piece is halved until its parts are short; neighbouring results are
joined by re-encoding a window around their boundary. The window grows until
the token on either side of it is stable, that is, until encoding the bytes
of that token and its new neighbour gives back just these two. A sequence whose
neighbours are all stable is the encoding of its bytes, so tokens outside the
window never change.

In tables, many texts are split at once by array operations. Most pieces are short
and have been met before; new short ones are merged together, a step in all of them at a time.

A null text is encoded as an empty one. Repeated rows give equal results.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from logstats.llm.textblocks import byte_texts, derive, span_hashes

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same pieces found faster: letters, most pieces, are tried first, and a run never gives characters back.
_FAST_SPLIT_PATTERN = r""" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""

#: Bytes up to which a part is merged directly; parts this short recur in many words.
LEAF_BYTES = 6
#: Bytes from which a window is merged with a heap of its pairs.
LONG_BYTES = 100
#: Parts of long pieces whose ids a task remembers; when full, it starts anew.
REMEMBERED_PARTS = 1 << 16
#: Places for the pieces that a task remembers, each by its hash; a new piece takes the place of an old one.
PLACE_BITS = 20
#: Ids of remembered pieces that a task holds; when full, it starts anew.
REMEMBERED_IDS = 1 << 22
#: Lengths up to which pieces are merged together.
TOGETHER_BYTES = (8, 14, 32)
_NONE = 1 << 40
_NO_TOKEN = np.int32((1 << 31) - 1)
_LETTER, _NUMBER, _SPACE, _OTHER, _END = range(5)


class Codec:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(_FAST_SPLIT_PATTERN if pattern == SPLIT_PATTERN else pattern).findall
        self._stable: dict[tuple[int, int], bool] = {}
        self._parts: dict[bytes, list[int]] = {}
        self._known: _KnownPieces | None = None

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.array([i for piece in self._split(text) for i in self.encode_piece(piece.encode())], "<u4")

    def encode_all(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many whole texts, split by ``SPLIT_PATTERN``, one after the other, and where each text begins and ends."""
        if self._known is None:
            self._known = _KnownPieces(self)
        buffer = b"\0".join(texts) + b"\0"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        start, stop = split_pieces(buffer, ends)
        ids, sizes = self._known.ids_of(buffer, start, stop)
        until = np.concatenate([[0], np.cumsum(sizes)])
        return ids, until[np.concatenate([[0], np.searchsorted(start, ends)])]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens, halves joined up the tree."""
        if len(ids) <= 4096:
            return b"".join(map(self.token.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token itself stays whole."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self._reduce(piece)

    def _reduce(self, piece: bytes) -> list[int]:
        if len(piece) <= LEAF_BYTES:
            return self._merge(piece)
        middle = len(piece) // 2
        return self._join(self._reduce(piece[:middle]), self._reduce(piece[middle:]))

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        i, j, step = len(left) - 1, 1, 1
        while True:
            window = self._merge(b"".join(map(self.token.__getitem__, left[i:] + right[:j])))
            before = i == 0 or self._is_stable(left[i - 1], window[0])
            after = j == len(right) or self._is_stable(window[-1], right[j])
            if before and after:
                return left[:i] + window + right[j:]
            i, j, step = i if before else max(0, i - step), j if after else min(len(right), j + step), 2 * step

    def _is_stable(self, a: int, b: int) -> bool:
        known = self._stable.get((a, b))
        if known is None:
            if len(self._stable) > REMEMBERED_PARTS:
                self._stable.clear()
            known = self._stable[a, b] = self._merge(self.token[a] + self.token[b]) == [a, b]
        return known

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until no pair is a token."""
        known = self._parts.get(piece)
        if known is not None:
            return known
        if len(piece) > LONG_BYTES:
            return self._merge_long(piece)
        rank = self.ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], _NONE) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) != _NONE:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], _NONE)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], _NONE)
        if len(self._parts) > REMEMBERED_PARTS:
            self._parts.clear()
        found = self._parts[piece] = [self.ranks[p] for p in parts]
        return found

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a heap of pairs, for windows that grew long."""
        n, rank = len(piece), self.ranks.get
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # parts by their first byte
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if middle < 0 or middle >= n or end[middle] != stop:
                continue  # one of the two has been merged since
            end[i], end[middle] = stop, -1
            if stop < n:
                before[stop] = i
                if (r := rank(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := rank(piece[before[i] : stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return out


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or something else."""
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = 0  # surrogates are no characters
    text, kinds = points.tobytes().decode("utf-32-le"), np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, text):
            kinds[run.start() : run.end()] = kind
    return kinds


def split_pieces(buffer: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of ``SPLIT_PATTERN`` start and stop in ``buffer``, in which a byte at each of ``ends`` closes a text."""
    raw, kinds = np.frombuffer(buffer, np.uint8), _kinds()
    kind = kinds[:256][raw]
    wide = np.flatnonzero(raw >= 0xC0)
    if len(wide):
        points = np.frombuffer(buffer.decode().encode("utf-32-le"), "<u4")
        of_wide = kinds[points[points >= 0x80]]
        for i, least in enumerate((0xC0, 0xC0, 0xE0, 0xF0)):
            there = raw[wide] >= least
            kind[wide[there] + i] = of_wide[there]
    kind[ends] = _END

    begins = np.ones(len(raw), bool)
    np.not_equal(kind[1:], kind[:-1], out=begins[1:])
    # the last space before other characters leaves its run; a plain one joins them
    after = np.flatnonzero(begins[1:] & (kind[:-1] == _SPACE) & (kind[1:] != _END)) + 1
    last = after - 1
    for _ in range(3):
        last = last - (raw[last] & 0xC0 == 0x80)
    begins[last] = True
    begins[after[raw[last] == 32]] = False
    # an apostrophe that begins a piece takes one of a few endings with it
    marks = np.flatnonzero((raw == 39) & begins)
    if len(marks):
        following = raw[np.minimum(marks + 1, len(raw) - 1)], raw[np.minimum(marks + 2, len(raw) - 1)]
        short = np.isin(following[0], list(b"stmd"))
        long = np.isin(following[0].astype(int) << 8 | following[1], [int.from_bytes(e) for e in (b"re", b"ve", b"ll")])
        begins[marks[short | long] + 1] = False
        begins[marks[short] + 2] = True
        begins[marks[long] + 3] = True
    start = np.flatnonzero(begins)
    stop = np.append(start[1:], len(raw))
    real = kind[start] != _END
    return start[real], stop[real]


class _KnownPieces:
    """Token ids of the pieces met so far, in arrays of bounded size."""

    def __init__(self, codec: Codec):
        self._codec = codec
        self._pairs = _Pairs(codec.ranks)
        self._bytes = np.array([codec.ranks.get(bytes([b]), 0) for b in range(256)], np.int32)
        self._of_bytes = self._pairs.tokens(np.repeat(self._bytes, 256), np.tile(self._bytes, 256))
        self._forget()

    def _forget(self) -> None:
        self._hash = np.zeros(1 << PLACE_BITS, np.uint64)
        self._hash[0] = 1 << 63  # no hash belongs here that is not its own
        self._at, self._size = np.zeros(1 << PLACE_BITS, np.int32), np.zeros(1 << PLACE_BITS, np.int32)
        self._ids, self._used = np.zeros(REMEMBERED_IDS, "<u4"), 0

    def ids_of(self, buffer: bytes, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces of ``buffer``, one after the other, and how many each has."""
        if self._used > REMEMBERED_IDS // 2:
            self._forget()
        hashes = span_hashes(np.frombuffer(buffer, np.uint8), start, stop)
        place = (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
        at, size = self._at[place], self._size[place]
        new = np.flatnonzero(self._hash[place] != hashes)
        if len(new):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            ids, sizes = self._encode([buffer[a:b] for a, b in zip(start[first].tolist(), stop[first].tolist(), strict=True)])
            if self._used + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids[: self._used], ids])
            self._ids[self._used : self._used + len(ids)] = ids
            begin = self._used + np.cumsum(sizes) - sizes
            self._used += len(ids)
            at[new], size[new] = begin[which], sizes[which]
            at_place = place[first]
            self._at[at_place], self._size[at_place], self._hash[at_place] = begin, sizes, hashes[first]
        before = np.cumsum(size) - size
        return self._ids[np.repeat(at - before, size) + np.arange(size.sum())], size

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different pieces, one after the other, and how many each has."""
        lengths = np.array([len(p) for p in pieces])
        whole = np.array([self._codec.ranks.get(p, -1) for p in pieces])
        found, sizes, order = [], [], [np.flatnonzero(whole >= 0)]
        found.append(whole[order[0]])
        sizes.append(np.ones(len(order[0]), np.int64))
        for least, most in zip((0, *TOGETHER_BYTES), TOGETHER_BYTES, strict=False):
            order.append(np.flatnonzero((whole < 0) & (lengths > least) & (lengths <= most)))
            ids = self._merge([pieces[i] for i in order[-1]], most)
            found.append(ids[ids >= 0])
            sizes.append((ids >= 0).sum(axis=1))
        order.append(np.flatnonzero((whole < 0) & (lengths > TOGETHER_BYTES[-1])))
        for i in order[-1]:
            found.append(np.array(self._codec.encode_piece(pieces[i])))
            sizes.append(np.array([len(found[-1])]))
        # from groups of like length back to the order of the pieces
        ids, sizes, order = np.concatenate(found), np.concatenate(sizes), np.concatenate(order)
        begin, size = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        begin[order], size[order] = np.cumsum(sizes) - sizes, sizes
        return ids[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(len(ids))], size

    def _merge(self, pieces: list[bytes], width: int) -> np.ndarray:
        """A row for each piece with its ids, in order, and -1 elsewhere.

        In every round, each piece merges its neighbours of lowest rank, leftmost first. A row has an empty place at either end.
        """
        width += 2
        raw = np.frombuffer(b"".join([b"\0" + p.ljust(width - 1, b"\0") for p in pieces]), np.uint8).reshape(-1, width)
        column, last = np.arange(width), np.array([len(p) for p in pieces], int)[:, None]
        ids = np.where((column > 0) & (column <= last), self._bytes[raw], np.int32(-1)).ravel()
        ranks = np.full(raw.shape, _NO_TOKEN)
        ranks[:, :-1] = self._of_bytes[raw[:, :-1].astype(np.int32) << 8 | raw[:, 1:]]
        ranks[(column == 0) | (column >= last)] = _NO_TOKEN
        flat, after, before = ranks.ravel(), np.arange(1, raw.size + 1), np.arange(-1, raw.size - 1)
        row = np.arange(len(pieces))
        while len(row):
            at = ranks[row].argmin(axis=1) + row * width
            token = flat[at]
            going = token != _NO_TOKEN
            row, at, token = row[going], at[going], token[going]
            gone, left = after[at], before[at]
            right = after[gone]
            ids[at], ids[gone], flat[gone] = token, -1, _NO_TOKEN
            after[at], before[right] = right, at
            flat[at] = self._pairs.tokens(token, ids[right])
            flat[left] = self._pairs.tokens(ids[left], token)
        return ids.reshape(raw.shape)


class _Pairs:
    """Hashed tables of the tokens that two others make together; what finds its place taken in one goes to the next."""

    def __init__(self, ranks: dict[bytes, int]):
        self._width = max(ranks.values()) + 2
        found = [(a * self._width + b, r) for t, r in ranks.items() for i in range(1, len(t)) if (a := ranks.get(t[:i])) is not None and (b := ranks.get(t[i:])) is not None]
        pairs, made = np.array(found, np.int64).reshape(-1, 2).T
        self._tables = []
        while len(pairs):
            bits = max(4, int(4 * len(pairs)).bit_length())
            _, first = np.unique(self._places(pairs, bits), return_index=True)
            place = self._places(pairs[first], bits)
            keys, tokens = np.full(1 << bits, -1 << 62), np.full(1 << bits, _NO_TOKEN)
            keys[place], tokens[place] = pairs[first], made[first]
            self._tables.append((bits, keys, tokens))
            pairs, made = np.delete(pairs, first), np.delete(made, first)

    @staticmethod
    def _places(pairs: np.ndarray, bits: int) -> np.ndarray:
        return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).view(np.int64)

    def tokens(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token of each ``a`` with the ``b`` after it, or ``_NO_TOKEN``."""
        pairs = a.astype(np.int64) * self._width + b
        out = np.full(len(pairs), _NO_TOKEN)
        for bits, keys, tokens in self._tables:
            place = self._places(pairs, bits)
            same = np.flatnonzero(keys[place] == pairs)
            out[same] = tokens[place[same]]
        return out


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec_of(rank_file: bytes) -> Codec:
    """One codec for each task process and vocabulary."""
    return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token})


def encode_texts(documents: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids", keep_text: bool = False) -> DataFrame:
    """``documents`` with the token ids of each whole text, as an array of integers."""
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found, ends = codec_of(shared.value).encode_all(byte_texts(texts))
        return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.astype(np.int32)))]

    return derive(documents, text, f"{ids} array<int>", compute, () if keep_text else (text,))


def decode_ids(encoded: DataFrame, rank_file: bytes, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text of each array of ids. Null ids give a null text, invalid UTF-8 replacement characters."""
    from pyspark.sql import functions as F

    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("string")
    def decoded(column):
        codec = codec_of(shared.value)
        return column.map(lambda x: None if x is None else codec.decode(list(x)).decode("utf-8", "replace"))

    return encoded.withColumn(text, decoded(ids))


def digest_round_trip(documents: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Encode and decode each whole text: the number of tokens and the SHA-256 of ids and decoded bytes.

    Adds ``n_tokens``, ``ids_sha256`` (over little-endian 32-bit ids) and
    ``decoded_sha256``, and drops the text.
    """
    from hashlib import sha256

    shared = documents.sparkSession.sparkContext.broadcast(rank_file)
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string"

    def compute(texts: pa.Array) -> list[pa.Array]:
        codec, rows = codec_of(shared.value), []
        found, ends = codec.encode_all(byte_texts(texts))
        for ids in np.split(found, ends[1:-1]):
            rows.append((len(ids), sha256(ids).hexdigest(), sha256(codec.decode(ids.tolist())).hexdigest()))
        counts, of_ids, of_bytes = zip(*rows, strict=True)
        return [pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_bytes)]

    return derive(documents, text, added, compute, (text,))
