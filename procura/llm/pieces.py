"""SentencePiece encoding and decoding by suffix-array matching.

The words of a batch that no earlier batch had are joined into one text, whose suffixes are
sorted.  A binary search finds all occurrences of every vocabulary piece
as one range of that order.  The occurrences are the edges of a graph over text positions;
sorted by their end they are relaxed in order, those of all words side by side.  An edge extends the encoding that reaches its start
if the library's merges would leave the two pieces apart.  Exactly one edge does
so at every position of a byte-pair model, so that the path found is the library's own encoding.

Characters without a piece fall back to the pieces of their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from procura.llm.pretokens import WordTable
from procura.llm.workers import in_parts, kept_by_worker

#: Stands for a blank in the model's pieces, and means one in texts.
MARK = "▁"
PART = re.compile(" +[^ ]*")

#: Words whose edges are held in memory together.
AT_ONCE = 10_000

#: Pairs of pieces whose verdict a worker keeps.
PAIRS = 1 << 18


class Vocabulary:
    """The pieces of a byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in every]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in every if library.is_byte(i)}
        normal = [i for i in every if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i)
                                           or library.is_unused(i))]
        self.ids = {self.pieces[i].replace(MARK, " "): i for i in normal}
        self.scores = {self.pieces[i].replace(MARK, " "): library.get_score(i) for i in normal}
        self.unknown = library.unk_id()
        self.halved: dict[str, tuple[str, str] | None] = {}
        if library.normalize(" a  b ") != f"{MARK * 2}a{MARK * 2}b{MARK}":
            raise ValueError("the model must keep white space as it is and put a blank before the text")
        if any(" " in p.lstrip(" ") for p in self.ids):
            raise ValueError("the model must not have pieces across words")
        if any(c not in self.ids for p in self.ids for c in p):
            raise ValueError("every character of a piece must be a piece")

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge gives the piece; None if merging its characters does not lead to it."""
        if piece not in self.halved:
            self.halved[piece] = self._halves(piece)
        return self.halved[piece]

    def _halves(self, piece: str) -> tuple[str, str] | None:
        parts = list(piece)
        while len(parts) > 2:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                return None
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def age(self, piece: str) -> float:
        """When merging makes the piece; characters are there from the start."""
        return -self.scores[piece] if len(piece) > 1 else -np.inf

    def apart(self, a: str, b: str) -> bool:
        """Whether merging the text a + b leaves these two pieces; ``a`` may be empty.

        Goes back in time through the parts that met where a and b meet.  Had two of them made a piece before
        either grew further, the merges would have crossed.
        """
        if any(len(p) > 1 and self.halves(p) is None for p in (a, b)):
            return False
        grown = np.inf
        while a:
            joined = self.scores.get(a + b)
            # Of equal merges the leftmost comes first.
            if joined is not None and (-joined < grown or -joined == grown and not left_grew):
                return False
            if len(a) == len(b) == 1:
                break
            left_grew = self.age(a) > self.age(b)
            grown = self.age(a if left_grew else b)
            a, b = (self.halves(a)[1], b) if left_grew else (a, self.halves(b)[0])
        return True


class Neighbours(dict):
    """Whether merging leaves two pieces apart, by the number of the first * (number of pieces + 1) + that of the second.

    The number beyond the last piece stands for the start of a word, and for a character that merges with nothing.
    """

    def __init__(self, vocabulary: Vocabulary, names: list[str]):
        super().__init__()
        self.vocabulary, self.names = vocabulary, [*names, ""]

    def __missing__(self, pair: int) -> bool:
        first, second = divmod(pair, len(self.names))
        self[pair] = apart = not self.names[second] or self.vocabulary.apart(self.names[first], self.names[second])
        return apart


class PieceTable(WordTable):
    """The ids of each word as unsigned 32-bit little-endian numbers."""

    boundary = re.compile("(?<=[^ ▁])[ ▁]")

    def __init__(self, model: bytes, limit: int = 150_000):
        super().__init__(limit=limit)
        self.vocabulary = Vocabulary(model)
        names = sorted(self.vocabulary.ids)
        self.names = names
        self.single = np.array([len(n) == 1 for n in names])
        coded = [n.encode() for n in names]
        self.sizes = np.array([len(c) for c in coded])
        self.width = int(self.sizes.max(initial=1))
        self.low = np.array(coded, dtype=f"S{self.width}")
        self.high = np.array([c.ljust(self.width, b"\xff") for c in coded], dtype=f"S{self.width}")
        self.numbers = np.array([*(self.vocabulary.ids[n] for n in names), 0], dtype="<u4")
        self.byte_numbers = np.array([self.vocabulary.bytes.get(b, self.vocabulary.unknown) for b in range(256)], dtype="<u4")
        self.neighbours = Neighbours(self.vocabulary, names)

    def keys(self, text: str) -> list[str]:
        """Words without the blank before them; those after several blanks keep them all."""
        text = text.replace(MARK, " ")
        if "  " not in text:
            return text.split(" ")[1:]
        return [p if p[:2] == "  " else p[1:] for p in PART.findall(text)]

    def slices(self, text: str | None, size: int = 1 << 20) -> Iterator[str]:
        return super().slices(" " + text if text else text, size)

    def occurrences(self, text: bytes, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence of a piece, and of every character that has none.

        ``stops`` are the places behind the words.
        """
        padded = np.frombuffer(text + bytes(self.width), np.uint8)
        starts = np.flatnonzero((padded[:len(text)] & 0xC0) != 0x80)  # whole characters only
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.width)[starts]
        suffixes = np.ascontiguousarray(windows).view(f"S{self.width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        first, last = np.searchsorted(suffixes, self.low), np.searchsorted(suffixes, self.high, side="right")
        piece = np.repeat(np.arange(len(first)), last - first)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[piece]
        start = starts[order[at]]
        end = start + self.sizes[piece]
        covered = np.zeros(len(text) + 1, dtype=bool)
        covered[start[self.single[piece]]] = covered[stops] = True
        unknown = np.flatnonzero(~covered[starts])
        following = np.append(starts, len(text))[unknown + 1]
        return (np.concatenate([start, starts[unknown]]), np.concatenate([end, following]),
                np.concatenate([piece, np.full(len(unknown), len(self.names))]))

    def values(self, keys: set[str]) -> Iterator[tuple[str, bytes]]:
        ordered = list(keys)
        for at in range(0, len(ordered), AT_ONCE):
            some = ordered[at:at + AT_ONCE]
            yield from zip(some, self._relax([k if k[:2] == "  " else " " + k for k in some]))

    def _relax(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, following the edges of all words side by side from their starts."""
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        text = b"\0".join(coded)
        stops = np.cumsum([len(c) + 1 for c in coded]) - 1
        begins = np.r_[0, stops[:-1] + 1]
        start, end, piece = self.occurrences(text, stops)
        far = end - begins[np.searchsorted(stops, end)]
        order = np.argsort(far, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        cuts = np.r_[0, np.flatnonzero(np.diff(far[order])) + 1, len(far)]
        other = len(self.names)
        last, back = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, dtype=np.int64)  # the piece that ends at a place, and its start
        last[begins] = other
        if len(self.neighbours) > PAIRS:
            self.neighbours.clear()
        for low, high in zip(cuts, cuts[1:]):
            s, e, p = start[low:high], end[low:high], piece[low:high]
            reached = last[s] >= 0
            s, e, p = s[reached], e[reached], p[reached]
            apart = np.fromiter(map(self.neighbours.__getitem__, (last[s] * (other + 1) + p).tolist()), bool, len(s))
            last[e[apart]], back[e[apart]] = p[apart], s[apart]
        at, word, found = stops, np.arange(len(words)), []
        while len(word):
            found.append((word, last[at], back[at], at))
            at = back[at]
            going = at > begins[word]
            at, word = at[going], word[going]
        word, path, start, end = (np.concatenate(c) for c in zip(*found[::-1]))
        order = np.argsort(word, kind="stable")
        word, path, start, end = word[order], path[order], start[order], end[order]
        # A character without a piece has an id for each of its bytes.
        sizes = np.where(path == other, end - start, 1)
        ids = np.repeat(self.numbers[path], sizes)
        raw = np.repeat(path == other, sizes)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(start, sizes)
        ids[raw] = self.byte_numbers[np.frombuffer(text, np.uint8)[place[raw]]]
        cut = 4 * np.r_[0, np.cumsum(np.bincount(word, weights=sizes, minlength=len(words)).astype(np.int64))]
        yield from map(ids.tobytes().__getitem__, map(slice, cut[:-1].tolist(), cut[1:].tolist()))


@kept_by_worker
def worker_table(model: bytes) -> PieceTable:
    """The table that all tasks of a Python worker share, so that each word is encoded once there."""
    return PieceTable(model)


@kept_by_worker
def worker_spellings(model: bytes) -> list[bytes]:
    """The bytes that each piece stands for, with a blank before each word."""
    vocabulary = Vocabulary(model)
    spelled = [b""] * len(vocabulary.pieces)
    for piece, i in vocabulary.ids.items():
        spelled[i] = piece.encode()
    for value, i in vocabulary.bytes.items():
        spelled[i] = bytes([value])
    return spelled


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode_pieces(documents: DataFrame, model_path: str, column: str = "ids") -> DataFrame:
    """Add the SentencePiece ids of each row's whole ``text``; a null or empty text has none.

    A column of that name is replaced.
    """
    model = Path(model_path).read_bytes()
    documents = documents.drop(column)
    at = documents.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(model)
        for batch in in_parts(batches):
            coded = list(table.encode(batch.column(at).to_pylist(), b"".join))
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
            ids = np.frombuffer(b"".join(coded), "<i4")
            yield _with_column(batch, column, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))

    schema = StructType([*documents.schema.fields, StructField(column, ArrayType(IntegerType()))])
    return documents.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; null ids give an empty text.  A column of that name is replaced.

    Bytes that are no valid UTF-8 become replacement characters.
    """
    model = Path(model_path).read_bytes()
    encoded = encoded.drop(column)
    at = encoded.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = worker_spellings(model)
        for batch in in_parts(batches):
            texts = []
            for row in batch.column(at):
                numbers = row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else []
                texts.append(b"".join(map(spelled.__getitem__, numbers))[1:].decode("utf-8", "replace"))
            yield _with_column(batch, column, pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField(column, StringType())]))
