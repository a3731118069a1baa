"""Byte-level tokenization word by word, with a bounded memory of words already encoded.

A byte-level tokenizer splits a text before every run of white space that
follows another character, and encodes the parts independently.  Encoding each
distinct part once therefore gives the library's own ids at a fraction of its
work.  A part is held under a key: ``word`` stands for a blank and the word,
``\\nword`` for itself, and a key that starts with a blank for the exact text
after that blank.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, repeat
from operator import attrgetter
from string import punctuation
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from procura.llm.workers import kept_by_worker

#: White space as the tokenizer's pattern sees it.
SPACE = "\t-\r \x85\xa0  -     　"
PART = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
DOUBLE = re.compile(r"\s\s")
START = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")


def splits_at_spaces(definition: str) -> bool:
    """Whether the tokenizer (its JSON) is byte-level without normalizer, so that parts encode independently."""
    parts = json.loads(definition)
    pre = parts.get("pre_tokenizer") or {}
    return (parts.get("normalizer") is None and pre.get("type") == "ByteLevel"
            and not pre.get("add_prefix_space") and pre.get("use_regex", True)
            and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in parts["added_tokens"]))


def keys_of(text: str) -> list[str]:
    """The keys of the text's parts, in order."""
    if DOUBLE.search(text):
        return [p[1:] if p[0] == " " and p[1:2] not in ("", " ", "\n") else " " + p for p in PART.findall(text)]
    keys = text.replace("\n", " \n").split(" ")
    keys[0] = " " + keys[0]
    return keys


def part_of(key: str) -> str:
    return key[1:] if key[:1] == " " else key if key[:1] == "\n" else " " + key


class WordTable:
    """A bounded table of the words met so far and the value of each, which subclasses define.

    ``frequent`` entries always stay; beyond ``limit`` others, the table starts anew.
    """

    #: Where a long text may be cut without changing its words.
    boundary = START

    def __init__(self, frequent: dict[str, Any] | None = None, limit: int = 400_000):
        self.frequent, self.limit = frequent or {}, limit
        self.known = dict(self.frequent)

    def keys(self, text: str) -> list[str]:
        raise NotImplementedError

    def values(self, keys: set[str]) -> Iterable[tuple[str, Any]]:
        raise NotImplementedError

    def learn(self, keys: Iterable[str]) -> dict[str, Any]:
        """Add the keys not met before; returns the table, which holds all of ``keys``."""
        new = set(keys)
        if len(self.known) > self.limit + len(self.frequent):
            self.known = dict(self.frequent)
        self.known.update(self.values(new.difference(self.known)))  # looks up the new ones only
        return self.known

    def slices(self, text: str | None, size: int = 1 << 20) -> Iterator[str]:
        """The text in slices of about ``size`` characters that start where a word starts."""
        text, begin = text or "", 0
        while len(text) - begin > size and (cut := self.boundary.search(text, begin + size)):
            yield text[begin:cut.start()]
            begin = cut.start()
        yield text[begin:]

    def groups(self, texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[list[list[str]]]:
        """Texts as lists of slices, gathered in groups of about ``size`` characters."""
        group, held = [], 0
        for text in texts:
            group.append(list(self.slices(text)))
            held += len(text or "")
            if held >= size:
                yield group
                group, held = [], 0
        if group:
            yield group

    def encode(self, texts: Iterable[str | None], join: Callable[[Iterator[Any]], Any]) -> Iterator[Any]:
        """``join`` of the values of every text's words, text by text; a null text is empty."""
        for group in self.groups(texts):
            if sum(map(len, chain.from_iterable(group))) <= 4 << 20:
                keyed = [[self.keys(s) for s in text] for text in group]
                known = self.learn(chain.from_iterable(chain.from_iterable(keyed)))
                for text in keyed:
                    yield join(map(known.__getitem__, chain.from_iterable(text)))
            else:
                for text in group:
                    yield join(self._one_by_one(text))

    def _one_by_one(self, text: list[str]) -> Iterator[Any]:
        """The values of one very long text, a slice at a time."""
        for part in text:
            keys = self.keys(part)
            yield from map(self.learn(keys).__getitem__, keys)


class Encoder(WordTable):
    """The ids of each part, or what ``value`` makes of them; they come as unsigned 32-bit little-endian numbers."""

    def __init__(self, definition: str, value: Callable[[bytes], Any] = bytes, frequent: dict[str, Any] | None = None,
                 limit: int = 400_000):
        super().__init__(frequent, limit)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.blank = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.blank[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.value = value

    def keys(self, text: str) -> list[str]:
        return keys_of(text)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def values(self, keys: set[str]) -> Iterator[tuple[str, Any]]:
        plain = [k for k in keys if k[:1] not in ("", " ", "\n") and k.split() == [k]]
        # Plain words are encoded as one text; the ids that open with a blank tell where each begins.
        for at in range(0, len(plain), 20_000):
            words = plain[at:at + 20_000]
            ids, = self._ids([" " + " ".join(words)])
            data, starts = ids.tobytes(), (4 * np.flatnonzero(self.blank[ids])).tolist()
            yield from zip(words, map(self.value, map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)]))))
        rest = list(keys.difference(plain))
        yield from zip(rest, (self.value(ids.tobytes()) for ids in self._ids([part_of(k) for k in rest])))


#: Kinds of UTF-8 bytes: other ASCII, white space, line feed, punctuation that may start a part, letter or digit, beyond ASCII.
OTHER, BLANK, LINE, MARK, NAME, WIDE = range(6)
#: By a byte's kind and that of the byte before: whether a part starts there always (1) or depending on what else is before (2).
STARTS = np.zeros((6, 6), dtype=np.uint8)
STARTS[[[BLANK], [LINE]], [OTHER, MARK, NAME]] = STARTS[MARK, NAME] = 1
STARTS[[BLANK, LINE, MARK], WIDE] = STARTS[NAME, LINE] = 2
#: The last two bytes of white space beyond ASCII, and of Latin letters.
WIDE_BLANK, WIDE_NAME = (np.isin(np.arange(1 << 16), [int.from_bytes(c.encode()[-2:]) for c in map(chr, some) if test(c)])
                         for some, test in ((range(128, 1 << 16), str.isspace), (range(0xC0, 0x250), str.isalpha)))
#: How byte-level vocabularies write bytes: those that are no visible Latin-1 characters come after Latin-1.
SPELLED = np.arange(256, dtype="<u4")
SPELLED[[*range(33), *range(127, 161), 173]] = 256 + np.arange(68)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts`` and are ``sizes`` long, one after the other."""
    places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    places += np.arange(len(places))
    return values[places]


class ColumnEncoder:
    """Encodes a column of texts at a time, by parts that are held under their exact text.

    A part also ends between a letter or digit and a punctuation mark, and after a single line feed, so that a word is
    encoded once whatever is beside it.  ``known`` numbers the parts; ``ids`` has the ids of part n from ``begins[n]`` on.
    """

    def __init__(self, definition: str, limit: int = 700_000):
        self.encoder, self.limit = Encoder(definition), limit
        self.blank, self.merge = self.encoder.blank, self.encoder.tokenizer.model.tokenize
        self.known: dict[str, int] = {}
        self.ids, self.begins, self.sizes = np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        # No mark that goes on with an added token after a letter or digit may start a part.
        inside = {b for t in added for a, b in zip(t, t[1:]) if a.isalnum()}
        marks = set(punctuation) - {"_"} - inside
        self.kinds = bytes(LINE if c == "\n" else BLANK if c.isspace() else NAME if c.isalnum() else MARK if c in marks else OTHER
                           for c in map(chr, range(128))).ljust(256, bytes([WIDE]))
        self.word = None if any(map(str.isalpha, added)) else re.compile(" [A-Za-zÀ-ÖØ-öø-ɏ]+")

    def starts(self, data: np.ndarray, texts: np.ndarray, step: int = 1 << 22) -> np.ndarray:
        """Where the parts of the UTF-8 ``data`` start; ``texts`` are the starts of its texts, and its end."""
        found = []
        for at in range(texts[0], texts[-1], step):
            begin = max(0, at - 2)
            some = data[begin:min(at + step, texts[-1])]
            kinds = np.frombuffer(some.tobytes().translate(self.kinds), np.uint8)
            start = np.zeros(len(some), dtype=np.uint8)
            start[1:] = np.frombuffer((kinds[1:] * np.uint8(6) + kinds[:-1]).tobytes().translate(STARTS.tobytes().ljust(256)), np.uint8)
            start[:at - begin] = 0
            unsure = np.flatnonzero(start == 2)
            kind, before = kinds[unsure], some[unsure - 2].astype(np.int64) << 8 | some[unsure - 1]
            start[unsure] = np.where(kind == NAME, np.isin(kinds[unsure - 2], [OTHER, MARK, NAME]) & (unsure > 1),
                                     np.where(kind == MARK, WIDE_NAME[before], ~WIDE_BLANK[before]))
            low, high = np.searchsorted(texts, [at, at + step])
            start[texts[low:high][texts[low:high] < texts[-1]] - begin] = 1
            found.append(np.flatnonzero(start) + begin)
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)

    def coded(self, parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The parts in another order, their ids, and how many each has."""
        words = list(filter(self.word.fullmatch, parts)) if self.word else []
        others = {k[1:] if k[:1] == " " and k[1:2] not in ("", " ", "\n") else " " + k: k for k in set(parts).difference(words)}
        ids, sizes = [], []
        # The tokenizer would not split a blank and letters, so that these words go to its model as they are.
        for at in range(0, len(words), 20_000):
            spelled = SPELLED[np.frombuffer("".join(words[at:at + 20_000]).encode(), np.uint8)].tobytes().decode("utf-32-le")
            tokens = chain.from_iterable(map(self.merge, map("Ġ".__add__, spelled[1:].split("Ġ"))))
            ids.append(np.fromiter(map(attrgetter("id"), tokens), "<u4"))
            sizes.append(np.diff(np.flatnonzero(self.blank[ids[-1]]), append=len(ids[-1])))
        for key, data in self.encoder.values(set(others)):
            words.append(others[key])
            ids.append(np.frombuffer(data, "<u4"))
            sizes.append([len(ids[-1])])
        return words, np.concatenate(ids), np.concatenate(sizes)

    def numbers(self, parts: list[str]) -> np.ndarray:
        """The numbers of different parts in the table, which takes in those not met before.

        Beyond ``limit`` parts, only those among ``parts`` stay.
        """
        found = np.fromiter(map(self.known.get, parts, repeat(-1)), np.int64, len(parts))
        missing = np.flatnonzero(found < 0)
        if not len(missing):
            return found
        if len(self.known) + len(missing) > self.limit:
            kept = np.flatnonzero(found >= 0)
            begins, self.sizes = self.begins[found[kept]], self.sizes[found[kept]]
            self.ids, self.begins = gather(self.ids, begins, self.sizes), np.cumsum(self.sizes) - self.sizes
            self.known = {parts[i]: n for n, i in enumerate(kept.tolist())}
            found[kept] = np.arange(len(kept))
        new = [parts[i] for i in missing.tolist()]
        words, ids, sizes = self.coded(new)
        self.known.update(zip(words, count(len(self.known))))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        found[missing] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        return found

    def encode_column(self, column: pa.Array, at_once: int = 1 << 22) -> Iterator[bytes]:
        """The ids of every text; a null text is empty.  ``at_once`` parts are looked up together."""
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, buffer = column.buffers()
        texts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        starts = self.starts(np.frombuffer(buffer or b"", np.uint8), texts)
        ends = np.append(starts, texts[-1])
        blocks, sizes = [np.zeros(0, dtype="<u4")], [np.zeros(1, dtype=np.int64)]
        for at in range(0, len(starts), at_once):
            some = ends[at:at + at_once + 1]
            parts = pa.LargeStringArray.from_buffers(len(some) - 1, pa.py_buffer(some), buffer).dictionary_encode()
            numbers = self.numbers(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
            for low in range(0, len(parts), 1 << 18):
                which = numbers[parts.indices[low:low + (1 << 18)].to_numpy()]
                sizes.append(self.sizes[which])
                blocks.append(gather(self.ids, self.begins[which], sizes[-1]))
        ids = np.concatenate(blocks)
        cuts = np.cumsum(np.concatenate(sizes))[np.searchsorted(starts, texts)].tolist()
        return (ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:]))


@kept_by_worker
def worker_encoder(definition: str) -> ColumnEncoder:
    """The encoder to ids that all tasks of a Python worker share, so that each word is encoded once there."""
    return ColumnEncoder(definition)
