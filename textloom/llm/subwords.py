"""Token ids of whole texts from a ``tokenizer.json``, a block of texts at a time.

Texts are cut where the tokenizer surely starts a new part, so most cuts leave
single words.  Each different word of a block is looked up by its hash among
those met before, only new ones are encoded, and numpy puts the ids of all
words in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash

from textloom.llm.words import mix

#: What each byte is: 0 no ASCII character of the kinds below, 1 white space, 2 letter, 3 digit, 4 symbol,
#: 5 a symbol next to which words go on (apostrophes start contractions, ``<|>`` enclose special tokens).
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 1
_KIND[65:91] = _KIND[97:123] = 2
_KIND[48:58] = 3
_KIND[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = 4
_KIND[[ord(c) for c in "'<|>"]] = 5
#: First bytes of two-byte characters, none of which is white space.
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[0xC3:0xE0] = True
#: The first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where parts start: at ``edges``, before white space that follows
    anything else, after a single line break or tab, and between letters, digits and
    symbols."""
    kind = _KIND[data]
    before, after = kind[:-1], kind[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (before > 1) & (after > 0) & (before != after) & ((after == 1) | (before < 5) & (after < 5))
    breaks = np.flatnonzero((before == 1) & (after != 1) & (data[:-1] != 32)) + 1
    breaks = breaks[(breaks >= 2) & (kind[breaks - 2] > 1)]  # of several, the last is a part of its own
    cut[breaks] = (kind[breaks] > 1) & (kind[breaks] < 5) | (data[breaks] == 0xC3)
    # After a character of two bytes: before white space, and where it is a Latin letter, before digits and symbols.
    wide = np.flatnonzero((before == 0) & (after > 0) & (after != 2) & (after != 5)) + 1
    wide = wide[wide >= 2]
    lead, last = data[wide - 2], data[wide - 1]
    cut[wide] = (last >= 0x80) & np.where(kind[wide] == 1, _TWO_BYTES[lead], (lead == 0xC3) & (last != 0x97) & (last != 0xB7))
    cut[edges] = True
    return np.flatnonzero(cut[:-1])


def _hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    out = mix(eight[starts] & _FIRST_BYTES[np.minimum(sizes, 8)] ^ sizes.astype(np.uint64) << np.uint64(56))
    more, done = np.flatnonzero(sizes > 8), 8
    while len(more) and done < 64:
        rest = eight[starts[more] + done] & _FIRST_BYTES[np.minimum(sizes[more] - done, 8)]
        out[more] = mix(out[more] * np.uint64(0x9E3779B97F4A7C15) + rest)
        done += 8
        more = more[sizes[more] > done]
    for i in more:
        out[i] = xxhash.xxh64_intdigest(data[starts[i]: starts[i] + sizes[i]])
    return out


class SubwordTokenizer:
    """Ids of texts by a tokenizer that splits at white space and between
    letters, digits and symbols, as byte-level vocabularies do.

    Equal to ``Tokenizer.encode(text, add_special_tokens=False)``, special
    tokens written out in a text included.  It remembers up to ``remember``
    words, by 64-bit hashes.
    """

    def __init__(self, tokenizer_json: str, remember: int = 1 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.bare, self.remember = Tokenizer(self.tokenizer.model), remember
        # Letters whose form inside the vocabulary does not depend on their neighbours.
        self.forms = {ord(c): "".join(p for p, _ in self._parts(c)) for c in map(chr, [32, *range(65, 0x180)])
                      if c == " " or c.isalpha() and len(self._parts(c)) == 1}
        self.word = regex.compile(" ?[" + "".join(chr(c) for c in self.forms if c != 32) + "]+")
        self._forget()

    def _parts(self, text: str) -> list:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)  # where the ids of each word start in the pool
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)
        self.number: dict[int, int] = {}  # by hash
        self.quick = np.zeros(1 << 22, np.int32)  # by the first bits of a hash, the last word with them

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each word has."""
        texts = [word.decode() for word in words]
        plain = [bool(self.word.fullmatch(text)) for text in texts]
        count = np.zeros(len(texts), np.int64)
        ids = []
        for low in range(0, len(texts), 4096):
            part, alike = texts[low: low + 4096], plain[low: low + 4096]
            others = iter(self.tokenizer.encode_batch_fast([t for t, p in zip(part, alike) if not p], add_special_tokens=False))
            got = self.bare.encode([t.translate(self.forms) if p else "" for t, p in zip(part, alike)],
                                   is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(got.word_ids, np.int64), minlength=len(part))
            stops, known = np.cumsum(sizes), np.array(got.ids, np.uint32)
            done = 0
            for i in np.flatnonzero(~np.array(alike)):
                other = next(others).ids
                ids += [known[done: stops[i]], np.array(other, np.uint32)]
                done, sizes[i] = stops[i], len(other)
            ids.append(known[done:])
            count[low: low + 4096] = sizes
        return np.concatenate(ids), count

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, count = self._encode(words)
        start = len(self.hashes)
        self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.pool = np.concatenate([self.pool, ids])
        self.hashes = np.concatenate([self.hashes, hashes])
        numbers = np.arange(start, len(self.hashes))
        self.number.update(zip(hashes.tolist(), numbers.tolist()))
        self.quick[hashes >> np.uint64(42)] = numbers

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and the positions of those not known."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        numbers = self.quick[hashes >> np.uint64(42)].astype(np.int64)
        rest = np.flatnonzero(self.hashes[numbers] != hashes)
        numbers[rest] = [self.number.get(h, -1) for h in hashes[rest].tolist()]
        return numbers, rest[numbers[rest] < 0]

    def ids(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the UTF-8 texts ``data[edges[i]:edges[i + 1]]``, one after the
        other, and how many each text has."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(edges) - 1, np.int64)
        starts = _starts(data, edges)
        sizes = np.diff(starts, append=len(data))
        hashes = _hashes(data, starts, sizes)
        if len(self.hashes) > self.remember or len(self.pool) > 16 * self.remember:
            self._forget()
        numbers, new = self._find(hashes)
        if len(new):
            words, example = np.unique(hashes[new], return_index=True)
            at, text = new[example], data.tobytes()
            self._learn(words, [text[a: a + n] for a, n in zip(starts[at].tolist(), sizes[at].tolist())])
            numbers[new] = self._find(hashes[new])[0]
        count = self.count[numbers]
        stops = np.cumsum(count)
        out = self.pool[np.repeat(self.first[numbers] - stops + count, count) + np.arange(stops[-1])]
        return out, np.diff(np.concatenate([[0], stops])[np.searchsorted(starts, edges)])


_READY: dict[str, SubwordTokenizer] = {}


def tokenizer_of(tokenizer_json: str, job: str) -> SubwordTokenizer:
    """The tokenizer of a job, kept with its words from task to task; another
    job's starts anew."""
    if job not in _READY:
        _READY.clear()
        _READY[job] = SubwordTokenizer(tokenizer_json)
    return _READY[job]


def token_ids(tokenizer: SubwordTokenizer, texts: pa.Array, block: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of consecutive texts, about ``block`` bytes at a time: the first
    text's position, all ids, and how many each text has.

    A null text has no ids.  A text longer than a block is encoded in parts
    that end before a space, and comes alone.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block, "right")) - 1)
        low, high = int(offsets[first]), int(offsets[last])
        if high - low <= block:
            yield first, *tokenizer.ids(data[low:high], offsets[first: last + 1] - low)
        else:
            parts = []
            while low < high:
                end = _safe_end(data, low + block, high)
                parts.append(tokenizer.ids(data[low:end], np.array([0, end - low]))[0])
                low = end
            ids = np.concatenate(parts)
            yield first, ids, np.array([len(ids)])
        first = last


def _safe_end(data: np.ndarray, start: int, high: int, step: int = 1 << 16) -> int:
    """The first place from ``start`` on where white space follows another ASCII character."""
    while start < high:
        kind = _KIND[data[start - 1: min(start + step, high)]]
        found = np.flatnonzero((kind[1:] == 1) & (kind[:-1] > 1))
        if len(found):
            return start + int(found[0])
        start += step
    return high
