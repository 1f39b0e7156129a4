"""Secrets in texts: known forms, and strings that a primed compressor finds new.

Besides the known forms, long strings near a word such as "password" or "key"
are measured by zstandard: how many bytes does the string add to its
surroundings when the compressor already knows common identifiers?  Names and
prose add few; random keys add nearly their own entropy and are reported.  A key
wrapped over several lines is one string: the word before it counts for all lines.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: What stands between the lines of a wrapped string, also of one quoted in code.
_WRAP = r"""(?=[\x20\t"'+,]*[\r\n\\])(?:\\[nr]|[\s"'+,\\]){1,40}"""
_NEXT_LINE = re.compile(_WRAP)
#: A last line too short for a candidate: it is padded, or the end mark of a key follows.
_LAST_LINE = re.compile(_WRAP + r"[A-Za-z0-9+/_-]{1,19}(?:={1,2}(?![A-Za-z0-9+/_=-])|(?=" + _WRAP + "-----END))")
_SENSITIVE = re.compile(r"passw|pwd|secret|token|key|auth|bearer|credential|private", re.IGNORECASE | re.ASCII)
#: Names that code and configuration use; the compressor knows them beforehand.
IDENTIFIERS = (
    "access_token refresh_token client_secret client_id api_key private_key public_key authorization "
    "authentication credentials password username connection_string database_url configuration "
    "environment application service_account certificate encryption signature session_token "
    "getElementById addEventListener createElement querySelector toString valueOf hasOwnProperty "
    "ArrayList HashMap StringBuilder InputStream OutputStream Exception RuntimeException "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 https://www.example.com/index.html "
)
_AROUND = 200
_BEFORE = 40


class NoveltyScan:
    """Finds the spans (start, end, kind) of one text after another."""

    def __init__(self, min_bytes_per_char: float = 0.8):
        self.least = min_bytes_per_char
        known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.size = lambda text, z=zstandard.ZstdCompressor(level=3, dict_data=known): len(z.compress(text.encode()))

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """Spans by start, then by kind in the order of ``KINDS``."""
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        # Known spans as stretches without overlap, so each line meets one at most.
        starts, ends = [], []
        for a, _, b in sorted(found):
            if ends and a < ends[-1]:
                ends[-1] = max(ends[-1], b)
            else:
                starts.append(a)
                ends.append(b)
        is_known = lambda a, b: (i := bisect_right(ends, a)) < len(ends) and starts[i] < b
        for lines in self._wrapped(text):
            start, end = lines[0][0], lines[-1][1]
            free = [(a, b) for a, b in lines if not is_known(a, b)]
            if free and (len(free) < len(lines) or _SENSITIVE.search(text, max(0, start - _BEFORE), start)):
                around = text[max(0, start - _AROUND): start], text[end: end + _AROUND]
                found += [(a, 3, b) for a, b in self._novel(text, free, around)]
        return sorted(found)

    @staticmethod
    def _wrapped(text: str) -> list[list[tuple[int, int]]]:
        """Candidates as the spans of their lines; no line is longer than the one before."""
        found: list[list[tuple[int, int]]] = []
        for m in _CANDIDATE.finditer(text):
            start, end = m.span()
            if found:
                a, b = found[-1][-1]
                # A quoted line break leaves its letter at the start of the next line.
                if start - b <= _BEFORE and end - start <= b - a + 1 and _NEXT_LINE.fullmatch(text, b, start):
                    found[-1].append((start, end))
                    continue
            found.append([(start, end)])
        for lines in found:
            last = _LAST_LINE.match(text, lines[-1][1])
            if last:
                lines.append((_NEXT_LINE.match(text, last.start()).end(), last.end()))
        return found

    def _novel(self, text: str, lines: list[tuple[int, int]], around: tuple[str, str]) -> list[tuple[int, int]]:
        """The lines that are new to the compressor, as one span if all of them are."""
        whole = "".join(text[a:b] for a, b in lines)
        if not (re.search("[0-9]", whole) and re.search("[A-Za-z]", whole)):
            return []
        without = self.size("".join(around))
        added = [self.size("".join((around[0], text[a:b], around[1]))) - without for a, b in lines]
        if sum(added) >= self.least * len(whole) and all(2 * n >= self.least * (b - a) for n, (a, b) in zip(added, lines)):
            return [(lines[0][0], lines[-1][1])]
        return [(a, b) for n, (a, b) in zip(added, lines)
                if n >= self.least * (b - a) and re.search("[0-9]", text[a:b]) and re.search("[A-Za-z]", text[a:b])]

    def masked(self, text: str | None, mark: str) -> str | None:
        """``text`` with ``mark`` in place of its spans, overlapping ones as one."""
        parts, at = [], 0
        for start, _, end in self.spans(text):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text


_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def secret_spans(text: Column) -> Column:
    """The secrets of a text as an array of (kind, start, end), counted in
    characters from 0, the end exclusive.  Null and empty texts have none."""

    @F.arrow_udf(_SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = NoveltyScan()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for texts in batches:
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scanner.spans(t.as_py())]
                            for t in texts], kind)

    return scan(text)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(df: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``df`` with every secret in ``text_col`` replaced by ``mark``; where
    spans overlap, one mark stands for all of them.  Null texts stay null."""

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = NoveltyScan()
        for texts in batches:
            yield pa.array([scanner.masked(t.as_py(), mark) for t in texts], pa.string())

    return df.withColumn(text_col, masked(F.col(text_col)))
