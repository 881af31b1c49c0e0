"""Secrets in texts: assigned values, access keys, long hex strings and high-entropy spans.

Patterns find the known shapes. Other candidate strings are read with a sliding
window whose Shannon entropy is kept up to date from the counts of the character
that leaves and the one that enters. Each character class has its own threshold. A
value that is joined to a name, and every part between signs, is also judged by its
own class, and found up to its ends;
spans on the allow-list (identifiers, counting sequences, placeholders) are
suppressed, but a span that a pattern found always stays.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings long enough for the entropy window.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}")
#: What a candidate is made of: values behind names, with their padding, and parts between signs.
PIECES = (re.compile(r"[^=]{24,}=*"), re.compile(r"[A-Za-z0-9]{24,}"))
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 24
#: Character classes, narrowest first, with the bits per character from which a window is suspect.
CLASSES = ((re.compile(r"[0-9]+"), math.inf), (re.compile(r"[0-9a-fA-F]+"), 3.2), (re.compile(r"[A-Za-z]+"), 4.3),
           (re.compile(r"[A-Za-z0-9]+"), 3.9), (re.compile(r"[A-Za-z0-9+/_=-]+"), 4.0))
#: Harmless strings of high entropy: UUIDs, counting sequences, placeholders and words joined by signs.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r".*(0123456789|abcdefghij|ABCDEFGHIJ).*",
           r"(?i:.*(example|placeholder|changeme|xxxx).*)", r"[A-Za-z]{1,16}([/_=+-]+[A-Za-z]{1,16})*[/_=+-]*")
_SHARE = [0.0] + [n / WINDOW * math.log2(n / WINDOW) for n in range(1, WINDOW + 1)]

Span = tuple[str, int, int]


def entropy_spans(candidate: str, threshold: float) -> Iterator[tuple[int, int]]:
    """The stretches of a string covered by windows of at least ``threshold`` bits a character."""
    counts: dict[str, int] = {}
    bits, start, end = 0.0, -1, -1
    for i, new in enumerate(candidate):
        n = counts.get(new, 0)
        counts[new] = n + 1
        bits += _SHARE[n] - _SHARE[n + 1]
        if i + 1 < WINDOW:
            continue
        if bits >= threshold:
            if start < 0 or i + 1 - WINDOW > end:
                if start >= 0:
                    yield start, end
                start = i + 1 - WINDOW
            end = i + 1
        old = candidate[i + 1 - WINDOW]
        n = counts[old]
        counts[old] = n - 1
        bits += _SHARE[n] - _SHARE[n - 1]
        if i % 4096 == 0:  # drop the rounding errors of many updates
            bits = -sum(_SHARE[n] for n in counts.values())
    if start >= 0:
        yield start, end


def suspect_spans(candidate: str, allowed: re.Pattern) -> Iterator[tuple[int, int]]:
    """The stretches of high entropy in a candidate, as a whole and in each of its pieces."""
    if allowed.fullmatch(candidate):
        return
    pieces = {m.span() for pattern in PIECES for m in pattern.finditer(candidate)}
    for at, to in sorted({(0, len(candidate)), *pieces}):
        piece = candidate[at:to]
        threshold = next(bits for kind, bits in CLASSES if kind.fullmatch(piece))
        if threshold == math.inf or allowed.fullmatch(piece):
            continue
        for start, end in entropy_spans(piece, threshold):
            # What is left of a value on either side, if too short for a window of its own, belongs to the span.
            stop = piece.find("=", end, end + WINDOW)
            end = stop if stop >= 0 else len(piece) if len(piece) - end < WINDOW else end
            start = piece.rfind("=", max(0, start - WINDOW), start) + 1 or (0 if start < WINDOW and (at, to) in pieces else start)
            yield at + start, at + end


def find_secrets(text: str, allowed: re.Pattern) -> list[Span]:
    """Spans (kind, start, end) in code points, by start and then kind; of each kind they never overlap."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    candidates = [(m.start(), m.group()) for m in CANDIDATE.finditer(text)]
    for at, s in candidates:  # a long hex string is always part of a candidate
        found += [("hex", at + m.start(), at + m.end()) for m in HEX.finditer(s)]
    known = sorted(found, key=lambda x: x[1])
    for at, s in candidates:
        last = -1
        for start, end in sorted(suspect_spans(s, allowed)):
            if any(a <= at + start and at + end <= b for _, a, b in known):
                continue
            if start <= last:  # pieces of one candidate overlap
                _, start, _ = found.pop()
                start, end = start - at, max(end, last)
            found.append(("entropy", at + start, at + end))
            last = end
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: list[Span], mark: str) -> str:
    """``text`` with each stretch covered by spans replaced by ``mark``."""
    out, end = [], 0
    for _, a, b in spans:
        if a >= end:
            out += [text[end:a], mark]
        end = max(end, b)
    return "".join([*out, text[end:]])


def scan_secrets(docs: DataFrame, *, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per row of ``docs``: doc_id, spans per kind, ``base_sha256`` and ``spans``.

    ``spans`` lists kind:start:end (code points, end exclusive), by start and then
    kind; ``base_sha256`` is the SHA-256 of the same list without entropy spans. A null
    text counts as empty and has no spans. Other columns are not read.
    """
    allow = re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)", re.S)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py() or "", allow) for text in batch.column(1)]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
            base = [hashlib.sha256(_joined([s for s in spans if s[0] != "entropy"]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(base, pa.string()), pa.array(map(_joined, found), pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, n_entropy bigint, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, *, column: str = "text", mark: str = "[secret]",
                   allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in ``column`` replaced by ``mark``; all rows and columns stay, nulls too."""
    allow = re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)", re.S)
    at = docs.columns.index(column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() for x in batch.column(at))
            new = pa.array([x and redact(x, find_secrets(x, allow), mark) for x in texts], pa.string())
            yield batch.set_column(at, batch.schema.field(at).name, new)

    return docs.mapInArrow(clean, docs.schema)
