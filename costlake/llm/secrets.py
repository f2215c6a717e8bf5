"""Secret scans: every rule in one pass of a combined automaton over the bytes of a text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from costlake.llm.lockstep import Automaton
from costlake.llm.tables import read
from costlake.llm.words import text_slices

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Values of an assignment, access keys and hex strings count from these lengths on.
ASSIGN_LENGTH, ACCESS_LENGTH, HEX_LENGTH = 6, 20, 24
KINDS = ("assign", "access", "hex", "github", "slack", "private_key", "web_token", "inner_assign")
#: One expression for each kind but the last, and whether letters match in either case. Hex strings match from their
#: least length on; the others at their first telling characters, from which EXACT follows them to the end.
RULES = [
    (ASSIGN[:-2] + ")", True),
    ("AKIA[A-Z0-9]", False),
    ("[0-9a-f]{%d}" % HEX_LENGTH, False),
    ("gh[opsu]_[A-Za-z0-9]", False),
    ("xox[abprs]-[A-Za-z0-9-]", False),
    ("-----BEGIN [A-Z]", False),
    ("eyJ[A-Za-z0-9_-]", False),
]
#: A line break, also as it is written inside quotes, and what follows the first line of a private key: all up to
#: its last line, or where that is missing, header lines and lines of base64.
BREAK = r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*"
KEY_BODY = (r"(?:(?:(?!-----BEGIN ).)*?-----END [A-Z ]{0,20}PRIVATE KEY-----"
            rf"|(?:{BREAK}[A-Za-z-]+:[^\r\n\\]*)*(?:{BREAK}(?={BREAK}))?"
            rf"(?:[ \t]*[A-Za-z0-9+/=]{{40,}}+|{BREAK}[A-Za-z0-9+/=]++(?={BREAK}|[ \t\"']*\Z))*)")
#: Expressions that settle the exact spans of the kinds whose start the automaton does not tell.
EXACT = {
    "assign": re.compile(ASSIGN, re.I | re.A),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "github": re.compile("gh[opsu]_[A-Za-z0-9]{36,}"),
    "slack": re.compile("xox[abprs]-[A-Za-z0-9-]{10,}"),
    "private_key": re.compile("-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + KEY_BODY, re.S),
    "web_token": re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
}
#: Lengths of what has to be long enough: the value of an assignment, the whole access key.
LEAST = {"assign": (2, ASSIGN_LENGTH), "access": (0, ACCESS_LENGTH)}

#: What a match of an assignment's rule looks like read backwards, which gives its start.
BACKWARDS = re.compile(r"""[A-Za-z0-9+/_.=-]["']?\x20*[:=]\x20*["']?(?:drowssap|dwssap|terces|nekot|yek_?ipa)""", re.I | re.A)
#: Lengths of the matches of the other rules, of which each has only one.
TELLING = {"access": 5, "github": 5, "slack": 6, "private_key": 12, "web_token": 4}

#: An assignment with a long enough value, and the characters of values.
LONG_ASSIGN = re.compile(f"{ASSIGN[:-2]}{{{ASSIGN_LENGTH}}})", re.I | re.A)
VALUE = re.compile("[A-Za-z0-9+/_.=-]+")

_compiled: list[Automaton] = []


def automaton() -> Automaton:
    """The combined automaton, compiled once in each process."""
    if not _compiled:
        _compiled.append(Automaton(RULES))
    return _compiled[0]


def inner_assignments(text: str, starts: list[int], outer: set[int]) -> list[tuple[int, int, str]]:
    """Assignments that begin inside an earlier one, as in ``secret: password: ...``, where the second name is the
    first one's value. ``starts`` has all assignments, ``outer`` those that begin inside no other."""
    found, end = [], 0
    for start in starts:
        m = LONG_ASSIGN.match(text, start)
        if m is None:
            continue
        if m.start(2) >= end:  # else the value is the rest of the one before
            end = VALUE.match(text, m.start(2)).end()
        if start not in outer:
            found.append((start, end, "inner_assign"))
    return found


def text_spans(text: bytes, places: np.ndarray, bits: np.ndarray) -> list[tuple[int, int, str]]:
    """Secrets of one text from the last bytes of the automaton's matches in it: start, end (exclusive) and kind in code
    points, ordered by start, then kind. Each match is followed from its start; the rest of the text isn't searched."""
    if not len(places):
        return []
    found = []
    decoded = text.decode("utf-8")
    if len(decoded) < len(text):
        places = (np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1)[places]
    mirrored = decoded[::-1] if (bits & 1).any() else ""
    for k, kind in enumerate(KINDS):
        lasts = places[(bits >> k) & 1 == 1]
        if not len(lasts):
            continue
        if kind == "hex":  # it matches at every place of a run from the least length on
            breaks = np.flatnonzero(np.diff(lasts) > 1)
            firsts = lasts[np.append(0, breaks + 1)] - HEX_LENGTH + 1
            found += [(a, b, kind) for a, b in zip(firsts.tolist(), (lasts[np.append(breaks, -1)] + 1).tolist())]
            continue
        if kind == "assign":
            starts = [len(decoded) - BACKWARDS.match(mirrored, len(decoded) - 1 - last).end() for last in lasts.tolist()]
        else:
            starts = (lasts - TELLING[kind] + 1).tolist()
        group, least = LEAST.get(kind, (0, 0))
        outer, end = set(), 0
        for start in starts:
            m = EXACT[kind].match(decoded, start) if start >= end else None
            if m is not None:
                outer.add(start)
                end = m.end()
                if len(m[group]) >= least:
                    found.append((start, end, kind))
        if kind == "assign":
            found += inner_assignments(decoded, starts, outer)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def column_spans(column: pa.Array) -> Iterator[list[tuple[int, int, str]]]:
    """Secrets of every text of an Arrow column."""
    machine = automaton()
    for _, data, bounds in text_slices(column, 1 << 22):
        # A line break between texts: no rule matches across it.
        rows = len(bounds) - 1
        apart = np.full(len(data) + rows, 10, np.uint8)
        apart[np.arange(len(data)) + np.repeat(np.arange(rows), np.diff(bounds))] = data
        begins = bounds + np.arange(rows + 1)
        places, bits = machine.hits(apart)
        cuts = np.searchsorted(places, begins)
        for i in range(rows):
            a, b = cuts[i], cuts[i + 1]
            yield text_spans(data[bounds[i]:bounds[i + 1]].tobytes(), places[a:b] - begins[i], bits[a:b]) if b > a else []


def _listed(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    for batch in batches:
        counts, digests, spans = [[], [], []], [], []
        for found in column_spans(batch["text"]):
            base = [s for s in found if s[2] in KINDS[:3]]
            for k in range(3):
                counts[k].append(sum(s[2] == KINDS[k] for s in base))
            digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
            spans.append(_listed(found))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in counts),
                                          pa.array(digests, pa.string()), pa.array(spans, pa.string())], names)


def scanned(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text): doc_id; n_assign, n_access and n_hex, their numbers
    by kind; base_sha256, a digest of the spans of these three kinds; and spans, all of them as kind:start:end in
    code points. A null or empty text has none. Repeated rows and a null doc_id are kept as they are; other
    columns are not read."""
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def _masked(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in its text replaced by its kind in angle brackets; all columns stay, and
    a null or clean text is unchanged."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_masked(text.as_py() if spans else None, spans) if spans else text.as_py()
                     for text, spans in zip(batch["text"], column_spans(batch["text"]))]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch["text"].type))
    return docs.mapInArrow(mask, docs.schema)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return scanned(read(spark, folder, "documents"))
