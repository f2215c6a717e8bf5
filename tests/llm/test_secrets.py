"""Spans that the automaton starts, against plain expressions over whole texts. All secrets are made up for the test."""

from __future__ import annotations

import re
import time

import numpy as np
import pyarrow as pa

from costlake.llm.secrets import column_spans

PIECES = ["password", "PassWd", "secret", "token", "api_key", "apikey", "=", ":", " ", "  ", '"', "'", "hunter2000", "ab", "=", "-", "\n",
          "é", "😀", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "ghp_", "x" * 36, "xoxb-", "eyJ", "abcdefgh01", ".",
          "eyJhbGciOiJub.eyJzdWIiOiIx.c2lnbmF0dXJl"]
PLAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
    "github": (re.compile("gh[opsu]_[A-Za-z0-9]{36,}"), 0, 0),
    "slack": (re.compile("xox[abprs]-[A-Za-z0-9-]{10,}"), 0, 0),
    "web_token": (re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 0),
}


def test_spans_of_random_texts():
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(PIECES, draw.integers(1, 40))) for _ in range(3000)]
    seen = set()
    for text, spans in zip(texts, column_spans(pa.array(texts))):
        for kind, (plain, group, least) in PLAIN.items():
            expected = [m.span() for m in plain.finditer(text) if len(m[group]) >= least]
            assert [(a, b) for a, b, k in spans if k == kind] == expected, (kind, text)
            seen |= {kind} if expected else set()
    assert seen == set(PLAIN)


def test_a_long_list_of_checksums_takes_time_in_proportion():
    text = "é" + "0123456789abcdef0123456789abcdef  file\n" * 100_000
    begun = time.monotonic()
    spans = next(column_spans(pa.array([text])))
    assert len(spans) == 100_000 and spans[1] == (40, 72, "hex")
    assert time.monotonic() - begun < 30
