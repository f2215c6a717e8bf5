"""Token counts by greedy longest match in linear time, without building the tokens.

The vocabulary is a trie. Where a node has no child for the next byte, its failure link leads to the
node that holds what is left after the longest tokens were split off, and the number of these tokens is
stored with the link. So one pass over a word gives its token count.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from costlake.llm.tables import read
from costlake.llm.words import text_slices, word_spans

#: The space mark with which vocabularies of byte-level tokenizers begin tokens that open a word.
SPACE_MARK = "Ġ"


def byte_characters() -> dict[str, int]:
    """The character with which files of byte-level tokenizers write each byte: its own where that is
    printable, else the next one from number 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def byte_vocabulary(path: str) -> tuple[list[bytes], list[bytes]]:
    """Tokens that open a word, and tokens that continue one, of a byte-level tokenizer file. The bare space mark
    is an empty opening token."""
    byte = byte_characters()
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    opening, rest = [], []
    for token in tokens:
        if all(c in byte for c in token):
            text = bytes(byte[c] for c in token.removeprefix(SPACE_MARK))
            if token and b" " not in text:
                (opening if token.startswith(SPACE_MARK) else rest).append(text)
    return opening, rest


class PieceCounter:
    """Counts the tokens of words by longest match: the first from ``opening``, the others from ``rest``.

    An empty opening token fits every word, and the whole word is then split into tokens from ``rest``.
    A word that cannot be split into tokens of the vocabulary counts as one unknown token.
    """

    def __init__(self, opening: list[bytes], rest: list[bytes]):
        moves: dict[int, int] = {}
        ends: dict[int, bool] = {}
        count = 2  # node 0 begins a word, node 1 continues it
        for root, tokens in ((0, opening), (1, rest)):
            for token in tokens:
                at = root
                for b in token:
                    after = moves.get(at << 8 | b)
                    if after is None:
                        after = moves[at << 8 | b] = count
                        count += 1
                    at = after
                ends[at] = True
        fail, popped = [-1] * count, [0] * count
        if 0 in ends:
            fail[0], popped[0] = 1, 1
        children: list[list[tuple[int, int]]] = [[] for _ in range(count)]
        for edge, after in moves.items():
            children[edge >> 8].append((edge & 255, after))
        todo = deque([0, 1])
        while todo:
            at = todo.popleft()
            for b, after in children[at]:
                todo.append(after)
                if after in ends:
                    fail[after], popped[after] = 1, 1
                    continue
                back, taken = fail[at], popped[at]
                while back >= 0 and (back << 8 | b) not in moves:
                    back, taken = fail[back], taken + popped[back]
                if back >= 0:
                    fail[after], popped[after] = moves[back << 8 | b], taken
        edges = np.array(sorted(moves), np.int64)
        self.edges = edges
        self.targets = np.array([moves[e] for e in edges.tolist()], np.int32)
        self.fail, self.popped = np.array(fail, np.int32), np.array(popped, np.int32)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word of ``data``. All words advance together, a byte at a time."""
        order = np.argsort(starts - ends, kind="stable")  # longest first
        begin, length = starts[order], (ends - starts)[order]
        at, total = np.zeros(len(order), np.int32), np.zeros(len(order), np.int64)
        for t in range(int(length[0]) if len(length) else 0):
            live = int(np.searchsorted(-length, -t))
            while live and length[live - 1] <= t:
                live -= 1
            open_ = np.flatnonzero(at[:live] >= 0)
            b = data[begin[open_] + t].astype(np.int64)
            while len(open_):
                key = at[open_].astype(np.int64) << 8 | b
                place = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
                hit = self.edges[place] == key
                at[open_[hit]] = self.targets[place[hit]]
                open_, b = open_[~hit], b[~hit]
                total[open_] += self.popped[at[open_]]
                at[open_] = self.fail[at[open_]]
                stay = at[open_] >= 0
                open_, b = open_[stay], b[stay]
        # What is left in the trie at the end of the word splits in the same way.
        open_ = np.flatnonzero(at > 1)
        while len(open_):
            total[open_] += self.popped[at[open_]]
            at[open_] = self.fail[at[open_]]
            open_ = open_[at[open_] > 1]
        total[at < 0] = 1
        out = np.empty(len(order), np.int64)
        out[order] = total
        return out


def column_counts(column: pa.Array, counter: PieceCounter) -> Iterator[tuple[int, int]]:
    """Words and tokens of every text of an Arrow column. Each different word is counted once per slice."""
    for _, data, bounds in text_slices(column, 1 << 22):
        starts, ends, first = word_spans(data, bounds)
        if not len(starts):
            yield from ((0, 0) for _ in bounds[1:])
            continue
        # The words as one Arrow array: offsets into their bytes without the white space.
        lengths = ends - starts
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        kept = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(kept)])
        coded = pc.dictionary_encode(words)
        unique = coded.dictionary
        places = np.frombuffer(unique.buffers()[1], np.int64)[:len(unique) + 1]
        counts = counter.count(np.frombuffer(unique.buffers()[2], np.uint8), places[:-1], places[1:])
        sums = np.concatenate(([0], np.cumsum(counts[coded.indices.to_numpy()])))
        yield from zip(np.diff(first).tolist(), (sums[first[1:]] - sums[first[:-1]]).tolist())


def counted(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` without its text and with n_words and n_tokens, its whole text's words and tokens.

    ``vocabulary`` is a byte-level tokenizer file that this session's driver can read; its tokens are matched
    greedily. A null or empty text has 0 of both. Columns named n_words or n_tokens are replaced; repeated rows and null
    columns are kept as they are.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(*byte_vocabulary(vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(column_counts(batch["text"], counter.value))
            keep = [k for k, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))],
                [*(batch.schema.names[k] for k in keep), "n_words", "n_tokens"])

    docs = docs.drop("n_words", "n_tokens")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(count, ", ".join([*fields, "n_words long", "n_tokens long"]))


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document; the vocabulary defaults to one in the folder TOKENIZER_DIR."""
    return counted(read(spark, folder, "documents").select("doc_id", "text"), vocabulary or default_vocabulary())


def default_vocabulary() -> str:
    """The byte-level tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
