"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded, gated attention weighs the passages, and the
weighted sum is scored. Only documents have labels; the weights are learned from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from costlake.llm.tables import read
from costlake.llm.words import WHITE, mix, text_slices, word_hashes, word_spans

#: Words of a passage; a document has PASSAGES at most, which are longer in a longer text.
PASSAGE_WORDS, PASSAGES = 64, 32
#: Labelled documents the model is fitted on at most, chosen by a hash of their id.
FIT_DOCUMENTS = 6000
PAIRS = 64
HIDDEN, GATE = 24, 12
#: Classes of bytes: letters by case, digits, space, line ends, sentence marks, other marks one by one, others.
CLASSES = np.full(256, 0, np.int64)
CLASSES[ord("a"):ord("z") + 1], CLASSES[ord("A"):ord("Z") + 1], CLASSES[ord("0"):ord("9") + 1] = 1, 2, 3
CLASSES[32], CLASSES[[10, 13]], CLASSES[[ord("."), ord(",")]], CLASSES[128:] = 4, 5, 6, 7
for _k, _c in enumerate("!?;:'\"()[]{}<>/\\|@#$%&*+-=_~^`"):
    CLASSES[ord(_c)] = 8 + _k
N_CLASSES = int(CLASSES.max()) + 1
FEATURES = N_CLASSES + PAIRS + 5
PAIR_BIN = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(PAIRS)).astype(np.int64)


def passage_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: the features of their passages, and where each text's passages start."""
    for _, data, bounds in text_slices(column, 1 << 20):
        starts, ends, first = word_spans(data, bounds)
        words = np.diff(first)
        size = np.maximum(PASSAGE_WORDS, -(-words // PASSAGES))
        count = np.maximum(1, -(-words // size))
        begin = np.concatenate(([0], np.cumsum(count)))
        n = int(begin[-1])
        doc = np.repeat(np.arange(len(words)), words)
        own = begin[doc] + (np.arange(len(starts)) - first[doc]) // size[doc]
        # Bytes go to the passage of the word they follow or belong to.
        place = np.repeat(begin[:-1], np.diff(bounds))
        if len(starts):
            at = np.searchsorted(starts, np.arange(len(data)), "right") - 1
            place = np.maximum(place, np.where(at >= 0, own[at], 0))
        out = np.zeros((n, FEATURES), np.float32)
        length = np.maximum(1, np.bincount(place, minlength=n))[:, None]
        out[:, :N_CLASSES] = np.bincount(place * N_CLASSES + CLASSES[data], minlength=n * N_CLASSES).reshape(n, -1) / length
        pairs = PAIR_BIN[data[:-1].astype(np.int64) << 8 | data[1:]]
        out[:, N_CLASSES:-5] = np.bincount(place[:-1] * PAIRS + pairs, minlength=n * PAIRS).reshape(n, -1) / length
        hashes = word_hashes(data, starts, ends)
        total = np.maximum(1, np.bincount(own, minlength=n))
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1])
        different = np.unique(hashes ^ mix(own.astype(np.uint64)), return_index=True)[1]
        out[:, -5] = np.bincount(own[again], minlength=n) / total
        out[:, -4] = np.bincount(own[different], minlength=n) / total
        out[:, -3] = np.bincount(own, weights=ends - starts, minlength=n) / total / 8
        out[:, -2] = np.log1p(np.bincount(own, minlength=n)) / 8
        out[:, -1] = np.bincount(np.repeat(np.arange(len(words)), count), minlength=len(words)).repeat(count) / PASSAGES
        yield out, begin


class PassageAttention:
    """Encoder, gated attention and scorer, fitted by gradient descent (Adam) on labelled documents."""

    def __init__(self, seed: int = 11):
        draw = np.random.default_rng(seed)
        shape = {"encode": (FEATURES, HIDDEN), "shift": (HIDDEN,), "look": (HIDDEN, GATE), "gate": (HIDDEN, GATE),
                 "weigh": (GATE,), "score": (HIDDEN,), "level": (1,)}
        self.p = {k: draw.normal(0, 0.5 / np.sqrt(s[0]), s) if len(s) > 1 or k in ("weigh", "score") else np.zeros(s)
                  for k, s in shape.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, begin: np.ndarray) -> tuple:
        p = self.p
        h = np.tanh(x @ p["encode"] + p["shift"])
        look, gate = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        raw = (look * gate) @ p["weigh"]
        counts = np.diff(begin)
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, begin[:-1]), counts))
        weight /= np.repeat(np.add.reduceat(weight, begin[:-1]), counts)
        bag = np.add.reduceat(weight[:, None] * h, begin[:-1])
        return h, look, gate, weight, bag, 1 / (1 + np.exp(-np.clip(bag @ p["score"] + p["level"], -30, 30)))

    def scores(self, features: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each document."""
        return self._forward((features - self.mean) / self.scale, begin)[-1]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, rounds: int = 12, batch: int = 64, rate: float = 0.005) -> None:
        flat = np.concatenate(bags)
        self.mean, self.scale = flat.mean(0), flat.std(0) + 1e-3
        bags = [(b - self.mean) / self.scale for b in bags]
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        draw, step, p = np.random.default_rng(5), 0, self.p
        for _ in range(rounds):
            order = draw.permutation(len(bags))
            for at in range(0, len(order), batch):
                own = order[at:at + batch]
                x = np.concatenate([bags[i] for i in own])
                begin = np.concatenate(([0], np.cumsum([len(bags[i]) for i in own])))
                counts = np.diff(begin)
                h, look, gate, weight, bag, score = self._forward(x, begin)
                error = (score - labels[own]) / len(own)
                back = np.repeat(error[:, None] * p["score"], counts, 0)
                pull = (h * back).sum(1)
                pull = weight * (pull - np.repeat(np.add.reduceat(weight * pull, begin[:-1]), counts))
                both = pull[:, None] * p["weigh"]
                d_look, d_gate = both * gate * (1 - look ** 2), both * look * gate * (1 - gate)
                d_h = (weight[:, None] * back + d_look @ p["look"].T + d_gate @ p["gate"].T) * (1 - h ** 2)
                slope = {"encode": x.T @ d_h, "shift": d_h.sum(0), "look": h.T @ d_look, "gate": h.T @ d_gate,
                         "weigh": (look * gate).T @ pull, "score": bag.T @ error, "level": error.sum(keepdims=True)}
                step += 1
                for k, g in slope.items():
                    g = g + 1e-4 * p[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    p[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from fitting: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def fitted(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> PassageAttention:
    """A model fitted on at most ``most`` labelled documents, none of them held out.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 not). Null labels and documents with
    both labels are left out. Without any document of either label the model is untrained and
    scores near one half.
    """
    chosen = (labels.filter("quality IS NOT NULL").filter(~held_out("doc_id")).groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("_other"))
              .filter("quality = _other").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x[a:b].astype("<f4").tobytes() for x, begin in passage_features(batch["text"])
                    for a, b in zip(begin[:-1], begin[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"].cast(pa.int32()), pa.array(rows, pa.binary())],
                                             ["doc_id", "quality", "passages"])

    # The chosen labels are a bounded table, so each task gets a copy.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(encode, "doc_id long, quality int, passages binary").collect())
    rows.sort(key=lambda r: (r[0], r[2]))
    model = PassageAttention()
    if len({r[1] for r in rows}) > 1:
        model.fit([np.frombuffer(r[2], "<f4").reshape(-1, FEATURES).astype(np.float64) for r in rows],
                  np.array([r[1] for r in rows], float))
    return model


def scored(docs: DataFrame, model: PassageAttention) -> DataFrame:
    """``docs`` with score, from 0 to 1, higher for better documents. A null text scores as an empty one;
    a column named score is replaced, all others and repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(x, begin) for x, begin in passage_features(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found or [np.zeros(0)]), pa.float64())],
                                             [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with whether its label was held out from fitting."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fitted(docs, read(spark, folder, "labels"))
    return scored(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                      F.expr("if(score >= 0.3, 1, 0)").alias("predicted"))
