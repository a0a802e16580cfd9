"""Secrets in text: known formats by pattern, and a character network for the rest.

Three patterns find assignments to names such as ``password``, access keys and
long hexadecimal strings.  Every other long run of key characters is a
candidate.  A convolutional network reads the candidate's characters and those
around it, and says how likely it is a secret.

The network is trained on findings: what the patterns found in all documents
against the other candidates of a sample of them.  As many texts have hardly any,
ordinary words and numbers joined to runs of that length stand beside them.  Half
of the patterns' findings are shown without the text around them, so it learns how
keys look and not only the names before them.  On findings kept back its outputs are calibrated, and the
threshold must still find ``RECALL`` of them.  Of the thresholds that do so with
the fewest false alarms it takes the middle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .labelled import draw, fit_logistic, hashed_sample
from .storage import schema_with

SAMPLE_DOCUMENTS = 20_000
OTHERS = 20  # candidates, and as many words, of one sampled document that stand against the findings
JOINED = 5  # words in a run
EXAMPLES = 100_000  # of each kind at most
FEWEST = 5  # findings, of which one is kept back
RECALL = 0.98
BEFORE, WINDOW = 16, 64
WIDTH, FILTERS = 5, 24

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"\w+")

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of what the patterns find, in that order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def other_candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long runs of key characters that no known span touches."""
    return [m.span() for m in CANDIDATE.finditer(text)
            if not any(start < m.end() and m.start() < end for start, _, end in known)]


def joined_words(text: str, known: list[tuple[int, int, int]]) -> list[str]:
    """Runs as long as a candidate, joined from words and numbers all over the text that no known span touches."""
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[low:high] for low, high in spans[::len(spans) // OTHERS + 1]
             if not any(start < high and low < end for start, _, end in known)]
    runs = ["".join(words[i:i + JOINED]) for i in range(0, len(words), JOINED)]
    return [run for run in runs if len(run) >= 20]


def window(text: str, start: int, end: int) -> bytes:
    """Character codes around a candidate: its own below 128, those of its context above."""
    low = start - BEFORE
    codes = bytearray(WINDOW)
    for i, character in enumerate(text[max(0, low):low + WINDOW], max(0, -low)):
        codes[i] = min(ord(character), 127) + 128 * (not start <= low + i < end)
    return bytes(codes)


def examples(text: str, with_others: bool) -> set[tuple[bytes, int]]:
    """Windows to learn from: 1 marks what the patterns find, 0 other candidates and joined words, if wanted."""
    known = known_spans(text)
    rows = set()
    for start, _, end in known:
        codes = window(text, start, end)
        bare = bytes(c if c < 128 else 0 for c in codes)
        rows.add((bare if sum(codes) % 2 else codes, 1))
    if with_others:
        rows |= {(window(text, *span), 0) for span in other_candidates(text, known)[:OTHERS]}
        rows |= {(window(run, 0, len(run)), 0) for run in joined_words(text, known)}
    return rows


@dataclass
class SecretModel:
    """One convolution over characters, the maximum of each filter, and a calibrated logistic output."""

    filters: np.ndarray
    output: np.ndarray
    calibration: np.ndarray
    threshold: float

    def pool(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter and where it stands."""
        steps = WINDOW - WIDTH + 1
        answers = sum(self.filters[i][codes[:, i:i + steps]] for i in range(WIDTH))
        place = answers.argmax(1)
        return np.maximum(np.take_along_axis(answers, place[:, None], 1)[:, 0], 0), place

    def chance(self, codes: np.ndarray) -> np.ndarray:
        raw = self.pool(codes)[0] @ self.output[:-1] + self.output[-1]
        return 1 / (1 + np.exp(-np.clip(self.calibration[0] * raw + self.calibration[1], -30, 30)))


def train(codes: np.ndarray, target: np.ndarray, steps: int = 400, batch: int = 128, seed: int = 0) -> SecretModel:
    """Fit the network with Adam on four fifths of the findings; calibrate and set the threshold on the rest."""
    random = np.random.default_rng(seed)
    model = SecretModel(random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                        random.normal(0, 0.1, FILTERS + 1).astype(np.float32), np.array([1.0, 0.0]), 0.5)
    mixed = [random.permutation(np.flatnonzero(target == label)) for label in (0, 1)]
    kept, sides = np.concatenate([x[:len(x) // 5] for x in mixed]), [x[len(x) // 5:] for x in mixed]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (model.filters, model.output)]
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(side, batch // 2) for side in sides])
        pooled, place = model.pool(codes[rows])
        guess = 1 / (1 + np.exp(-np.clip(pooled @ model.output[:-1] + model.output[-1], -30, 30)))
        error = ((guess - target[rows]) / batch).astype(np.float32)
        back = error[:, None] * model.output[:-1] * (pooled > 0)
        slopes = [np.zeros_like(model.filters), np.append(error @ pooled, error.sum())]
        for i in range(WIDTH):
            np.add.at(slopes[0][i], (np.take_along_axis(codes[rows], place + i, 1), np.arange(FILTERS)), back)
        for value, slope, (first, second) in zip((model.filters, model.output), slopes, moments, strict=True):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            value -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    raw = model.pool(codes[kept])[0] @ model.output[:-1] + model.output[-1]
    # Other runs far outnumber findings; both kinds weigh the same.
    weight = len(kept) / 2 / np.bincount(target[kept], minlength=2)[target[kept]]
    model.calibration = fit_logistic(raw[:, None], target[kept], weight, 0.1)
    chances = model.chance(codes[kept])
    secret, other = np.sort(chances[target[kept] == 1]), chances[target[kept] == 0]
    most, least = secret[int((1 - RECALL) * len(secret))], other.max(initial=0.5)
    if least < most:  # every threshold between finds as many and is as precise
        odds = np.log([least / (1 - least), most / max(1 - most, 1e-12)]).mean()
        most = 1 / (1 + np.exp(-odds))
    model.threshold = float(most)
    return model


def learn_secrets(docs: DataFrame, text: str = "text", documents: int = SAMPLE_DOCUMENTS,
                  seed: int = 0) -> SecretModel | None:
    """Train on the findings of all documents and the other text of about ``documents`` of them.

    None if the patterns find fewer than ``FEWEST`` different secrets, or if there is no other text.
    """
    share = documents / max(1, docs.count())
    plain = docs.select(F.col(text).cast("string").alias("text"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for content, sampled in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows |= examples(content or "", sampled)
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.binary()),
                                   pa.array([r[1] for r in rows], pa.int32())], ["codes", "label"])

    rows = materialize(plain.select("text", (draw("text", seed=seed) < share).alias("sampled"))
                       .mapInArrow(found, "codes binary, label int").distinct())
    totals = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}  # two rows
    if min(totals.get(0, 0), totals.get(1, 0)) < FEWEST:
        return None
    # A few dozen bytes for each of a bounded number of examples come to the driver.
    sides = [hashed_sample(rows.filter(F.col("label") == label), EXAMPLES, totals[label], "codes", seed=seed)
             .select("codes").toArrow()["codes"].to_pylist() for label in (0, 1)]
    codes = np.frombuffer(b"".join(sides[0] + sides[1]), np.uint8).reshape(-1, WINDOW)
    return train(codes, np.repeat([0, 1], [len(side) for side in sides]))


def with_secrets(docs: DataFrame, model: SecretModel | None, text: str = "text", result: str = "secrets") -> DataFrame:
    """``docs`` with an array ``result`` of the spans found in the whole text.

    A span has a ``kind`` (``assign``, ``access``, ``hex`` or ``model``), a
    ``start`` and an exclusive ``end`` in code points; spans are ordered by start,
    then in that order of kinds.  The first three may overlap each other.
    NULL and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a network of a fixed size

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, places, codes = [], [], []
            for i, content in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                known = known_spans(content or "")
                spans.append(known)
                if shared.value:
                    for start, end in other_candidates(content or "", known):
                        places.append((i, start, end))
                        codes.append(window(content, start, end))
            for low in range(0, len(codes), 2048):
                part = np.frombuffer(b"".join(codes[low:low + 2048]), np.uint8).reshape(-1, WINDOW)
                for j in np.flatnonzero(shared.value.chance(part) >= shared.value.threshold):
                    i, start, end = places[low + j]
                    spans[i].append((start, 3, end))
            rows = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]
                    for found in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, kind)],
                                             names=[*batch.schema.names[:-1], result])

    return docs.withColumn(result, F.col(text).cast("string")).mapInArrow(scanned, schema_with(docs, result, SPAN_TYPE))


def redact(text: str, spans: str, mark: str = "[secret]"):
    """A column: the text ``text`` with every stretch that the spans ``spans`` cover replaced by ``mark``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, span):
        begins = F.greatest(span["start"], state["at"])
        kept = F.substring(F.col(text), state["at"] + 1, begins - state["at"])
        covered = span["end"] <= state["at"]
        joined = F.when(span["start"] < state["at"], F.lit("")).otherwise(F.concat(kept, F.lit(mark)))
        return F.when(covered, state).otherwise(
            F.struct(F.concat(state["done"], joined).alias("done"), span["end"].alias("at")))

    def finish(state):
        return F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, F.lit((1 << 31) - 1)))

    return F.when(F.size(spans) > 0, F.aggregate(F.col(spans), start, step, finish)).otherwise(F.col(text))
