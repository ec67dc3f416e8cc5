"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad. A line is described by what it looks like (length,
upper case, symbols, repeated phrases ...), each measure cut into a few levels, and by the
levels of the lines before and after it. The field adds a weight for each pair of
neighbouring states, so that a doubtful line is judged with its surroundings. Forward-backward
recursion gives each line's probability of being good; their mean, weighted by line length,
is the document's quality. Training needs document labels only: each line starts from the
label of its document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.labelled import labelled_sample, release_memory
from fleetpulse.llm.mapping import add_text_columns
from fleetpulse.llm.textbytes import ALPHANUMERIC, VISIBLE, Hasher, Texts, byte_class, ordered, slices, words

LEVELS = 8
UPPER, DIGIT = byte_class((0x41, 0x5A)), byte_class((0x30, 0x39))
SYMBOL = VISIBLE & ~ALPHANUMERIC & ~byte_class((0x27, 0x27), (0x2C, 0x2C), (0x2E, 0x2E))
KINDS = (UPPER, DIGIT, SYMBOL, VISIBLE)


@dataclass
class Lines:
    measures: np.ndarray  # lines x measures
    weights: np.ndarray  # bytes
    bounds: np.ndarray  # lines of each text


def _distinct(owner: np.ndarray, hashes: np.ndarray, groups: int) -> np.ndarray:
    """The number of distinct hashes in each group."""
    if not len(hashes):
        return np.zeros(groups, dtype=np.int64)
    bits = max(1, int(groups).bit_length())
    keys = np.sort(owner.astype(np.uint64) << np.uint64(64 - bits) | hashes >> np.uint64(bits))
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    return np.bincount((keys[new] >> np.uint64(64 - bits)).astype(np.int64), minlength=groups)


def lines(texts: Texts) -> Lines:
    """Measures of every line; an empty text has one empty line."""
    ends = np.flatnonzero(texts.data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    bounds = np.concatenate(([0], np.searchsorted(ends, texts.ends) + 1))
    size = ends - starts
    totals = []
    for kind in KINDS:
        upto = np.concatenate(([0], np.cumsum(kind[texts.data], dtype=np.int32)))
        totals.append((upto[ends] - upto[starts]).astype(np.float64))
    upper, digit, symbol, visible = totals
    found = words(texts, VISIBLE, Hasher(texts.data, lower_ascii=True))
    line = np.searchsorted(ends, found.starts)
    count = np.bincount(line, minlength=len(ends))
    pair = found.hashes[1:] * np.uint64(3) + found.hashes[:-1]
    together = line[1:] == line[:-1]
    pairs = np.bincount(line[1:][together], minlength=len(ends))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    whole = Hasher(texts.data).of(starts, ends)
    alike = ordered(whole >> np.uint64(24), high_bits=40)
    same = (whole[alike][1:] == whole[alike][:-1]) & (text[alike][1:] == text[alike][:-1])
    repeated = np.zeros(len(ends))
    repeated[alike[1:][same]] = 1
    repeated[alike[:-1][same]] = 1
    seen = np.maximum(visible, 1)
    measures = np.stack(
        (
            np.log1p(size),
            upper / seen,
            digit / seen,
            symbol / seen,
            visible / np.maximum(count, 1),
            1 - _distinct(line[1:][together], pair[together], len(ends)) / np.maximum(pairs, 1),
            1 - _distinct(line, found.hashes, len(ends)) / np.maximum(count, 1),
            repeated * (size > 0),
        ),
        axis=1,
    )
    return Lines(measures, np.maximum(size, 1).astype(np.float64), bounds)


@dataclass
class LineField:
    """Weights of the field; state 1 is good."""

    cuts: np.ndarray  # measures x (LEVELS - 1)
    weights: np.ndarray  # (3 * measures, LEVELS): of this line, the one before and the one after
    bias: float
    moves: np.ndarray  # 2 x 2
    calibration: tuple[float, float] = (1.0, 0.0)

    def levels(self, found: Lines) -> np.ndarray:
        """For each line its 3 * measures levels; -1 where a text has no line before or after."""
        own = np.stack([np.searchsorted(c, v) for c, v in zip(self.cuts, found.measures.T, strict=True)], axis=1)
        before, after = np.full_like(own, -1), np.full_like(own, -1)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[found.bounds[:-1]], after[found.bounds[1:] - 1] = -1, -1
        return np.concatenate((own, before, after), axis=1)

    def potentials(self, levels: np.ndarray) -> np.ndarray:
        padded = np.concatenate((self.weights, np.zeros((len(self.weights), 1))), axis=1)
        return self.bias + padded[np.arange(levels.shape[1]), levels].sum(axis=1)

    def marginals(self, good: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected moves between states.

        The recursion runs over line positions, for all texts at once.
        """
        counts = np.diff(bounds)
        longest = np.argsort(-counts, kind="stable")
        first, active = bounds[:-1][longest], np.searchsorted(-counts[longest], -np.arange(counts.max()), side="left")
        node = np.exp(np.stack((np.zeros_like(good), np.clip(good, -30, 30)), axis=1))
        move = np.exp(self.moves)
        forward, backward = np.empty_like(node), np.ones_like(node)
        for t in range(int(counts.max())):
            at = first[: active[t]] + t
            forward[at] = node[at] * (forward[at - 1] @ move if t else 1.0)
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        for t in range(int(counts.max()) - 1, 0, -1):
            at = first[: active[t]] + t
            backward[at - 1] = (backward[at] * node[at]) @ move.T
            backward[at - 1] /= backward[at - 1].sum(axis=1, keepdims=True)
        both = forward * backward
        inner = np.ones(len(good), dtype=bool)
        inner[bounds[:-1]] = False
        at = np.flatnonzero(inner)
        joint = forward[at - 1][:, :, None] * move * (node[at] * backward[at])[:, None, :]
        return both[:, 1] / both.sum(axis=1), (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def line_quality(self, found: Lines) -> np.ndarray:
        return self.marginals(self.potentials(self.levels(found)), found.bounds)[0]

    def quality(self, found: Lines) -> np.ndarray:
        """The length-weighted mean of the lines' probabilities, as a calibrated probability."""
        good = np.clip(self.line_quality(found), 1e-4, 1 - 1e-4)
        mean = np.add.reduceat(good * found.weights, found.bounds[:-1]) / np.add.reduceat(found.weights, found.bounds[:-1])
        slope, shift = self.calibration
        return 1 / (1 + np.exp(-(slope * np.log(mean / (1 - mean)) + shift)))


def fit_line_field(texts: list[str], good: np.ndarray, shares: np.ndarray | None = None, steps: int = 150) -> LineField:
    """Maximise the likelihood of the lines' labels by gradient ascent (Adam).

    ``shares`` weights the texts, so that a balanced sample stands for the true class sizes
    when the final probability is calibrated.
    """
    parts = [lines(t) for t in slices([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})])]
    shift = np.cumsum([0, *(p.bounds[-1] for p in parts)])
    found = Lines(
        np.concatenate([p.measures for p in parts]),
        np.concatenate([p.weights for p in parts]),
        np.concatenate([[0], *(p.bounds[1:] + s for p, s in zip(parts, shift, strict=False))]),
    )
    number = found.measures.shape[1]
    cuts = np.quantile(found.measures, np.linspace(0, 1, LEVELS + 1)[1:-1], axis=0).T
    cuts[:, -1] = np.maximum(cuts[:, -1], np.quantile(found.measures, 0.97, axis=0))
    model = LineField(cuts, np.zeros((3 * number, LEVELS)), 0.0, np.zeros((2, 2)))
    levels, counts = model.levels(found), np.diff(found.bounds)
    state = np.repeat(np.asarray(good, dtype=np.float64), counts)
    per_line = np.repeat(1 / counts, counts)  # every text counts alike, however many lines it has
    inner = np.ones(len(state), dtype=bool)
    inner[found.bounds[:-1]] = False
    at = np.flatnonzero(inner)
    observed = np.bincount((2 * state[at - 1] + state[at]).astype(int), minlength=4).reshape(2, 2)
    column = np.arange(3 * number) * (LEVELS + 1)
    flat = (levels % (LEVELS + 1) + column).ravel()
    params = np.zeros(3 * number * LEVELS + 5)
    speed, size = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        chance, moves = model.marginals(model.potentials(levels), found.bounds)
        gap = (state - chance) * per_line
        towards = np.bincount(flat, np.repeat(gap, 3 * number), minlength=3 * number * (LEVELS + 1))
        towards = towards.reshape(-1, LEVELS + 1)[:, :LEVELS].ravel()
        towards = np.concatenate((towards, [gap.sum()], ((observed - moves) * len(counts) / len(state)).ravel())) / len(counts)
        towards -= 1e-3 * params
        speed, size = 0.9 * speed + 0.1 * towards, 0.99 * size + 0.01 * towards**2
        params += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        model.weights, model.bias, model.moves = params[:-5].reshape(-1, LEVELS), params[-5], np.clip(params[-4:], -1.5, 1.5).reshape(2, 2)
    raw = model.quality(found)
    model.calibration = calibrate(np.log(raw / (1 - raw)), np.asarray(good, dtype=np.float64), shares)
    return model


def calibrate(margin: np.ndarray, label: np.ndarray, shares: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and shift of a logistic regression on one margin (Newton steps, lightly damped)."""
    shares = np.ones(len(label)) if shares is None else shares
    slope, shift = 1.0, 0.0
    design = np.stack((margin, np.ones_like(margin)), axis=1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        pull = design.T @ (shares * (label - chance)) - 0.1 * np.array([slope - 1, shift])
        bend = (design * (shares * chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2)
        change = np.clip(np.linalg.solve(bend, pull), -1, 1)
        slope, shift = slope + change[0], shift + change[1]
    return max(float(slope), 0.05), float(shift)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", per_class: int = 1500, text: str = "text"
) -> LineField | None:
    """Fit on at most ``per_class`` whole documents of each label value (1 is good).

    Rows without a key, label or text are left out. There is no model (None) if none remains.
    """
    rows, counts = labelled_sample(documents, labels, key, label, per_class, text)
    good = np.array(rows["label"].to_pylist(), dtype=np.int64)
    if not len(good):
        return None
    sampled = np.bincount(good, minlength=2)
    shares = np.array([counts.get(k, 0) / max(sampled[k], 1) for k in (0, 1)])[good]
    model = fit_line_field(rows["text"].to_pylist(), good, shares / shares.mean())
    del rows
    release_memory()
    return model


def score_quality(documents: DataFrame, model: LineField | None, text: str = "text", keep: list[Column | str] = ()) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``bad_lines`` to the columns ``keep``.

    A null text is scored as an empty one, which is one empty line. Rows are scored one by
    one, so repeated rows give repeated results and an empty table gives an empty one. Without a
    model nothing speaks for or against a text: all scores are 0.5, with no bad lines.
    """
    if model is None:
        return documents.select(*keep, F.lit(0.5).alias("quality"), F.lit(0).cast("bigint").alias("bad_lines"))

    def score(model: LineField, texts: Texts) -> list[pa.Array]:
        found = lines(texts)
        bad = np.add.reduceat((model.line_quality(found) < 0.5).astype(np.int64), found.bounds[:-1])
        return [pa.array(model.quality(found), pa.float64()), pa.array(bad, pa.int64())]

    return add_text_columns(documents, text, keep, "quality double, bad_lines bigint", score, model)
