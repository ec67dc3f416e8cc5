"""Language identification with a string kernel.

Two texts are as similar as the byte n-grams that both contain: the blended-spectrum
presence kernel ``|A & B| / sqrt(|A| |B|)`` over the sets of 2- and 3-grams. A bounded number
of landmark texts spans the kernel's feature space (Nyström approximation); one ridge
regression per language separates that language from all others. Scoring turns each text
into a row of n-gram presences and needs two matrix products for a whole slice of texts.

The n-grams are taken over letters in lower case, mapped to 64 symbols: the letters of ASCII,
one symbol for everything between words, and 37 for the bytes of other letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.labelled import labelled_sample
from fleetpulse.llm.mapping import add_text_columns
from fleetpulse.llm.textbytes import Texts, slices

UNDETERMINED = "und"
GRAMS = 1 << 18


def _alphabet() -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    table[97:123] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % 37
    return table


ALPHABET = _alphabet()


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all 2- and 3-grams and the number of the text each stands in."""
    symbols = ALPHABET[texts.data]
    owner = np.repeat(np.arange(len(texts)), texts.ends + 1 - texts.starts)
    pairs = symbols[:-1] << 6 | symbols[1:]
    inner = symbols[:-1] > 0  # grams start with a letter; the closing line break is none
    triples = pairs[:-1] << 6 | symbols[2:]
    wide = inner[:-1] & (symbols[1:-1] > 0)
    return (
        np.concatenate((pairs[inner], triples[wide])),  # a 2-gram's code is below 4096, a 3-gram's is not
        np.concatenate((owner[:-1][inner], owner[:-2][wide])),
    )


@dataclass
class KernelModel:
    """Everything that scoring needs; its size depends on the number of landmarks only."""

    languages: list[str]
    columns: np.ndarray  # for each n-gram its column, or the number of columns
    landmarks: np.ndarray  # columns x landmarks, each scaled to length 1
    weights: np.ndarray  # landmarks x languages

    def presences(self, texts: Texts) -> np.ndarray:
        codes, owner = _grams(texts)
        width = self.landmarks.shape[0]
        seen = np.zeros((len(texts), width + 1), dtype=np.uint8)
        seen.reshape(-1)[owner * (width + 1) + self.columns[codes]] = 1
        return seen[:, :width]

    def kernel(self, texts: Texts) -> np.ndarray:
        seen = self.presences(texts)
        size = np.sqrt(np.maximum(seen.sum(axis=1, dtype=np.int64), 1)).astype(np.float32)
        return (seen.astype(np.float32) @ self.landmarks) / size[:, None]

    def scores(self, texts: Texts) -> np.ndarray:
        """For each text and language a share between 0 and 1."""
        margins = self.kernel(texts) @ self.weights
        odds = np.exp(6.0 * (margins - margins.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_kernel_model(texts: list[str], languages: list[str], landmarks: int = 24, ridge: float = 1.0) -> KernelModel:
    """Fit on labelled texts; the first ``landmarks`` texts of each language are landmarks."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    parts = [(t, _grams(t)) for t in slices([batch], lower=True)]
    chosen = np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(names))])

    used, first = np.zeros(GRAMS, dtype=bool), 0
    for part, (codes, owner) in parts:
        used[codes[np.isin(owner + first, chosen)]] = True
        first += len(part)
    columns = np.where(used, np.cumsum(used) - 1, used.sum()).astype(np.int32)
    model = KernelModel(names, columns, np.zeros((int(used.sum()), 0), np.float32), np.zeros((0, 0)))
    seen = np.concatenate([model.presences(part) for part, _ in parts]).astype(np.float32)
    seen /= np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))

    model.landmarks = np.ascontiguousarray(seen[chosen].T)
    among, across = seen[chosen] @ model.landmarks, seen @ model.landmarks
    values, vectors = np.linalg.eigh(among.astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = across @ root
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    balance = (len(label) / len(names) / np.bincount(label, minlength=len(names)))[label][:, None]
    solved = np.linalg.solve(features.T @ (balance * features) + ridge * np.eye(features.shape[1]), features.T @ (balance * target))
    model.weights = (root @ solved).astype(np.float32)
    return model


def train_language_model(
    documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 300, landmarks: int = 24
) -> KernelModel | None:
    """Fit on at most ``per_language`` documents of each language with whole texts.

    Rows without a key, language or text are left out. There is no model (None) if none remains.
    """
    labels = documents.select(key, lang)
    rows, _ = labelled_sample(documents, labels, key, lang, per_language, text)
    if not rows.num_rows:
        return None
    return fit_kernel_model(rows["text"].to_pylist(), rows["label"].to_pylist(), landmarks)


def identify_language(documents: DataFrame, model: KernelModel | None, text: str = "text", keep: list[Column | str] = ()) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to the columns ``keep``.

    A text that is null or has no letter gets ``und`` with score 0. Every row is scored by
    its whole text on its own, so repeated rows give repeated results, and an empty table
    gives an empty one. Without a model every text gets ``und``.
    """
    if model is None:
        return documents.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("lang_score"))

    def score(model: KernelModel, texts: Texts) -> list[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        shares = model.scores(texts)
        written = pc.fill_null(pc.match_substring_regex(texts.rows.column("_text"), r"\pL"), False)
        written = written.to_numpy(zero_copy_only=False)
        best = np.where(written, shares.argmax(axis=1), len(names) - 1)
        return [pa.array(names[best], pa.string()), pa.array(np.where(written, shares.max(axis=1), 0.0), pa.float64())]

    return add_text_columns(documents, text, keep, "lang_pred string, lang_score double", score, model, lower=True)
