"""Exact BPE token ids of whole texts, computed once per distinct piece of text.

A word-level BPE never merges across white space, nor between an ASCII letter and most
punctuation. Texts are therefore cut there; the tokenizer sees each distinct part once (its
ids are kept while the Python worker lives, up to a fixed number), and the ids of the texts
are put together from those. This holds for tokenizers that lower the case and drop white
space, such as ``word_bpe_49k.json``.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.mapping import add_text_columns
from fleetpulse.llm.textbytes import VISIBLE, Hasher, Texts, byte_class, ordered, spans

KEPT_PARTS = 400_000
LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
#: ASCII punctuation but ' < > |, which can be part of a contraction or a special token.
PUNCTUATION = byte_class((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x3B), (0x3D, 0x3D), (0x3F, 0x40), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E))


class PartEncoder:
    """Token ids of distinct parts of text; part 0 is the mark that ends a text."""

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(tokenizer_file), end_id
        self._clear()

    def _clear(self) -> None:
        self.number: dict[int, int] = {}
        self.starts, self.lengths = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.ids = np.array([self.end_id], dtype=np.uint32)

    def parts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = texts.data
        seen, letter, mark = VISIBLE[data], LETTER[data], PUNCTUATION[data]
        cut = (seen[1:] != seen[:-1]) | (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
        cut |= ~seen[1:]
        edges = np.concatenate(([0], np.flatnonzero(cut) + 1, [len(data)]))
        visible = seen[edges[:-1]]
        starts, ends = edges[:-1][visible], edges[1:][visible]
        return starts, ends, np.searchsorted(starts, np.append(texts.starts, len(data)))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, each text ended by the end id, and their bounds."""
        starts, ends, bounds = self.parts(texts)
        hashes = Hasher(texts.data, lower_ascii=True).of(starts, ends)
        barred = np.unique(np.searchsorted(starts, np.flatnonzero(texts.data == 0x7C), side="right") - 1)
        if len(barred):  # special tokens have a | and are told apart by case
            hashes[barred] = ~Hasher(texts.data).of(starts[barred], ends[barred])
        bits = 64 - int(len(hashes)).bit_length()
        order = ordered(hashes >> np.uint64(64 - bits), high_bits=bits)
        first = np.ones(len(order), dtype=bool)
        first[1:] = hashes[order][1:] != hashes[order][:-1]
        sample = order[first]
        if len(self.number) + len(sample) > KEPT_PARTS:
            self._clear()
        keys = hashes[sample].tolist()
        new = {k: i for k, i in zip(keys, sample.tolist(), strict=True) if k not in self.number}
        if new:
            raw = texts.data.tobytes()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [raw[starts[i] : ends[i]].decode() for i in new.values()], add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.number.update(zip(new, range(len(self.starts), len(self.starts) + len(new)), strict=True))
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.ids = np.concatenate((self.ids, np.array([x for ids in found for x in ids], dtype=np.uint32)))
        part = np.empty(len(hashes), dtype=np.int64)
        part[order] = np.array([self.number[k] for k in keys], dtype=np.int64)[np.cumsum(first) - 1] if keys else 0
        part = np.insert(part, bounds[1:], 0)
        lengths = self.lengths[part]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[spans(self.starts[part], lengths)], upto[bounds + np.arange(len(bounds))]


@lru_cache(maxsize=2)
def part_encoder(tokenizer_file: str, end_id: int) -> PartEncoder:
    return PartEncoder(tokenizer_file, end_id)


def token_pieces(
    documents: DataFrame, tokenizer_file: str, keep: list[Column | str], text: str = "text",
    capacity: int = 4096, end_id: int = 1, with_ids: bool = False,
) -> DataFrame:
    """Cut every text's token ids, closed by ``end_id``, into pieces of at most ``capacity``.

    One row for each piece: the columns ``keep``, ``piece`` (from 0), ``start`` (ids of the text
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, on
    request, the ``ids``. A null or empty text has the end id only. Repeated rows are cut
    separately.
    """
    kind = f"array<struct<length:bigint,ids_crc32:bigint{',ids:array<int>' if with_ids else ''}>>"

    def cut(_: None, texts: Texts) -> list[pa.Array]:
        ids, bounds = part_encoder(tokenizer_file, end_id).encode(texts)
        pieces = -(-np.diff(bounds) // capacity)
        offsets = np.concatenate(([0], np.cumsum(pieces)))
        starts = np.repeat(bounds[:-1] - capacity * offsets[:-1], pieces) + capacity * np.arange(offsets[-1])
        ends = np.minimum(starts + capacity, np.repeat(bounds[1:], pieces))
        little = ids.astype("<u4")
        sums = [zlib.crc32(little[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        fields = {"length": pa.array(ends - starts), "ids_crc32": pa.array(sums, pa.int64())}
        if with_ids:
            fields["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids.astype(np.int32)))
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))]

    cuts = add_text_columns(documents, text, keep, f"_pieces {kind}", cut)
    kept = [F.col(f"`{c}`") for c in cuts.columns[:-1]]
    return cuts.select(*kept, F.posexplode("_pieces").alias("piece", "_piece")).select(
        *kept, "piece", (F.col("piece").cast("bigint") * capacity).alias("start"), "_piece.*"
    )
