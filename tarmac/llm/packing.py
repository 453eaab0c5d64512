"""Cut tokenised documents into training sequences of one size with little left over."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.bin_completion import Packing, pack_lengths
from tarmac.llm.tables import stored, with_row_number

_BLANK = re.compile("[ \t-\r]")
_SLICE = 1 << 23
_KNOWN_WORDS = 1 << 20
_WORDS_AT_ONCE = 1 << 16


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space and treat words apart.

    Each word is tokenised once and remembered. Words met for the first time go
    through the tokenizer together; where each one's tokens end shows by tokens
    that close a part of a word. If that doesn't add up, they go one by one.
    """

    _PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.known = {"": b""}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        together = [w for w in words if "<|" not in w]
        if together:
            ids = self._encode([" ".join(together)])[0]
            ends = np.flatnonzero(self.closes[ids]) + 1
            parts = np.cumsum([1 if w.isalpha() else len(self._PARTS.findall(w.lower())) for w in together])
            if len(ends) == parts[-1] and ends[-1] == len(ids):
                cuts = (4 * ends[parts - 1]).tolist()
                data = ids.tobytes()
                self.known.update(zip(together, map(data.__getitem__, map(slice, [0, *cuts], cuts))))
        alone = [w for w in words if w not in self.known]
        self.known.update(zip(alone, (ids.tobytes() for ids in self._encode(alone))))

    def ids(self, texts: pa.StringArray) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case
            texts = pc.ascii_lower(texts)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_pylist()
        if len(self.known) > _KNOWN_WORDS:
            self.known = {"": b""}
        new = [w for w in different if w not in self.known]
        for start in range(0, len(new), _WORDS_AT_ONCE):
            self._learn(new[start:start + _WORDS_AT_ONCE])
        found = pa.array(list(map(self.known.__getitem__, different)), pa.binary()).take(coded.indices)
        if not len(found):
            return [b""] * len(texts)
        limits = np.frombuffer(found.buffers()[1], np.int32)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        data = found.buffers()[2].to_pybytes()
        return [data[start:end] for start, end in zip(limits.tolist(), limits[1:].tolist())]

    def long_ids(self, text: str) -> bytes:
        """As `ids`, for one text of any length."""
        found, start = [], 0
        while start < len(text):
            cut = _BLANK.search(text, start + _SLICE)
            end = cut.start() if cut else len(text)
            found += self.ids(pa.array([text[start:end]]))
            start = end
        return b"".join(found)


@lru_cache(maxsize=1)
def _tokenizer(file: str) -> WordTokenizer:
    return WordTokenizer(file)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """Tokens of each document, followed by `end_id`, in pieces of at most `size`.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids
    (little-endian 32-bit numbers). A null or empty text gives the end alone.
    `tokenizer_file` must be readable under that path on every machine.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE
            limits = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
            for first, last in zip(limits, limits[1:]):
                own = texts[first:last]
                short = (pc.sum(pc.binary_length(own)).as_py() or 0) <= 2 * _SLICE
                ids = tokenizer.ids(own) if short else map(tokenizer.long_ids, own.to_pylist())
                yield pieces(batch, [
                    (i, piece, at // 4, len(data[at:at + 4 * size]) // 4, data[at:at + 4 * size])
                    for i, data in enumerate((found + end for found in ids), first)
                    for piece, at in enumerate(range(0, len(data), 4 * size))])

    def pieces(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        places, *columns = zip(*rows) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(places, pa.int64())), *[pa.array(c, t) for c, t in zip(
                columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]],
            names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give every piece a sequence (`sequence_id`) and a place in it (`offset`).

    `pieces` needs a column `length` from 1 to `size`; its other columns stay.
    Only the number of pieces of each length reaches the driver, which packs
    those counts by bin completion. Pieces are then numbered in the order of
    their lengths, and that number decides the sequence. Places are gapless.
    """
    columns = pieces.columns
    # Sorting reads its input twice, so whatever makes the pieces comes first.
    spread = F.xxhash64(*[F.col(c) for c in columns])
    ordered = stored(stored(pieces, "pieces").sort("length", spread), "ordered-pieces")
    counts = np.zeros(size + 1, np.int64)
    for length, count in ordered.groupBy("length").count().collect():
        counts[length] = count
    firsts, sequences, each, lengths, offsets = _slots(pack_lengths(counts, size), counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(batch.num_columns - 1).to_numpy()
            slot = np.searchsorted(firsts, rank, "right") - 1
            copy, within = np.divmod(rank - firsts[slot], each[slot])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[slot] + copy), pa.array(offsets[slot] + within * lengths[slot])],
                names=[*columns, "sequence_id", "offset"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields]
    return with_row_number(ordered, "_rank").mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def _slots(packing: Packing, counts: np.ndarray) -> list[np.ndarray]:
    """Which ranks, in the order of lengths, go where: first rank, first sequence,
    items a sequence, length, and offset of the first of them."""
    following = np.cumsum(counts) - counts
    slots, sequence = [], 0
    for content, copies in packing:
        offset = 0
        for length, each in content:
            slots.append((int(following[length]), sequence, each, length, offset))
            following[length] += each * copies
            offset += each * length
        sequence += copies
    return list(np.array(sorted(slots) or [(0, 0, 1, 1, 0)], np.int64).T.copy())


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): the tokens of each sequence, for pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"))
