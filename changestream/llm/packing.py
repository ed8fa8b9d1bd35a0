"""Packing tokenized documents into training sequences of equal length with little padding.

Only the histogram of piece lengths is packed, by shortest-pack-first: from the
longest length down, each count of pieces joins the shortest packs that it fits.
The result is a short list of packing patterns with counts, whatever the size of
the corpus. Every piece then finds its place from its length and its rank among
the pieces of that length.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestream.llm.words import text_slices

END_ID = 2
#: This much text is looked through for new words at a time.
_SLICE = 1 << 20
_MOST_WORDS = 200_000
_MOST_PARTS = 400_000
#: A control character with a token of its own, between words that are encoded together.
_MARK = b"\x01"

#: The steps before merging that cut usual words as `_PARTS` does, once they are in lower case.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_PRE_TOKENIZERS = [
    {"type": "Split", "pattern": {"Regex": _PATTERN}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]
#: Usual words: Latin letters, digits and ASCII signs without the apostrophe, and without < as special tokens have it.
_USUAL = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes, for tokenizers that never join words over white space.

    Ids are remembered by word, and forgotten when there are too many. Most new words are
    known parts in a new order or with other signs around them, so usual words are cut
    into parts, and only new parts are merged into tokens. The other new words are
    encoded together, which is several times faster than one by one.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        steps = json.loads(definition)
        self.cuts_usual_words = (
            (steps["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (steps["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and all("<" in token["content"] for token in steps["added_tokens"])
        )
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        (self.mark,) = self._encoded(_MARK)

    def ids(self, texts: Iterable[bytes]) -> list[bytes]:
        """The ids of each text."""
        split = [text.split() for text in texts]
        words = set().union(*split)
        if len(self.known) > _MOST_WORDS:
            self.known.clear()
        self._learn(words.difference(self.known))
        known = self.known
        return [b"".join([known[word] for word in own]) for own in split]

    def _learn(self, new: set[bytes]) -> None:
        if len(self.parts) > _MOST_PARTS:
            self.parts.clear()
        others = []
        for word in new:
            text = word.decode()
            if self.cuts_usual_words and _USUAL.fullmatch(text):
                self.known[word] = b"".join([self.parts.get(part) or self._merged(part) for part in _PARTS.findall(text.lower())])
            else:
                others.append(word)
        if not others:
            return
        plain = [word for word in others if _MARK not in word]
        ids = self._encoded(b"".join([word + b" " + _MARK + b" " for word in plain]))
        first = 0
        for word, end in zip(plain, np.flatnonzero(ids == self.mark).tolist(), strict=True):
            self.known[word] = ids[first:end].tobytes()
            first = end + 1
        for word in set(others) - set(plain):
            self.known[word] = self._encoded(word).tobytes()

    def _merged(self, part: str) -> bytes:
        tokens = self.model.tokenize(part if part.isascii() else part.translate(self.letters))
        self.parts[part] = ids = np.array([token.id for token in tokens], dtype="<u4").tobytes()
        return ids

    def _encoded(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype="<u4")


def token_pieces(docs: DataFrame, tokenizer_file: str, limit: int = 4096) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): each text's token ids and END_ID, cut every `limit` ids.

    `ids` are little-endian unsigned 32-bit numbers. A null text counts as empty.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pieces(batches):
        tokenizer = WordTokenizer(definition.value)
        end = np.array([END_ID], dtype="<u4").tobytes()
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1), _SLICE):
                rows: list[tuple] = []
                texts = [data[lo:hi].tobytes() for lo, hi in pairwise(offsets.tolist())]
                for doc_id, ids in zip(doc_ids[first : first + len(texts)], tokenizer.ids(texts), strict=True):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, limit):
                        own = ids[4 * start : 4 * (start + limit)]
                        rows.append((doc_id, start, len(own) // 4, total, own))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, start long, length long, doc_tokens long, ids binary")


def packing_patterns(histogram: Mapping[int, int], limit: int) -> list[tuple[int, tuple[int, ...]]]:
    """(how many sequences, the lengths in each) for a histogram of lengths from 1 to `limit`."""
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    totals: list[int] = []

    def add(count: int, lengths: tuple[int, ...]) -> None:
        total = sum(lengths)
        if not packs[total]:
            heapq.heappush(totals, total)
        packs[total].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not totals or totals[0] + length > limit:
                each = limit // length
                if left >= each:
                    add(left // each, (length,) * each)
                if left % each:
                    add(1, (length,) * (left % each))
                break
            count, lengths = packs[totals[0]].pop()
            if not packs[totals[0]]:
                heapq.heappop(totals)
            used = min(left, count)
            if count > used:
                add(count - used, lengths)
            add(used, (*lengths, length))
            left -= used
    return [pattern for total in sorted(packs) for pattern in packs[total]]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where runs of pieces of one length go."""
    rows, used, sequence = [], defaultdict(int), 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def packed(pieces: DataFrame, limit: int = 4096, rows_per_group: int = 5_000) -> DataFrame:
    """`pieces` with sequence_id and offset; no sequence is longer than `limit`, and its pieces lie without gaps.

    `pieces` has doc_id, start and length (1 to `limit`), and any other columns,
    which are kept; it is read several times, so pass a written table. Repeated rows
    are pieces of their own. An empty table gives no rows. Pieces of one length are
    ranked in groups of up to about `rows_per_group`, 80 MB of token ids at most.
    """
    groups = -(-pieces.count() // rows_per_group) or 1
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    counts = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(packing_patterns(histogram, limit))
    keys = (places[:, 0] << 44) + places[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "_rank"))
            at = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            own = batch.drop_columns(["_rank"])
            for name, values in (("sequence_id", places[at, 2] + rank - places[at, 1]), ("offset", places[at, 3])):
                own = own.append_column(name, pa.array(values))
            yield own

    order = Window.partitionBy("length", "_salt").orderBy("doc_id", "start")
    ranked = (
        salted.withColumn("_own", F.row_number().over(order) - 1)
        .join(firsts, ["length", "_salt"])
        .select(*pieces.columns, (F.col("_first") + F.col("_own")).alias("_rank"))
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
