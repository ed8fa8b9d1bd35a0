"""Aligning two tokenizers' tokens over a corpus, and telling usual links from rare ones.

Documents are shuffled by their full text, so that each distinct text is tokenized
and aligned once, however many copies it has. Where tokens of both tokenizers end at
the same byte, the text is cut into groups, and within a group every token of one is
linked with every token of the other. A pair of ids is counted once for each document
that holds it linked.

Texts are handled in blocks. Each block lists its distinct pairs once, so the counts
are summed, and sent back, by block and not by document.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.llm.stages import written
from changestream.llm.words import text_slices

#: How the byte-level tokenizer splits a text into words before it merges bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The character that stands for a space in sentence pieces.
PIECE_SPACE = "▁"
#: Groups with more links are counted by distinct ids.
_USUAL_LINKS = 4096
#: A single space between other characters, where no tokenizer of these kinds joins what is on its sides.
_PART_END = re.compile(r"(?<=\S) (?=\S)")
_MOST_PARTS = 200_000
#: Bits for B's id in the number of a pair.
_PAIR_BITS = 24
#: Text bytes that are aligned together.
_SLICE_BYTES = 1 << 19


def byte_of_character() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: itself if printable, or else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


class ByteLevelTokenizer:
    """Ids of a byte-level BPE vocabulary, given as the text of a tokenizer's JSON file.

    The order of its ids is the order of its merges, which lets a much faster encoder
    give the same ids. Added special tokens are left out, so their strings are plain text.
    """

    def __init__(self, definition: str):
        import tiktoken

        alphabet = byte_of_character()
        settings = json.loads(definition)
        special = {token["content"] for token in settings["added_tokens"]}
        entries = {token: n for token, n in settings["model"]["vocab"].items() if token not in special}
        ranks = {bytes(alphabet[c] for c in token): n for token, n in entries.items()}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.entries = [b""] * (max(ranks.values()) + 1)
        for entry, n in ranks.items():
            self.entries[n] = entry

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)


class PieceTokenizer:
    """Ids of a sentence-piece model, given as the bytes of its file. It puts a space before the text by itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(n) for n in range(self.processor.get_piece_size())]
        single = [self.processor.is_byte(n) for n in range(len(pieces))]
        self.entries = [
            bytes([int(piece[3:5], 16)]) if one else piece.replace(PIECE_SPACE, " ").encode() for piece, one in zip(pieces, single, strict=True)
        ]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text), dtype=np.int64)


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a piece tokenizer (B).

    Neither joins letters over a single space, so both have a token's end before each
    one, and a text's groups are those of its parts between such spaces. Each part's
    result is kept, until there are too many, and new parts are tokenized together.
    """

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteLevelTokenizer(definition), PieceTokenizer(model)
        if any(re.search(r"\S ", entry.decode(errors="replace")) for side in (self.a, self.b) for entry in side.entries):
            raise ValueError("a tokenizer joins letters over spaces")
        self.sizes = [np.array([len(entry) for entry in side.entries]) for side in (self.a, self.b)]
        #: Ids in writing with the sign after them: within a side, between sides, between groups, and after a part.
        self.names = [f"{n}{end}".encode() for end in ",|;\n" for n in range(max(len(self.a.entries), len(self.b.entries)))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.written: list[bytes] = []
        self.numbers = _Rows(4)
        self.bounds = _Rows(1)
        self.pairs = _Rows(2)

    def align(self, texts: list[str]) -> list[Alignment | None]:
        """The groups and links of each text, or None if it is empty or either side's tokens don't spell it."""
        if len(self.known) > _MOST_PARTS:
            self._forget()
        parts = [_PART_END.split(text) if text else [] for text in texts]
        new = {part for own in parts for part in own if part not in self.known}
        edges = {part for part in new if part[0].isspace() or part[-1].isspace()}
        self._learn(list(new - edges))
        for part in edges:
            self._learn([part])
        return [self._joined(own) for own in parts]

    def _joined(self, parts: list[str]) -> Alignment | None:
        own = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        if not len(own) or own.min() < 0:
            return None
        digest = hashlib.sha256(b";".join(map(self.written.__getitem__, own.tolist()))).hexdigest()
        begin = self.bounds.values[own, 0]
        sizes = self.bounds.values[own + 1, 0] - begin
        ends = np.cumsum(sizes)
        every = self.pairs.values[np.arange(ends[-1]) + np.repeat(begin - ends + sizes, sizes)]
        codes, place = np.unique(every[:, 0], return_inverse=True)
        times = np.bincount(place, weights=every[:, 1]).astype(np.int64)
        return Alignment(*self.numbers.values[own].sum(axis=0).tolist(), digest, codes, times)

    def _learn(self, parts: list[str]) -> None:
        """Aligns new parts together; those that aren't spelled by their tokens get the number -1."""
        if not parts:
            return
        text = " ".join(parts)
        ids = self.a.ids(text), self.b.ids(text)
        if not self._spelled(text, ids):
            if len(parts) == 1:
                self.known[parts[0]] = -1
            else:
                self._learn(parts[: len(parts) // 2])
                self._learn(parts[len(parts) // 2 :])
            return
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, ids, strict=True)]
        last = [mine[np.minimum(np.searchsorted(mine, other), len(mine) - 1)] == other for other, mine in (ends, ends[::-1])]
        # How many tokens of each side the groups up to each one hold, and how many groups the parts up to each one.
        upto = [np.flatnonzero(own) + 1 for own in last]
        counts = [np.diff(own, prepend=0) for own in upto]
        part_ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        groups = np.searchsorted(ends[0][upto[0] - 1], part_ends) + 1
        of_group, codes, times = self._pairs(ids, upto, counts)
        per_part = [own[groups - 1] for own in (*upto, np.arange(1, len(upto[0]) + 1), np.cumsum(counts[0] * counts[1]))]
        for n, part in enumerate(parts, len(self.written)):
            self.known[part] = n
        self.written += self._in_writing(ids, last, upto, counts, groups)
        self.numbers.add(np.diff(np.stack(per_part, axis=1), axis=0, prepend=0))
        first = self.pairs.used
        self.pairs.add(np.stack([codes, times], axis=1))
        if not self.bounds.used:
            self.bounds.add(np.zeros((1, 1), dtype=np.int64))
        self.bounds.add(first + np.searchsorted(of_group, groups)[:, None])

    def _spelled(self, text: str, ids: tuple[np.ndarray, np.ndarray]) -> bool:
        whole = (" " + text).encode()
        return all(b"".join(map(side.entries.__getitem__, own.tolist())) == whole for side, own in zip((self.a, self.b), ids, strict=True))

    def _in_writing(self, ids, last, upto, counts, groups) -> list[bytes]:
        """Each part's groups in writing: a1,a2|b1;a3|b2,b3."""
        stride = len(self.names) // 4
        total = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
        total[np.arange(len(ids[0])) + np.repeat(upto[1] - counts[1], counts[0])] = ids[0] + stride * last[0]
        total[np.arange(len(ids[1])) + np.repeat(upto[0], counts[1])] = ids[1] + 2 * stride * last[1]
        total[upto[0][groups - 1] + upto[1][groups - 1] - 1] += stride
        return b"".join(map(self.names.__getitem__, total.tolist())).split(b"\n")[:-1]

    def _pairs(self, ids, upto, counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked pairs in order of their groups: group, A's id shifted by _PAIR_BITS plus B's id, number of links."""
        links = counts[0] * counts[1]
        usual = np.where(links <= _USUAL_LINKS, counts[1], 0)
        per_a = np.repeat(usual, counts[0])
        ends = np.cumsum(per_a)
        within = np.arange(ends[-1]) - np.repeat(ends - per_a, per_a)
        b = ids[1][np.repeat(np.repeat(upto[1] - counts[1], counts[0]), per_a) + within]
        of_group = [np.repeat(np.arange(len(links)), np.where(usual, links, 0))]
        codes, times = [(np.repeat(ids[0], per_a) << _PAIR_BITS) + b], [np.ones(len(b), dtype=np.int64)]
        for group in np.flatnonzero(links > _USUAL_LINKS):
            (own, n), (other, m) = (
                np.unique(side[end[group] - count[group] : end[group]], return_counts=True) for side, end, count in zip(ids, upto, counts, strict=True)
            )
            codes.append(((own[:, None] << _PAIR_BITS) + other).ravel())
            times.append((n[:, None] * m).ravel())
            of_group.append(np.full(len(codes[-1]), group))
        order = np.argsort(np.concatenate(of_group), kind="stable") if len(codes) > 1 else slice(None)
        return tuple(np.concatenate(own)[order] for own in (of_group, codes, times))


class _Rows:
    """Rows of whole numbers that can be added to."""

    def __init__(self, width: int):
        self.values, self.used = np.zeros((1 << 12, width), dtype=np.int64), 0

    def add(self, rows: np.ndarray) -> None:
        if self.used + len(rows) > len(self.values):
            larger = np.zeros((2 * (self.used + len(rows)), self.values.shape[1]), dtype=np.int64)
            larger[: self.used] = self.values[: self.used]
            self.values = larger
        self.values[self.used : self.used + len(rows)] = rows
        self.used += len(rows)


@dataclass(frozen=True)
class Alignment:
    """One text's numbers of tokens, groups and links, the digest of its groups, and its linked pairs with their links."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    digest: str
    codes: np.ndarray
    times: np.ndarray


@cache
def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(definition, model)


_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_BLOCK_TYPES = {
    "block": pa.binary(),
    "texts": pa.list_(pa.binary()),
    "copies": pa.list_(pa.int64()),
    **{name: pa.list_(pa.int64()) for name in _MEASURES},
    "groups_sha256": pa.list_(pa.string()),
    "pairs": pa.list_(pa.int64()),
    "held": pa.list_(pa.int64()),
    "sizes": pa.list_(pa.int32()),
    "found": pa.list_(pa.int32()),
    "times": pa.list_(pa.int32()),
}
_BLOCK_SCHEMA = (
    "block binary, texts array<binary>, copies array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, pairs array<long>, held array<long>, sizes array<int>, found array<int>, times array<int>"
)


def _block(rows: list[tuple[bytes, int, Alignment]]) -> pa.RecordBatch:
    """One row for the alignments of some texts; a text's pairs are places in the block's list of distinct ones."""
    alignments = [row[2] for row in rows]
    sizes = np.array([len(own.codes) for own in alignments])
    pairs, found = np.unique(np.concatenate([own.codes for own in alignments]), return_inverse=True)
    held = np.bincount(found, weights=np.repeat([float(row[1]) for row in rows], sizes), minlength=len(pairs)).astype(np.int64)
    values = {
        "block": rows[0][0],
        "texts": [row[0] for row in rows],
        "copies": [row[1] for row in rows],
        **{name: [getattr(own, name) for own in alignments] for name in _MEASURES},
        "groups_sha256": [own.digest for own in alignments],
        "pairs": pairs,
        "held": held,
        "sizes": sizes,
        "found": found,
        "times": np.concatenate([own.times for own in alignments]),
    }
    return pa.RecordBatch.from_arrays([pa.array([values[name]], kind) for name, kind in _BLOCK_TYPES.items()], names=list(_BLOCK_TYPES))


def _text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def aligned_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, block_bytes: int = 1 << 24) -> DataFrame:
    """How the tokens of two tokenizers align in every row of `docs` (doc_id, text); other columns are not read.

    `byte_tokenizer` is the JSON file of a byte-level BPE tokenizer (A) and
    `piece_tokenizer` a sentence-piece model file (B). Returned are doc_id, n_a and n_b
    (tokens), n_groups, n_links, n_best (links whose pair is held by as many
    documents as any pair with the same A id), count_sum (over links, how many
    documents hold the pair), and groups_sha256, the digest of the groups.

    A null or empty text has no tokens, nor does one whose tokens don't spell it: all
    numbers are then 0 and the digest is empty. Repeated rows are documents of
    their own, also without a doc_id. An empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast((Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_tokenizer).read_bytes()))

    def align(batches) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        rows, size = [], 0
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0), _SLICE_BYTES):
                own = batch.slice(first, len(offsets) - 1)
                for digest, copies, found in zip(own.column(1).to_pylist(), own.column(2).to_pylist(), aligner.align(own.column(0).to_pylist()), strict=True):
                    if found:
                        rows.append((digest, copies, found))
                size += len(data)
                if rows and size >= block_bytes:
                    yield _block(rows)
                    rows, size = [], 0
        if rows:
            yield _block(rows)

    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    blocks = written(texts.select("text", _text_digest(F.col("text")), "copies").mapInArrow(align, _BLOCK_SCHEMA), "aligned-texts")
    return _for_each_document(docs, written(_measured(blocks), "text-measures"))


def _measured(blocks: DataFrame) -> DataFrame:
    """Each distinct text's measures, with its digest and number of copies.

    A pair's number of documents is summed over all blocks and sent to each block that has
    the pair. An A id has at most as many pairs as B has ids, so their maximum is a small window.
    """
    own = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "own"))
    own = own.select("block", "place", F.col("own.pairs").alias("pair"), F.col("own.held").alias("held"))
    counts = own.groupBy("pair").agg(F.sum("held").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", _PAIR_BITS)))
    counts = written(counts.select("pair", "documents", (F.col("documents") == most).alias("best")), "pair-counts")
    sent_back = own.select("block", "place", "pair").join(counts, "pair").select(F.col("block").alias("to_block"), "place", "documents", "best")

    def measure(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = {name: block.column(name)[0].values for name in block.column_names if name != "block"}
        order = np.argsort(counts.column("place").to_numpy())
        documents = counts.column("documents").to_numpy()[order]
        best = counts.column("best").to_numpy()[order]
        found, times = row["found"].to_numpy(), row["times"].to_numpy().astype(np.int64)
        begin = np.concatenate([[0], np.cumsum(row["sizes"].to_numpy())[:-1]])
        n_best = np.add.reduceat(np.where(best[found], times, 0), begin)
        count_sum = np.add.reduceat(times * documents[found], begin)
        measures = [row[name] for name in ("texts", "copies", *_MEASURES)]
        columns = [*measures, pa.array(n_best), pa.array(count_sum), row["groups_sha256"]]
        return pa.table(columns, names=["text_digest", "copies", *_MEASURES, "n_best", "count_sum", "groups_sha256"])

    numbers = "".join(f"{name} long, " for name in ("copies", *_MEASURES, "n_best", "count_sum"))
    pairs = blocks.drop("pairs", "held").groupBy("block").cogroup(sent_back.groupBy("to_block"))
    return pairs.applyInArrow(measure, f"text_digest binary, {numbers}groups_sha256 string")


def _for_each_document(docs: DataFrame, measures: DataFrame) -> DataFrame:
    """The measures of each row's text.

    Texts with at least a thousandth of all documents are a thousand at most. They are
    broadcast, so that no task gets all documents of a very common text.
    """
    numbers = [*_MEASURES, "n_best", "count_sum"]
    result = F.struct(*numbers, "groups_sha256")
    total = measures.agg(F.sum("copies")).first()[0] or 0
    common = measures.where(F.col("copies") * 1000 >= total).select("text_digest", result.alias("common"))
    others = measures.where(F.col("copies") * 1000 < total).select("text_digest", result.alias("other"))
    keyed = docs.select("doc_id", _text_digest(F.col("text")).alias("text_digest")).join(F.broadcast(common), "text_digest", "left")
    # Documents that already have their measures get a key of their own, which matches nothing and spreads them.
    key = F.when(F.col("common").isNull(), F.col("text_digest")).otherwise(F.unhex(F.hex(F.xxhash64("doc_id"))))
    found = keyed.select("doc_id", "common", key.alias("text_digest")).join(others, "text_digest", "left")
    found = found.select("doc_id", F.coalesce("common", "other").alias("own"))
    return found.select(
        "doc_id",
        *[F.coalesce(f"own.{name}", F.lit(0)).cast("long").alias(name) for name in numbers],
        F.coalesce("own.groups_sha256", F.lit("")).alias("groups_sha256"),
    )
