"""Line deduplication, ranked search and token alignment on small tables made up for the test, against plain Python."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changestream.llm import token_alignment
from changestream.llm.chunk_duplicates import without_repeated_chunks
from changestream.llm.line_duplicates import LineRuns, LineSettings, keyed_lines, without_repeated_lines
from changestream.llm.near_duplicates import JoinedComponents, near_duplicate_groups
from changestream.llm.ranked_search import RankedSearch, ranked_documents
from changestream.llm.stages import written
from changestream.llm.token_alignment import Aligner, aligned_documents
from changestream.llm.words import SubstringHashes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

LINE = "a line that Many documents share"
TEXTS = [
    f"{LINE}\n\n{LINE}\nown line number one",
    f" \t{LINE.upper()}\r\nshort\nÀ la carte menu",
    f"short\n{LINE}\n\nà la carte menu\nown line number two",
    f"{LINE}\n{LINE}",
    "own line number one\nshort \n12345678é\n12345678éé",
    "12345678é\n12345678éé\v",
    "",
    None,
    "\n",
    "x" * 5000 + "\n" + "x" * 5000,
    "x" * 5000,
    "ends with a line end\n",
]


@pytest.fixture(scope="module")
def docs(spark):
    """In no order of doc_id, with a repeated row, two texts of one doc_id, a row without doc_id and clashing extra columns."""
    rows = [(i * 5 % 12, text, "clash", i) for i, text in enumerate(TEXTS)]
    rows += [rows[3], (100, LINE, "", 0), (100, f"{LINE}\nelse", "", 0), (None, LINE, "", 0)]
    return written(spark.createDataFrame(rows, "doc_id long, text string, digest string, place int").repartition(3), "test-lines")


def _without_lines(rows, least=10):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                first[key(line)] = min(first.get(key(line), doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if doc_id is None or len(key(line)) < least or first[key(line)] == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(left), "\n".join(left)))
    return Counter(out)


@pytest.mark.parametrize("settings", [LineSettings(), LineSettings(batches=1), LineSettings(batches=7, runs_per_level=2)])
def test_repeated_lines_match_brute_force(docs, settings):
    got = Counter(map(tuple, without_repeated_lines(docs, settings).collect()))
    assert got == _without_lines([tuple(row) for row in docs.select("doc_id", "text").collect()])


def test_line_runs_are_compacted_and_can_be_used_again(spark):
    texts = [(i, f"line number {i % 7} of the test\nline number {i} of the test") for i in range(40)]
    lines = written(keyed_lines(spark.createDataFrame(texts, "doc_id long, text string")), "test-lines")
    runs = LineRuns(spark, LineSettings(runs_per_level=2), buckets=4)
    dropped = 0
    for first in range(0, 40, 5):
        dropped += runs.add(lines.where(F.col("doc_id").between(first, first + 4))).count()
        runs = LineRuns(spark, runs.settings, buckets=4, runs=tuple(runs.runs))
    assert dropped == 33  # all but the first seven documents have a line of one of these
    assert len(runs.runs) <= 4
    assert sum(spark.table(run.table).count() for run in runs.runs) == 40
    plan = lines.join(spark.table(runs.runs[0].table).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    runs.forget()


def _ranked(docs, items, k):
    def terms(text):
        return [term.translate(LOWER) for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    n = sum(1 for _, own in counts if own)
    total = sum(sum(own.values()) for _, own in counts)
    holders = Counter(term for _, own in counts for term in own)
    out = []
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, own_terms in wanted.items():
        scores = []
        for doc_id, own in counts:
            m = 50 + 50 * sum(own.values()) * n // total if total else 0
            score = 0
            for term in own_terms & own.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize("settings", [RankedSearch(), RankedSearch(k=3, block_bytes=300, width=2, item_bytes=40)])
def test_ranked_documents_match_brute_force(spark, settings):
    """Zipf-like made-up words, with many exact copies that tie, and odd rows."""
    random = np.random.default_rng(4)
    texts = [" ".join(f"w{word}" for word in random.zipf(1.3, random.integers(1, 60)) if word < 500) for _ in range(300)]
    rows = [(int(i), text) for i, text in zip(random.permutation(600), texts + texts[:150], strict=False)]
    rows += [(1000, None), (1001, ""), (1002, "?!"), (1003, "W1-w2_É w1\x00w1"), (None, "w1"), rows[0]]
    items = [(1, texts[0]), (2, "W3, w4. É"), (3, None), (4, ""), (5, "unheard of"), (6, texts[5]), (6, "w7"), (None, "w2 w2")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, score string").repartition(4)
    got = ranked_documents(docs, spark.createDataFrame(items, "item_id int, text string"), settings)
    assert got.schema["item_id"].dataType.simpleString() == "int"
    assert Counter(map(tuple, got.collect())) == _ranked(rows, items, settings.k)


@pytest.fixture(scope="module")
def aligner():
    with open(TOKENIZERS[0], encoding="utf-8") as definition, open(TOKENIZERS[1], "rb") as model:
        return Aligner(definition.read(), model.read())


def _aligned(text, aligner):
    """Groups as lists of ids on both sides, from the tokenizers' own encoders; None if the text isn't spelled."""
    first = Tokenizer.from_file(TOKENIZERS[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=TOKENIZERS[1])
    groups = {}
    for side, ids in enumerate((first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text))):
        entries = [(aligner.a, aligner.b)[side].entries[n] for n in ids]
        if not text or b"".join(entries) != f" {text}".encode():
            return None
        groups[side] = list(zip(np.cumsum([len(entry) for entry in entries]).tolist(), ids, strict=True))
    ends = sorted({end for end, _ in groups[0]} & {end for end, _ in groups[1]})
    return [[[n for end, n in groups[side] if low < end <= high] for side in (0, 1)] for low, high in zip([0, *ends], ends, strict=False)]


def _measures(groups):
    pairs = Counter((a, b) for one, other in groups for a in one for b in other)
    writing = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
    return (*sizes, len(groups), pairs.total(), hashlib.sha256(writing.encode()).hexdigest()), pairs


def test_alignment_by_parts_equals_that_of_whole_texts(aligner, monkeypatch):
    monkeypatch.setattr(token_alignment, "_MOST_PARTS", 50)
    monkeypatch.setattr(token_alignment, "_USUAL_LINKS", 3)
    odd = ["a  b", "a \n b", "x\n\n  y", "▁", "a ▁ b", " lead", "trail ", "<|endoftext|> </s> <s>", "é" * 300, "a" * 900, " " * 90, "日本語 テスト 😀😀", "\x00 a", "it's 12345 we'll\r\n\tc"]
    random = np.random.default_rng(0)
    letters = [*"ab 1.'\n\té日😀　\x1f<>|s", "  ", "<s>", " the ", " walking"]
    texts = odd + ["".join(random.choice(letters, random.integers(1, 40))) for _ in range(150)]
    for first in range(0, len(texts), 20):
        for text, got in zip(texts[first : first + 20], aligner.align(texts[first : first + 20]), strict=True):
            want = _aligned(text, aligner)
            assert (got is None) == (want is None), repr(text)
            if got:
                numbers, pairs = _measures(want)
                bits = token_alignment._PAIR_BITS
                assert (got.n_a, got.n_b, got.n_groups, got.n_links, got.digest) == numbers, repr(text)
                assert {(code >> bits, code & ((1 << bits) - 1)): n for code, n in zip(got.codes.tolist(), got.times.tolist(), strict=True)} == pairs


def test_aligned_documents_match_brute_force(spark, aligner):
    texts = ["The cat sat on the mat.", "Walking dogs, walking cats", "el niño pequeño", "", None, "▁ isn't spelled", "The cat", "x" * 300 + " the cat"]
    rows = [(i, text) for i, text in enumerate([*texts, *["The cat"] * 30])] + [(None, "The cat"), (2, "el niño pequeño")]
    groups = {text: _aligned(text, aligner) if text else None for _, text in rows}
    held = Counter(pair for _, text in rows if groups[text] for pair in _measures(groups[text])[1])
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    want = []
    for doc_id, text in rows:
        if not groups[text]:
            want.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        (*numbers, digest), pairs = _measures(groups[text])
        best = sum(n for pair, n in pairs.items() if held[pair] == most[pair[0]])
        want.append((doc_id, *numbers, best, sum(n * held[pair] for pair, n in pairs.items()), digest))
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, n_a string").repartition(3)
    assert Counter(map(tuple, aligned_documents(docs, *TOKENIZERS, block_bytes=60).collect())) == Counter(want)


def test_unlike_texts_made_to_collide_are_kept_apart(spark):
    """Made-up texts whose sums of powers are equal modulo 2^64 for any base."""
    ones = [bin(i).count("1") % 2 for i in range(1024)]
    rows = [(1, "".join("ab"[one] for one in ones)), (2, "".join("ba"[one] for one in ones))]
    docs = written(spark.createDataFrame(rows, "doc_id long, text string"), "test-collisions")
    assert [row.kept for row in near_duplicate_groups(docs).collect()] == [True, True]
    data = np.frombuffer("".join(text for _, text in rows).encode(), dtype=np.uint8)
    assert len(set(SubstringHashes(data).of(np.array([0, 1024]), np.array([1024, 2048])).tolist())) == 2
    # They do have shorter passages in common.
    assert all(row.n_removed < 1024 for row in without_repeated_chunks(docs).collect())


def test_links_within_a_cell_are_at_most_one_fewer_than_its_rows(spark):
    """Made-up short texts, all of one family: each differs from the first in one word, and most pairs are near copies."""
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[: i % 200], f"new{i}", *words[i % 200 + 1 :]])) for i in range(1500)]
    docs = written(spark.createDataFrame(rows, "doc_id long, text string"), "test-family")
    assert {row.component_id for row in near_duplicate_groups(docs).collect()} == {0}
    joined = JoinedComponents(np.arange(1500))
    every = np.arange(1500)
    for first in range(0, 1500, 500):
        joined.add(np.repeat(every[first : first + 500], 1500), np.tile(every, 500))
    assert len(joined.links) == 1499 and len(set(joined.component.tolist())) == 1


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where("doc_id < 0")
    items = spark.createDataFrame([(1, "a line")], "item_id long, text string")
    assert without_repeated_lines(none).count() == 0
    assert ranked_documents(none, items).count() == ranked_documents(docs, items.where("item_id < 0")).count() == 0
    assert aligned_documents(none, *TOKENIZERS).count() == 0
