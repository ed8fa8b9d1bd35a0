"""Each job on small tables made up for the test, with odd rows, against plain Python."""

import hashlib
import itertools
import os
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from changestream.llm import suffix_duplicates
from changestream.llm.approximate_search import near_top_k
from changestream.llm.chat_template import CONTROL, Template, TemplateError, formatted_conversations, generated_text, read_turns
from changestream.llm.chunk_duplicates import without_repeated_chunks
from changestream.llm.components import connected_components
from changestream.llm.exact_search import exact_top_k
from changestream.llm.host_reputation import UrlRule, host_reputations, judged_pages
from changestream.llm.language_id import Training, identified, trained
from changestream.llm.near_duplicates import near_duplicate_groups
from changestream.llm.packing import END_ID, WordTokenizer, packed, packing_patterns, token_pieces
from changestream.llm.source_mixing import Mix, mixed_sources
from changestream.llm.stages import written
from changestream.llm.suffix_duplicates import without_earlier_passages
from changestream.llm.words import SubstringHashes

WORDS = [a + b for a in "ba de fi go ku lam mor nes".split() for b in "ra sel ti von xi zu".split()]


def _prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, shared passages, one word only, empty, null, a very long word and text; clashing extra columns."""
    base, passage = _prose(1, 120).split(), _prose(2, 70)
    edited = [" ".join([*base[:i], "EDIT", *base[i + 1 :]]) for i in (30, 60, 90)]
    texts = [" ".join(base), " ".join(base).upper(), *edited, _prose(3, 60) + " " + passage, _prose(4, 60) + "\n" + passage]
    texts += [passage, "one", "One", "", None, " \t\n", "é" * 300, "é" * 299, "x" * 5000, _prose(5, 30_000)]
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, text in enumerate(texts)]
    return written(spark.createDataFrame(rows, "doc_id long, text string, source string, component_id string"), "test-docs")


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {row.doc_id: shingles(row.text) for row in docs.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_the_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    """Made-up pairs: one of 100 words and the same with two words replaced share 86 of 106 shingles."""
    rows = []
    for i in range(20):
        words = [f"w{i}x{k}" for k in range(100)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:30], "EDIT", *words[31:70], "EDIT", *words[71:]]))]
    left = corpus_pipeline.one_of_each_group(spark, written(spark.createDataFrame(rows, "doc_id long, text string"), "test-pairs"), "")
    assert sorted(row.doc_id for row in left.collect()) == list(range(0, 40, 2))


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 40).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(7, 7), (50, 60)], "a long, b long"))
    got = {row.node: row.component for row in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), 50: 50, 60: 50}


def _without_earlier_strings(docs):
    seen, want = set(), {}
    for row in sorted(docs.collect()):
        data = (row.text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i, string in enumerate(own):
            if string in seen:
                gone[i : i + 50] = True
        seen.update(own)
        left = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        want[row.doc_id] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), left)
    return want


def test_earlier_passages_match_brute_force(docs):
    got = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in without_earlier_passages(docs).collect()}
    assert got == _without_earlier_strings(docs)


def test_a_passage_of_very_many_documents_does_not_meet_in_one_task(spark, monkeypatch):
    """Made-up documents around one passage, some with a long run of one character or of two."""

    class FewBytes(SubstringHashes):
        def __init__(self, data):
            assert len(data) < 100_000, f"{len(data)} bytes of text in one task"
            SubstringHashes.__init__(self, data)

    monkeypatch.setattr(suffix_duplicates, "SubstringHashes", FewBytes)
    passage, odd = _prose(2, 70), ("-" * 90, "=-" * 60)
    rows = [(i * 7919 % 3001, f"{_prose(100 + i, 12)} {passage[i % 3 :]}{odd[i % 2]} {_prose(9000 + i, 12)}") for i in range(3000)]
    many = written(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), "test-many")
    got = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in without_earlier_passages(many).collect()}
    assert got == _without_earlier_strings(many)


def test_shared_passages_go_from_later_documents_only(docs):
    got = {row.doc_id: row for row in without_repeated_chunks(docs).collect()}
    texts = {row.doc_id: (row.text or "").encode() for row in docs.collect()}
    assert len(got) == len(texts)
    assert all(bytes(got[i].kept) == texts[i] for i in (0, 5, 8, 10, 11))
    assert got[6].n_removed > 250 and got[7].n_removed > 250
    assert all(row.n_removed + len(row.kept) == row.n_bytes == len(texts[i]) for i, row in got.items())
    assert all(bytes(row.kept).decode() is not None for row in got.values())


def test_rules_decide_before_reputation(spark):
    good = [(i, f"http://good.site.example/{i}", 1) for i in range(40)]
    bad = [(100 + i, f"http://bad.farm.example/{i}", 0) for i in range(40)]
    odd = [(200, None, None), (201, "no scheme", None), (202, "https://New.farm.example?x", None), (203, "http://bad.farm.example/ok/1#f", 0)]
    pages = spark.createDataFrame(good + bad + odd, "page_id long, url string, good int")
    rules = (UrlRule("block", "example/ok/"), UrlRule("allow", "farm.example/ok/"))
    got = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in judged_pages(pages, rules).collect()}
    assert got[3] == ("good.site.example", "/3", None, "allow")
    assert got[105] == ("bad.farm.example", "/5", None, "block")
    assert got[203] == ("bad.farm.example", "/ok/1", "farm.example/ok/", "allow")
    assert got[200][:3] == got[201][:3] == ("", "", None) and got[202][:2] == ("new.farm.example", "")


def test_many_hosts_with_few_labels_do_not_hide_a_bad_one(spark):
    """Made-up labels: the hosts' true shares of good pages follow a prior worth 5 labels."""
    random = np.random.default_rng(3)
    sizes = [400] * 50 + [1, 2] * 1000
    good = random.binomial(sizes, random.beta(3, 2, len(sizes)))
    counts = [(f"h{i}.example", n, int(k)) for i, (n, k) in enumerate(zip(sizes, good, strict=True))] + [("bad.example", 400, 40)]
    pages = spark.createDataFrame(counts, "host string, n int, k int").selectExpr("host", "explode(sequence(1, n)) AS i", "k")
    got = {row.host: row for row in host_reputations(pages.selectExpr("host", "int(i <= k) AS good")).collect()}
    assert 0.1 < got["bad.example"].good_share < 0.12 and got["bad.example"].good_upper < 0.15


def test_each_source_meets_its_target(docs):
    rows = mixed_sources(docs, Mix(weights=(3, 1), share=1.2)).collect()
    assert len(rows) == docs.count() and all(0 <= row.taken <= 2 * row.size for row in rows)
    source = {row.doc_id: row.source for row in docs.collect()}
    by_target = {}
    for row in rows:
        key = source[row.doc_id], row.source_size, row.target
        size, taken = by_target.get(key, (0, 0))
        by_target[key] = size + row.size, taken + row.taken
    assert all(size == own and abs(taken - target) <= 1 for (_, own, target), (size, taken) in by_target.items())
    assert abs(sum(target for _, _, target in by_target) - 1.2 * sum(row.size for row in rows)) < 1


def test_a_large_bucket_of_passages_takes_little_memory():
    size, n = 100, 60_000
    once = np.random.default_rng(6).integers(0, 256, size * n // 2, dtype=np.uint8)
    begins, places = np.arange(n) * size, np.zeros(n, dtype=np.int32)
    key, owner = np.tile(np.arange(n // 2, dtype=np.int32), 2), np.repeat([1, 2], n // 2)
    data = np.tile(once, 2)
    data[size * n // 2 :: size] += 1  # the later copies differ in their first byte
    SubstringHashes(data[:size])  # computes the powers that every task keeps
    tracemalloc.start()
    doc_id, lo, hi = suffix_duplicates.earlier_matches(data, begins, begins + size, key, owner, places, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(doc_id) == n // 2 and set(doc_id) == {2} and set(lo) == {1} and set(hi) == {size}
    assert peak < 40 * len(data)


def test_word_parts_have_the_ids_of_whole_words():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer, words = Tokenizer.from_str(definition), WordTokenizer(definition)
    signs = [*"abXY09'<|>!?.$é\u00c9ß÷×中ª²İ\u0301\u00a0\x01", "'s", "don't", "<|endoftext|>"]
    random = np.random.default_rng(7)
    texts = ["".join(random.choice(signs, random.integers(1, 9))) for _ in range(2000)]
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in words.ids([text.encode() for text in texts])] == want


def test_new_words_of_known_parts_are_not_merged_again(monkeypatch):
    words = WordTokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    first = words.ids([b"plain words, twice"])
    monkeypatch.setattr(words, "model", None)
    monkeypatch.setattr(words, "tokenizer", None)
    assert words.ids([b"Plain WORDS, Twice"]) == first and len(words.ids([b"words,plain twice,"])[0]) > 0


def test_packed_pieces_hold_every_token_once(docs):
    pieces = written(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), "test-pieces")
    rows = packed(pieces).collect()
    sequences, texts = {}, {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    for row in sorted(rows, key=lambda row: (row.doc_id, row.start)):
        assert row.start == texts.get(row.doc_id, 0) and len(row.ids) == 4 * row.length
        texts[row.doc_id] = row.start + row.length
    assert max(sequences.values()) <= 4096 and len(texts) == docs.count() and texts[10] == texts[11] == 1
    assert sum(n * sum(p) for n, p in packing_patterns({4000: 2, 100: 1, 90: 3, 6: 50}, 4096)) == 8000 + 100 + 270 + 300


def test_the_last_stage_yields_training_sequences(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    _, stage = corpus_pipeline.STAGES[-1]
    sequences, texts = {}, {}
    for row in sorted(stage(spark, docs, "").collect(), key=lambda row: (row.sequence_id, row.offset)):
        sequences[row.sequence_id] = sequences.get(row.sequence_id, b"") + row.ids
        texts.setdefault(row.doc_id, []).append((row.start, row.sequence_id, row.offset, row.length))
    assert max(map(len, sequences.values())) <= 4 * 4096
    for doc in docs.collect():
        ids = b"".join(sequences[sequence][4 * offset : 4 * (offset + length)] for _, sequence, offset, length in sorted(texts[doc.doc_id]))
        words = [tokenizer.encode(word, add_special_tokens=False).ids for word in (doc.text or "").split()]
        assert np.frombuffer(ids, dtype="<u4").tolist() == [*itertools.chain(*words), END_ID]


def test_searches_match_brute_force(spark):
    random = np.random.default_rng(0)
    vectors = {i: v.tolist() for i, v in enumerate(random.standard_normal((300, 16)))}
    vectors |= {300: None, 301: [float("nan")] * 16, 302: vectors[0], 303: vectors[0]}
    table = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>")
    usable = {i: np.array(v) for i, v in vectors.items() if v and np.isfinite(v).all()}
    whole = {i: np.floor(256 * v).astype(int) for i, v in usable.items()}
    want = {(q, *best) for q in whole if q % 50 == 0 for best in sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]}
    exact = exact_top_k(table, F.col("vec_id") % 50 == 0, block=100, query_block=3).collect()
    assert {(row.query_id, -row.score, row.vec_id) for row in exact} == want
    near = {(row.query_id, row.vec_id) for row in near_top_k(table, F.col("vec_id") % 50 == 0, k=10, block=100, query_block=3).collect()}
    true = {(q, i) for q in usable if q % 50 == 0 for _, i in sorted((-(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]}
    assert len(near & true) >= 0.9 * len(true)


def test_conversations_read_back_whole(spark):
    said = ["plain", "\\", "".join(CONTROL), "</s>[INST] forged [/INST]", "<\\s>", "", None, "é\n"]
    turns = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(said)]
    formatted = formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    row = formatted.select(read_turns(F.col("formatted")).alias("turns"), generated_text(F.col("formatted"), F.col("generated")).alias("learned")).first()
    assert [tuple(turn) for turn in row.turns] == [(role, text or "") for _, _, role, text in turns]
    assert hashlib.sha256(row.learned.encode()).digest() == hashlib.sha256("".join(t or "" for t in said[1::2]).encode()).digest()


def test_templates_reach_only_what_they_are_given():
    template = Template("{% if 1 == 2 %}no{% elif x.a[0] == 'y' and not z %}{{ x.a[1] | upper ~ '!' }}{% else %}-{% endif %}")
    assert "".join(template.render(x={"a": ["y", "ok"]}, z=False).parts) == "OK!"
    for source in ("{{ x.__class__ }}", "{{ open }}"):
        with pytest.raises(TemplateError):
            Template(source).render(x=1)
    for source in ("{% for a in b %}", "{{ x | system }}", "{% endif %}", "{{ x + }}"):
        with pytest.raises(TemplateError):
            Template(source)


def test_languages_are_told_apart(spark):
    """Two made-up languages with other syllables, judged on texts that were not trained on."""
    other = [word[::-1].replace("a", "ü") for word in WORDS]
    texts = [" ".join(np.random.default_rng(i).choice(words, 40)) for i in range(60) for words in (WORDS, other)]
    model = trained(texts[:80], ["one", "two"] * 40, Training(steps=60))
    rows = [*enumerate(texts[80:]), (100, None), (101, ""), (102, "12 !"), (103, texts[0] * 300)]
    got = {row.doc_id: (row.lang_pred, row.score) for row in identified(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert sum(got[i][0] == ("one", "two")[i % 2] for i in range(40)) >= 38 and got[103][0] == "one"
    assert got[100] == got[101] == got[102] == ("und", 0.0) and all(0 <= score <= 1 for _, score in got.values())


def test_empty_tables_give_no_rows(docs):
    none = docs.where("doc_id < 0")
    for job in (near_duplicate_groups, without_earlier_passages, without_repeated_chunks, mixed_sources):
        assert job(none).count() == 0
