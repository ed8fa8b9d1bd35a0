"""The jobs over a folder of tables, on small tables made up for the test and on empty ones, against plain Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from changestream.llm import approximate_search, host_reputation, queries, stages

ENGLISH = "the river runs past old houses and people walk along it when evening comes with light rain".split()
GERMAN = "der fluss zieht an alten häusern vorbei und die leute gehen dort am abend bei leichtem regen".split()
TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")


def _words(seed, words, n):
    return " ".join(np.random.default_rng(seed).choice(words, n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents in two languages with copies and odd texts, and pages whose outcomes their documents' labels give."""
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [(_words(i, (ENGLISH, GERMAN)[i % 2], 60), ("en", "de")[i % 2]) for i in range(120)]
    texts += [(texts[0][0], "en"), (None, "en"), ("", None), ("12 34", None), (_words(500, ENGLISH, 9_000) + "\n</s> x\n", None)]
    docs = [(i, text, lang, (None, "web", "books", "code")[i % 4], len(text or "")) for i, (text, lang) in enumerate(texts)]
    pages = [(i, f"https://{('Good', 'bad')[i % 2]}.site{i % 2}.example/a/{i}.html?q") for i in range(120)]
    pages += [(200, "http://a.example.org/es/7"), (201, "http://notexample.org/es/7"), (202, None), (203, "mailto:x"), (204, "http://x.com/de")]
    labels = [(i, 1 - i % 2, 0) for i in range(120)] + [(0, 1, 0), (3, None, None)]
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("pages", pages, "page_id long, url string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _documents(spark, tables):
    return {row.doc_id: row for row in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_urls_are_judged_by_rules_and_by_the_labels_of_their_documents(spark, tables):
    got = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in queries.judged_urls(spark, tables).collect()}
    assert len(got) == 125
    for i in range(120):
        host = ("good.site0.example", "bad.site1.example")[i % 2]
        assert got[i] == (host, f"/a/{i}.html", None, ("allow", "block")[i % 2])
    assert got[200] == ("a.example.org", "/es/7", "example.org/es/", "block")
    assert got[201] == ("notexample.org", "/es/7", "org/", "allow")
    assert got[202][:3] == got[203][:3] == ("", "", None) and got[204][:3] == ("x.com", "/de", None)


def test_clean_hosts_do_not_inherit_from_strangers_under_a_listed_suffix(spark):
    listed = ["// made up for the test", "", "nz", "co.nz", "*.ck", "!www.ck  note", "a.b.example"]
    suffixes = host_reputation.public_suffixes(listed)
    assert suffixes == ("co.nz", "*.ck", "!www.ck", "a.b.example")
    hosts = {"x.good.co.nz": "good.co.nz", "x.y.any.ck": "y.any.ck", "x.www.ck": "www.ck", "x.y.a.b.example": "y.a.b.example", "x.y.nz": "y.nz", "": ""}
    table = spark.createDataFrame([(host,) for host in hosts], "host string")
    assert {row.host: row.domain for row in table.select("host", host_reputation._under_suffix(F.col("host"), suffixes, 1).alias("domain")).collect()} == hosts

    pages = [(f"bad{i % 9}.co.nz", 0) for i in range(900)] + [("good.co.nz", 1)] * 3 + [(f"fine{i % 9}.org", 1) for i in range(900)]
    table = spark.createDataFrame(pages, "host string, good int")
    apart = host_reputation.host_reputations(table, host_reputation.Reputation(long_suffixes=suffixes))
    together = host_reputation.host_reputations(table, host_reputation.Reputation(long_suffixes=()))
    share = [{row.host: row.good_share for row in found.collect()}["good.co.nz"] for found in (apart, together)]
    assert share[0] > share[1]


def test_mixing_keeps_documents_without_an_id(spark):
    rows = [(None, "one two three", "a", "x"), (None, "four five", "a", "y"), (1, "six seven", "a", "z")]
    docs = stages.written(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), "test-ids")
    mixed = corpus_pipeline.mixed_to_weights(spark, docs, "").collect()
    assert {row.lang for row in mixed} >= {"x", "y"} and len(mixed) >= 3


def test_sources_get_their_share_by_weight(spark, tables):
    docs = _documents(spark, tables)
    size, weight = defaultdict(int), {"books": 5, "code": 2, "web": 1, None: 5}
    for doc in docs.values():
        size[doc.source] += len(re.findall(r"[^\x20\x09-\x0D]+", doc.text or ""))
    target, left = {}, 1.5 * sum(size.values())
    while len(target) < len(size):
        level = left / sum(weight[s] for s in size if s not in target)
        full = [s for s in size if s not in target and weight[s] * level > 2 * size[s]]
        target |= {s: 2.0 * size[s] for s in full} if full else {s: weight[s] * level for s in size if s not in target}
        left = 1.5 * sum(size.values()) - sum(target.values())
    taken = defaultdict(int)
    for row in queries.mixed_documents(spark, tables).collect():
        source = docs[row.doc_id].source
        taken[source] += row.taken
        assert row.source_size == size[source] and row.target == pytest.approx(target[source]) and row.taken <= 2 * row.size
    assert all(abs(taken[source] - target[source]) <= 1 for source in size)


def test_packed_ids_are_those_of_whole_texts(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = defaultdict(list)
    for row in queries.packed_documents(spark, tables).collect():
        pieces[row.doc_id].append(row)
    docs = _documents(spark, tables)
    assert pieces.keys() == docs.keys()
    for i, doc in docs.items():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert sum(row.length for row in pieces[i]) == len(ids)
        for row in pieces[i]:
            assert row.doc_tokens == len(ids) and row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())


def test_no_language_is_learned_from_held_out_documents(spark, tables, tmp_path):
    docs = _documents(spark, tables)
    held_out = {i for i in docs if zlib.crc32(str(i).encode()) % 3 == 1}
    got = {row.doc_id: row for row in queries.document_languages(spark, tables).collect()}
    assert {i for i, row in got.items() if row.held_out} == held_out and got.keys() == docs.keys()
    judged = [i for i in held_out if i < 120]
    assert sum(got[i].lang_pred == docs[i].lang for i in judged) >= 0.95 * len(judged)
    assert got[121].lang_pred == got[122].lang_pred == got[123].lang_pred == "und"

    wrong = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, "xx").otherwise(F.col("lang"))
    spark.read.parquet(f"{tables}/documents.parquet").withColumn("lang", wrong).write.parquet(f"{tmp_path}/documents.parquet")
    assert "xx" not in {row.lang_pred for row in queries.document_languages(spark, str(tmp_path)).collect()}


def test_digests_cover_every_turn_and_only_what_was_generated(spark):
    turns = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "[/INST] é"), (1, 2, "assistant", None), (2, 0, "user", "\\")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {row.conv_id: row for row in queries.conversation_digests(table).collect()}
    for conversation, row in got.items():
        own = [(role, text or "") for conv_id, _, role, text in turns if conv_id == conversation]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert len(got) == 2


def test_the_index_passes_over_most_of_clustered_vectors():
    random = np.random.default_rng(0)
    rows = random.standard_normal((64, 64))[random.integers(0, 64, 8_000)] + 0.25 * random.standard_normal((8_000, 64))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    ids = np.arange(8_000)
    asked = ids[::20]
    settings = 20, 8, 0.9, 512
    read = sum(len(q) * len(r) for q, r, _ in approximate_search.verified(ids, rows, asked, rows[asked], *settings))
    assert read < 0.5 * len(asked) * len(rows)
    query, row, score = approximate_search.best_rows(*approximate_search.project_and_verify(ids, rows, asked, rows[asked], *settings), 20)
    products = rows[asked] @ rows.T
    products[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-products, axis=1)[:, :20]
    assert len(set(zip(query, row)) & {(q, r) for q, best in zip(asked, true) for r in best}) >= 0.9 * true.size
    assert np.allclose(score, products[query // 20, row])


def test_the_pipeline_packs_what_every_stage_keeps(spark, tables):
    docs = _documents(spark, tables)
    packed = corpus_pipeline.run(spark, tables).collect()
    kept = {row.doc_id for row in packed}
    assert kept <= docs.keys() and not kept & {120, 121, 122, 123}
    assert max(row.offset + row.length for row in packed) <= 4096 and all(len(row.ids) == 4 * row.length for row in packed)


def test_empty_tables_give_no_rows(spark, data_root, tmp_path):
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = (
        queries.judged_urls,
        queries.highest_products,
        queries.near_neighbours,
        queries.packed_documents,
        queries.document_languages,
        queries.documents_without_repeated_chunks,
        queries.documents_for_benchmark_items,
        corpus_pipeline.run,
    )
    for job in jobs:
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
    assert queries.conversation_digests(spark.read.parquet(f"{tmp_path}/conversations.parquet")).count() == 0
