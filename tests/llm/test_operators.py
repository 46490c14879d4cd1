"""Corpus operators on small made-up tables, against plain versions of the same rule."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from postflow.llm import repeats
from postflow.llm.decontaminate import find_benchmark_items
from postflow.llm.fingerprints import edit_sensitivity, fingerprint_documents
from postflow.llm.jaccard import distinct_shingles, link_similar, one_of_each_class
from postflow.llm.language import identify_language, train_language
from postflow.llm.packing import pack_documents
from postflow.llm.pages import extract_main_text, main_text
from postflow.llm.quality import score_quality, train_quality
from postflow.llm.repeats import remove_repeats, without_repeats
from postflow.llm.samples import held_out
from postflow.llm.storage import tokenizer_path
from postflow.llm.token_files import read_token_files, write_token_files
from postflow.llm.toxicity import score_toxicity, train_toxicity
from postflow.sources.tables import read_table
from tests.llm.texts import COLUMNS, SCHEMA, odd_texts, rows_of


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_sets(texts):
    sets = distinct_shingles(pa.array(texts, pa.string()), 5)
    return [set(sets.hashes[a:b].tolist()) for a, b in zip(sets.bounds[:-1], sets.bounds[1:])]


def plain_ids(text, end):
    ids = Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], dtype="<u4")


def test_links_and_classes_equal_comparing_all_pairs(docs, texts):
    sets = shingle_sets([t for _, t in texts])
    near = [[i != j and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in range(len(texts)) if near[i][j])]) for i in range(len(texts))]
    want = Counter()
    for i, (doc_id, _) in enumerate(texts):
        ids = [texts[j][0] for j in range(len(texts)) if label[j] == label[i] and texts[j][0] is not None]
        want[doc_id, min(ids, default=None), sum(near[i])] += 1
    found = link_similar(docs)
    assert Counter(tuple(r) for r in found.select("doc_id", "class_id", "n_links").collect()) == want
    kept = one_of_each_class(docs)
    assert kept.columns == COLUMNS
    assert kept.count() == len({label[i] if sets[i] else texts[i] for i in range(len(texts))})


def plain_grams(text, n):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}, len(words)


def test_benchmark_items_equal_comparing_all_pairs(spark, docs, texts):
    long = texts[12][1].split()
    # Made-up items: copied, cut, changed, too short, blank, absent, and taken from places far apart.
    items = [(1, " ".join(long[9000:9040])), (2, " ".join([*long[50:80], "new", "words", "here"])), (3, "two words"), (4, None),
             (5, "?"), (6, " ".join(long[100:104])), (7, " ".join([*long[5:10], *long[300:330]][:8])), (8, "not to be found in any text at all"),
             (9, " ".join(long[700:707])), (9, " ".join(long[700:707])), (10, " ".join(long[8000:8003]).upper()), (11, long[77]),
             (12, " ".join([*long[100:130], *long[630:660]])), (13, " ".join(w for i in range(5) for w in long[900 * i : 900 * i + 26])),
             (14, " ".join([*long[40:52], *long[2040:2052]])), (15, " ".join(long[400:700])),
             (16, " ".join([*long[40:50], *long[2040:2050]]))]
    want = {}
    for item, item_text in items:
        n = min(5, plain_grams(item_text, 1)[1])
        wanted = plain_grams(item_text, n)[0] if n else set()
        for doc, text in texts:
            own = plain_grams(text, n)[0] if n else set()
            if wanted and len(wanted & own) >= 0.8 * len(wanted):
                want[doc, item] = pytest.approx(len(wanted & own) / len(wanted))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = find_benchmark_items(docs, table).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in got} == want and len(got) == len(want) >= 11
    assert {i for d, i in want if d == 13 and i >= 10} == {10, 11, 12, 13, 14, 15}
    assert find_benchmark_items(docs, table.where("item_id = 4")).count() == 0
    assert {r.item_id for r in find_benchmark_items(docs, table.where("item_id = 10")).collect()} == {10}


def plain_repeats(texts, length):
    first: dict[bytes, tuple] = {}
    rank = {i: (doc_id is None, doc_id or 0) for i, (doc_id, _) in enumerate(texts)}
    data = [(t or "").encode() for _, t in texts]
    for i, text in enumerate(data):
        for p in range(len(text) - length + 1):
            key = text[p : p + length]
            first[key] = min(first.get(key, ((True, 1 << 62), 0)), (rank[i], p))
    want = Counter()
    for i, text in enumerate(data):
        gone = np.zeros(len(text) + 1, dtype=bool)
        for p in range(len(text) - length + 1):
            if first[text[p : p + length]] < (rank[i], p):
                gone[p : p + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want[texts[i][0], len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept] += 1
    return want


def found_repeats(docs, length):
    got = remove_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    return Counter((*r[:4], bytes(r[4])) for r in got)


def test_repeats_equal_looking_at_every_string(docs, texts):
    length = 100
    want = plain_repeats(texts, length)
    assert found_repeats(docs, length) == want
    left = without_repeats(docs, length)
    assert left.columns == COLUMNS
    emptied = sum(n for (_, size, removed, _, _), n in want.items() if size and size == removed)
    assert emptied and left.count() == len(texts) - emptied


def test_more_text_makes_more_groups_and_the_same_cuts(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_TEXT", 3000)
    assert found_repeats(docs, 100) == plain_repeats(texts, 100)


def test_strings_of_crowded_grams_equal_looking_at_every_string(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 4)
    assert found_repeats(docs, 100) == plain_repeats(texts, 100)


def test_a_line_that_very_many_documents_share(spark, monkeypatch):
    whole = repeats.repeated_strings

    def bounded(rows, prefixes, *more):
        assert np.bincount(np.cumsum(prefixes < repeats.GRAM)).max() <= 20_000, "one task has all suffixes of a gram"
        return whole(rows, prefixes, *more)

    monkeypatch.setattr(repeats, "repeated_strings", bounded)
    # Made-up documents: one line of 90 bytes, each time amid other text.
    line = "This line stands in every one of the documents, whatever else they may have to say to you."
    texts = [(i, f"{i * 7919 % 100_003:06d}{i % 20_011:06d}{line} End") for i in range(30_000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    want = plain_repeats(texts, 100)
    assert sum(n for (_, _, removed, _, _), n in want.items() if removed) > 1000
    assert found_repeats(docs, 100) == want


def test_edited_texts_follow_descending_ids(docs, texts):
    # Repeated ids may come in either order, so the plain version looks at unique ones.
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = sorted(((r.doc_id, r.text or "") for r in unique.collect()), reverse=True)
    got = {r.doc_id: r for r in edit_sensitivity(unique).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        swapped = len(text) // 3
        edited = text[: len(text) - swapped] + after[:swapped]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc_id].near_next <= 1
    assert got[13].near_edited > 0.5 > got[13].near_next
    assert edit_sensitivity(docs).count() == len(texts)


def test_packing_plan_takes_no_more_python_workers(docs, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("rows of a list pass through a pool of Python workers of their own")

    monkeypatch.setattr(SparkContext, "parallelize", refuse)
    assert pack_documents(docs, tokenizer_path(), capacity=64).count()


def test_packing_places_every_token_once(docs, texts):
    rows = pack_documents(docs, tokenizer_path(), capacity=64).collect()
    filled: dict[int, list] = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= 64
    want = Counter()
    for doc_id, text in texts:
        ids = plain_ids(text, 0)
        start = 0
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            want[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
            start = end
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    assert len(filled) <= sum(r.length for r in rows) // 64 + 2


def test_token_files_give_back_what_was_written(docs, texts, tmp_path):
    write_token_files(docs, str(tmp_path / "files"), tokenizer_path(), end_id=2)
    got = sorted(read_token_files(docs.sparkSession, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id is not None for r in got] == sorted(r.doc_id is not None for r in got)
    assert [r.doc_id for r in got if r.doc_id is not None] == sorted(i for i, _ in texts if i is not None)
    at = 0
    for r in got:
        assert r.start == at
        at += r.n_tokens
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter(
        (i, len(ids), zlib.crc32(ids)) for i, ids in ((i, plain_ids(t, 2)) for i, t in texts))


def test_models_learn_what_labels_mark(spark, mid_dir, docs, texts):
    corpus = read_table(spark, mid_dir, "documents")
    learning = ~held_out(F.col("doc_id"), 4, 2)
    labels = read_table(spark, mid_dir, "labels")
    languages = corpus.select("doc_id", F.col("lang").alias("label"))
    language = train_language(corpus, languages.where(learning))
    judged = identify_language(corpus.where(~learning), language)
    assert judged.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    good = labels.select("doc_id", F.col("quality").alias("label"))
    quality = train_quality(corpus, good.where(learning))
    judged = score_quality(corpus.where(~learning), quality).join(good, "doc_id")
    assert judged.select(F.avg(((F.col("score") >= 0.7).cast("int") == F.col("label")).cast("int"))).first()[0] > 0.95
    toxic = labels.select("doc_id", F.col("toxic").alias("label"))
    toxicity = train_toxicity(corpus, toxic.where(learning))
    judged = score_toxicity(corpus.where(~learning), toxicity).join(toxic, "doc_id")
    means = {r.label: r.score for r in judged.groupBy("label").agg(F.avg("score").alias("score")).collect()}
    assert means[1] > means[0] + 0.3

    for scored in (identify_language(docs, language), score_quality(docs, quality), score_toxicity(docs, toxicity)):
        rows = scored.collect()
        assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    named = {r.text: r.lang_pred for r in identify_language(docs, language).collect()}
    assert named[None] == named[""] == named["!!! ???"] == "und"


def test_empty_tables(spark, none, tmp_path):
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    items = spark.createDataFrame([(1, "some words that are in no document at all")], "item_id bigint, text string")
    write_token_files(none, str(tmp_path / "files"), tokenizer_path(), 2)
    for result in (
            link_similar(none), one_of_each_class(none), find_benchmark_items(none, items), remove_repeats(none), without_repeats(none),
            edit_sensitivity(none), fingerprint_documents(none), pack_documents(none, tokenizer_path()),
            read_token_files(spark, str(tmp_path / "files")), score_quality(none, train_quality(none, labels)),
            score_toxicity(none, train_toxicity(none, labels)),
            identify_language(none, train_language(none, labels.withColumn("label", F.col("label").cast("string")))),
            extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string"))):
        assert result.count() == 0


def test_untrained_models_score_all_texts_alike(docs, spark):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id bigint, label int")
    for scored in (score_quality(docs, train_quality(docs, labels)), score_toxicity(docs, train_toxicity(docs, labels))):
        assert scored.select("score").distinct().count() == 1


def test_page_texts_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>Words of a page, more than a few of them.</p>", "old"), (2, None, None), (None, "", "")],
                                  "page_id bigint, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "text", "n_chars"]
    assert sorted((r.n_chars, r.text) for r in got.collect()) == [(0, ""), (0, ""), (41, "Words of a page, more than a few of them.")]


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar">{}</div>', '<div class="has-sidebar">{}</div>', '<form id="page" action="/">{}</form>',
    '<form><div class="layout comments-open"><div class="widget-area">{}</div></div></form>', "<div>{}</div>"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_around_the_page_do_not_hide_its_article(wrapper, tag):
    # A made-up page: a short article, and more text in its comments and sidebar.
    said = [f"Paragraph {i} of the article tells in a few plain words what happened on that day in town." for i in range(4)]
    other = "Somebody writes at length about something else, as people do below articles, and does not come to an end. " * 3
    page = wrapper.format(
        '<ul class="menu"><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
        f"<{tag}>{''.join(f'<p>{p}</p>' for p in said)}</{tag}>"
        f'<div class="sidebar"><p>{other}</p></div><div id="comments">{f"""<div class="comment"><p>{other}</p></div>""" * 5}</div>')
    assert main_text(f"<html><body>{page}<footer>All rights reserved by the owner.</footer></body></html>").split("\n") == said


def test_pipeline_stages_keep_documents_and_drop_what_they_should(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), name)
        assert docs.columns == columns
        assert 0.5 * kept < docs.count() <= kept
        kept = docs.count()
    items = read_table(spark, odd_dir, "benchmark")
    assert find_benchmark_items(docs, items).count() == 0
    assert link_similar(docs).where("not stands").count() <= 0.02 * kept
    name, stage = corpus_pipeline.STAGES[-1]
    assert stage(spark, docs, odd_dir).where("piece = 0").count() == kept
