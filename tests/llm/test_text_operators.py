"""The text operators against brute force, the tokenizer libraries and small invented rows."""

import hashlib
import html
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from lifecart.llm import (byte_bpe, domain_scoring, fingerprints, jobs, neighbours, packing, page_text, passages, quality,
                          sharding, simhash)

DOCS = "doc_id long, text string"
#: Invented rows: null, empty, white space, one word, repeated texts, wide characters.
ODD_TEXTS = [None, "", " \t\n ", "one", "a b c d", "a b c d", "İstanbul ΣΑΣ  it's  'll\x1c! \xa0é", "日本語 12 345\n\n\nx  ", "<|endoftext|>", "x" * 5000]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(f"w{rng.randrange(20_000)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(list(enumerate(ODD_TEXTS)), DOCS)


@pytest.fixture(scope="module")
def tables(odd_dir, spark):
    return {name: jobs.table(spark, odd_dir, name) for name in ("documents", "labels", "pages", "embeddings")}


def test_jump_shards_match_the_loop_and_move_little(spark, odd):
    def draw(key, bucket):
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42)
        return (xxhash.xxh64_intdigest(bucket.to_bytes(8, "little"), seed) >> 33) + 1

    docs = spark.range(3000).selectExpr("id AS doc_id", "CAST(id % 3 AS STRING) AS text")
    rows = sharding.shard_documents(docs, 24).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    assert 60 < sum(r.grown_shard == 24 for r in rows) < 200
    assert all(r.shard == shard_from_zero(r.doc_id, 24, draw) for r in rows)
    for number in range(24):
        slots = sorted(r.slot for r in rows if r.shard == number)
        assert slots == list(range(len(slots)))
    first = {r.doc_id: r for r in sharding.shard_documents(odd, 24).collect()}
    for key, text in enumerate(ODD_TEXTS):
        body = (text or "").encode()
        assert (first[key].size, first[key].text_crc32) == (len(body) + 8, zlib.crc32(body))
    assert sharding.shard_documents(odd.limit(0), 24).count() == 0


def shard_from_zero(key, shards, draw):
    at, ahead = 0, int(2**31 / draw(key, 0))
    while ahead < shards:
        at, ahead = ahead, int((ahead + 1) * 2**31 / draw(key, ahead))
    return at


def test_simhash_groups_match_brute_force(spark, tables, odd):
    docs = tables["documents"].select("doc_id", "text").union(odd.selectExpr("doc_id + 1000000", "text"))
    found = simhash.group_near_duplicates(docs, shard=64).toPandas()
    bits = np.array([int(x, 16) for x in found.fingerprint], np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits) <= 3
    label = found.doc_id.to_numpy()
    while True:
        least = np.where(near, label, label.max()).min(1)
        if (least == label).all():
            break
        label = least
    assert (label == found.component_id).all()
    text = "One two THREE two"
    words = [b"one two three", b"two three two"]
    votes = [sum(xxhash.xxh64_intdigest(w, 42) >> b & 1 for w in words) for b in range(64)]
    assert simhash.fingerprint(text.encode(), 3) == sum(1 << b for b in range(64) if votes[b] > 1)
    assert simhash.group_near_duplicates(odd.limit(0)).count() == 0


def test_shared_passages_are_found_and_cut(spark):
    rng = random.Random(1)
    shared, long = prose(rng, 60), prose(rng, 120).split()
    fuzzy = [w if rng.random() > 0.08 else "other" for w in long]
    fuzzy.insert(60, "inserted")
    texts = {i: prose(rng, 200) for i in range(30)} | {
        100: f"{prose(rng, 40)} {shared} {prose(rng, 9)}", 101: f"{prose(rng, 140)} {shared}", 102: shared,
        103: " ".join(shared.split()[:40]), 200: f"{prose(rng, 30)} {' '.join(long)}", 201: f"{' '.join(fuzzy)} {prose(rng, 70)}"}
    docs = spark.createDataFrame([*texts.items(), *((900 + i, t) for i, t in enumerate(ODD_TEXTS))], DOCS)
    found = {r.doc_id: r for r in passages.shared_passages(docs).collect()}
    assert set(found) == {101, 102, 201}
    assert (found[101].start, found[101].words, found[101].source_id, found[101].source_start) == (140, 60, 100, 40)
    assert found[201].source_id == 200 and found[201].words >= 110 and 0.8 <= found[201].similarity < 1
    left = {r.doc_id: r.text for r in passages.cut_passages(docs, passages.shared_passages(docs)).collect()}
    assert left[100] == texts[100] and left[102] == "" and len(left[101].split()) == 140 and left[900] is None
    assert passages.shared_passages(docs.limit(0)).count() == 0


def test_rows_that_repeat_a_key_lose_their_own_passages_only(spark):
    rng = random.Random(11)
    shared, before, after, other = (prose(rng, words) for words in (60, 40, 30, 120))
    rows = [(1, f"{shared} {prose(rng, 50)}"), (2, f"{before} {shared} {after}"), (2, other), (3, None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "doc_id + 5 AS _key", "'kept' AS _spans", "7 AS text_hash", "8 AS doc")
    left = passages.cut_passages(docs, passages.shared_passages(docs)).collect()
    assert sorted((r.doc_id, r.text or "") for r in left) == sorted([rows[0], (2, f"{before} {after}"), (2, other), (3, "")])
    assert all((r._key, r._spans, r.text_hash, r.doc) == (r.doc_id + 5, "kept", 7, 8) for r in left)


def covered(spark, texts: dict[int, str], key: int) -> set[int]:
    """The words of one document that are listed as shared."""
    rows = passages.shared_passages(spark.createDataFrame([*texts.items()], DOCS)).where(f"doc_id = {key}").collect()
    return {at for r in rows for at in range(r.start, r.start + r.words)}


def test_passage_inside_the_gap_of_another(spark):
    rng = random.Random(2)
    head, tail, inner = prose(rng, 100), prose(rng, 100), prose(rng, 60)
    texts = {1: f"{head} {tail}", 2: f"{prose(rng, 30)} {inner} {prose(rng, 30)}", 3: f"{head} {inner} {tail}"}
    assert covered(spark, texts, 3) == set(range(260))


def test_passage_made_of_common_lines(spark):
    rng = random.Random(3)
    one, two = prose(rng, 30), prose(rng, 30)
    texts = {i: f"{prose(rng, 40)} {(one, two)[i % 2]} {prose(rng, 40)}" for i in range(40) if i != 20}
    texts |= {20: f"{prose(rng, 25)} {one} {two} {prose(rng, 9)}", 50: f"{prose(rng, 70)} {one} {two} {prose(rng, 80)}"}
    assert covered(spark, texts, 50) == set(range(70, 130))


def test_passage_held_twice_and_repeated_lines(spark):
    rng = random.Random(4)
    shared, line = prose(rng, 60), prose(rng, 7)
    texts = {1: f"{prose(rng, 20)} {shared} {prose(rng, 20)}", 2: f"{shared} {prose(rng, 80)} {shared}",
             3: f"{prose(rng, 30)} {' '.join([line] * 9)}", 4: f"{prose(rng, 40)} {' '.join([line] * 25)} {prose(rng, 40)}"}
    assert covered(spark, texts, 2) == {*range(60), *range(140, 200)}
    assert covered(spark, texts, 4) == set(range(40, 215))


def test_chains_prefer_close_collinear_runs():
    x = np.array([0, 10, 20, 30, 40])
    y = np.array([100, 110, 5000, 130, 140])
    best = passages.chains(x, y)[0]
    assert best[0].tolist() == [0, 10, 100] and best[-1].tolist() == [30, 40, 130]


def test_packing_equals_the_tokenizer(spark, odd, tables):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    docs = odd.union(tables["documents"].selectExpr("doc_id + 1000", "text"))
    found = packing.pack_documents(docs, definition).toPandas().sort_values("start")
    assert sorted(found.sequence_id) == list(range(len(found))) and set(np.bitwise_count(found.length)) == {1}
    pieces = dict(list(found.groupby("doc_id")))
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        piece = pieces[row.doc_id]
        assert piece.length.sum() == len(ids) == piece.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(piece.start, piece.length)] == piece.ids_crc32.tolist()


@pytest.mark.parametrize("table_words", [50, 200_000])
def test_byte_bpe_equals_the_library(spark, odd, tables, table_words):
    ranks = byte_bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes().splitlines())
    docs, coder = odd.union(tables["documents"].selectExpr("doc_id + 1000", "text")), byte_bpe.encoding(ranks)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks, table_words=table_words), ranks)
    rows = decoded.collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: (r.ids, bytes(r.bytes)) for r in rows}
    for row in docs.collect():
        assert found[row.doc_id] == (coder.encode_ordinary(row.text or ""), (row.text or "").encode())


def test_quality_is_learned(spark, tables):
    docs, labels = tables["documents"], tables["labels"]
    scores = quality.score_documents(docs, quality.train(docs, labels)).join(labels.where("quality is not null"), "doc_id").toPandas()
    unseen = scores[scores.held_out]
    assert scores.score.between(0, 1).all() and (unseen.predicted == unseen.quality).mean() > 0.93
    assert all(held == (zlib.crc32(str(key).encode()) % 4 == 2) for key, held in zip(scores.doc_id, scores.held_out))
    empty = quality.train(docs, labels.limit(0))
    assert quality.score_documents(docs, empty).where("score = 0.5").count() == docs.count()


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)) * 0.3).astype(np.float32)
    points[1000:2000] = points[1000]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    assert set(found.query_id) == set(range(0, 4000, 100)) and (found.groupby("query_id").size() == 10).all()
    hits = 0
    for query, answers in found.sort_values("rank").groupby("query_id"):
        far = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        far[query] = np.inf
        hits += len({*np.argsort(far, kind="stable")[:10].tolist()} & {*answers.vec_id})
        assert answers.score.to_numpy() == pytest.approx(far[answers.vec_id], rel=1e-12) and answers.score.is_monotonic_increasing
    assert hits >= 0.9 * len(found)


def test_neighbours_of_outliers_are_complete(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(8, 8))[np.arange(2000) % 8] * 50 + rng.normal(size=(2000, 8))
    points[:3] += 5000
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id < 5"), recall=0.5).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(5), 10)


def test_domain_scores_tell_domains_apart(spark, odd):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["sea", "ship", "sail", "wind"] if i % 2 else ["bank", "loan", "rate", "bond"], k=50))) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    found = domain_scoring.score_domain(docs.union(odd.selectExpr("doc_id + 1000", "text")), docs.where("doc_id % 2 = 1 AND doc_id < 100")).toPandas()
    known = found[found.doc_id < 200]
    assert known.score[known.doc_id % 2 == 1].max() < known.score[known.doc_id % 2 == 0].min()
    assert (found.set_index("doc_id").loc[[1000, 1001, 1002]].to_numpy() == 0).all()


def test_domain_losses_match_exact_counts_of_other_documents(spark, monkeypatch):
    monkeypatch.setattr(domain_scoring, "SLICE_GRAMS", 300)
    rng = random.Random(6)
    texts = [(i % 57, prose(rng, 40).replace("w1", "the w1 the")) for i in range(60)]
    docs = spark.createDataFrame(texts, DOCS).selectExpr("*", "1 AS _key", "2 AS _target", "3 AS block")
    found = domain_scoring.score_domain(docs, spark.range(20).toDF("doc_id")).collect()
    wanted = []
    for at, (key, text) in enumerate(texts):
        words, losses, names = ["", *text.split()], [], {""}.union(*(other.split() for _, other in texts))
        for last in (20, 60):
            seen, pairs = Counter(), Counter()
            for i, (other, body) in enumerate(texts):
                if i != at and other < last:
                    body = ["", *body.split()]
                    seen.update(body)
                    pairs.update(zip(body, body[1:]))
            total = sum(seen.values()) + 0.5 * len(names)
            losses.append(-np.log2([(pairs[a, b] + 8 * (seen[b] + 0.5) / total) / (seen[a] + 8) for a, b in zip(words, words[1:])]).mean())
        wanted.append((key, len(words) - 1, *losses, losses[0] - losses[1]))
    assert np.array(sorted(map(tuple, found))) == pytest.approx(np.array(sorted(wanted)), rel=1e-9)
    assert domain_scoring.score_domain(docs.limit(0), spark.range(3).toDF("doc_id")).count() == 0


def test_page_articles(spark, tables):
    pages = tables["pages"]
    found = {r.page_id: r for r in page_text.extract_text(pages).collect()}
    for row in pages.collect():
        body = re.search(r"<article>(.*?)</article>", row.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", body[1].replace("<br>", " ")) if body else []
        wanted = "\n".join(filter(None, (" ".join(html.unescape(re.sub(r"<[^>]+>", "", b)).split()) for b in blocks)))
        assert found[row.page_id].text == wanted and found[row.page_id].n_chars == len(wanted)


def test_page_text_without_an_article_element(spark):
    # Invented pages of one site whose article has no element of its own.
    page = ('<html><head><title>T</title></head><body><div id="header">Site</div><div class="content"><h1>Title {0}</h1>'
            '<div class="post"><p>First {0} <a href="#">link</a> text &amp; more.</p><ul><li>one {0}<li>two</ul></div></div>'
            '<div class="sidebar"><p>Popular {0}</p></div><div id="comments"><p>Reader {0} has a good deal to say</p></div></body></html>')
    rows = [(i, f"https://site.example/{i}", page.format(i)) for i in range(6)] + [(10, None, None), (11, "", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nFirst 3 link text & more.\none 3\ntwo" and found[10] == found[11] == ""


@pytest.mark.parametrize("page", [
    '<body class="home has-sidebar"><article>{}</article><div class="sidebar"><p>Aside {n}</p></div></body>',
    '<body><form id="aspnetForm"><div class="nav-links">Menu</div><article>{}</article></form></body>',
    '<body><form id="aspnetForm"><div class="text">{}</div><div class="site-footer">Imprint {n}</div></form></body>',
    '<body><article class="post comment-open">{}</article><div class="comment-list"><article class="comment">Reader {n}</article></div></body>',
    '<body><header><h1>Site</h1></header><main>{}</main></body>'])
def test_articles_in_elements_named_like_a_frame(spark, page):
    # Invented pages: the article, or a part of it, lies in what looks like a page's frame.
    body = '<header><h1>Title {n}</h1></header>' if "<article" in page or "<main" in page else "<h1>Title {n}</h1>"
    body += '<div class="notice-period"><p>A longer part {n} about the end of contracts, which varies.</p></div><div class="notice">Read our terms.</div>'
    rows = [(n, f"https://site.example/{n}", page.replace("{}", body).replace("{n}", f"no {n}")) for n in range(7)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: f"Title no {n}\nA longer part no {n} about the end of contracts, which varies." for n in range(7)}


def test_article_parts_that_are_equal_on_all_pages_stay(spark):
    # Invented pages: one article with a list under five addresses, beside articles without one.
    page = "<html><body><article><h2>Summary</h2><p>Text {0}</p>{1}</article></body></html>"
    rows = [(i, f"https://site.example/{i}", page.format(max(i, 4), "<ul><li>item</li></ul>" if i < 5 else "")) for i in range(9)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Summary\nText 4\nitem" and found[8] == "Summary\nText 8"


def test_fingerprints(spark, tables, odd):
    docs = odd.union(tables["documents"].selectExpr("doc_id + 1000", "text"))
    rows = [(r.doc_id, r.text or "") for r in docs.orderBy("doc_id").collect()]
    found = {r.doc_id: r for r in fingerprints.compare_neighbours(docs, parts=7).collect()}
    assert len(found) == len(rows)
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        quarter = len(text) // 4
        assert found[key].edited_sha256 == hashlib.sha256((text[:len(text) - quarter] + following[:quarter]).encode()).hexdigest()
    assert found[4].fingerprint == found[5].fingerprint and found[4].near_next == 1.0
    same = {}
    for key, text in rows:
        assert same.setdefault(found[key].fingerprint, text) == text
    old, new = (fingerprints.MerkleTree(t) for t in ("A a.\nB b.\n\nC c.", "A a.\nB x.\n\nC c."))
    assert new.edits(old) == [(0, 1)] and old.edits(old) == [] and 0 < old.likeness(new) < 1


def test_pipeline_keeps_columns_and_runs(spark, odd_dir, tables):
    docs = tables["documents"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == tables["documents"].columns
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
