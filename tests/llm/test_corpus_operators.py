"""Corpus operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import (
    curve_shards, decontamination, language_id, neighbours, packing, quality, similar_texts, site_lines, toxicity, url_filter,
)
from tidepool.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, found string, hits int, rest int, shard int"


def made_up(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Invented rows: nulls, empty and long texts, repeats, and columns named like the operators' own."""
    rng = random.Random(1)
    texts = [None, "", " \n ", "!!", "one", "one", made_up(rng, 60_000), "x" * 300_000, made_up(rng, 50), "Tag\n\nTag"]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", "f", i, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[4:6], SCHEMA)


def benchmark_of(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_and_empty_tables(spark, odd, empty):
    docs = odd.limit(0) if empty else odd
    n = docs.count()
    model = language_id.train(docs)
    assert language_id.identify(docs, model, docs.columns).count() == n
    toxic = toxicity.train(["a nasty word"] * 3 + ["a fine word"], np.array([1, 1, 1, 0]))
    assert toxicity.score(docs, toxic, ["doc_id"]).where("score between 0 and 1").count() == n
    good = quality.train(["fine words here", "BAD!! BAD!!"], np.array([1, 0]), steps=5)
    assert quality.score(docs, good, ["doc_id"]).where("score between 0 and 1").count() == n
    assert site_lines.drop_boilerplate(docs).count() == n
    assert decontamination.drop_leaks(docs, benchmark_of(spark, None, "", "short", "an item that no document holds at all, anywhere")).count() == n
    assert similar_texts.link_similar(docs).count() == n
    sharded = curve_shards.assign_shards(docs, [curve_shards.bucket(F.col("source"), 2)] * 2, ["doc_id"], 3, bits=2)
    assert sharded.count() == n and sharded.columns.count("shard") == 1
    assert packing.pack_documents(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    urls = docs.select("doc_id", F.col("text").alias("url"), "hits")
    assert url_filter.judge(urls, ["doc_id", "hits"]).where("verdict = 'allow'").count() == n
    kept = language_id.keep_known(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == (set() if empty else {7})  # the model has seen little but x


def test_languages_are_told_apart_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.where("lang is not null").count()


def test_only_texts_in_known_languages_stay(spark):
    # Made-up sentences in three languages, two of which a model learns.
    said = {
        "en": "the weather is nice and the children are playing in the garden with their new friends",
        "de": "das Wetter ist schön und die Kinder spielen mit ihren neuen Freunden draußen im Garten",
        "ru": "погода хорошая и дети играют в саду со своими новыми друзьями",
    }
    docs = spark.createDataFrame([(i, t, l, t, 1.0) for i, (l, t) in enumerate(said.items())], "doc_id long, text string, lang string, name string, score double")
    kept = lambda *learned, **more: {r.lang for r in language_id.keep_known(docs, language_id.train(docs.where(F.col("lang").isin(*learned))), **more).collect()}
    assert kept("en", "de") == {"en", "de"} and kept("ru") == {"ru"}
    assert kept("en", "de", languages=["de"]) == {"de"} and kept("none") == set(said)


def test_columns_named_like_the_operators_own_are_replaced(spark):
    own = "lang_pred string, score string, lines_dropped string, host string, path string, verdict string, sequence_id string, offset string, ids string"
    docs = spark.createDataFrame([(i, f"menu\nsome words {i}", f"http://a.org/{i}", *["x"] * 9) for i in range(6)], f"doc_id long, text string, url string, {own}")
    toxic = toxicity.train(["a nasty word"] * 3 + ["a fine word"], np.array([1, 1, 1, 0]))
    results = [
        language_id.identify(docs, language_id.train(docs, language="score"), docs.columns), toxicity.score(docs, toxic, docs.columns),
        site_lines.drop_boilerplate(docs, host="host"), url_filter.judge(docs, docs.columns), packing.pack_documents(docs),
    ]
    for result in results:
        assert len(set(result.columns)) == len(result.columns) and result.count() == 6
    assert dict(results[0].dtypes)["score"] == dict(results[1].dtypes)["score"] == "double"
    assert {r.text for r in results[2].collect()} == {f"some words {i}" for i in range(6)}


def test_search_equals_measuring_every_stretch(spark):
    """Copies with edits, planted into texts that repeat parts of the items."""
    rng = random.Random(12)
    items = [" ".join(rng.choice("ab ba aba bab cab".split()) for _ in range(rng.randint(14, 30))) for _ in range(25)]
    texts = []
    for _ in range(400):
        item = rng.choice(items)
        copy = list(item)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = rng.choice("abc")
        around = [" ".join(item.split()[a : a + rng.randint(2, 9)]) for a in (rng.randrange(12) for _ in range(4))]
        texts.append(" ".join([*around[:2], "".join(copy), *around[2:]]))
    rule = decontamination.Matching()
    match = decontamination._matcher(list(enumerate(items)), rule)
    clean = [re.sub(" +", " ", t).strip() for t in texts]
    for text in clean:
        want = {i for i, item in enumerate(items) if decontamination.edit_distance(item, text) <= rule.edits(item)}
        assert {i for i, _ in match(text)} == want


def test_vowel_signs_count_and_rules_can_be_given(spark):
    docs = spark.createDataFrame([(0, "दिन"), (1, "दान"), (2, "what is the capital of france")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark_of(spark, "दिन", "What is the capitol of France?"))
    assert [tuple(r) for r in found.collect()] == [(0, 0, 0)]
    rule = decontamination.Matching(least_chars=20)
    assert [tuple(r) for r in decontamination.find_leaks(docs, benchmark_of(spark, "What is the capitol of France?"), rule=rule).collect()] == [(2, 0, 1)]


def test_edit_distance_and_leaks(spark):
    def plain(pattern, text):
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            new = [i]
            for j, t in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
            row = new
        return min(row)

    rng = random.Random(2)
    for _ in range(200):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 80))) for _ in range(2))
        assert decontamination.edit_distance(pattern, text) == plain(pattern, text)
    item = "The quick brown fox jumps over the lazy dog while nobody looks at all"
    texts = [f"Before. {item.upper()}! After", f"x {item.replace('brown', 'brawn')} y", item.replace("fox jumps over", "cat"), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark_of(spark, item))
    assert {tuple(r) for r in found.collect()} == {(0, 0, 0), (1, 0, 1)}


def test_short_items_are_found_word_for_word(spark):
    texts = ["So: who wrote Hamlet?", "who wrote Hamlets", "xwho wrote Hamlet", "Who  wrote HAMLET", "who wrote Hamlt", "Yes!", "yes it is", None, "", "who wrote hamlets or who wrote hamlet"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = benchmark_of(spark, "Who wrote Hamlet?", "yes", "?", None)
    found = decontamination.find_leaks(docs, items)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 0, 0), (3, 0, 0), (5, 1, 0), (9, 0, 0)]
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {1, 2, 4, 6, 7, 8}
    assert [tuple(r) for r in decontamination.find_leaks(docs, benchmark_of(spark, "yes")).collect()] == [(5, 0, 0)]


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(40):
        base = made_up(rng, rng.choice([3, 5, 12, 80, 200])).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(99)}"
            texts.append(rng.choice([" ", "\t"]).join(copy))
    texts += [None, "", texts[0].upper()]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if root == (root := [root[r] for r in root]):
            break
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.link_similar(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert {r.doc_id for r in similar_texts.drop_similar(docs).collect()} == set(root)


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {(i, 0) for i in range(200)}


def test_lines_are_dropped_by_share_of_the_site(spark):
    rows = [(i, f"Menu \nown {i}\n\nrare" if i < 3 else f"Menu\nown {i}", "a" if i < 20 else None) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in site_lines.drop_boilerplate(docs, max_ratio=0.5).collect()}
    assert got[0] == "own 0\n\nrare" and got[30] == "own 30" and len(got) == 40
    single = spark.createDataFrame([(0, "Menu\ntext", "b")], docs.schema)
    assert site_lines.drop_boilerplate(single).first().text == "Menu\ntext"


def test_copies_on_one_site_keep_their_content(spark):
    story = [f"Part {i} of a story that was copied" for i in range(12)]
    texts = ["\n".join(["Menu", *story])] * 10
    texts += ["\n".join(["Menu", *story[:11], f"Ending {i}"]) for i in range(10)]
    texts += [f"Menu\nOwn text of page {i}" for i in range(20)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in site_lines.drop_boilerplate(docs).collect()}
    assert all(set(story[:11]) <= set(got[i].text.split("\n")) for i in range(20))
    assert all(got[i].text == f"Own text of page {i - 20}" and got[i].lines_dropped == 1 for i in range(20, 40))
    exact = site_lines.drop_boilerplate(docs.where("doc_id < 10 or doc_id >= 20")).where("doc_id < 10").collect()
    assert [r.text for r in exact] == ["\n".join(story)] * 10


def test_menus_go_from_pages_with_little_text_of_their_own(spark):
    menu = [f"Menu entry {i}" for i in range(10)]
    rows = [(i, "\n".join([*menu, f"Own sentence {i}"]), "short") for i in range(100)]
    story = [f"Part {i} of a story that was copied" for i in range(12)]
    rows += [(100 + i, "\n".join(["Menu", *story, f"Ending {i}"]), "mixed") for i in range(30)]
    rows += [(130 + i, f"Menu\nA long text that only this page has, number {i}", "mixed") for i in range(30)]
    got = {r.doc_id: r.text for r in site_lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i] == f"Own sentence {i}" for i in range(100))
    assert all(got[100 + i] == "\n".join([*story, f"Ending {i}"]) and "Menu" not in got[130 + i] for i in range(30))


def test_toxic_and_poor_documents_are_found_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    assert held.where("predicted = quality").count() >= 0.95 * held.count()
    root = sf001.replace("sf0.01", "sf0.1")
    held = toxicity.document_toxicity(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out")
    right = held.where("predicted = 1 and toxic = 1").count()
    assert right >= 0.9 * held.where("predicted = 1").count() and right >= 0.6 * held.where("toxic = 1").count()


def test_phrases_of_harmless_words_are_found(spark):
    """Made-up words: toxic texts hold the words of a phrase together, the others hold them apart."""
    rng = random.Random(14)
    vocabulary = ["".join(rng.choice("abcdefghijk") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    phrases = [rng.sample(vocabulary, n) for n in (2, 2, 3, 3)]

    def text(bad):
        found = [rng.choice(vocabulary) for _ in range(rng.randint(30, 150))]
        for phrase in rng.sample(phrases, 2):
            for part in [phrase] if bad else [[word] for word in phrase]:
                place = rng.randrange(len(found))
                found[place:place] = part
        return " ".join(found)

    labels = np.array([int(rng.random() < 0.3) for _ in range(1200)])
    texts = [text(y) for y in labels]
    model = toxicity.train(texts[:900], labels[:900])
    docs = spark.createDataFrame(list(enumerate(texts[900:])), "doc_id long, text string")
    right = [(r.score > 0.5) == labels[900 + r.doc_id] for r in toxicity.score(docs, model, ["doc_id"]).collect()]
    assert len(right) == 300 and np.mean(right) > 0.95


def test_quality_is_learned_from_words_alone():
    """Made-up words: both classes have equal counts of characters, only their vocabularies differ."""
    rng = random.Random(13)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]

    def text(good):
        return " ".join(rng.choice(vocabulary[:250] if good else vocabulary[150:]) for _ in range(rng.randint(20, 200)))

    labels = np.array([i % 2 for i in range(600)])[rng.sample(range(600), 600)]
    model = quality.train([text(y) for y in labels[:400]], labels[:400], steps=200)
    right = (quality.predict(model, [text(y) for y in labels[400:]]) > 0.5) == labels[400:]
    assert right.mean() > 0.9


def test_curve_visits_neighbouring_cells(spark):
    cells = [r.cell for r in curve_shards.hilbert_cells(spark, 3, 3).orderBy("place").collect()]
    points = [(c >> 6, c >> 3 & 7, c & 7) for c in cells]
    assert len(set(cells)) == 512
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(points, points[1:]))


def test_shards_are_even_and_gapless(spark, sf001):
    rows = curve_shards.document_shards(spark, sf001).groupBy("shard").agg(F.count("*"), F.min("slot"), F.max("slot"), F.countDistinct("slot")).collect()
    assert len(rows) == 24 and max(r[1] for r in rows) - min(r[1] for r in rows) <= 1
    assert all(r[2] == 0 and r[3] == r[1] - 1 and r[4] == r[1] for r in rows)


def test_shards_are_written_with_whole_documents(spark, sf001, tmp_out):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    steps = [curve_shards.bucket(F.col("source"), 3), curve_shards.bucket(F.col("lang"), 3)]
    written = curve_shards.write_shards(docs, f"{tmp_out}/shards", steps, ["doc_id"], 7, bits=3)
    want = curve_shards.assign_shards(docs, steps, ["doc_id"], 7, bits=3)
    assert sorted(map(repr, written.collect())) == sorted(map(repr, want.drop("slot").collect()))
    assert sorted(f for f in os.listdir(f"{tmp_out}/shards") if "=" in f) == [f"shard={i}" for i in range(7)]
    slots = {r.doc_id: r.slot for r in want.collect()}
    for file in {r.file for r in written.select(F.input_file_name().alias("file")).collect()}:
        own = [slots[r.doc_id] for r in spark.read.parquet(file).coalesce(1).collect()]
        assert own == sorted(own)


def test_url_rules_and_learned_verdicts(spark):
    rng = random.Random(4)
    urls = [f"http://a{i}.good.org/en/{i}" for i in range(60)] + [f"https://b{i}.bad.com/x?a={rng.random()}&b={rng.random()}" for i in range(60)]
    urls += ["http://n.new.net/en/7", "https://n.new.net/x?a=0.812345678&b=0.412345678", "HTTP://Sub.GOOD.org?q", None, "no scheme", "http://notgood.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(pages, ["page_id"], rules=[("allow", "good.org/"), ("block", "bad.com/"), ("block", "good.org/en/1")]).collect()}
    assert (got[0].verdict, got[1].verdict, got[1].rule, got[60].verdict) == ("allow", "block", "good.org/en/1", "block")
    assert (got[121].verdict, got[121].rule) == ("block", None)
    assert (got[122].host, got[122].path, got[122].rule) == ("sub.good.org", "", None)
    assert (got[123].host, got[124].path, got[125].rule) == ("", "", None)


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = [None, "", "it's <|endoftext|> 12 ½ 漢字 \n\n  x", *(made_up(rng, rng.randint(1, 900)) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    room = packing.Capacity(tokens=512, documents=4, attention=512 * 400)
    rows = packing.pack_documents(docs, capacity=packing.Capacity(tokens=512)).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = [r for r in rows if r.doc_id == i]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist() and sum(r.length for r in own) == len(ids)
        assert all(r.length == 512 for r in own[1:])
        assert all(ids[r.start : r.start + r.length].tolist() == r.ids for r in own)
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 512 and len(used) <= sum(used.values()) / 512 + 2
    lengths = np.array(sorted((rng.randint(1, 400) for _ in range(300)), reverse=True))
    sequence, _ = packing.best_fit(lengths, room)
    for s in set(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= room.tokens and len(own) <= room.documents and (own.astype(float) ** 2).sum() <= room.attention


def test_packed_rows_hold_the_ids_that_their_digests_stand_for(spark, tmp_out):
    docs = spark.createDataFrame([(i, made_up(random.Random(i), 900 * i)) for i in (0, 1, 2, 3, 3)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    places = ["doc_id", "piece", "start", "length", "sequence_id", "offset"]
    packed = packing.pack_documents(docs).orderBy("sequence_id", "offset").collect()
    digests = packing.document_sequences(spark, tmp_out).orderBy("sequence_id", "offset").collect()
    assert [[r[c] for c in places] for r in packed] == [[r[c] for c in places] for r in digests]
    assert [zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in packed] == [r.ids_crc32 for r in digests]
    assert sum(r.ids[-1] == packing.END_ID for r in packed) == 5


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[300:900] = vectors[5]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1520, [0.0] * 16), (1540, [float("nan")] * 16), (1560, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    exact, hits = vectors.astype(float), 0
    for query, found in got.items():
        scores = exact @ exact[query]
        want = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        assert found == sorted(found, key=lambda x: (-x[1], x[0])) and len(found) == 20
        assert all(abs(scores[i] - s) < 1e-9 for i, s in found)
        hits += len({i for i, _ in found} & set(want))
    assert hits >= 0.9 * 20 * len(got)
