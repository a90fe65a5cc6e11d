"""The training-data jobs on small made-up tables, against brute force, exact round trips and held-out texts."""

import collections
import hashlib
import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardline.llm import (chat, exact_search, katz, language, mixing, near_dedup, near_search, packing, sharding,
                          substring_dedup)
from wardline.llm.streams import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, position long"


def words(seed, n, stems="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(stems, k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    shared = words(2, 80)
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(words(3, 300)),
             " ".join([*words(4, 90), *shared, *words(5, 60)]), " ".join([*words(6, 40), *shared, *words(7, 120)]),
             None, "", " \n ", "x" * 70_000, "...", "é", " ".join(words(8, 30_000))]
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], i, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_share_a_class(docs, empty):
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert [classes[i] for i in range(13)] == [0, 0, 0, *range(3, 13)]
    kept = near_dedup.one_of_each_class(docs, near_dedup.near_duplicate_classes(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(3, 13)] and kept.columns == docs.columns
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_samples_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(0)
    both = rng.integers(0, 2**63, 3000).astype(np.uint64)
    w = rng.uniform(1, 8, 3000).astype(np.float32)
    agree = [np.mean(near_dedup.weighted_samples(both[i:i + 80], w[i:i + 80])
                     == near_dedup.weighted_samples(both[i:i + 100], w[i:i + 100])) for i in range(0, 2900, 100)]
    true = np.mean([w[i:i + 80].sum() / w[i:i + 100].sum() for i in range(0, 2900, 100)])
    assert abs(np.mean(agree) - true) < 0.05


def test_joining_pairs_connect_what_all_pairs_would():
    rng = np.random.default_rng(3)
    for asks in (np.ones(60, bool), np.arange(60) < 20):
        picks = [np.unique(rng.choice(12, 9) + 12 * rng.integers(0, 3)).astype(np.uint64) for _ in range(60)]
        sets = [(p, 1.0 + p % 3) for p in picks]
        weight = lambda s: sum(1 + int(x) % 3 for x in s)
        alike = [(i, j) for i in range(60) for j in range(60) if i != j and asks[i]
                 and weight({*picks[i]} & {*picks[j]}) >= 0.7 * weight({*picks[i]} | {*picks[j]})]
        pairs = near_dedup.joining_pairs(sets, np.arange(60), asks, 0.7)

        def classes(links):
            label = np.arange(60)
            for a, b in links:
                label[label == label[b]] = label[a]
            return {frozenset(np.flatnonzero(label == x).tolist()) for x in label}

        assert {*pairs} <= {*alike} and classes(pairs) == classes(alike) and len(classes(pairs)) > 3


def test_edited_copies_join_their_text(spark):
    rng, base, texts = random.Random(11), words(10, 200), []
    for i in range(300):
        copy = list(base)
        for at in rng.sample(range(5, 195), 3 + i % 2):
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    table = spark.createDataFrame([(i, t) for i, t in enumerate([" ".join(base), *texts])], "doc_id long, text string")
    nodes = table.select(F.xxhash64("text").alias("node"), "text")
    weights = spark.sparkContext.broadcast(np.ones(near_dedup.PLACES, np.float32))
    sketches = stored(near_dedup._sketched(nodes, weights, 5), "test")
    sizes = []
    for cell in (near_dedup.CELL, 5000):
        labels = near_dedup.component_labels(near_dedup.similar_links(sketches, nodes, weights, cell=cell))
        sizes.append(sorted(r["count"] for r in labels.groupBy("component").count().collect()))
    # Every copy is at least 0.8 like the text; one in a hundred may share no bucket with any that is.
    assert sizes[0] == sizes[1] and sizes[0][-1] >= 297


def test_edited_copies_stay_together_in_a_large_group(spark):
    rng, base = random.Random(12), words(20, 200)
    texts = [" ".join(base)]
    for i in range(60):
        shift = rng.randrange(25)
        texts.append(" ".join(f"edit{i}x{at}" if at % 25 == shift else w
                              for at, w in enumerate(base)))
    others = [" ".join(words(i, 30)) for i in range(1000, 3000)]
    table = spark.createDataFrame(list(enumerate([*texts, *others])), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(table).collect()}
    # One word in 25 differs. A copy may share no bucket with any text that it is like.
    assert sum(classes[i] == 0 for i in range(61)) >= 57 and all(classes[i] == i for i in range(61, len(classes)))


def test_a_repeated_line_does_not_make_texts_alike(spark):
    line = " ".join(words(30, 12)) + "\n"
    table = spark.createDataFrame([(i, " ".join(words(i, 150)) + "\n" + line * 80) for i in range(40, 60)], "doc_id long, text string")
    assert near_dedup.near_duplicate_classes(table).where("class_id != doc_id").isEmpty()


def test_shared_passage_stays_once(docs, empty):
    found = stored(substring_dedup.repeated_passages(docs), "test")
    rows = {r.doc_id: r for r in found.collect()}
    assert {1, 2, 5} == set(rows) and rows[5].first_doc_id == 4
    left = {r.doc_id: r.text for r in substring_dedup.without_passages(docs, found).collect()}
    shared = " ".join(words(2, 80)[15:65])
    assert shared in left[4] and shared not in left[5] and left[5].startswith(" ".join(words(6, 40)))
    assert 2 not in left and left[0] == " ".join(words(1, 200)) and left[6] is None
    assert substring_dedup.repeated_passages(empty).count() == 0


def test_digests_without_a_repeat_are_left_out_before_the_join(spark):
    texts = [" ".join(words(i, 300)) for i in range(40, 60)]
    table = spark.createDataFrame(list(enumerate([*texts, texts[3], texts[7]])), "doc_id long, text string")
    every = substring_dedup.digests(table).collect()
    times = collections.Counter(r.digest for r in every)
    shared = spark.createDataFrame([(d,) for d, n in times.items() if n > 1], "digest long")
    marks = spark.sparkContext.broadcast(substring_dedup.marked_places(shared))
    kept = substring_dedup.digests(table, marks=marks).collect()
    repeats = {r for r in every if times[r.digest] > 1}
    assert {r.doc_id for r in repeats} == {3, 7, 20, 21} and repeats <= set(kept) and len(kept) <= len(repeats) + 2


@pytest.mark.parametrize("sent", [0, 10])
def test_passages_are_cut_alike_whether_sent_or_joined(docs, monkeypatch, sent):
    monkeypatch.setattr(substring_dedup, "SENT_PASSAGES", sent)
    found = stored(substring_dedup.repeated_passages(docs), "test")
    left = {r.doc_id: r.text for r in substring_dedup.without_passages(docs, found).collect()}
    assert 2 not in left and left[5].startswith(" ".join(words(6, 40))) and left[6] is None


def test_known_chunks_in_a_new_order_are_no_passage(spark):
    data = " ".join(words(12, 400)).encode()
    edges = [0, *substring_dedup.cuts(np.frombuffer(data, np.uint8)).tolist(), len(data)]
    parts = [data[a:b].decode() for a, b in zip(edges[:-1], edges[1:])]
    table = spark.createDataFrame([(1, "".join(parts)), (2, "".join(parts[1:-1][::-1])), (3, "".join(parts[5:-5]))],
                                  "doc_id long, text string")
    rows = substring_dedup.repeated_passages(table).collect()
    assert [(r.doc_id, r.start + r.size, r.first_doc_id) for r in rows] == [(3, len("".join(parts[5:-5])), 1)]
    assert rows[0].start < 100


def test_shared_passages_without_white_space(spark):
    rng = random.Random(13)
    text = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    shared = [text(200) for _ in range(20)]
    rows = [(i, text(300) + shared[i % 20] + text(300)) for i in range(40)]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(i + 20, i) for i in range(20)}
    assert all(900 <= r.start and r.start + r.size <= 1500 for r in found) and sum(r.size for r in found) > 20 * 450


def test_cuts_resist_insertions():
    text = " ".join(words(9, 400)).encode()
    a, b = (np.frombuffer(t, np.uint8) for t in (text, b"put before " + text))
    assert set(substring_dedup.cuts(a) + 11) <= set(substring_dedup.cuts(b)) | set(range(11 + 17))


class PlainKatz:
    """A back-off model of words and word pairs in plain Python."""

    def __init__(self, texts):
        tokens = [[*(t or "").lower().split(), None] for t in texts]
        self.words = collections.Counter(w for t in tokens for w in t)
        self.pairs = collections.Counter(p for t in tokens for p in zip([None, *t], t))
        self.factors = katz.good_turing(np.array([sum(c == r for c in self.pairs.values()) for r in range(1, 7)]))
        self.after = collections.defaultdict(dict)
        for (before, word), n in self.pairs.items():
            self.after[before][word] = n

    def single(self, word):
        return (self.words[word] + 0.1) / (self.words.total() + 0.1 * (len(self.words) + 1))

    def probability(self, before, word):
        seen = self.after.get(before)
        if not seen:
            return self.single(word)
        kept, total = {w: n * self.factors[min(n, 6) - 1] for w, n in seen.items()}, sum(seen.values())
        total += math.isclose(sum(kept.values()), total)
        if word in seen:
            return kept[word] / total
        return (1 - sum(kept.values()) / total) / (1 - sum(map(self.single, seen))) * self.single(word)

    def scores(self, text):
        tokens = [*(text or "").lower().split(), None]
        return (len(tokens), sum(self.words[w] > 0 for w in tokens), self.words.total(),
                sum(math.log10(self.single(w)) for w in tokens),
                sum(math.log10(self.probability(*p)) for p in zip([None, *tokens], tokens)))


@pytest.mark.parametrize("settings", [{}, {"often": 0.02, "bucket_bytes": 500}, {"often": 1.0, "bucket_bytes": 2000}])
def test_scores_equal_a_plain_back_off_model(spark, settings):
    rng = random.Random(5)
    stems = [f"W{i}" for i in range(300)]
    text = lambda: " ".join(rng.choices(stems, [1 / (i + 1) for i in range(300)], k=rng.randrange(40)))
    known = [*(text() for _ in range(200)), None, "", "only once", "always the same " * 50]
    asked = [*known[150:], *(text() for _ in range(50)), "never met before", "W1 never W2", "w1\tW1\n w1"]
    plain = PlainKatz(known)
    for before in plain.after:
        assert math.isclose(sum(plain.probability(before, w) for w in [*plain.words, "never met"]), 1)
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r[0]: r[1:] for r in katz.scored(table(asked), katz.trained(table(known), **settings)).collect()}
    assert len(found) == len(asked)
    for i, t in enumerate(asked):
        # Figures of rare pairs are kept in single precision.
        assert found[i] == pytest.approx(plain.scores(t), rel=1e-6, abs=1e-4)


def test_scores_of_odd_rows(docs, empty, spark):
    model = katz.trained(docs)
    scores = {r.doc_id: r for r in katz.scored(docs, model).collect()}
    assert scores[6].n_tokens == scores[7].n_tokens == 1 and all(r.score < 0 for r in scores.values())
    unnamed = spark.createDataFrame([(None, "a b"), (0, "a"), (None, None)], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in katz.scored(unnamed, model).collect()} == {None: 4, 0: 2}
    assert katz.scored(empty, katz.trained(empty)).count() == 0
    assert katz.scored(docs, katz.trained(empty)).where("n_known > 0").count() == 0


def test_a_filter_on_the_language_found_does_not_predict_twice(spark):
    docs = spark.createDataFrame([(i, f"{word} {i}", lang) for i, (word, lang) in enumerate(
        [("the house", "en"), ("das Haus", "de")] * 9)], "doc_id long, text string, lang string").localCheckpoint()
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and kept.count() == 18


def test_pair_figures_take_little_memory():
    rng, size = np.random.default_rng(3), 1 << 20
    common = katz.Common(1, 10 * size, size, discounts=np.append(np.arange(1, 6) / 6, 1.0))
    before, other = (rng.integers(0, size // 4, size).astype(np.uint64) * np.uint64(977) | katz.HASHED for _ in range(2))
    words, counts = rng.integers(1, 99, size), rng.integers(1, 9, size)
    at_once = katz.pair_figures(common, before, other, words, counts, at_once=2 * size)
    tracemalloc.start()
    in_parts = katz.pair_figures(common, before, other, words, counts, at_once=size // 16)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(np.array_equal(a, b) for a, b in zip(at_once, in_parts))
    assert peak < 48 * size


def test_languages_of_held_out_texts(docs, empty, spark):
    rows = [(i, " ".join(words(i, 40, ("abcde", "vwxyz")[i % 2])), ("en", "de")[i % 2], None, 0, 0) for i in range(80)]
    table = spark.createDataFrame(rows, DOCS)
    model = language.train(table.where("doc_id < 40"))
    assert language.identified(table.where("doc_id >= 40"), model).where("lang != lang_pred").count() == 0
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identified(docs, model).collect()}
    assert [odd[i] for i in (6, 7, 8, 10)] == [("und", 0.0)] * 4
    assert language.identified(docs, language.train(empty)).where("lang_pred != 'und'").count() == 0


def test_pipeline_keeps_unlabelled_texts_and_labels_them(docs, spark):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_identified_languages(spark, bare, "").collect()
    assert {r.doc_id for r in kept} == {0, 1, 2, 3, 4, 5, 9, 11, 12} and all(r.lang is None for r in kept)
    rows = [(i, " ".join(words(i, 40, ("abcde", "vwxyz")[i % 2])), ("en", "de")[i % 2] if i < 40 else None, None, 0, 0)
            for i in range(60)]
    kept = corpus_pipeline.keep_identified_languages(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert len(kept) == 60 and all(r.lang == ("en", "de")[r.doc_id % 2] for r in kept)


def test_identified_languages_decide_what_the_pipeline_takes(spark):
    rows = [(i, " ".join(words(i, 40, ("abcde", "vwxyz")[i % 2])), ("en", "de")[i % 2] if i < 100 else None, "a", 0, 0)
            for i in range(600)]
    unclear = [(600, " ".join(words(600, 40, "klmno")), None, "a", 0, 0)]
    kept = stored(corpus_pipeline.keep_identified_languages(spark, spark.createDataFrame([*rows, *unclear], DOCS), ""), "test")
    assert kept.count() == 600 and kept.where("doc_id = 600").isEmpty()
    taken = {r.lang: r["count"] for r in corpus_pipeline.mix_sources(spark, kept, "").groupBy("lang").count().collect()}
    # German has three times the weight, but no text is taken more than twice.
    assert abs(taken["de"] - 600) <= 3 and abs(taken["en"] - 300) <= 3


def test_mix_comes_near_its_targets(empty, spark):
    rows = [(i, " ".join("w" * (1 + i % 50)), None, ("a", "b", None)[i % 3], 0, 0) for i in range(3000)]
    mix = mixing.mixed_documents(spark.createDataFrame(rows, DOCS)).toPandas()
    for _, part in mix.groupby("source", dropna=False):
        assert abs((part.copies * part["size"]).sum() / part.target.iloc[0] - 1) < 0.02 and part.copies.max() <= 2
    assert math.isclose(mix.groupby("source", dropna=False).target.first().sum(), 1.5 * mix["size"].sum())
    assert mixing.mixed_documents(empty).count() == 0


def test_packed_sequences_hold_every_token_once(docs, empty):
    pieces = stored(packing.token_pieces(docs), "test")
    rows, sequences = packing.packed(pieces).toPandas(), collections.defaultdict(list)
    for r in rows.itertuples():
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert rows.length.sum() == pieces.agg(F.sum("length")).first()[0] and len(sequences) == max(sequences) + 1
    assert packing.packed(stored(packing.token_pieces(empty), "test")).count() == 0


def test_pipeline_ends_with_token_ids(docs, spark):
    ids = {(r.doc_id, r.start): np.frombuffer(r.ids, "<u2").astype("<u4").tobytes() for r in packing.token_pieces(docs).collect()}
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len(rows) >= len(ids) and all(bytes(r.ids) == ids[r.doc_id, r.start] for r in rows)
    assert all(len(r.ids) == 4 * r.length for r in rows)


def test_windows_are_filled_as_well_as_all_subsets_allow():
    rng = random.Random(5)
    for _ in range(50):
        counts = collections.Counter(rng.randint(1, 30) for _ in range(8))
        used, sums = packing.fill_window(dict(counts), 40), {0}
        rest = list(counts.elements())
        rest.remove(max(rest))
        for x in rest:
            sums |= {s + x for s in sums}
        assert sum(k * n for k, n in used.items()) == max(counts) + max(s for s in sums if s <= 40 - max(counts))
        assert all(n <= counts[k] for k, n in used.items())


def test_shards_are_even_and_gapless(docs, empty, spark):
    table = spark.range(1000).selectExpr("id AS doc_id", "1 AS slot_no")
    shards = sharding.shuffled_shards(table, F.struct("doc_id"), shards=7).toPandas().groupby("shard").slot
    assert set(shards.count()) <= {142, 143} and all(sorted(s) == list(range(len(s))) for _, s in shards)
    assert sharding.shuffled_shards(docs, F.struct("doc_id")).count() == 14
    assert sharding.shuffled_shards(empty, F.struct("doc_id")).count() == 0


def test_hypergeometric_draws():
    rng = random.Random(1)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(draws) - 6) < 0.05 and abs(np.var(draws) - 20 * .3 * .7 * 80 / 99) < 0.15


def test_chats_read_back_as_written(spark):
    # Made-up turns that hold control strings, backslashes and nothing at all.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "a\\</s>\\\\"), ("assistant", None), (None, "é\n\n x"),
             ("tool\nname", "\\")]
    table = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    row = chat.read_back(chat.formatted_turns(table)).first()
    text = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
    assert (row.n_turns, row.turns_sha256) == (5, hashlib.sha256(text.encode()).hexdigest())
    assert row.loss_sha256 == hashlib.sha256(turns[1][1].encode()).hexdigest() and row.loss_chars == len(turns[1][1])
    assert chat.read_back(chat.formatted_turns(table.limit(0))).count() == 0


def test_small_tables_give_all_neighbours_there_are(spark):
    vectors = np.random.default_rng(4).normal(size=(11, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = near_search.nearest_neighbours(table, F.col("vec_id") < 4).collect()
    for q in range(4):
        order = np.argsort(((vectors - vectors[q]) ** 2).sum(1))[1:].tolist()
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == order


def test_searches_against_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 20))
    vectors[5] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [math.nan] * 20), (602, [0.0] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    exact = exact_search.top_inner_products(table, F.col("vec_id") % 50 == 0, k=5).collect()
    whole = np.floor(64 * np.vstack([vectors, np.zeros(20)])).astype(int)
    ids = np.array([*range(600), 602])
    for q in range(0, 600, 50):
        best = [i for i in np.lexsort((ids, -(whole @ whole[q]))) if ids[i] != q][:5]
        assert [r.vec_id for r in sorted(exact, key=lambda r: r["rank"]) if r.query_id == q] == ids[best].tolist()
    near = near_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5).collect()
    hits = 0
    for q in range(0, 600, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        found = {r.vec_id for r in near if r.query_id == q}
        hits += len(found & set(np.argsort(distance)[1:6].tolist()))
        assert all(math.isclose(r.score, distance[r.vec_id]) for r in near if r.query_id == q)
    assert hits >= 0.9 * 5 * 12
    assert exact_search.top_inner_products(table.limit(0), F.lit(True)).count() == 0
    assert near_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
