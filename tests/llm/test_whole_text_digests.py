"""Periodic runs, Merkle manifests and fingerprints on small made-up tables, against brute force."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import fingerprints, manifest, periodic, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long, position long, rows string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def runs_by_comparing_words(words, least, exponent):
    """Every stretch in which words ``period`` apart are equal; of equal stretches, the one with the smallest period."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(least, exponent * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least,exponent", [(6, 4), (4, 2), (9, 3)])
def test_runs_equal_a_comparison_of_all_words(least, exponent):
    rng = random.Random(least)
    for _ in range(800):
        words = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(0, 40))
        if words and rng.random() < 0.5:
            at, period = rng.randrange(len(words)), rng.randint(1, 7)
            words[at:] = [words[min(at + i % period, len(words) - 1)] for i in range(len(words) - at)]
        numbers = np.array([0, *(1 + words.index(w) for w in words), len(words) + 1])
        found = [(start - 1, length, period) for start, length, period in periodic.periodic_runs(numbers, least, exponent)]
        assert found == runs_by_comparing_words(words, least, exponent)


def test_text_runs_and_what_is_left(spark):
    texts = ["so  a b\ta b a\nb a b a c", "x " * 9000, "a a a a a", "", None, " \n", "A a A a A a A a", "é é " * 6]
    docs = spark.createDataFrame([(i, t, None, None, 0, 7, "") for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in periodic.text_runs(docs).collect()}
    assert [tuple(map(tuple, rows[i].runs)) for i in range(8)] == [
        ((1, 9, 2),), ((0, 9000, 1),), (), (), (), (), ((0, 8, 2),), ((0, 6, 1),)]
    assert [rows[i].collapsed for i in range(8)] == ["so a b c", "x", "a a a a a", "", "", "", "A a", "é é"]
    digests = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert digests[0][1:] == (1, 1, 9, 2, 4500, sha("1,9,2\n"), sha("so a b c"))
    assert digests[4][1:] == (0, None, None, None, None, sha(""), sha(""))
    assert queries.run_digests(docs.limit(0)).count() == 0


def tree(nodes):
    """The root of (digest, leaf numbers) nodes, and each leaf's siblings, by whole levels."""
    siblings = collections.defaultdict(list)
    while len(nodes) > 1:
        level = []
        for run in (nodes[i:i + 16] for i in range(0, len(nodes), 16)):
            for i, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    siblings[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
            level.append((sha("".join(d for d, _ in run)), [leaf for _, leaves in run for leaf in leaves]))
        nodes = level
    return nodes[0], siblings


def test_manifest_equals_a_tree_built_by_levels(spark):
    # One source is longer than a block of leaves, and there are more sources than one node takes.
    counts = {None: 1, "": 2, "big": 4200, "é": 17, **{f"s{i}": 1 for i in range(15)}}
    rows = [(i, source, sha(f"{source}{i}"), "kept") for source, n in counts.items() for i in range(n)]
    rows.append((None, "é", sha("no id"), "kept"))
    random.Random(3).shuffle(rows)
    found = manifest.manifest(spark.createDataFrame(rows, "doc_id long, source string, leaf string, lang string"))
    found = found.withColumn("folded", manifest.folded_root("leaf")).toPandas()
    subroots, witnesses, own = [], collections.defaultdict(list), {}
    for source in sorted(counts, key=lambda s: (s is not None, (s or "").encode())):
        leaves = [r[2] for r in sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))]
        top, siblings = tree([(leaf, [leaf]) for leaf in leaves])
        subroots.append(top)
        own |= dict.fromkeys(leaves, top[0])
        for leaf in leaves:
            witnesses[leaf] += siblings[leaf]
    (root, _), siblings = tree(subroots)
    assert len(found) == len(rows) and {*found.root} == {*found.folded} == {root} and {*found.lang} == {"kept"}
    for r in found.itertuples():
        assert r.subroot == own[r.leaf] and [*zip(r.before, r.after)] == witnesses[r.leaf] + siblings[r.leaf]


def test_manifest_finds_altered_texts(spark):
    docs = spark.createDataFrame([(1, "A", None, None, 1, 0, ""), (2, None, "en", "b", None, 0, ""), (2, "", "en", "b", 0, 0, ""),
                                  (3, "Bé", None, "b", 2, 0, "")], DOCS)
    checked = queries.checked_manifest(docs.withColumn("received_text", F.lower("text"))).collect()
    assert sorted((r.doc_id, r.verified) for r in checked) == [(1, False), (2, True), (2, True), (3, False)]
    assert {r.leaf for r in checked if r.doc_id == 3} == {sha("1:31:b-1:23:Bé")}
    one = queries.checked_manifest(docs.limit(1).withColumn("received_text", F.col("text"))).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == sha("") and one.verified
    assert queries.checked_manifest(docs.limit(0).withColumn("received_text", F.col("text"))).count() == 0


def test_fingerprints_of_odd_texts(spark):
    texts = ["Some words, some more", "some; WORDS some-more", None, "", "...", "...", "漢字 漢", "字漢漢", "w " * 50_000]
    docs = spark.createDataFrame([(i, t, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, edited_text string, next_id long")
    rows = {r.doc_id: r for r in queries.compared_fingerprints(docs).collect()}
    prints = [rows[i].fingerprint for i in range(9)]
    assert prints[0] == prints[1] and prints[2] == prints[3] and prints[4] == prints[5] and prints[6] == prints[7]
    assert len({*prints}) == 5 and all(len(p) == 8 * fingerprints.SAMPLES for p in prints)
    assert all(r.near_edited == 1 for r in rows.values()) and rows[1].near_next == 1 and rows[8].near_next < 0.5
    assert (rows[6].n_chars, rows[2].edited_sha256) == (4, sha(""))
    assert queries.compared_fingerprints(docs.limit(0)).count() == 0
