"""SimHash groups against a comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lodgeline.llm import simhash
from lodgeline.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints):
    """The smallest position reachable from each, over pairs that differ in two bits at most."""
    group = list(range(len(fingerprints)))
    for i, a in enumerate(fingerprints):
        for j, b in enumerate(fingerprints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_of_texts(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choices([f"w{i}" for i in range(400)], k=300)) for _ in range(12)]
    texts = base + [t + " end" for t in base[:6]] + [t.replace(" w7", " other") for t in base] + [base[0].upper().replace(" ", "\n")]
    texts += [None, "", " \v", "one", "One two", "same word " * 40, "long text " * 30_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int").repartition(4)
    found = {r.doc_id: r for r in simhash.simhash_groups(docs.union(docs.limit(5))).collect()}
    expected = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == expected
    assert [found[i].component_id for i in range(len(texts))] == plain_groups(expected)
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [2, 16, 1000])
def test_no_link_is_lost(spark, monkeypatch, bucket):
    """Crowds of similar fingerprints, with pairs that differ in any two bits."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(bucket)
    found = [0]
    for _ in range(6):
        center = rng.getrandbits(64)
        found += [center ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for _ in range(60)]
    found = sorted(set(found))
    signed = spark.createDataFrame([(int(np.uint64(x).view(np.int64)),) for x in found], "fingerprint long")
    links = [(a % (1 << 64), b % (1 << 64)) for a, b in simhash.fingerprint_links(signed).collect()]
    assert links and all((a ^ b).bit_count() <= 2 for a, b in links)
    ids = {x: i for i, x in enumerate(found)}
    numbered = spark.createDataFrame([(ids[a], ids[b]) for a, b in links], "a long, b long")
    group = {r.node: r.component for r in connected_components(numbered).collect()}
    assert [group.get(i, i) for i in range(len(found))] == plain_groups(found)


def test_rows_without_a_doc_id(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "A b c d"), (None, "quite another text"), (3, None)], "doc_id long, text string")
    found = simhash.simhash_groups(docs).select("doc_id", "component_id").orderBy(F.col("component_id").asc_nulls_first()).collect()
    assert [tuple(r) for r in found[:2]] == [(None, None), (3, 3)]
    assert sorted((r.component_id for r in found[2:])) == [5, 5]


def test_variants_are_not_gathered_on_the_driver(spark, monkeypatch):
    """There are 64 times as many variants as fingerprints, which Spark's estimate of their size leaves out."""
    plans = []
    monkeypatch.setattr(simhash, "stored", lambda df, label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    simhash.fingerprint_links(spark.range(2000).select(F.col("id").alias("fingerprint")))
    assert plans and all("SortMergeJoin" in p and "BroadcastExchange" not in p for p in plans)
