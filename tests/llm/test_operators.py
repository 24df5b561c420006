"""Corpus operators against plain statements of their results, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lodgeline.llm import (decontamination, exact_dedup, html_text, mixing, near_dedup, passage_dedup, quality, sharding, tokens,
                           toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits string"
WORDS = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("an", "el", "or", "ish", "ung", "ée")]


def _documents(spark, texts):
    rows = [(i, t, None, [None, "a", "b"][i % 3], None if t is None else len(t), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages, odd and empty ones."""
    rng = random.Random(4)
    out = [" ".join(rng.choices(WORDS, k=rng.randint(30, 120))) for _ in range(30)]
    passage = " ".join(rng.choices(WORDS, k=25))
    out += [out[0], out[0].replace(" ", "\n"), out[1] + " " + passage, passage + " " + out[2], "x " * 60, "x " * 60]
    for i in range(5):
        words = out[3].split()
        words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    return [*out, None, "", " \n", "one", "One", "long " * 20_000]


def test_exact_duplicates(spark, texts):
    found = {r.doc_id: r for r in exact_dedup.mark_exact_duplicates(_documents(spark, texts)).collect()}
    plain = [__import__("re").sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(plain):
        same = [j for j, u in enumerate(plain) if u == t]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (same[0], len(same), same[0] == i)
        assert found[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_digest_runs_are_merged_in_order(spark):
    rows = [(run, f"{d:02d}", 1, 0, None if d == 7 else 100 * d + run, 2) for run in range(40) for d in range(run % 5, 30)]
    runs = spark.createDataFrame(rows, "run int, digest string, length int, check long, keep_id long, copies long").repartition(4)
    merged = exact_dedup.merged_runs(runs)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "SortAggregate" in plan
    assert "HashAggregate" not in plan and "hashpartitioning" not in plan
    wanted = {}
    for run, digest, _, _, keep, copies in rows:
        least, total = wanted.get((run // 16, digest), (None, 0))
        wanted[run // 16, digest] = (keep if least is None else min(least, keep)), total + copies
    in_order = merged.collect()
    assert {(r.run, r.digest): (r.keep_id, r.copies) for r in in_order} == wanted
    assert [(r.run, r.digest) for r in in_order] == sorted(wanted)


def test_exact_duplicates_over_several_rounds(spark, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    test_exact_duplicates(spark, texts)


def test_passages(spark, texts):
    found = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(_documents(spark, texts)).collect()}
    seen = set()
    for i, t in enumerate(texts):
        words = (t or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))


def test_passage_groups_and_sketch_follow_the_corpus(spark, texts, monkeypatch):
    windows = sum(max(0, len((t or "").split()) - 19) for t in texts)
    assert passage_dedup.repeated_cells(_documents(spark, texts), 20)[1] == windows
    assert [passage_dedup.row_bits(n) for n in (0, 1 << 29, 4 << 30, 30 << 30)] == [27, 27, 30, 30]
    monkeypatch.setattr(passage_dedup, "LEAST_BITS", 16)
    monkeypatch.setattr(passage_dedup, "GROUP_WINDOWS", 100)
    test_passages(spark, texts)


def test_near_duplicates(spark, texts):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(_documents(spark, texts), near_dedup.Similarity(words=2)).collect()}
    words = [[w.lower() for w in (t or "").split()] for t in texts]
    sets = [set(zip(w, w[1:])) or {tuple(w)} - {()} for w in words]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    assert {i: (len(sets[i]), component[i]) for i in found} == {i: (r.n_shingles, r.component_id) for i, r in found.items()}


def test_mix_reaches_its_targets(spark, texts):
    docs = _documents(spark, texts)
    sizes = docs.select(F.col("doc_id").alias("row"), "source", mixing.word_count(F.col("text")).alias("size"))
    settings = mixing.MixSettings(block=16)
    targets, mixed = mixing.mix_sources(sizes, settings)
    taken, size, source = Counter(), {r.row: r.size for r in sizes.collect()}, {r.row: r.source for r in sizes.collect()}
    for r in mixed.collect():
        taken[r.row] += r.words
    targets = {r.source: r for r in targets.collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * sum(size.values()))
    for name, target in targets.items():
        assert sum(n for row, n in taken.items() if source[row] == name) == int(target.target)
    assert all(n <= 2 * size[row] for row, n in taken.items())
    rows = mixing.mixed_documents(docs, settings)
    assert rows.columns == docs.columns
    drawn = mixing.mixed_documents(docs, settings, "shard")
    assert drawn.drop("shard").exceptAll(rows).isEmpty() and drawn.count() == rows.count()
    assert drawn.filter("shard is null or shard not between 0 and 63").isEmpty() and drawn.select("shard").distinct().count() > 10
    assert rows.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_permutations_are_whole_and_run_backwards(spark):
    for size in (1, 2, 97):
        there = mixing.permuted(F.col("id"), F.lit(size), F.lit("key"))
        rows = spark.range(size).withColumn("to", there).withColumn(
            "back", mixing.permuted(F.col("to"), F.lit(size), F.lit("key"), back=True)).collect()
        assert sorted(r.to for r in rows) == list(range(size)) and all(r.back == r.id for r in rows)


@pytest.mark.parametrize("sizes", [[10, 1000, 1000, 1000, 5], [0, 7, 900, 3], [50, 50], [1000, 10, 10, 10, 10, 10], [9]])
def test_targets_are_shared_by_weight_up_to_a_limit(spark, sizes):
    names = [chr(97 + i) for i in range(len(sizes) - 1)] + [None]
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    targets, full = [0.0] * len(sizes), set()
    while True:  # give out what is left until nobody is above the limit
        left = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in full)
        open_ = [i for i in range(len(sizes)) if i not in full]
        for i in open_:
            targets[i] = left * weights[i] / sum(weights[j] for j in open_)
        over = {i for i in open_ if targets[i] > 2 * sizes[i]}
        if not over:
            break
        full |= over
        for i in over:
            targets[i] = 2.0 * sizes[i]
    rows = spark.createDataFrame([(i, n, s) for i, (n, s) in enumerate(zip(names, sizes))], "row long, source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(rows, mixing.MixSettings()).collect()}
    assert found == pytest.approx(dict(zip(names, targets)))


def test_shards_get_equal_parts_and_stay(spark, texts):
    names = [f"s{i}" for i in range(7)]
    table = sharding.fill_table(names, 101)
    assert sorted(Counter(table).values())[0] >= 14 and max(Counter(table).values()) <= 15
    moved = sum(a != b for a, b in zip(table, sharding.fill_table(names + ["s7"], 101)) if b != 7)
    assert moved < 25
    placed = sharding.assign_shards(_documents(spark, texts), names)
    assert placed.count() == len(texts) and placed.filter("shard is null").count() == 0


def test_token_counts_match_the_library(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    odd = [*texts, " a  b ", "a<|endoftext|> b", "tab\t\tx", "it's 12 é 你好\n\n x", "q  r"]
    found = {r.doc_id: r.n_tokens for r in tokens.count_tokens(_documents(spark, odd), path).collect()}
    assert found == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(odd)}


def test_main_text():
    page = ("<head><title>t</title></head><nav><a href=x>menu</a></nav><div class='comments'><p>said, a reader</p></div><div>"
            "<h1>Head &amp;\n title</h1><p>First, <b>bold</b>.<p>Second<br>line.</div><script>'</p>'</script><footer>end</footer>")
    assert html_text.main_text(page) == "Head & title\nFirst, bold.\nSecond line."
    assert [html_text.main_text(x) for x in ("", "<p", "<!-- a", "plain")] == ["", "", "", "plain"]


def test_main_text_inside_wrappers_named_like_asides():
    long = "A sentence of the article, with some words in it, and then a few more to make it long enough."
    aside = f"<div class=sidebar><p>{long[2:]}</div>"
    for page in (f"<div class='layout has-sidebar'><h1>Head</h1><p>{long}<p>{long}{aside}</div>",
                 f"<div class='elementor-widget elementor-widget-heading'><h1>Head</h1></div>{aside}"
                 + f"<div class='elementor-widget elementor-widget-text'><p>{long}</div>" * 2,
                 f"<div id=post class=comments-open><h1>Head</h1><p>{long}<p>{long}</div>",
                 # Readers write more than the author.
                 f"<div><h1>Head</h1><p>{long}<p>{long}</div><div class=comments>{'<p>I say, dear author, no. ' * 99}</div>"):
        assert html_text.main_text(page) == f"Head\n{long}\n{long}"


def test_main_text_keeps_short_parts():
    long = "A sentence of the article, with some words in it, and then a few more to make it long enough."
    body, text = f"<p>{long}" * 10, "\n".join([long] * 10)
    links = "<ul><li><a href=x>Other page</a><li><a href=y>One more</a></ul>"
    assert html_text.main_text(f"<article><section>{body}</section><section><p>The end.</section></article>{links}") == text + "\nThe end."
    short = "<ul><li>One<li>Two</ul><table><tr><td>Three</table><blockquote>Four</blockquote>"
    for tag in ("article", "main", "div"):
        page = f"{links}<{tag}><h1>Head</h1><div><div>{body}</div></div>{short}</{tag}>{links}"
        assert html_text.main_text(page) == f"Head\n{text}\nOne\nTwo\nThree\nFour"


def test_leaks_are_found_and_clean_texts_left_alone(spark, texts):
    rng = random.Random(9)
    items = [" ".join(rng.choices(WORDS, k=n)) for n in (12, 30, 50, 400)]
    docs = texts + [texts[5] + " " + items[0], items[1].upper() + " " + texts[6], texts[7] + items[2].replace("an", "an,") + texts[8],
                    texts[9] + " " + items[3]]
    benchmark = spark.createDataFrame([*enumerate(items), (4, None), (5, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(_documents(spark, docs), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(len(texts) + i, i) for i in range(4)}


def test_long_items_are_found_whole(spark, texts):
    rng = random.Random(10)
    items = [" ".join(rng.choices(WORDS, k=n)) for n in (400, 700, 1000, 1500)]
    docs = texts + [f"{texts[i]} {item} {texts[i + 5]}" for i, item in enumerate(items)]
    parts = [" ".join(items[3].split()[:300])]  # a fifth of an item is no copy of it
    found = decontamination.find_leaks(_documents(spark, docs + parts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.overlap) for r in found.collect()} == {(len(texts) + i, i, 1.0) for i in range(4)}


def test_short_items_and_scripts_without_spaces(spark, texts):
    # Made-up questions, and other sentences of the same languages.
    items = ["Zebra xylophone?", "水的沸点是多少度？答案是一百度。", "日本で一番高い山はどこですか。富士山です。", "เมืองหลวงของประเทศไทยคือกรุงเทพมหานคร", "山在哪里", "?!"]
    clean = ["今天天气很好，我们一起去公园散步，然后回家吃晚饭，看了一部很长的电影。", "昨日は友達と一緒に映画を見に行きました。とても楽しかったです。",
             "วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะแล้วกลับบ้านมากินข้าวเย็นด้วยกัน", "xylophone zebra", None, "zebra"]
    docs = texts + clean + ["a zebra, Xylophone b", *(c + items[i] + c for i, c in enumerate(clean[:3], 1)), "他问“山在哪里”吗"]
    found = decontamination.find_leaks(_documents(spark, docs), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    first = len(texts) + len(clean)
    assert {(r.doc_id, r.item_id, r.overlap) for r in found.collect()} == {(first + i, i, 1.0) for i in range(5)}


def test_models_tell_labelled_texts_apart(spark):
    rng = random.Random(1)
    toxic = [i % 4 == 0 for i in range(400)]  # made-up insults stand for toxic words
    docs = [" ".join(rng.choices(WORDS, k=60) + (["zounds", "knave", "varlet"] if t else [])) for t in toxic]
    frame = _documents(spark, [*docs, None, ""])
    labels = spark.createDataFrame([(i, int(t), int(not t)) for i, t in enumerate(toxic) if i % 5], "doc_id long, toxic int, quality int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, toxicity.fit_model(frame, labels)).collect()}
    assert sum((scores[i] >= 0.5) == toxic[i] for i in range(0, 400, 5)) >= 76 and len(scores) == 402
    none = toxicity.score_toxicity(frame, toxicity.fit_model(frame, labels.limit(0)))
    assert none.filter("score between 0 and 1").count() == 402
    kept = quality.select_quality(frame, labels)
    assert kept.filter("kept").join(labels.filter("quality = 1"), "doc_id").count() >= 0.97 * labels.filter("quality = 1").count()
    assert quality.select_quality(frame, labels.limit(0)).filter("kept").count() == 402


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(WORDS[:20]))], "item_id long, text string")
    for out in (exact_dedup.mark_exact_duplicates(empty), passage_dedup.remove_repeated_passages(empty), near_dedup.near_duplicates(empty),
                mixing.mixed_documents(empty), sharding.assign_shards(empty, ["a"]), decontamination.find_leaks(empty, benchmark)):
        assert out.count() == 0
