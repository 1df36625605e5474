"""Corpus operators on small tables made up for the tests, compared with plain Python.

The table has null, empty, blank and very long texts, copies, near copies, repeated rows, rows
without an id or source, and columns named like those that the operators use inside.
"""

import collections
import math
import pathlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_spark.llm import (decontamination, fingerprints, language, line_dedup, mixing, ngram_join, sharding, suffix_tree,
                               word_counts)

SCHEMA = "doc_id long, text string, lang string, source string, size long, row long, part int, score double, place string"


def prose(seed, n, words=400):
    random_ = random.Random(seed)
    return " ".join(f"w{random_.randrange(words)}" for _ in range(n))


def made_up_rows():
    near = prose(1, 80).split()
    texts = [None, "", " \t\n", "one", "One", "a b c", "a  B c", prose(1, 80), " ".join(near[:-2]), " ".join(near[3:]),
             " ".join(near[:40] + ["new"] + near[41:]), prose(2, 80), prose(1, 80), prose(3, 30000), "é ñ ü " * 9, "<s> | ###"]
    texts += [f"start {i}\n{prose(i, 9)}\n" + "\n".join(prose(s, 12) for s in range(90, 99)) + f"\nend {i}\n" for i in range(3)]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", "c", None][i % 4], 5, 6, 7, 0.5, "x") for i, t in enumerate(texts)]
    return rows + [rows[7], (None, prose(5, 40), "en", "a", 1, 1, 1, 1.0, "y"), (None, None, None, None, 1, 1, 1, 1.0, "z")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def word_list(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("gathered", [ngram_join.GATHERED, 60])  # the second cuts groups into blocks
def test_links_match_all_pairs(docs, gathered):
    rows = [(r[0], r[1]) for r in made_up_rows()]
    words = [word_list(t) for _, t in rows]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None) for g in group}
    expected = collections.Counter((k, len(s), least[g] if s else k) for (k, _), s, g in zip(rows, sets, group))
    assert collections.Counter(map(tuple, ngram_join.link_similar(docs, gathered=gathered).collect())) == expected


def test_search_with_many_similar_sets_matches_all_pairs():
    random_ = np.random.default_rng(3)
    base = random_.choice(10**6, 60, replace=False)
    sets = []
    for _ in range(120):
        own = base.copy()
        own[random_.choice(60, random_.integers(1, 14), replace=False)] = random_.integers(10**6, 10**9)
        sets.append(np.unique(own).astype(np.uint64))
    label = ngram_join.linked(sets, np.array([len(s) for s in sets]), 0.75)
    expected = np.arange(len(sets))
    for a in range(len(sets)):
        for b in range(a):
            n = len(np.intersect1d(sets[a], sets[b]))
            if n >= 0.75 * (len(sets[a]) + len(sets[b]) - n):
                expected[expected == expected[a]] = expected[b]
    assert len(set(zip(label.tolist(), expected.tolist()))) == len(set(label.tolist())) == len(set(expected.tolist()))


def test_sets_of_the_main_cluster_are_not_searched(monkeypatch):
    random_ = np.random.default_rng(4)
    sets = []
    for i in range(400):
        own = np.arange(100)
        changed = 5 + i % 6 if i % 10 else 20  # two sets with 20 changes each are too different from all others
        own[random_.choice(100, changed, replace=False)] = random_.integers(10**6, 10**9, changed)
        sets.append(np.unique(own).astype(np.uint64))
    searched, search = [], ngram_join.Lists.search
    monkeypatch.setattr(ngram_join.Lists, "search", lambda self, q, least: searched.append(q) or search(self, q, least))
    label = ngram_join.linked(sets, np.full(400, 100), 0.75)
    assert np.bincount(label).max() >= 350 and len(searched) < 100


def test_large_groups_in_blocks_are_linked_alike(spark):
    random_ = random.Random(6)
    texts = []
    for base in (prose(21, 120), prose(22, 120)):
        for _ in range(90):  # one to eight words differ, so that many copies are near others but not the first
            words = base.split()
            for at in random_.sample(range(120), random_.randrange(1, 9)):
                words[at] = f"v{random_.randrange(40)}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 5]) for i in range(116)} for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    got = {r.doc_id: r.component_id for r in ngram_join.link_similar(docs, gathered=2500).collect()}
    assert [got[i] for i in range(len(texts))] == expected and len(set(expected)) > 2


def test_one_of_each_group_stays(docs, empty):
    kept = ngram_join.without_similar(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(7) == 1 and ids.count(None) == 2
    assert not {4, 6, 8, 9, 12} & set(ids) and {0, 1, 2, 3, 5, 11, 13} <= set(ids)
    assert ngram_join.link_similar(empty).count() == ngram_join.without_similar(empty).count() == 0


def test_a_repeated_id_does_not_take_clean_texts_along(spark):
    rows = [(1, prose(1, 80)), (2, prose(1, 80)), (2, prose(2, 80)), (3, prose(2, 80)), (4, "a b"), (4, "a b"), (5, prose(3, 80)),
            (5, prose(3, 79)), (None, prose(1, 80)), (6, None), (6, None)]
    kept = ngram_join.without_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 7 and {tuple(r) for r in kept} >= {rows[0], rows[2], rows[4], rows[8], rows[9]}
    assert sum(r.doc_id == 5 for r in kept) == 1 and sum(r.doc_id == 6 for r in kept) == 2


def test_columns_with_names_used_inside_stay(spark):
    names = ["_text", "_letters", "_row", "_draw", "_source", "_slice", "_place", "rest", "draw", "of", "doc", "row", "again", "gone"]
    table = spark.createDataFrame([(i, prose(i, 30), "en", "a", *range(len(names))) for i in range(6)],
                                  "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} int" for n in names))
    for result in (language.identify(table, language.fit(table)), line_dedup.remove_repeated_passages(table), mixing.plan_copies(table),
                   sharding.number_slots(sharding.assign_shards(table)), ngram_join.without_similar(table)):
        assert [tuple(r) for r in result.select(names).collect()] == [tuple(range(len(names)))] * 6


def test_short_benchmark_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "what is THE capital of france"), (3, "blue whale"),
                                       (4, "?"), (5, "zebra"), (6, prose(9, 20))], "item_id long, text string")
    texts = ["so: what is the capital of France, then", "what is a capital of france", "deep blue", "whale blue whale blue whale", prose(9, 20) + " zebra"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [tuple(r) for r in decontamination.find_items(docs, benchmark).collect()]
    assert sorted(found) == [(0, 1, 1, 6, 0), (0, 2, 1, 6, 0), (3, 3, 1, 2, 0), (4, 5, 20, 1, 0), (4, 6, 0, 20, 0)]
    assert sorted(r.doc_id for r in decontamination.without_items(docs, benchmark).collect()) == [1, 2]


def test_word_statistics_and_held_out_scores(docs, empty):
    rows = made_up_rows()
    learned = [r for r in rows if r[0] is not None and r[0] % 3]
    counts = collections.Counter(w for r in learned for w in word_list(r[1]) + [None])
    whole = sum(counts.values()) + len(counts) + 1
    expected = collections.Counter((r[0], len(w), sum(counts[x] > 0 for x in w), round(sum(
        math.log10((counts[x] + 1) / whole) for x in w), 4)) for r in rows for w in [word_list(r[1]) + [None]])
    scores = suffix_tree.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert collections.Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in scores) == expected
    by_id = {r.doc_id: r for r in scores}
    assert by_id[12].score > by_id[12].base_score + 20  # a held-out copy of a training text
    assert suffix_tree.score_texts(empty, F.lit(True)).count() == 0


def test_words_after_common_words_gain_from_their_contexts(spark):
    texts = [" ".join(f"{a} of {a}{a}" for a in random.Random(i).choices("abcdefgh", k=30)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for gathered in (suffix_tree.GATHERED, 60):  # the second spreads the followers of "of"
        scores = suffix_tree.score_texts(docs, F.col("doc_id") % 4 != 0, gathered=gathered).where("doc_id % 4 = 0").collect()
        assert all(r.score > r.base_score + 35 for r in scores)


@pytest.mark.parametrize("gathered", [suffix_tree.GATHERED, 60])  # the second spreads the followers of common words
def test_scores_use_contexts_of_common_words_and_true_word_counts(spark, gathered):
    random_ = random.Random(8)
    texts = []
    for i in range(60):  # "of" and "the" are common; what follows them depends on the words before
        texts.append(" ".join(f"{a} of the {a}{a} x{random_.randrange(500)}" for a in random_.choices("abcdefgh", k=30)))
    numbers = collections.defaultdict(lambda: len(numbers) + 1)
    counts = collections.Counter(w for i, t in enumerate(texts) if i % 4 for w in [*t.split(), None])
    whole = sum(counts.values()) + len(counts) + 1
    contexts, words, owner = [[], [], []], [], []
    for i, text in enumerate(texts):
        tokens = [*text.split(), None]
        for at in range(1, len(tokens)):
            for n in range(3):
                contexts[n].append(numbers[n, at - n - 1 < -1, tuple(tokens[max(0, at - n - 1):at])])
            words.append(tokens[at])
            owner.append(i)
    gains = suffix_tree.context_gains(
        [np.array(c, np.uint64) for c in contexts], np.array([numbers[w] for w in words], np.uint64),
        np.array([(counts[w] + 1) / whole for w in words]), (np.array(owner) % 4 > 0).astype(float))
    expected = np.bincount(owner, gains) / math.log(10)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score - r.base_score for r in suffix_tree.score_texts(docs, F.col("doc_id") % 4 != 0, gathered=gathered).collect()}
    assert [got[i] for i in range(60)] == pytest.approx(expected.tolist(), abs=1e-3) and min(expected) > 60


@pytest.mark.parametrize("gathered", [suffix_tree.GATHERED, 60])
def test_scores_are_the_same_however_many_words_count_as_frequent(spark, monkeypatch, gathered):
    texts = [" ".join(f"{a} of {a}{a}" for a in random.Random(i).choices("abcdefgh", k=30)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = []
    for frequent in (word_counts.FREQUENT, 0.1):  # with the second, only "of" is frequent
        monkeypatch.setattr(word_counts, "FREQUENT", frequent)
        rows = suffix_tree.score_texts(docs, F.col("doc_id") % 4 != 0, gathered=gathered).orderBy("doc_id").collect()
        scores.append([x for r in rows for x in (r.n_known, r.base_score, r.score)])
    assert scores[0] == pytest.approx(scores[1], abs=1e-3)


def test_scoring_takes_few_bytes_of_disk_for_each_word(spark, monkeypatch):
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    shuffled = lambda: {p: p.stat().st_size for f in folders for p in pathlib.Path(f).rglob("shuffle_*.data")}
    random_ = random.Random(3)
    texts = [" ".join(f"w{int(random_.paretovariate(0.7)) % 5000}" for _ in range(300)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    monkeypatch.setattr(suffix_tree, "PART_BYTES", 20_000)
    before = shuffled()
    assert len(suffix_tree.score_texts(docs, F.col("doc_id") % 4 != 0).collect()) == 400
    assert 0 < sum(size for path, size in shuffled().items() if path not in before) < 3 * 400 * 301


def test_context_probabilities_sum_to_at_most_one():
    random_ = np.random.default_rng(1)
    words = random_.integers(0, 6, 400).astype(np.uint64)
    contexts = np.repeat(np.arange(4, dtype=np.uint64), 100)
    words[:100] = random_.integers(0, 2, 100)
    chances = (np.bincount(words.astype(int)) + 1) / (400 + 6 + 1)
    every = np.concatenate((words, np.tile(np.arange(6, dtype=np.uint64), 4)))
    gains = suffix_tree.context_gains([np.concatenate((contexts, np.repeat(np.arange(4, dtype=np.uint64), 6)))], every,
                                      chances[every.astype(int)], np.arange(424) < 400)
    assert (np.exp(gains[400:]).reshape(4, 6) @ chances <= 1 + 1e-9).all() and gains[:100].sum() > 0


def test_sharding_moves_rows_into_the_new_shard_only(spark, docs, empty):
    keys = spark.range(20000).withColumnRenamed("id", "doc_id")
    weights = (1.0, 2.0, 1.0)
    both = sharding.assign_shards(sharding.assign_shards(keys, weights), (*weights, 1.0), to="grown")
    n = {(r.shard, r.grown): r["count"] for r in both.groupBy("shard", "grown").count().collect()}
    assert all(a == b or b == 3 for a, b in n)
    share = [sum(v for (a, _), v in n.items() if a == s) / 20000 for s in range(3)]
    assert share == pytest.approx([0.25, 0.5, 0.25], abs=0.02)
    slots = sharding.number_slots(sharding.assign_shards(docs, (1.0, 1.0))).collect()
    for shard in (0, 1):
        own = sorted(r.slot for r in slots if r.shard == shard)
        assert own == list(range(len(own)))
    assert sharding.number_slots(sharding.assign_shards(empty)).count() == 0


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = [(i, prose(i, 5 + i % 30), s) for i, s in enumerate(("a" * 300 + "b" * 2400 + "c" * 900))]
    planned = mixing.plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    got = {r.source: r for r in planned.collect()}
    total = 1.5 * sum(r["size"] for r in got.values())
    assert got["a"].target == 2 * got["a"]["size"] and got["c"].target == 2 * got["c"]["size"]
    assert sum(r.target for r in got.values()) == pytest.approx(total)
    assert all(r.taken == pytest.approx(r.target, rel=0.1) for r in got.values())
    mix = mixing.mix_sources(docs)
    assert mix.columns == docs.columns and {r["size"] for r in mix.collect()} <= {1, 5}
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(empty).count() == 0


def test_benchmark_items_are_found_with_edits_only_up_to_the_limit(spark, docs, empty):
    items = {i: prose(100 + i, 20 + i) for i in range(12)}
    texts = []
    for i, text in items.items():
        words = text.split()
        for changed in (0, 2, len(words) // 2):
            own = words.copy()
            for at in range(changed):
                own[2 * at] = f"x{at}"
            texts.append((len(texts), f"{prose(300 + i, 50)} {' '.join(own).upper()}, {prose(400 + i, 5)}", (i, changed)))
    table = spark.createDataFrame([x[:2] for x in texts], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "w1 w2")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_items(table, benchmark).collect()}
    assert set(found) == {(k, i) for k, _, (i, changed) in texts if changed <= 2}
    assert found[0, 0].first_word == 50 and found[0, 0].n_words == 20 and found[0, 0].edits == 0
    assert decontamination.without_items(table, benchmark).count() == 12
    assert decontamination.without_items(docs, benchmark).count() == len(made_up_rows())
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == decontamination.find_items(empty, benchmark).count() == 0


def test_languages_by_words_then_letters(spark, docs, empty):
    kinds = {"xa": "mirolanet", "yo": "dukipobes"}
    def text(lang, seed, n=60):
        random_ = random.Random(seed)
        return " ".join("".join(random_.choices(kinds[lang], k=random_.randrange(2, 7))) for _ in range(n))
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(["xa", "yo"] * 60)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([(i, text(lang, 1000 + i, 5), lang) for i, lang in enumerate(["xa", "yo"] * 20)]
                                   + [(90, None, "und"), (91, "12 | ##", "und")], "doc_id long, text string, lang string")
    rows = language.identify(unseen, model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95 and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows if r.doc_id >= 90} == {"und"}
    assert language.identify(docs, language.fit(docs)).count() == len(made_up_rows())
    assert language.fit(empty).languages == [] and language.identify(docs, language.fit(empty)).where("lang_pred <> 'und'").isEmpty()


def test_shared_passage_stays_once(docs, empty):
    before = {r.doc_id: r.text for r in docs.collect()}
    cut = line_dedup.remove_repeated_passages(docs).collect()
    after = {r.doc_id: r.text for r in cut}
    assert len(cut) == len(made_up_rows()) and after[16] == before[16] and after[0] is None
    for i in (17, 18):
        assert len(after[i]) < 0.6 * len(before[i]) and f"start {i - 16}" in after[i] and f"end {i - 16}" in after[i]
    assert after[12] == "" and all(after[i] == before[i] for i in range(16) if i != 12)  # 12 is a copy of 7, a single long line
    assert line_dedup.remove_repeated_passages(empty).count() == 0


def test_short_passages_go_from_end_to_end(spark):
    long, two = prose(70, 60), f"{prose(71, 8)}\n\n{prose(72, 8)}"
    texts = [f"a\n{long}\nb\n{two}\nc\nsame\n", f"d\n{long}\ne\nsame\nf", f"g\n{two}\nh\n", f"i\n{two}", f"{long}\nj", long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_chunks) for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("d\ne\nsame\nf", 1), 2: ("g\nh\n", 1), 3: ("i", 1), 4: ("j", 1), 5: ("", 1)}


def test_removed_lines_are_those_of_earlier_pairs_and_long_lines(spark):
    random_ = random.Random(6)
    stock = [prose(500 + i, 60 if i % 9 == 0 else 5) for i in range(70)]
    texts = []
    for i in range(150):  # own lines around copied runs of one to twelve lines
        lines = []
        for _ in range(random_.randrange(4)):
            at = random_.randrange(60)
            lines += [f"own {i} {random_.random()}"] * random_.randrange(2) + stock[at:at + random_.randrange(1, 13)]
        texts.append("\n".join(lines) if i % 10 else None)
    seen, expected = set(), []
    for x in texts:
        lines, gone = (x or "").split("\n"), set()
        for j, line in enumerate(lines):
            for run in (tuple(lines[j:j + 2]), (line,)):
                if len(run) == 2 or len(line.split()) > 50:
                    gone |= set(range(j, j + len(run))) if run in seen else set()
                    seen.add(run)
        expected.append("\n".join(y for j, y in enumerate(lines) if j not in gone))
    rows = [(i, x, "rest", 1) for i, x in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9], rows[9]], "doc_id long, text string, rest string, _row int")
    got = line_dedup.remove_repeated_passages(docs).collect()
    assert len(got) == len(rows) + 2 and all((r.text or "") == expected[r.doc_id] for r in got)
    assert sum(map(len, expected)) < 0.5 * sum(len(x or "") for x in texts)


def test_chunks_of_a_passage_are_the_same_wherever_it_stands():
    passage = [f"line {i}" for i in range(40)]
    texts = ["\n".join([f"own {i} {j}" for j in range(i)] + passage + [f"end {i}"]) for i in range(5)]
    chunks = [{x for j, _, x in line_dedup.text_chunks(texts) if j == i} for i in range(5)]
    assert len(set.intersection(*chunks)) >= max(map(len, chunks)) - 4 > 4


def test_fingerprints_tell_equal_and_edited_texts(spark):
    old = "a b c\nd e f\n\ng h i\nj k l\n\nm n o\n"
    rows = [(old, old), (old, old.replace("j k l", "j k X")), (old, old + "\n"), (None, ""), ("a\n", "a"), ("", "x")]
    a, b = fingerprints.tree(F.col("a")), fingerprints.tree(F.col("b"))
    got = spark.createDataFrame(rows, "a string, b string").select(
        (a["root"] == b["root"]).alias("same"), fingerprints.likeness(a, b).alias("near"),
        fingerprints.edited_paragraphs(b, a).alias("edited")).collect()
    assert [r.same for r in got] == [True, False, False, True, False, False]
    assert got[0].near == 1 and 0.5 < got[1].near < 1 and got[3].near == 1 and got[5].near == 0
    assert got[0].edited == [] and [tuple(p) for p in got[1].edited] == [(1, 1)]
