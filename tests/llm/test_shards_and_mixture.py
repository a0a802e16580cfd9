import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfprice.llm.mixing import mix_sources
from shelfprice.llm.sharding import assign_shards

from .data import SCHEMA, odd_documents, words


def _documents(spark):
    """A third of the rows are copies of one text, and half are of one source."""
    copy = " ".join(words(0, 40))
    rows = [(i, copy if i % 3 == 0 else " ".join(words(i, 10 + i % 60)), "en" if i % 4 else "de",
             "hot" if i % 2 else f"s{i % 5}", 1) for i in range(3_000)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_even_and_complete(spark):
    docs = _documents(spark)
    rows = assign_shards(docs, 24).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 8, zlib.crc32(texts[r.doc_id].encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(24))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert assign_shards(docs, 3).count() == docs.count()
    assert assign_shards(docs.limit(0), 3).count() == 0


def _mix(docs, weights, budget, epochs=1):
    levels = {"language": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, weights, budget, max_epochs=epochs)


def test_shortage_goes_to_siblings_first(spark):
    docs = _documents(spark)
    total = docs.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    mixed = _mix(docs, {("de",): 1.0, ("en",): 1.0}, 0.4).groupBy("mix.language", "mix.source").agg(
        F.sum("mix.taken").alias("taken")).collect()
    taken = {(r.language, r.source): r.taken for r in mixed}
    assert abs(sum(taken.values()) - 0.4 * total) <= len(taken)
    # Every German source is small; together they still get the whole half of German.
    german = sum(n for (language, _), n in taken.items() if language == "de")
    assert abs(german - 0.2 * total) <= len(taken)


def _divide(node, budget, weights, path=()):
    """Budgets by pouring: every child that isn't full gets more, by weight, until nothing is left."""
    if not isinstance(node, dict):
        return {path: budget}

    def most(child, at):
        if weights.get(at, 1) == 0:
            return 0
        return sum(most(c, (*at, n)) for n, c in child.items()) if isinstance(child, dict) else child

    room = {name: most(child, (*path, name)) for name, child in node.items()}
    given, left = dict.fromkeys(room, 0.0), min(budget, sum(room.values()))
    while left > 1e-9:
        hungry = {name: weights.get((*path, name), 1) for name in room if room[name] - given[name] > 1e-9}
        step = min([left / sum(hungry.values()), *[(room[n] - given[n]) / w for n, w in hungry.items()]])
        for name, weight in hungry.items():
            given[name] += step * weight
        left -= step * sum(hungry.values())
    return {leaf: share for name, child in node.items() for leaf, share in
            _divide(child, given[name], weights, (*path, name)).items()}


@pytest.mark.parametrize("seed", range(4))
def test_budgets_equal_pouring_them_into_the_tree(spark, seed):
    """Small random trees with excluded leaves and branches; every document has one word."""
    draw = random.Random(seed)
    tree = {a: {b: draw.randint(1, 60) for b in "xyz"} for a in "pqr"}
    weights = {path: float(draw.choice([0, 1, 2, 5])) for path in
               [("p",), ("p", "x"), ("q", "y"), ("q", "z"), ("r", "x")]}
    rows = [(a, b, i) for a in tree for b in tree[a] for i in range(tree[a][b])]
    docs = spark.createDataFrame([(n, "w", *row) for n, row in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    budget = round(0.6 * len(rows))
    taken = {(r.language, r.source): r.taken for r in _mix(docs, weights, budget / len(rows)).groupBy(
        "mix.language", "mix.source").agg(F.sum("mix.taken").alias("taken")).collect()}
    for leaf, share in _divide(tree, budget, weights).items():
        assert abs(taken.get(leaf, 0) - share) <= 1, leaf


def test_a_budget_can_end_between_copies(spark):
    docs = spark.createDataFrame([(1, " ".join("abcdefghij"), "en", "a", 19)] * 100, SCHEMA)
    rows = _mix(docs, {}, 0.1).select("mix.taken").collect()
    assert [r.taken for r in rows] == [10] * 10
    rows = _mix(docs, {}, 1.205, 2).select("mix.epoch", "mix.taken").collect()
    assert sorted(rows) == sorted([(0, 10)] * 100 + [(1, 10)] * 20 + [(1, 5)])


def test_epochs_repeat_documents_whole(spark):
    docs = _documents(spark).filter("lang = 'de'")
    rows = _mix(docs, {}, 1.5, 2).select("doc_id", "mix.epoch", "mix.tokens", "mix.taken").collect()
    assert {r.epoch for r in rows} == {0, 1}
    assert {r.doc_id for r in rows if r.epoch == 0} == {r.doc_id for r in docs.collect()}
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)


def test_mixture_of_odd_rows(spark):
    docs = odd_documents(spark).withColumn("mix", F.lit(1))
    mixed = mix_sources(docs, {"source": F.col("source")}, {}, 1.0)
    assert mixed.columns == [*docs.columns, "_mix"]
    assert sorted(r.doc_id or 0 for r in mixed.collect()) == [0, 1, 1, 5, 6]
    assert mix_sources(docs.limit(0), {"source": F.col("source")}, {}, 1.0).count() == 0
