"""Every shard holds the mixture. All rows are made up."""

from collections import Counter, defaultdict

from retailscope.llm import sharding

DOCS = "doc_id long, text string, source string, shard string, row int"


def test_shards_are_gapless_even_and_match_the_mixture(spark):
    rows = [(i, "t", "big" if i % 3 else "s" + str(i % 7), "old", i) for i in range(2000)]
    rows += [(5000 + i, None, None, None, None) for i in range(130)] + [(None, "t", "big", None, 1)] * 3 + [(7, "t", "big", "x", 2)] * 4
    placed = sharding.interleave(spark.createDataFrame(rows, DOCS).repartition(5), 9, seed=4)
    assert sorted(placed.columns) == ["doc_id", "row", "shard", "slot", "source", "text"]
    shards, held = defaultdict(list), defaultdict(Counter)
    for r in placed.collect():
        shards[r.shard].append(r)
        held[r.shard][r.source] += 1
    sizes = [len(s) for s in shards.values()]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1 and sorted(shards) == list(range(9))
    for rows_of in shards.values():
        assert sorted(r.slot for r in rows_of) == list(range(len(rows_of)))
    sources = Counter(r[2] for r in rows)
    for source, n in sources.items():
        assert all(abs(held[s][source] - n / 9) < 1 + len(sources) * n / len(rows) for s in held), source


def test_order_is_that_of_fractional_ranks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "STRATA", 2)  # the third and fourth source are mixed in together
    rows = [(i, "t", s, "", 0) for i, s in enumerate("a" * 50 + "b" * 20 + "c" * 4 + "d" * 3)]
    table = spark.createDataFrame(rows, DOCS)
    found = sorted(sharding.interleave(table, 1).collect(), key=lambda r: r.slot)
    ranks, ordered = Counter(), []
    for r in found:
        name = r.source if r.source in "ab" else "others"
        size = {"a": 50, "b": 20, "others": 7}[name]
        ordered.append(((ranks[name] + 0.5) / size, {"a": 0, "b": 1, "others": 2}[name]))
        ranks[name] += 1
    assert ordered == sorted(ordered)
    other = sorted(sharding.interleave(table, 1, seed=1).collect(), key=lambda r: r.slot)
    assert [r.doc_id for r in found] != [r.doc_id for r in other]


def test_shards_hold_each_of_very_many_sources_in_proportion(spark):
    small = [f"s{i}" for i in range(sharding.STRATA + 60)]
    names = ["big"] * 800 + small * 40 + [f"alone{i}" for i in range(400)] + [None] * 32
    rows = [(i if i % 9 else None, "t", s, "", i) for i, s in enumerate(names)]
    held, slots = defaultdict(Counter), defaultdict(list)
    for r in sharding.interleave(spark.createDataFrame(rows, DOCS).repartition(5), 8).collect():
        held[r.source][r.shard] += 1
        slots[r.shard].append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [len(rows) // 8] * 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(names).items():
        assert all(abs(held[source][s] - n / 8) <= 2 for s in range(8)), (source, held[source])


def test_few_rows_and_none(spark, tmp_path):
    few = spark.createDataFrame([(1, "a", "s", None, 0), (2, "b", "s", None, 0)], DOCS)
    assert sorted(r.slot for r in sharding.interleave(few, 5).collect()) == [0, 0]
    assert sharding.interleave(few.limit(0), 5).count() == 0
    sharding.write_shards(sharding.interleave(few, 2), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 2
