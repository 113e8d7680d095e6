import random
from itertools import groupby

from padron.llm.sharding import balanced_shards


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(6)
    sizes = [16 + int(rng.expovariate(1 / 500)) for _ in range(3000)]
    rows = [(i * 3, n, "x") for i, n in enumerate(sizes)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, bytes long, one string").selectExpr("*", "doc_id AS row", "one AS size", "one AS sum_before")
    got = balanced_shards(table, 40, "doc_id", "bytes").orderBy("shard", "slot").collect()
    assert all((r.one, r.row, r.size, r.sum_before) == ("x", r.doc_id, "x", "x") for r in got)
    assert [r.doc_id for r in got] == [i * 3 for i in range(3000)]
    totals = {k: [*g] for k, g in groupby(got, key=lambda r: r.shard)}
    assert [*totals] == [*range(40)]
    assert all([r.slot for r in g] == [*range(len(g))] for g in totals.values())
    assert all(abs(sum(r.bytes for r in g) - sum(sizes) / 40) <= max(sizes) for g in totals.values())


def test_few_tied_and_no_rows(spark):
    schema = "doc_id long, bytes long"
    assert balanced_shards(spark.createDataFrame([], schema), 4, "doc_id", "bytes").collect() == []
    got = balanced_shards(spark.createDataFrame([(1, 16), (1, 16), (None, 16)], schema), 3, "doc_id", "bytes").collect()
    assert sorted((r.shard, r.slot, r.doc_id) for r in got) == [(0, 0, None), (1, 0, 1), (2, 0, 1)]
