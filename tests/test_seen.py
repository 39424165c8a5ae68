"""First arrivals in a stream: the same rows as a plain set of seen numbers, with state that stays small."""

import random

import numpy as np

from tiffin.operators.seen import BLOCK, first_arrivals, pack_ranges, unpack_ranges

SCHEMA = "n bigint, t string, x double, d date, i int"


def test_ranges_round_trip():
    rng = np.random.default_rng(5)
    for share in (0, 0.001, 0.5, 0.999, 1):
        seen = rng.random(BLOCK) < share
        assert (unpack_ranges(pack_ranges(seen)) == seen).all()
    assert len(pack_ranges(np.ones(BLOCK, bool))) == 4 and pack_ranges(np.zeros(BLOCK, bool)) == b""


def test_first_arrivals_over_batches_and_a_restart(spark, tmp_path):
    rng = random.Random(8)
    edges = [None, 0, -1, 1, BLOCK - 1, BLOCK, -BLOCK, -BLOCK - 1, 2**63 - 1, -(2**63), 2**60 + BLOCK - 1, 2**60 + 2 * BLOCK - 1]
    source, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    arrived = {}
    for batch in range(4):
        numbers = edges[batch * 2:batch * 2 + 6] * 2 + [rng.randrange(-40_000, 40_000) for _ in range(2000)]
        rows = [(n, None if batch == 1 else f"b{batch}", 0.1 + batch, None, batch or None) for n in numbers]
        for n, *rest in rows:
            arrived.setdefault(n, (n, *rest))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{source}/{batch}")
        # Each turn starts the query anew on the same checkpoint.
        stream = first_arrivals(spark.readStream.schema(SCHEMA).parquet(f"{source}/*"), "n")
        query = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
        query.awaitTermination()
    got = spark.read.parquet(out)
    assert got.schema.simpleString() == "struct<n:bigint,t:string,x:double,d:date,i:int>"
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, arrived.values()))
