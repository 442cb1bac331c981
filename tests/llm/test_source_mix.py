"""Targets and use of documents in a mix."""

import re

from pyspark.sql import functions as F

from feedlens.llm.frames import read_table
from feedlens.llm.source_mix import mix_report, mixed_documents, shard_quotas


def targets(sizes):
    """Shares by weight 5, 2, 1 with the excess over three times a size shared again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        open_weight = sum(weight[s] for s in names if s not in capped)
        share = {s: 3 * sizes[s] if s in capped else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in capped and share[s] > 3 * sizes[s]}
        if not over:
            return share
        capped |= over


def test_targets_are_met(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    report = mix_report(docs).toPandas()
    texts = docs.select("doc_id", "source", "text").toPandas().set_index("doc_id")
    assert report["size"].tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", texts.text[i] or "")) for i in report.doc_id]
    report["source"] = texts.source[report.doc_id].to_numpy()
    wanted = targets(report.groupby("source")["size"].sum().to_dict())
    for source, rows in report.groupby("source"):
        assert abs(rows.target.iloc[0] - wanted[source]) < 1e-6 * wanted[source]
        assert abs(rows.taken.sum() - wanted[source]) < 0.03 * wanted[source]
    assert (report.taken <= 3 * report["size"]).all()
    again = mix_report(docs.repartition(7)).toPandas()
    assert again.set_index("doc_id").taken.sort_index().equals(report.set_index("doc_id").taken.sort_index())


def test_odd_rows(spark):
    small, large = "one two three", "word " * 2000
    rows = [(1, "a", small), (1, "a", small), (2, None, large), (None, "b", large), (3, "c", None), (4, "c", ""), (5, "É", large)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, text string, shards int")
    report = mix_report(docs).collect()
    assert len(report) == len(rows)
    wanted = targets({"a": 6, "b": 2000, "c": 0, "É": 2000, None: 2000})
    assert sorted(round(r.target, 6) for r in report) == sorted(round(wanted[s], 6) for _, s, _ in rows)
    assert {r.taken for r in report if r.doc_id == 1} == {9}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.taken // r.size for r in report if r.size)
    assert mix_report(docs.limit(0)).count() == 0
    assert mix_report(docs.where("source = 'c'")).count() == 2


def test_a_reduced_source_keeps_its_long_documents(spark):
    size = F.greatest(F.lit(1), F.exp(F.randn(3) + 4.6)).cast("int")
    docs = spark.range(40000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"),
                                     F.repeat(F.lit("w "), size).alias("text"))
    report = mix_report(docs, weights=(1, 200)).where("doc_id % 2 = 0").toPandas()
    assert report.target.iloc[0] < 0.011 * report.source_size.iloc[0]
    assert abs(report.taken.sum() - report.target.iloc[0]) < 0.03 * report.target.iloc[0]
    for low, high in ((1, 128), (128, 256), (256, 512), (512, 1 << 20)):
        rows = report[(report["size"] >= low) & (report["size"] < high)]
        assert abs(rows.taken.sum() / report.taken.sum() - rows["size"].sum() / report["size"].sum()) < 0.04


def test_every_document_is_taken_under_some_seed(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 300, "a").otherwise("b").alias("source"),
                                   F.repeat(F.lit("w "), (F.col("id") % 50 + 20).cast("int")).alias("text"))
    taken = [{r.doc_id for r in mix_report(docs, weights=(1, 3), seed=seed).where("taken > 0 and source_size > 5000").collect()
              if r.doc_id < 300} for seed in range(5)]
    # A third of the source is taken each time.
    assert len(set.union(*taken)) > 230 and len(set.intersection(*taken)) < 10


def test_quotas_of_shards_are_hypergeometric(spark):
    # Blocks of different weight are split apart, so one call gives many independent draws.
    counts, shards, draws = {"a": 30, "b": 12, None: 6}, 6, 80
    copies = spark.createDataFrame([(s, 1, w, n) for s, n in counts.items() for w in range(draws)],
                                   "source string, class int, weight int, copies int")
    quota = {(r.weight, r.source, r.shard): r.quota for r in shard_quotas(copies, shards, 1).collect()}
    for w in range(draws):
        assert [sum(quota.get((w, s, k), 0) for s in counts) for k in range(shards)] == [8] * shards
    for s, n in counts.items():
        found = [[quota.get((w, s, k), 0) for k in range(shards)] for w in range(draws)]
        assert all(sum(row) == n for row in found)
        share = n / 48
        variance = 8 * share * (1 - share) * (48 - 8) / 47
        spread = sum((x - 8 * share) ** 2 for row in found for x in row) / (draws * shards)
        assert abs(spread / variance - 1) < 0.3, s


def test_shards_hold_about_equally_many_words(spark):
    docs = spark.range(30000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 7 % 4).alias("source"),
                                     F.repeat(F.lit("w "), (F.pmod(F.xxhash64("id"), F.lit(60)) + 5).cast("int")).alias("text"))
    words = [r.words for r in mixed_documents(docs, shard="part").groupBy("part").agg(F.sum(F.length("text")).alias("words")).collect()]
    assert len(words) == 16 and max(words) < 1.15 * min(words)
