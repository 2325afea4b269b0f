"""Benchmark items made of numbers.  All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ormeau.llm.benchmark_leaks import MAP_SIZE, _hash_map, _in_map, benchmark_leaks


def test_an_item_of_numbers_is_found_only_with_its_own_numbers(spark):
    items = spark.createDataFrame([(1, "3, 5, 7, 9, 11, 13")], "item_id long, text string")
    texts = ["Sales by year: 2011 2012 2013 2014 2015 2016", "Go on with 3 5 7 9 11 13 please", "", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r["doc_id"], r["share"]) for r in benchmark_leaks(documents, items).collect()] == [(1, 1.0)]
    assert benchmark_leaks(documents.limit(0), items).count() == benchmark_leaks(documents, items.limit(0)).count() == 0


def test_the_map_of_runs_holds_each_of_them_and_stays_short_in_plans(spark):
    runs = spark.createDataFrame([(k * 7919 - MAP_SIZE,) for k in range(100)] + [(-3,), (MAP_SIZE - 65,), (63,)], "run long")
    places = _hash_map(runs)
    found = runs.select(F.filter(F.array("run", F.col("run") + 1), lambda run: _in_map(places, run)).alias("found"), "run")
    assert len(found._jdf.queryExecution().toString()) < 500_000
    assert all(r["found"] == [r["run"]] for r in found.collect())
