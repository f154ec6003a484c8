"""Connected components against a plain search, with a chain and a document that most others link to."""

import random

from pyspark.sql import functions as F

from clicktally.llm.graph import LINK_PARTS, _least_neighbours, components


def test_components_are_those_of_a_plain_search(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(1000, 1060)] + [(5, i) for i in range(2000, 2600)] + [(2300, 1030), (7, 7)]
    links += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(150)] + [(-4, -9), (-9, -4)]
    smallest = {i: i for link in links for i in link}
    for _ in smallest:
        before = dict(smallest)
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if smallest == before:
            break
    found = components(spark.createDataFrame(links, "doc_id long, root long")).collect()
    assert len(found) == len({row.doc_id for row in found})
    assert {tuple(row) for row in found} == {(i, first) for i, first in smallest.items() if i != first}


def test_links_of_one_document_have_several_join_keys(spark):
    links = spark.range(1, 2001).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v"))
    rows = _least_neighbours(links).collect()
    assert sorted(row.part for row in rows) == list(range(LINK_PARTS)) and {(row.u, row.m) for row in rows} == {(0, 1)}
