"""The hash tree against plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clicktally.llm.manifest import FIELDS, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, node string, size int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    values = [None if row[name] is None else str(row[name]) for name in FIELDS]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the siblings of each leaf on all levels."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            first = i - i % 16
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 16])))
        nodes, at = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def fold(leaf: str, path) -> str:
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def expected(rows, received) -> list[tuple]:
    def ordered(table):
        found = defaultdict(list)
        for row in table:
            found[row["doc_id"]].append(leaf_of(row))
        return {doc_id: sorted(leaves) for doc_id, leaves in found.items()}

    theirs, used = ordered(received), defaultdict(int)
    sources = defaultdict(list)
    for row in rows:
        sources[row["source"]].append((row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row), row["doc_id"]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([leaf for _, _, leaf, _ in sorted(sources[name])]) for name in names}
    root, tops = plain_tree([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops, strict=True):
        subroot, paths = trees[name]
        for (_, _, leaf, doc_id), path in zip(sorted(sources[name]), paths, strict=True):
            path = path + top
            copy = theirs.get(doc_id, [])[used[doc_id] :][:1]
            used[doc_id] += 1
            folded = fold(copy[0], path) if copy else None
            out.append((doc_id, leaf, subroot, root, digest("".join(a + b for a, b in path)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [16], [17], [1, 2, 15, 256, 257], [1] * 18 + [4100]], ids=str)
def test_trees_of_all_shapes_equal_a_plain_one(spark, sizes):
    ids = iter(random.Random(1).sample(range(10_000), sum(sizes)))
    rows = [(next(ids), None if i == 0 else f"s{i}é", None, i, f"Text {j}", "t", "n", 9) for i, size in enumerate(sizes) for j in range(size)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    altered = docs.filter("doc_id % 11 != 0").withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    found = sorted(map(tuple, verify_documents(docs, altered).collect()), key=str)
    assert found == expected(docs.collect(), altered.collect())


def test_nulls_repeated_rows_and_clashing_columns(spark, odd_documents, no_documents):
    twice = odd_documents.select("doc_id", "source", "lang", "n_chars", "text", "part", "block").unionByName(odd_documents.select("doc_id", "source", "lang", "n_chars", "text", "part", "block"))
    odd = twice.unionByName(spark.createDataFrame([(None, None, None, None, None, 1, "b"), (None, "", "", 0, "", 1, "b")], twice.schema))
    found = verify_documents(odd, odd)
    assert sorted(map(tuple, found.collect()), key=str) == expected(odd.collect(), odd.collect())
    assert found.filter("not verified").isEmpty()
    assert verify_documents(no_documents, no_documents).collect() == []
