"""Cell upsert: highest version wins, ties go to the greatest value in byte order."""

from clicktally.operators.cells import invalid_writes, upsert_cells
from clicktally.plans.cell_store import CellStore

CELLS = "table_name string, row_key string, family string, qualifier string, value string, seq long"
WRITES = "write_id long, table_name string, row_key string, family string, qualifier string, value string, seq long"


def _brute(cells, writes):
    best = {}
    for t, r, f, q, v, s in cells + [w[1:] for w in writes if w[5] is not None]:
        key = (t, r, f, q)
        cand = (s, v.encode("utf-8"), v)
        if key not in best or cand[:2] > best[key][:2]:
            best[key] = cand
    return {k: (v[2], v[0]) for k, v in best.items()}


def test_merge_matches_brute_force(spark):
    cells = [("category_counter", "20171122_3", "info", "click_count", "300", 1),
             ("site_meta", "global_config", "info", "title", "old", 10)]
    writes = [
        (1, "category_counter", "20171122_3", "info", "click_count", "301", 2),
        (2, "site_meta", "global_config", "info", "title", "lower", 5),
        (3, "site_meta", "global_config", "info", "title", "b", 10),
        (4, "site_meta", "global_config", "info", "title", "é", 10),
        (5, "site_meta", "global_config", "info", "Title", "other case", 1),
        (6, "new", "20171122_5", "info", "click_count", "400", 1),
        (7, "new", "20171122_5", "info", "click_count", None, 9),
        (8, "new", "20171122_5", "info", "click_count", "400", 1),
    ]
    c, w = spark.createDataFrame(cells, CELLS), spark.createDataFrame(writes, WRITES)
    got = {(r.table_name, r.row_key, r.family, r.qualifier): (r.value, r.seq) for r in upsert_cells(c, w).collect()}
    assert got == _brute(cells, writes)
    assert got[("site_meta", "global_config", "info", "title")] == ("é", 10)
    assert got[("new", "20171122_5", "info", "click_count")] == ("400", 1)
    assert [r.write_id for r in invalid_writes(w).collect()] == [7]


def test_merge_is_idempotent(spark):
    cells = spark.createDataFrame([("t", "r", "f", "q", "a", 1)], CELLS)
    writes = spark.createDataFrame([(1, "t", "r", "f", "q", "b", 2), (2, "t", "r2", "f", "q", "c", 1)], WRITES)
    once = upsert_cells(cells, writes)
    twice = upsert_cells(once, writes)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_a_merge_leaves_old_cells_where_they_are(spark, scratch):
    cells = [("t", f"row {i}", "f", "q", None if i == 3 else str(i), 1) for i in range(200)]
    writes = [("t", f"row {i}", "f", "q", "new", 2) for i in range(0, 200, 2)]
    store = CellStore(spark, scratch, buckets=16)
    assert store.cells().count() == 0
    store.merge(spark.createDataFrame(cells, CELLS))
    before = store.bucket_merges()
    files = set(store.cells().inputFiles())
    assert sorted(before) == list(range(16))

    store = CellStore(spark, scratch, buckets=5)  # the store keeps its 16 buckets
    store.merge(spark.createDataFrame(writes, CELLS))
    after = store.bucket_merges()
    assert all(len(after[b]) == 2 and after[b][:1] == before[b] for b in range(16))  # every bucket was written to
    added = set(store.cells().inputFiles()) - files
    assert files < set(store.cells().inputFiles())
    assert spark.read.parquet(*added).count() == len(writes)  # and no old cell was written again
    want = {cell[:4]: cell for cell in cells} | {write[:4]: write for write in writes}
    assert {tuple(r) for r in store.cells().collect()} == set(want.values())
    store.merge(spark.createDataFrame([], CELLS))
    assert store.bucket_merges() == after


def test_folds_write_full_buckets_once(spark, scratch):
    store = CellStore(spark, scratch, buckets=4)
    for seq in range(3):
        store.merge(spark.createDataFrame([("t", f"row {i}", "f", "q", str(seq), seq) for i in range(20 if seq else 40)], CELLS))
    want = sorted(map(tuple, store.cells().collect()))
    assert store.fold(after=4) == []
    assert store.fold(after=3) == [0, 1, 2, 3]
    assert {len(merges) for merges in store.bucket_merges().values()} == {1}
    assert sorted(map(tuple, store.cells().collect())) == want
    store.merge(spark.createDataFrame([("t", "row 1", "f", "q", "last", 9)], CELLS))
    assert ("t", "row 1", "f", "q", "last", 9) in set(map(tuple, store.cells().collect())) and store.cells().count() == 40
