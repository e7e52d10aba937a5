"""The hash tree against a plain one, built row by row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trendscope.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def hashed(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    parts = [None if row[c] is None else str(row[c]).encode() for c in COLUMNS]
    return sha256(b"".join(b"-" if p is None else str(len(p)).encode() + b":" + p for p in parts)).hexdigest()


def tree(hashes):
    """The last node, and for each leaf the pairs of siblings on its way there."""
    paths, owners = [[] for _ in hashes], [[k] for k in range(len(hashes))]
    while len(hashes) > 1:
        above, held = [], []
        for start in range(0, len(hashes), 8):
            run = hashes[start:start + 8]
            for k, own in enumerate(owners[start:start + 8]):
                for leaf in own:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(hashed("".join(run)))
            held.append(sum(owners[start:start + 8], []))
        hashes, owners = above, held
    return hashes[0], paths


def plain(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))):
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf_of(r) for r in groups[g]]) for g in names}
    root, upper = tree([trees[g][0] for g in names])
    return root, {(r["doc_id"], leaf_of(r)): (trees[g][0], trees[g][1][k] + upper[names.index(g)])
                  for g in names for k, r in enumerate(groups[g])}


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 8, "de": 1}, {"en": 73, None: 9, "": 2, "é": 65, "f": 1}])
def test_manifest_is_the_plain_tree(spark, counts, monkeypatch):
    monkeypatch.setattr(manifest, "TASK_ROWS", 10)  # several ranges a group
    rows = [dict(doc_id=7 * k % 1009, text=None if k % 5 == 0 else f"Text é {k}", lang=g, source=None if k % 3 else "s",
                 n_chars=k) for k, g in enumerate(g for g, n in counts.items() for _ in range(n))]
    docs = spark.createDataFrame([[r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")] for r in rows], SCHEMA)
    found = manifest.merkle_manifest(docs.withColumn("leaf", F.lit("x")), COLUMNS).withColumn("up", manifest.root_from("leaf"))
    root, expected = plain(rows)
    found = found.collect()
    assert {(r["doc_id"], r["leaf"]): (r["subroot"], [tuple(p) for p in r["path"]]) for r in found} == expected
    assert {r["root"] for r in found} == {root} == {r["up"] for r in found}


def test_repeated_and_null_ids_are_leaves_of_their_own(spark):
    rows = [(None, "a", "en", None, 1), (None, "a", "en", None, 1), (3, None, None, None, None), (3, "b", "en", "s", 2)]
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS).withColumn("up", manifest.root_from("leaf"))
    found = found.collect()
    assert len(found) == 4 and {r["up"] for r in found} == {found[0]["root"]}


def test_no_rows_give_an_empty_manifest(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0


def test_changed_texts_fail_verification(spark, tmp):
    rows = [(k, "Upper" if k % 2 else "lower", "en", "s", 5) for k in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp}/documents.parquet")
    found = manifest.tamper_check(spark, tmp).collect()
    import zlib
    for r in found:
        assert r["verified"] == (r["doc_id"] % 2 == 0 or zlib.crc32(str(r["doc_id"]).encode()) % 3 != 0)
    root, expected = plain([dict(zip(("doc_id", "text", "lang", "source", "n_chars"), r)) for r in rows])
    for r in found:
        subroot, path = expected[r["doc_id"], r["leaf"]]
        assert (r["subroot"], r["root"]) == (subroot, root)
        assert r["proof_sha256"] == hashed("".join(a + b for a, b in path))
