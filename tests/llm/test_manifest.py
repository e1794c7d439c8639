"""The Merkle manifest against a direct recomputation."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tidewire.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, rank int, tree int, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def runs(nodes):
    return [nodes[i : i + 16] for i in range(0, len(nodes), 16)]


def top(nodes):
    while len(nodes) > 1:
        nodes = [sha(*run) for run in runs(nodes)]
    return nodes[0]


def path(nodes, at):
    """What stands before and after the node at each level from ``nodes`` up."""
    found = []
    while len(nodes) > 1:
        run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
        found.append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        nodes, at = [sha(*r) for r in runs(nodes)], at // 16
    return found


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == s)) for s in sources]
    subroots = [top([x[2] for x in tree]) for tree in trees]
    out = []
    for n, tree in enumerate(trees):
        for at, (has_id, doc_id, digest) in enumerate(tree):
            segments = path([x[2] for x in tree], at) + path(subroots, n)
            out.append((doc_id if has_id else None, digest, subroots[n], top(subroots), segments))
    return out


def table(spark, rows):
    """Rows with further columns whose names the operator uses inside."""
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)


def some_rows(sizes):
    random.seed(8)
    rows = []
    for source, n in sizes.items():
        rows += [(random.randrange(10**6), source, random.choice(["en", None]), i, random.choice([None, "", "Été A", "x" * 5000])) for i in range(n)]
    return rows + [(5, "hot", None, None, "same"), (5, "hot", None, None, "same"), (None, "hot", "en", 1, "no id")]


@pytest.mark.parametrize("sizes", [{"one": 1}, {None: 17, "hot": 300, "single": 1, "null": 16, "": 2, "ä": 33}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_digests_and_proofs_match_a_recomputation(spark, sizes):
    rows = some_rows(sizes)
    leaves = table(spark, rows).select("doc_id", "source", manifest.leaf_digest({n: F.col(n) for n in manifest.FIELDS}).alias("leaf"))
    made = manifest.build_manifest(leaves)
    proofs = manifest.inclusion_proofs(made, made.leaves).join(made.subroots.select("tree", "subroot"), "tree")
    got = [
        (r["doc_id"], r["leaf"], r["subroot"], made.root, [tuple(s) for s in r["segments"]], r["root"])
        for r in proofs.withColumn("root", manifest.folded(F.col("leaf"), F.col("segments"))).collect()
    ]
    assert sorted(map(repr, got)) == sorted(repr((*r, r[3])) for r in expected(rows))


def test_single_requests(spark):
    rows = [(i, "a" if i < 600 else "b", "en", 1, f"text {i}") for i in range(602)]
    made = manifest.build_manifest(table(spark, rows).select("doc_id", "source", F.sha2("text", 256).alias("leaf")))
    asked = spark.createDataFrame([(0, 599, "last"), (0, 17, "twice"), (0, 17, "twice"), (1, 1, "b"), (0, 600, "none"), (7, 0, "none")], "tree int, rank bigint, name string")
    found = manifest.inclusion_proofs(made, asked).collect()
    assert sorted(r["name"] for r in found) == ["b", "last", "twice", "twice"]
    digests = [hashlib.sha256(f"text {i}".encode()).hexdigest() for i in range(602)]
    subroots = [top(digests[:600]), top(digests[600:])]
    for r in found:
        tree = digests[:600] if r["tree"] == 0 else digests[600:]
        assert [tuple(s) for s in r["segments"]] == path(tree, r["rank"]) + path(subroots, r["tree"])


def test_changed_texts_fail_their_proof(spark, tmp_path):
    rows = [(i, "s", "en", 3, random.choice(["ABC", "abc", None, "É"])) for i in range(60)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    by_id = {r[0]: r for r in expected(rows)}
    assert len(got) == 60
    for doc_id, _, _, _, text in rows:
        digest, subroot, root, segments = by_id[doc_id][1:]
        changed = text == "ABC" and zlib.crc32(str(doc_id).encode()) % 5 == 0
        r = got[doc_id]
        assert (r["leaf"], r["subroot"], r["root"]) == (digest, subroot, root)
        assert r["proof_sha256"] == sha(*[a + b for a, b in segments])
        assert r["verified"] == (not changed) == (r["folded_root"] == root)


def test_no_rows(spark):
    made = manifest.build_manifest(table(spark, []).select("doc_id", "source", F.col("text").alias("leaf")))
    assert made.root is None
    assert manifest.inclusion_proofs(made, made.leaves).count() == 0
