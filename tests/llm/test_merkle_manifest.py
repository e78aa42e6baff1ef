"""The dataset manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from invkit.llm import jobs, merkle_manifest


def sha(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def told(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return sha(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def proofs(leaves: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the leaf up."""
    paths, under, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        under = [sum((under[i] for i in run), []) for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def brute(rows: list[tuple], arity: int) -> list[tuple]:
    """(id, leaf, subroot, root, digest of the path) of rows (id, group, leaf)."""
    groups = {}
    for i, group, leaf in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, leaf, i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: proofs([leaf for *_, leaf, _ in sorted(groups[g], key=lambda r: r[:3])], arity) for g in names}
    root, upper = proofs([trees[g][0] for g in names], arity)
    return [(i, leaf, trees[g][0], root, sha(*path, *above)) for g, above in zip(names, upper)
            for (*_, leaf, i), path in zip(sorted(groups[g], key=lambda r: r[:3]), trees[g][1])]


@pytest.mark.parametrize("arity", [2, 3])
def test_every_proof_equals_the_tree_in_plain_python(spark, arity):
    pick = random.Random(arity)
    rows = [(i, pick.choice(["big"] * 6 + ["b", "é", "", None]), told(i)) for i in range(150)] + [(500, "one", told("one"))]
    rows += [(None, "big", told("no id"))] * 2 + [(7, "big", told("again"))] * 3
    leaves = spark.createDataFrame([(g, i, leaf, (i,), "x") for i, g, leaf in rows],
                                   "tree string, key long, leaf string, row struct<id: long>, digest string")
    found = merkle_manifest.manifest(leaves, arity)
    got = found.select("row.id", "leaf", "subroot", "root", merkle_manifest.path_digest(found["path"]),
                       merkle_manifest.folded(found["leaf"], found["path"]).alias("again")).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, brute(rows, arity)))
    assert all(r.again == r.root for r in got)


@pytest.mark.parametrize("n", [0, 1, 4])
def test_small_trees(spark, n):
    leaves = spark.createDataFrame([("s", i, told(i), (i,)) for i in range(n)], "tree string, key long, leaf string, row struct<id: long>")
    got = merkle_manifest.manifest(leaves).select("row.id", "leaf", "subroot", "root").collect()
    assert sorted(map(tuple, got)) == [r[:4] for r in brute([(i, "s", told(i)) for i in range(n)], 3)] if n else got == []


def test_changed_documents_are_told(spark, tmp_path):
    rows = [(i, "a\nb" if i % 3 else None if i % 2 else "one line", "en", f"s{i % 2}", 3) for i in range(40)]
    rows += [(50, "", None, None, None), (51, "\n", "en", "s0", 1), (52, "é\n" * 20_000, "en", "s0", 40_000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in jobs.dataset_manifest(spark, str(tmp_path)).collect()}
    import zlib
    want = {(i, leaf, sub, root, path) for i, leaf, sub, root, path in brute(
        [(i, source, told(i, source, lang, n, text)) for i, text, lang, source, n in rows], 3)}
    assert {tuple(r)[:5] for r in got.values()} == want
    for i, text, *_ in rows:
        changed = zlib.crc32(str(i).encode()) % 2 == 0 and "\n" in (text or "")
        assert got[i].verified is not changed and (got[i].folded_root == got[i].root) is not changed
