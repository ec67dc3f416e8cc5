"""Merkle manifests against trees that are built level by level in Python."""

import hashlib
from collections import defaultdict

import pytest

from fleetpulse.llm import manifest

SCHEMA = "doc_id long, lang string, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """The root, and for each leaf the siblings from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for number, place in enumerate(at):
            siblings[number] += nodes[place ^ 1 : (place ^ 1) + 1]
            at[number] = place // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def proofs_by_hand(rows):
    groups = defaultdict(list)
    for key, lang, text in rows:
        groups[lang].append((key is not None, key or 0, leaf(key, lang, text), key))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([x[2] for x in sorted(groups[name], key=lambda x: x[:3])]) for name in names}
    root, upper = tree([trees[name][0] for name in names])
    return sorted(
        (str(key), own, trees[name][0], root, digest(*below, *above))
        for name, above in zip(names, upper)
        for (_, _, own, key), below in zip(sorted(groups[name], key=lambda x: x[:3]), trees[name][1])
    )


def proofs(spark, rows, folder):
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    manifest.write_manifest(documents, str(folder), manifest.row_hash("doc_id", "lang", "text"))
    return manifest.read_proofs(spark, str(folder))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 700, "de": 257, "fr": 256, "": 3, "é": 5, None: 31}])
def test_same_proofs_as_by_hand(spark, tmp_path, sizes):
    rows = [(7 * i % 1009, lang, None if i % 50 == 3 else f"text ü {i}") for lang, n in sizes.items() for i in range(n)]
    rows += rows[:2]  # repeated rows
    rows += [(None, "en", "no key")]
    found = proofs(spark, rows, tmp_path / "m")
    got = [(str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], digest(*(s["before"] + s["after"] for s in r["proof"]))) for r in found.collect()]
    assert sorted(got) == proofs_by_hand(rows)


def test_changed_rows_are_noticed(spark, tmp_path):
    found = proofs(spark, [(i, "en", f"text {i}") for i in range(300)], tmp_path / "m")
    other = manifest.row_hash("doc_id", manifest.F.lit("en"), manifest.F.concat(manifest.F.lit("text "), manifest.F.col("doc_id") + (manifest.F.col("doc_id") == 77).cast("int")))
    wrong = found.filter(manifest.folded(other, manifest.F.col("proof")) != manifest.F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [77]


def test_three_stored_levels(spark, tmp_path):
    rows = spark.range(70_000).selectExpr("id doc_id", "'en' lang", "cast(id as string) text")
    manifest.write_manifest(rows, str(tmp_path / "m"), manifest.row_hash("doc_id", "lang", "text"))
    found = manifest.read_proofs(spark, str(tmp_path / "m"))
    assert found.filter(manifest.folded(manifest.F.col("leaf"), manifest.F.col("proof")) == manifest.F.col("root")).count() == 70_000
    root, _ = tree([leaf(i, "en", i) for i in range(70_000)])
    assert found.first()["subroot"] == root


def test_no_rows(spark, tmp_path):
    assert proofs(spark, [], tmp_path / "m").count() == 0
