"""The manifest against a plain hash tree. All texts are made up."""

import hashlib
import zlib

import numpy as np
import pytest

from donorscope.llm import manifest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def climb(tree, place, node, siblings):
    for nodes in tree[:-1]:
        start = place // 8 * 8
        left, right = nodes[start:place], nodes[place + 1:start + 8]
        siblings += left + right
        node, place = digest(*left, node, *right), place // 8
    return node


def expected(rows):
    names = sorted({r[2] for r in rows}, key=lambda name: (name is not None, (name or "").encode()))
    members = {name: sorted([r for r in rows if r[2] == name], key=lambda r: (r[0] is not None, r[0], leaf(r))) for name in names}
    trees = {name: levels([leaf(r) for r in members[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    found = []
    for i, name in enumerate(names):
        for place, row in enumerate(members[name]):
            changed = row
            if row[0] is not None and row[4] and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                changed = (*row[:4], row[4].encode().lower().decode())
            siblings = []
            node = climb(top, i, climb(trees[name], place, leaf(changed), siblings), siblings)
            found.append((row[0], leaf(row), trees[name][-1][0], top[-1][0], digest(*siblings), node, node == top[-1][0]))
    return found


@pytest.mark.parametrize("count", [1, 7, 8, 9, 65])
def test_parents_are_sha256_of_hex_texts(count):
    nodes = np.random.default_rng(count).integers(0, 2**32, (count, 8), dtype=np.uint32)
    text = [manifest.hex_text(nodes[i:i + 1]) for i in range(count)]
    found, _ = manifest.parents(nodes)
    assert [manifest.hex_text(x[None]) for x in found] == [digest(*text[i:i + 8]) for i in range(0, count, 8)]


def test_report_equals_a_plain_tree(spark):
    """Trees of one leaf, of several blocks, and more than eight trees; nulls, repeated rows, very long texts."""
    rows = [(i, "s", "en", i, f"Text {i}") for i in range(5000)]
    rows += [(6000 + i, None, f"l{i}", None, "ABC É" * i) for i in range(12)]
    rows += [(7000, "s", None, 1, None), (7001, "", "", 1, ""), (7002, "s", None, 1, "A" * 300_000), (None, None, None, None, "X")]
    rows += rows[-3:] + rows[:2]
    docs = spark.createDataFrame([(*r, "t", 1, b"d") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, "
                                 "tree string, place int, digest binary")
    found = manifest.tampering_report(docs).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)
    assert any(not r.verified for r in found)


def test_an_empty_table_has_no_root(spark):
    none = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.tampering_report(none).count() == 0
