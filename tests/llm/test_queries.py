"""The figures and digests that the corpus jobs derive, on tables made up for the tests."""

import zlib

from panelkit.llm.queries import prove_documents
from tests.llm import plain


def test_prove_documents(spark, tmp_path):
    rows = [(i, ["b", "a", None][i % 3], "en", i, [f"one\ntwo {i}", f"one {i}", None][i % 5 % 3]) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in prove_documents(spark, str(tmp_path)).collect()}

    leaf = lambda r: plain.sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
    groups = [sorted(r for r in rows if r[1] == s) for s in (None, "a", "b")]
    trees = [plain.hash_tree([leaf(r) for r in g]) for g in groups]
    root, tops = plain.hash_tree([t[0] for t in trees])
    for group, (subroot, ways), top in zip(groups, trees, tops):
        for row, way in zip(group, ways):
            found, way = got.pop(row[0]), [*way, *top]
            altered = zlib.crc32(str(row[0]).encode()) % 2 == 0
            node = leaf([*row[:4], row[4] and row[4].replace("\n", "")]) if altered else leaf(row)
            for before, after in way:
                node = plain.sha(before + node + after)
            assert (found.leaf, found.subroot, found.root) == (leaf(row), subroot, root)
            assert found.proof_sha256 == plain.sha("".join(b + a for b, a in way))
            assert found.folded_root == node and found.verified == (node == root) == (not altered or "\n" not in (row[4] or ""))
    assert not got
