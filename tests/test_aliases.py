"""Suggested aliases against a comparison of every name with every panel name; all names are made up or plain country names."""

from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.plans.aliases import fold_name, suggest_aliases


def _plain(names, panel):
    pairs = lambda f: {f[i:i + 2] for i in range(len(f) - 1)}
    out = {}
    for source, name in set(names):
        if name is None or name in panel:
            continue
        scores = []
        for other in set(panel) - {None}:
            a, b = fold_name(name), fold_name(other)
            total = len(pairs(a)) + len(pairs(b))
            score = 1.0 if a == b else 2 * len(pairs(a) & pairs(b)) / total if total else 0.0
            scores.append((-score, other))
        best = min(scores, default=(0, None))
        out[source, name] = (best[1], -best[0]) if best[0] else (None, 0.0)
    return out


def _suggested(spark, names, panel):
    rows = suggest_aliases(spark.createDataFrame(names, "source string, name string"), spark.createDataFrame([(p,) for p in panel], "name string"))
    return {(r.source, r.name): (r.candidate, r.score) for r in rows.collect()}


def test_spellings_of_one_country(spark):
    panel = ["Vietnam", "United States", "Côte d'Ivoire", "aa", "AA", None, "Niger", "Nigeria", "?"]
    names = [("a", "Viet Nam"), ("a", "Viet Nam"), ("b", "Viet Nam"), ("a", "United States of America"), ("a", "COTE D IVOIRE"), ("a", "Vietnam"),
             ("a", "aaa"), ("a", "zz"), ("a", "!"), ("a", "x"), ("a", None), ("a", "Nigerian"), ("a", "CÃ´te d'Ivoire")]
    got = _suggested(spark, names, panel)
    assert got == _plain([(s, n) for s, n in names if n != "CÃ´te d'Ivoire"], panel) | {("a", "CÃ´te d'Ivoire"): ("Côte d'Ivoire", 1.0)}
    assert got["a", "aaa"] == ("AA", 1.0) and got["a", "zz"] == (None, 0.0) and got["a", "!"] == ("?", 1.0)
    assert _suggested(spark, names[:1], []) == {("a", "Viet Nam"): (None, 0.0)}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text("abcd ", min_size=1, max_size=9), min_size=20, max_size=60), st.lists(st.text("abcd", min_size=1, max_size=9), min_size=20, max_size=60))
def test_best_candidate_is_exact(spark, names, panel):
    named = [("s", n) for n in names]
    assert _suggested(spark, named, panel) == _plain(named, panel)
