from collections import defaultdict

import pytest

from eventlens.llm.lines import boilerplate, without_boilerplate
from tests.llm.rows import documents, odd_texts


def by_hand(texts, sites, least):
    carriers, pages = defaultdict(set), defaultdict(set)
    for t, s in zip(texts, sites, strict=True):
        for line in (t or "").split("\n"):
            if line.strip(" \t\n\x0b\x0c\r"):
                carriers[line] |= {s} - {None}
                pages[line].add(t)
    frame = {line for line, s in carriers.items() if min(len(s), len(pages[line])) >= least}
    out = []
    for t in texts:
        rest = t and "\n".join(x for x in t.split("\n") if x not in frame)
        out.append(rest if rest and rest.strip(" \t\n\x0b\x0c\r") else t)
    return out


def test_lines_of_many_sites_go(spark):
    texts, sites = [], []
    for i in range(40):
        frame = ["menu | home"] + ["nearly everywhere"] * (i % 12 < 4) + ["on few sites"] * (i % 12 < 3)
        texts.append("\n".join([*frame, f"own text {i}", "", "own text"[: i % 3], "menu | home"]))
        sites.append(f"site{i % 12}" if i else None)
    texts += ["menu | home", "copied page\nwith two lines"] + ["copied page\nwith two lines"] * 11 + odd_texts()
    sites += ["site1"] + [f"site{i}" for i in range(12)] + ["site2"] * len(odd_texts())
    rows = without_boilerplate(documents(spark, texts, sources=sites), min_sites=4).collect()
    want = by_hand(texts, sites, 4)
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(want))
    assert sum(a != b for a, b in zip(texts, want, strict=True)) == 40
    assert all((r.lines_removed > 0) == (texts[r.doc_id] != want[r.doc_id]) for r in rows)
    assert [r.doc_id for r in rows if r.only_boilerplate] == [40]  # the menu alone
    assert without_boilerplate(documents(spark, [])).count() == 0


def test_columns_named_like_results_are_replaced(spark):
    docs = documents(spark, ["a", "b"]).selectExpr("*", "'x' AS lines_removed", "'y' AS ONLY_boilerplate", "1 AS cut")
    rows = without_boilerplate(docs).collect()
    assert [(r.lines_removed, r.only_boilerplate, r.cut) for r in rows] == [(0, False, 1)] * 2


def test_pages_republished_by_one_site_count_for_their_own_sites(spark):
    texts = [f"shared footer\nown text {i}" for i in range(12)] * 2 + ["copied page\nwith two lines"] * 12
    sites = [f"site{i}" for i in range(12)] + ["a hub"] * 12 + [f"site{i}" for i in range(12)]
    rows = without_boilerplate(documents(spark, texts, sources=sites)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate([f"own text {i}" for i in range(12)] * 2 + texts[24:]))


@pytest.mark.parametrize("least", [50, 300])
def test_counts_near_the_threshold_are_exact(spark, least):
    lines = [(n, s) for n in (least - 1, least, least + 1, 2 * least) for s in range(n)]
    sites = spark.createDataFrame([((n, n), (s, n), f"site{s}") for n, s in lines],
                                  "line struct<a:long,b:long>, text struct<a:long,b:long>, site string")
    assert {r.line.a for r in boilerplate(sites, least).collect()} == {least, least + 1, 2 * least}
