"""Wrappers inferred from pages made up for the tests."""

import json
import random

from perfseries.llm import extraction, warc
from perfseries.llm.wrappers import NAME, PARTS, SLOT, TEXT, constants, merge

MENU, NOTICE = "<div class='c7'><a>Home</a> <a>Shop</a></div>", "<div class='c9'>We moved to a new address.</div>"


def wrapper_of(*pages):
    first, *others = map(extraction.page_wrapper, pages)
    for other in others:
        merge(first, other)
    return first


def shape(part):
    return [("slot" if p[TEXT] == SLOT else "text") if not p[PARTS] else (p[NAME], shape(p)) for p in part[PARTS]]


def test_mismatches_become_slots_repeated_and_optional_groups():
    page = "<div>Menu</div><section><h1>{0}</h1>{1}</section>{2}<div>Notice</div>"
    pages = [page.format("A", "<div>a</div>" * 1, ""), page.format("B", "<div>a</div><div>b</div><div>c</div>", "<table>Sale {}</table>"), page.format("C", "<div>d</div>" * 5, "")]
    whole = wrapper_of(*pages)
    assert shape(whole) == [("div", ["text"]), ("section", [("h1", ["slot"]), ("div", ["slot"])]), ("table", ["text"]), ("div", ["text"])]
    texts = {key: text for key, text, _, _ in extraction.page_lines(pages[0])}
    assert {texts[k] for k in constants(whole, 3)} == {"Menu", "Notice"}
    assert constants(wrapper_of(pages[0], pages[0]), 1) == []  # one page says nothing about what varies


def test_wrappers_merge_in_any_grouping():
    rng = random.Random(4)
    pages = [f"{MENU}<div><h1>T{i}</h1>" + "<p>x</p>".join(map(str, range(rng.randrange(1, 9)))) + f"</div>{NOTICE if i % 3 else ''}" for i in range(12)]
    one, two = wrapper_of(*pages[:5]), json.loads(json.dumps(wrapper_of(*pages[5:])))
    merge(one, two)
    assert constants(one, 3) == constants(wrapper_of(*pages), 3) != []


def test_texts_that_articles_share_stay(spark):
    shared = "<p>This paragraph is on several pages of the site.</p>"
    marked = [(i, "http://a.example/", f"{MENU}<article><h1>T{i}</h1>{shared if i < 3 else ''}<p>Own {i}</p></article>{NOTICE}") for i in range(9)]
    plain = [(i, "http://b.example/", f"{MENU}<div><h1>T{i}</h1>{shared if i % 2 else ''}<p>Own {i}</p></div>{NOTICE}") for i in range(10, 22)]
    odd = [(30, "http://b.example/", f"{MENU}<div><h1>Long</h1>{'<p>word</p>' * 60_000}</div>{NOTICE}"), (31, None, None), (31, None, None), (None, "x", "")]
    pages = spark.createDataFrame([(*r, "k") for r in marked + plain + odd], "page_id long, url string, html string, host string").repartition(4)
    rows = extraction.extract_pages(pages).collect()
    found = {r.page_id: r.text for r in rows}
    for i in [*range(9), *range(10, 22)]:
        middle = "This paragraph is on several pages of the site.\n" if (i < 3 if i < 9 else i % 2) else ""
        assert found[i] == f"T{i}\n{middle}Own {i}"
    assert len(found[30]) == len("Long") + 5 * 60_000 and len(rows) == len(marked + plain + odd)


def test_a_page_stored_twice_is_one_capture(spark, tmp_path):
    big = "<p>text</p>" * 20
    pages = spark.createDataFrame([(1, "http://a/", big), (2, "http://b/", big), (2, "http://b/", big), (3, None, None), (3, None, None), (1, "http://a/", big)],
                                  "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    rows = warc.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows) == [(1, "response", None), (2, "revisit", 1), (3, "response", None)]
