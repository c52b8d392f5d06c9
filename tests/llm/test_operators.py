"""Each operator against brute force, SQL, an exact round trip or held-out accuracy, odd rows included."""

import os
import random

import duckdb
import numpy as np
import pytest

from perfseries.llm import copies, extraction, language, leaks, minhash, quality, segmentations, tool_calls, warc

DOCS = "doc_id long, text string, lang string, keep_id string"


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: null and empty texts, repeats, a null id, one long text, and a column named like a result."""
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, "A b c d e f g"), (4, "a b c d e f g"), (4, "a b c d e f g"), (None, "x y"), (5, long), (6, "!!! 123")]
    return spark.createDataFrame([(i, t, "en", "z") for i, t in rows], DOCS)


def sql_rows(sql, root, *tables):
    db = duckdb.connect()
    for t in tables:
        db.execute(f"create view {t} as select * from '{root}/{t}.parquet'")
    return db.execute(sql).fetchall()


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_exact_copies_equal_sql(spark, small):
    assert ordered(copies.document_copies(spark, small).collect()) == ordered(sql_rows(copies.DOCUMENT_COPIES_SQL, small, "documents"))


def test_archives_equal_sql(spark, small):
    assert ordered(warc.archived_pages(spark, small).collect()) == ordered(sql_rows(warc.ARCHIVED_PAGES_SQL, small, "pages"))


def test_exact_copies_compare_texts_not_digests(spark, odd_docs):
    rows = {r.doc_id: r for r in copies.exact_copies(odd_docs, digest_length=0).collect()}
    assert (rows[3].keep_id, rows[3].group_size, rows[3].kept) == (4, 3, False)
    assert (rows[1].keep_id, rows[2].kept, rows[None].kept) == (2, True, True)
    assert copies.drop_exact_copies(odd_docs).count() == 5


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    random.seed(3)
    base = [[f"v{random.randrange(500)}" for _ in range(60)] for _ in range(6)]
    texts = [" ".join(w if random.random() > 0.02 else "new" for w in random.choice(base)) for _ in range(60)]  # made-up near copies
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t.split()[i:i + 3]) for i in range(58)} for t in texts]
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(frame, 3, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(60)}
    odd = {r.doc_id: r for r in minhash.near_duplicates(odd_docs, 3, 85).collect()}
    assert (odd[4].component_id, odd[1].n_shingles, odd[None].component_id, odd[5].n_shingles) == (3, 0, None, 29_998)


def test_texts_that_share_an_id_are_told_apart(spark):
    """Made-up rows: id 7 stands for a near copy of document 3 and for another text, which must stay."""
    words = [f"w{i}" for i in range(60)]
    other = " ".join(f"x{i}" for i in range(30))
    rows = [(3, " ".join(words)), (7, " ".join(words + ["more"])), (7, other), (7, other), (9, other), (9, "alone at last"), (None, " ".join(words))]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, node string")
    groups = minhash.near_duplicates(docs)
    assert groups.count() == len(rows)
    left = ordered(minhash.drop_near_duplicates(docs).collect())
    assert {t for _, t, _ in left} == {rows[0][1], other, "alone at last"} and len({(i, t) for i, t, _ in left if t == other}) == 1
    assert (3, rows[0][1], "k") in left and (None, rows[0][1], "k") in left


def test_exact_copies_leave_one_row_of_each_text(spark):
    rows = [(1, "A b", "x"), (2, "a B", "y"), (2, "a b", "z"), (2, "c", "x"), (None, "c", "x"), (4, None, "x"), (5, "", "y"), (6, "alone", "x"), (6, "alone", "x")]  # made-up rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, sha string")
    left = copies.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((str(r.doc_id), (r.text or "").lower()) for r in left.collect()) == [("2", "a b"), ("2", "c"), ("5", ""), ("6", "alone")]


def test_learned_models_on_held_out_documents(spark, data_root, odd_docs):
    root = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language.document_languages(spark, root).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held]) > 0.97
    marks = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    scored = [(r.predicted, marks[r.doc_id]) for r in quality.score_documents(spark, root).collect() if r.held_out and r.doc_id in marks]
    assert np.mean([a == b for a, b in scored]) > 0.95
    answers = odd_docs.select("doc_id", language.identify_language(None).alias("x"), quality.quality_score(None).alias("q")).collect()
    assert {(r.x.lang, r.x.score, r.q) for r in answers} == {("und", 0.0, 0.5)}


def test_leaks_with_other_parameters(spark, odd_docs):
    text = "Then {} had {} apples and gave {} kg of them to the old man, and {} more."  # made-up question
    docs = spark.createDataFrame([(1, "Well. " + text.format("Maria", 12, 5, 12)), (2, text.format("Maria", 12, 5, 13)), (3, "Then she had none at all.")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, text.format("Anna", 7, 3, 7)), (8, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.changed) for r in leaks.benchmark_leaks(docs, items).collect()] == [(1, 9, True)]
    assert leaks.benchmark_leaks(odd_docs, items).count() == 0


def test_leaks_of_questions_that_begin_with_a_name(spark):
    text = "{0} has 5 apples. {0} gives Anna 3 apples. How many apples does {0} have left?"  # made-up question
    docs = spark.createDataFrame([(1, text.format("Sam")), (2, "Look: " + text.format("Tom")), (3, text.format("Sam").replace("Sam have", "Eva have"))],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, text.format("Tom"))], "item_id long, text string")
    assert {(r.doc_id, r.changed) for r in leaks.benchmark_leaks(docs, items).collect()} == {(1, True), (2, False)}


def test_german_nouns_are_no_names(spark):
    text = "{} findet im {} einen alten {} und legt ihn neben den {}, der dort seit {} Tagen steht."  # made-up question
    docs = spark.createDataFrame([(1, text.format("Anna", "Bahnhof", "Koffer", "Zug", 3)), (2, "Nun. " + text.format("Eva", "Garten", "Ball", "Hund", 5)),
                                  (3, text.format("Anna", "Garten", "Ball", "Hund", 3))], "doc_id long, text string")
    items = spark.createDataFrame([(9, text.format("Anna", "Garten", "Ball", "Hund", 3))], "item_id long, text string")
    assert {(r.doc_id, r.changed) for r in leaks.benchmark_leaks(docs, items).collect()} == {(2, True), (3, False)}


def test_leaks_after_similar_passages(spark):
    text = "Then {} had {} apples and gave {} kg of them to the old man, and {} more."  # made-up question
    item, other = text.format("Anna", 7, 3, 7), text.format("Maria", 12, 5, 13)
    docs = spark.createDataFrame([(1, f"{other} {item}"), (2, f"{other} {other}"), (3, f"{other} {text.format('Eva', 2, 1, 2)}"),
                                  (4, other + " " + item.replace("old man", "very old man"))], "doc_id long, text string")
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    held = {r.doc_id: r.changed for r in leaks.benchmark_leaks(docs, items, share=0.6).collect()}
    assert held == {1: False, 3: True, 4: False}


def test_tool_calls(spark):
    calls = spark.createDataFrame([  # made-up calls, one circle among them
        (1, "a", 1, "add", '{"y": 2, "x": 1}', None), (1, "b", 1, "add", '{"x": "1", "z": 0}', "a"), (1, "c", 0, "add", "no json", "b"),
        (1, "d", 2, "none", "{}", "e"), (1, "e", 2, "add", None, "d"), (1, None, 2, "add", None, None)],
        "conv_id long, call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", "3"), (1, "b", None), (1, "z", "?")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("add", [("x", "integer", True), ("y", "integer", True)])],
                                    "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.level, r.status) for k, r in rows.items()} == {
        "a": (0, "linked"), "b": (1, "linked"), "c": (2, "no result"), "d": (None, "circular"), "e": (None, "circular"), "z": (None, "no call")}
    assert rows["a"].message == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert (rows["a"].errors, rows["b"].errors) == ([], ["missing y", "unknown z", "wrong type x"])


def test_segmentations_round_trip(spark, odd_docs):
    texts = ["of the", "  two  spaces\n", "snö 漢字 \U0001f600"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = segmentations.sample_segmentations(docs, segmentations.read_model(), 4)
    rows = samples.select("*", segmentations.decode_pieces("pieces", segmentations.read_model()).alias("back")).collect()
    assert all(r.back == texts[r.doc_id] for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows) > 6
    assert segmentations.sample_segmentations(odd_docs, segmentations.read_model(), 1).count() == odd_docs.count()


def test_every_document_comes_back_from_its_pieces(spark, small, odd_docs, monkeypatch):
    assert segmentations.document_segmentations(spark, small).where("not restored or restored is null").count() == 0
    model = segmentations.read_model()
    monkeypatch.setattr(segmentations, "DECODED_AT_ONCE", 5)
    samples = segmentations.sample_segmentations(odd_docs, model, 1, restored=True).coalesce(1)
    back = samples.select("restored", segmentations.decode_pieces("pieces", model).alias("back")).collect()
    assert sorted(r.back for r in back) == sorted(r.text or "" for r in odd_docs.collect()) and all(r.restored for r in back)
    empty = spark.createDataFrame([(None,), ([],)], "pieces array<int>").select(segmentations.decode_pieces("pieces", model)).collect()
    assert [r[0] for r in empty] == [None, ""]


def test_segmentations_are_drawn_without_replacement(spark):
    """The share of samples with a segmentation equals its chance when two are drawn one after the other."""
    model, word = segmentations.read_model(), spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    chance = {tuple(r.pieces): np.exp(r.log_prob) for r in segmentations.sample_segmentations(word, model, 50).collect()}
    assert sum(chance.values()) == pytest.approx(1) and 2 < len(chance) < 50
    n = 5_000
    rows = segmentations.sample_segmentations(spark.range(n).selectExpr("id as doc_id", "'ab' as text"), model, 2).collect()
    for pieces, p in chance.items():
        expected = p + sum(q * p / (1 - q) for other, q in chance.items() if other != pieces)
        assert sum(tuple(r.pieces) == pieces for r in rows) / n == pytest.approx(expected, abs=0.03)


def test_page_text(spark, small):
    page = ("<nav><a>menu</a></nav><article><header>top</header><h1>A &amp; B</h1><p>one\n <b>two</b></p><script>x='</p>'</script>"
            "<div class='comment-list'><p>reader</p></div></article><footer>end</footer>")
    assert extraction.main_text(page, None) == "A & B\none two"
    rows = extraction.page_texts(spark, small).collect()
    html = {r.page_id: r.html for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    assert all(r.text == extraction.main_text(html[r.page_id], None) for r in rows) and len(rows) == len(html)
    assert extraction.main_text(None, None) == ""


def test_texts_on_all_pages_of_a_host_are_template(spark):
    """Made-up pages whose menu and notice have no telling tag or class, in two layouts."""
    menu, notice = "<div class='c7'><a>Home</a> <a>Shop</a></div>", "<div class='c9'>We moved to a new address.</div>"
    layouts = [menu + "<div><h1>Title {0}</h1>Story {0}</div>" + notice, "<section>" + notice + "<div>Item {0}<p>costs {0}</div></section>"]
    rows = [(i, "http://a.example/", layouts[i % 5 == 0].format(i)) for i in range(40)] + [(50, "http://b.example/", menu), (51, None, None)]
    rows += [(i, "http://c.example/", menu + "<div>The same page, saved again</div>") for i in range(60, 70)]
    found = {r.page_id: r.text for r in extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == (f"Item {i}\ncosts {i}" if i % 5 == 0 else f"Title {i}\nStory {i}") for i in range(40))
    assert (found[50], found[51], found[60]) == ("Home Shop", "", "Home Shop\nThe same page, saved again")


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'>{}</body>", "<body class='home sidebar'>{}</body>", "<div id='content' class='no-comments'>{}</div>",
    "<div class='sidebar'>{}</div>", "<form>{}</form>"])
@pytest.mark.parametrize("article", ["<article><h1>A</h1><p>The text</p></article>", "<div><h1>A</h1><p>The text</p></div>"])
def test_class_names_do_not_rule_out_the_article(page, article):
    rest = "<div class='comments'><article>one</article></div>"
    assert extraction.main_text(page.format(article + rest), None) == "A\nThe text"
