"""Language, quality, mixing, personal data and HTML text on small made-up inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiflow.llm.html_extraction import extract_main_text, main_text
from epiflow.llm.language_id import REMEMBERED_RUNS, RUNS_AT_ONCE, RunVectors, identify_languages, letter_runs, text_vectors
from epiflow.llm.mixing import TEMPERATURES, keep_sampled, rake, sample_mixture, tempered_targets
from epiflow.llm.quality import classify_quality, drop_low_quality
from epiflow.llm.surrogates import replace_personal_data, resolve_clashes, surrogate

WORDS = {"en": "the of and with this that from which have were their would", "de": "der und nicht auch eine werden für über sich durch",
         "fr": "les des une dans être pour avec sont était vous même"}


@pytest.fixture(scope="module")
def written(spark):
    """Texts in three languages; every fourth one is noise and labelled bad."""
    rows = []
    for i in range(600):
        draw, lang = random.Random(i), list(WORDS)[i % 3]
        words = [draw.choice(WORDS[lang].split()) + draw.choice(["", "", "s", "en"]) for _ in range(60)]
        text = " ".join(w.upper() + "!!%%" if i % 4 == 0 else w for w in words)
        rows.append((i, text, lang, "hot" if i % 2 else f"s{i % 5}", int(i % 4 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int").persist()


def test_languages_on_held_out_texts(written, odd_documents):
    got = identify_languages(written, F.col("doc_id") % 5 > 0).join(written.select("doc_id", "lang"), "doc_id")
    assert got.where("doc_id % 5 = 0").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = {r.doc_id: r for r in identify_languages(odd_documents, F.lit(True)).collect()}
    assert [odd[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in identify_languages(odd_documents, F.lit(False)).collect()} == {"und"}
    assert identify_languages(odd_documents.limit(0), F.lit(True)).count() == 0


def test_long_text_in_a_script_with_many_letters():
    # made-up text: random letters, so that nearly all runs differ
    text = "".join(map(chr, np.random.default_rng(2).integers(0x4E00, 0x9FA5, 30_000)))
    vectors = RunVectors()
    whole, = text_vectors([text], vectors)
    assert len(vectors.vectors) <= REMEMBERED_RUNS + RUNS_AT_ONCE
    runs = letter_runs(text)
    first = [RunVectors()(runs[at:at + 500]).sum(axis=0) for at in range(0, len(runs), 500)]
    assert np.allclose(whole[0], np.sum(first, axis=0) / len(runs), atol=1e-4)


def test_quality_on_held_out_labels(written, odd_documents):
    labels = written.where("doc_id % 3 > 0").select("doc_id", "quality")
    got = classify_quality(written, labels).join(written.select("doc_id", F.col("quality").alias("truth")), "doc_id")
    right = (F.col("kept").cast("int") == F.col("truth")).cast("int")
    assert got.where("doc_id % 3 = 0").agg(F.avg(right)).first()[0] > 0.97
    unjudged = classify_quality(odd_documents, labels.limit(0))
    assert unjudged.count() == 9 and unjudged.where("kept and quality is null").count() == 9


def test_raking_meets_all_targets(spark):
    draw = random.Random(4)
    cells = spark.createDataFrame([(a, b, draw.randint(1, 900)) for a in "pqrs" for b in "xyz"], "one string, two string, tokens long")
    targets = {"one": dict(p=0.4, q=0.3, r=0.2, s=0.1), "two": dict(x=0.5, y=0.3, z=0.2)}
    frames = {name: spark.createDataFrame(list(shares.items()), f"{name} string, target double") for name, shares in targets.items()}
    got = rake(cells, frames).toPandas()
    for name, shares in targets.items():
        assert got.groupby(name).weight.sum().to_dict() == pytest.approx(shares, abs=1e-4)


def test_raking_goes_on_while_shares_come_closer(spark):
    cells = spark.createDataFrame([("p", "x", 100), ("p", "y", 1), ("q", "x", 1), ("q", "y", 100)], "one string, two string, tokens long")
    targets = {"one": dict(p=0.5, q=0.5), "two": dict(x=0.7, y=0.3)}
    frames = {name: spark.createDataFrame(list(shares.items()), f"{name} string, target double") for name, shares in targets.items()}
    assert rake(cells, frames).toPandas().groupby("one").weight.sum().to_dict() == pytest.approx(targets["one"], abs=1e-3)


def test_tiny_combination_does_not_lower_all_rates(spark):
    cells = spark.createDataFrame([("hot", "x", 600_000), ("hot", "y", 300_000), ("mid", "x", 99_990), ("odd", "y", 1)],
                                  "source string, lang string, tokens long")
    got = rake(cells, tempered_targets(cells, {"source": 0.7, "lang": 0.9}), 0.5).toPandas().set_index(["source", "lang"])
    assert (got.tokens * got.probability).sum() / got.tokens.sum() == pytest.approx(0.5, abs=1e-6)
    assert got.probability["odd", "y"] == 1 and got.probability["hot"].min() > 0.4
    lang = (got.tokens * got.probability).groupby("lang").sum() / (got.tokens * got.probability).sum()
    want = got.tokens.groupby("lang").sum() ** 0.9
    assert lang.to_dict() == pytest.approx((want / want.sum()).to_dict(), abs=1e-3)


def test_mixture_samples_by_probability(written, odd_documents):
    got = sample_mixture(written).toPandas()
    weight = got.tokens * got.probability
    share = (got.groupby("topic").tokens.sum() / got.tokens.sum()) ** TEMPERATURES["topic"]
    assert (weight.groupby(got.topic).sum() / weight.sum()).to_dict() == pytest.approx((share / share.sum()).to_dict(), abs=1e-6)
    assert got.probability.max() == 1 and abs(got.sampled.mean() - got.probability.mean()) < 0.08
    assert sample_mixture(odd_documents).count() == 9
    assert sample_mixture(odd_documents.limit(0)).count() == 0


def test_tokens_of_texts_without_spaces(spark):
    # made-up texts of about the same number of bytes, with and without spaces
    rows = [(i, ("a word or two " * 60) if i % 2 else ("これは文章です" * 40), "web", "en" if i % 2 else "ja") for i in range(40)]
    got = sample_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).toPandas()
    tokens = got.groupby("lang").tokens.sum()
    assert tokens["ja"] == pytest.approx(tokens["en"], rel=0.01)


def test_kept_and_sampled_documents_have_every_column(written, odd_documents):
    labels = written.select("doc_id", "quality")
    for documents in (written, odd_documents, odd_documents.limit(0)):
        verdicts = classify_quality(documents, labels).where("kept").select("doc_id")
        kept = drop_low_quality(documents, labels)
        assert kept.columns == documents.columns and sorted(r[0] for r in verdicts.collect()) == sorted(r.doc_id for r in kept.collect())
        sampled = keep_sampled(documents)
        chosen = sample_mixture(documents).where("sampled").select("doc_id")
        assert sampled.columns == documents.columns and sorted(r[0] for r in chosen.collect()) == sorted(r.doc_id for r in sampled.collect())


def test_personal_data_is_replaced_in_kind(spark, odd_documents):
    # addresses, numbers and people are made up for this test
    texts = ["Write to anna.b@mail.example.com, +1 (743) 555-3824 or 217.94.102.185.", "Mr. John Smith met Mrs Smith.",
             "card 4111 1111 1111 1111 and 4111 1111 1111 1111", "Госпожа Иванова", "Version 1.2.3 of 2024-01-01", None, "",
             "again anna.b@mail.example.com"]
    rows = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    got = [r for r in replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    assert [r.n_replaced for r in got] == [3, 2, 2, 1, 0, 0, 0, 1]
    assert [r.text for r in got[4:7]] == texts[4:7]
    for private in ("anna.b", "555-3824", "217.94", "Smith", "4111", "Иванова"):
        assert not any(private in (r.text or "") for r in got)
    title, given, family, _, again = got[1].text.rstrip(".").replace("Mrs ", "").split(" ")
    assert title == "Mr." and family == again and given.endswith("ron")
    card = got[2].text.split(" and ")[1]
    assert got[2].text == f"card {card} and {card}" and card[4::5] == "   "
    digits = [int(c) for c in card if c != " "][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert got[3].text.startswith("Госпожа ") and got[3].text.endswith("енко")
    assert got[7].text.split(" ")[1] in got[0].text
    assert replace_personal_data(odd_documents, "key").count() == 9
    assert replace_personal_data(odd_documents.limit(0), "key").count() == 0


def test_a_person_keeps_one_surrogate(spark):
    # people are made up for this test
    rows = spark.createDataFrame([(1, "Dr Anna Weber"), (2, "Anna Weber"), (3, "Mr Weber's"), (4, "Mr Weber")], "doc_id long, text string")
    titled, plain, possessive, family = [r.text for r in replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    assert titled == f"Dr {plain}" and plain.split(" ")[0].endswith("lina")
    assert possessive == f"{family}'s" and family == f"Mr {plain.split(' ')[1]}"


def test_all_words_of_a_name_are_replaced(spark):
    # people are made up for this test
    texts = ["Robert Smith left. Later Smith's car was found.", "Maria Garcia Lopez", "Mr John Fitzgerald Kennedy and Smithson", "No names"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = replace_personal_data(rows, "key").orderBy("doc_id").collect()
    for name in ("Robert", "Smith ", "Smith'", "Maria", "Garcia", "Lopez", "John", "Fitzgerald", "Kennedy"):
        assert not any(name in r.text for r in got)
    family = got[0].text.split(" ")[1]
    assert got[0].text.endswith(f" left. Later {family}'s car was found.") and got[2].text.endswith(" and Smithson")
    assert [r.n_replaced for r in got] == [2, 1, 1, 0] and got[3].text == "No names"


def test_clashing_surrogates_are_made_anew(spark):
    # there are only 10 surrogates for one digit, so these values clash at first
    values = spark.createDataFrame([("phone", str(i)) for i in range(3)], "kind string, value string")
    changed = {r.value: r.surrogate for r in resolve_clashes(values, "k").collect()}
    first = {r.value: r.s for r in values.select("value", surrogate(F.col("kind"), F.col("value"), "k", F.lit(0)).alias("s")).collect()}
    final = first | changed
    assert len(set(final.values())) == 3 and not set(final.values()) & set(final)


def test_names_grow_with_each_attempt(spark):
    made = [surrogate(F.lit("family"), F.lit("Weber"), "k", F.lit(attempt)) for attempt in range(4)]
    names = spark.range(1).select(*(name.alias(f"n{i}") for i, name in enumerate(made))).first()
    assert [len(name) for name in names] == [13, 15, 17, 19]


def test_main_text_follows_the_host(spark):
    page = ("<html><head><title>t</title></head><body><header>Site</header><nav><a href='/'>Home</a></nav>"
            "<div class='ad'>Buy</div><div class='text-{n}'><h1>Title &amp; more</h1><p>First <b>bo</b>ld<br>line.<p>Second\n  one.</div>"
            "<script>var a = '<p>no</p>';</script><form>Mail <input></form><ul class='comments'><li>Nice!</li></ul><footer>End</footer>")
    short = page.replace("First <b>bo</b>ld<br>line.", "A").replace("Second\n  one.", "B")
    rows = [(i, f"https://a.example/{i}", page.format(n=i)) for i in range(5)]
    rows += [(5, "https://A.example/5", short.format(n=5)), (6, None, None), (7, "odd", ""), (8, "https://b.example", "plain &lt;text"),
             (9, "https://b.example", "<p>cut <a href='x"), (9, "https://b.example", "<p>cut <a href='x")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(frame).collect()}
    assert all(got[i].text == "Title & more\nFirst bold line.\nSecond one." for i in range(5))
    assert got[5].text == "Title & more\nA\nB" and got[6].text == got[7].text == ""
    assert got[8].text == "plain <text" and got[9].text == "cut" and got[5].n_chars == 16
    assert extract_main_text(frame.limit(0)).count() == 0


@pytest.mark.parametrize("attributes, shown", [
    ("style='overflow:hidden'", True), ("aria-hidden=false", True), ("data-hidden='1' title='a hidden place'", True),
    ("hidden", False), ("id=a HIDDEN=''", False), ("aria-hidden='true'", False)])
def test_only_hidden_elements_are_hidden(attributes, shown):
    assert main_text(f"<body><div {attributes}><p>Some text.</p></div>", None) == ("Some text." if shown else "")


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'><div>{}</div>", "<body><main class='with-sidebar'>{}</main>",
    "<body class='menu'><article class='post category-social'>{}</article>", "<form><div class='widget'>{}</div></form>",
    "<div class='has-sidebar'>{}</div><div class='site-footer'>End</div>",
    "<div><h1></h1>{}</div><div class='comment-list'>Nice!</div>",
    "<article>{}</article><div id='comments'><p>" + "A long comment. " * 9 + "</p></div>"])
def test_furniture_words_do_not_hide_the_article(page):
    assert main_text(page.format("<p>Some text that runs on.</p>"), None) == "Some text that runs on."


def test_a_teaser_under_the_path_of_the_host_is_not_the_article():
    article = "A long article that runs on. " * 20
    page = "<body><div class='lead'><p>Read more.</p></div><div class='wide'><p>" + article + "</p></div></body>"
    assert article.strip() in main_text(page, "/body/div.lead")
    usual = "<body><div class='lead'><p>" + article + "</p></div><div class='wide'><p>Also read this.</p></div></body>"
    assert main_text(usual, "/body/div.lead") == article.strip()


@pytest.mark.parametrize("name", ["masthead", "pagination", "cookiebar", "disqus_thread"])
def test_more_names_of_furniture(name):
    assert main_text(f"<body><div id='{name}'>Other words.</div><article><p>Some text that runs on.</p></article></body>",
                     "/body") == "Some text that runs on."
