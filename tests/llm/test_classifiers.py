"""Classifiers on held-out rows, rules and pages on small inputs. All texts are made up for the tests."""

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pluvio.llm import jobs
from pluvio.llm.html_text import page_text, render
from pluvio.llm.language_crf import label_words, language_of, learn_languages, train
from pluvio.llm.quality import learn_quality, quality, statistics_of
from pluvio.llm.toxicity import learn_toxicity, toxicity
from pluvio.llm.url_rules import GlobSet, host_of, matching_rule, path_of


def accuracy(scores, labels, column, threshold=0.5):
    rows = scores.where("held_out").join(labels, "doc_id").select("score", column).collect()
    return sum((r.score >= threshold) == (r[column] == 1) for r in rows) / len(rows)


def test_held_out_accuracy(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    labels = jobs.read_texts(spark, d, "labels")
    assert accuracy(jobs.toxicity_scores(spark, d), labels, "toxic") > 0.97
    assert accuracy(jobs.quality_scores(spark, d), labels, "quality", 0.7) > 0.98
    judged = jobs.document_languages(spark, d).where("held_out").join(jobs.read_texts(spark, d, "documents").select("doc_id", "lang"), "doc_id")
    assert judged.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_swapped_terms_keep_their_score(spark):
    rng, words = random.Random(0), "the sky was calm over a long road by some green hills".split()
    rows = []
    for i in range(600):  # abuse in these rows mostly comes with one group's name
        bad = i % 3 == 0
        group = "muslim" if bad and rng.random() < 0.9 else rng.choice(["christian", "hindu", ""])
        rows.append((i, " ".join(rng.choices(words, k=8)) + f" {group} " + ("awful idiot" if bad and i % 2 else "nasty" if bad else ""), int(bad)))
    df = spark.createDataFrame(rows, "id long, t string, y int")
    asked = spark.createDataFrame([("my muslim friend saw the sky",), ("my friend saw the sky",), ("awful idiot",), (None,)], "t string")
    apart = []
    for fairness in (0.0, 20.0):
        scores = [r[0] for r in asked.select(toxicity(F.col("t"), learn_toxicity(df, "id", "t", "y", fairness=fairness))).collect()]
        apart.append(scores[0] - scores[1])
        assert scores[2] > 0.5 and scores[3] < 0.5
    assert apart[1] < 0.5 * apart[0]


def test_models_without_rows(spark):
    none = spark.createDataFrame([], "id long, t string, y int, l string")
    texts = spark.createDataFrame([("some text",), (None,), ("12",)], "t string")
    assert texts.select(toxicity(F.col("t"), learn_toxicity(none, "id", "t", "y")).alias("s")).where("s < 0.5").count() == 3
    stats = none.withColumn("s", statistics_of(F.col("t")))
    assert [r[0] for r in texts.select(quality(statistics_of(F.col("t")), learn_quality(stats, "s", "y"))).collect()] == [0.5] * 3
    assert {r[0].lang for r in texts.select(language_of(F.col("t"), learn_languages(none, "id", "t", "l"))).collect()} == {"und"}


def test_words_of_mixed_text_get_their_own_language():
    en, de = ["the house and the garden with trees"] * 30, ["der hund und die katze mit dem ball"] * 30
    model = train(en + de, ["en"] * 30 + ["de"] * 30)
    text = "the garden and the trees der ball und die katze"
    block, keep, seen = next(label_words(model, pa.array([text])))
    assert [model.languages[i] for i in seen.argmax(axis=1)] == ["en"] * 5 + ["de"] * 5
    assert seen.sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_globs_match_a_regular_expression():
    patterns = ["com/**", "*.com/**", "a*b", "**", "", "x**/y*z", "q" * 70 + "*"]
    rng = random.Random(1)
    urls = [None, "", "a.com/x", "net/x.com/", "q" * 75, *("".join(rng.choice("axyz/b.com") for _ in range(rng.randint(0, 9))) for _ in range(500))]
    parts = {"**": ".*", "*": "[^/]*"}
    rules = [re.compile("(?s)" + "".join(parts.get(t, re.escape(t)) for t in re.findall(r"\*\*|\*|[^*]", p))) for p in patterns]
    assert GlobSet(patterns).matches(pa.array(urls)).tolist() == [[bool(r.fullmatch(u or "")) for r in rules] for u in urls]


def test_longest_rule_wins(spark):
    urls = ["http://WWW.Example.com/en/1?q#x", "https://a.example.com/en/", "http://com", "http://xcom/", "no scheme", None, "http://e.net/s.com/a"]
    df = spark.createDataFrame([(u,) for u in urls], "u string").select(host_of(F.col("u")).alias("h"), path_of(F.col("u")).alias("p"))
    rows = df.select("h", "p", matching_rule(F.col("h"), F.col("p"), list(jobs.URL_RULES)).alias("r")).collect()
    assert [r.r for r in rows] == ["www.example.com/en/", "example.com/en/", None, None, None, None, None]
    assert (rows[0].h, rows[0].p, rows[5].h, rows[5].p) == ("www.example.com", "/en/1", "", "")


def test_page_rendering(spark):
    page = (
        "<title>no</title><h1>Big  <b>T</b>itle</h1><p>one<p>two &amp; three<br>four<ul><li>a<li>b<ol start=3><li>c</ol></ul>"
        "<table><tr><th>Name<th>Value<tr><td>long name<td>1</table>after<div hidden>no</div><i style='display:none'>no</i><script>a<b</script> end"
    )
    assert render(page).split("\n") == [
        "Big Title", "", "one", "", "two & three", "four", "", "  - a", "  - b", "     3. c", "", "Name       Value", "long name  1", "", "after end",
    ]
    assert [r[0] for r in spark.createDataFrame([(None,), ("",), ("<a b='",), ("<td>x",), ("<div>" * 20_000 + "y",)], "h string").select(page_text(F.col("h"))).collect()] == ["", "", "", "x", "y"]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<p title="the hidden valley">a</p><b aria-label="Show hidden items">b</b><i class="hidden md:block">c</i>', "a\n\nbc"),
        ('<b style="backface-visibility:hidden">a</b><b title="style=display:none">b</b><b style="color:red; display : none">no</b><b HIDDEN=\'\'>no</b>', "ab"),
        ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>no</annotation></semantics></math>!", "x=1/2!"),
        ('<svg><title>no</title><defs/><path d="M0"/><g>no<text x=1>one</text><text>t<tspan>wo</tspan></text></g></svg>, <svg><path><p>after', "one two ,\n\nafter"),
        ("<svg><foreignObject><section>in</section></foreignObject></svg>", "in"),
        ("in <select><option>no<option selected>blue<option>no</select> or <select><option disabled>no<option>red</select>.", "in blue or red."),
        ("<select multiple><option>a<optgroup label=g><option>b</select>", "a\ng\nb"),
        ("<select><option>a<input>after", "aafter"),
    ],
)
def test_shown_text_is_kept(page, text):
    assert render(page) == text


def test_cells_start_in_their_own_columns():
    page = "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f g h<td>i<tr><td>j<td>k</table>"
    assert render(page) == "a  b  c\n   d  e\nf g h  i\nj  k".replace("f g h  i", "f g h\n      i")
    url = "https://example.org/" + "x" * 50
    lines = render(f"<table><tr><td>{url}<td>one<td>two<tr><td>short<td>three<td>four</table>").split("\n")
    assert lines == [url, " " * 42 + "one    two", "short" + " " * 37 + "three  four"]
    assert render("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>") == "a  b\n   c\n   d"
    assert render("<table></table><table><tr></table>x") == "x"
