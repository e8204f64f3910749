"""The training-data operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ordercast.llm import (context_tree, languages, main_text, mixing, pieces, repeated_lines, simhash,
                           url_rules, vector_links, version_sketch)

SCHEMA = "doc_id long, text string, lang string, source string, score int, block string"
#: Invented texts with the cases that break jobs: null, empty, white space, repeated, very long.
SYLLABLES = "ta re mi so lu ve ko na di pa er on st".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words)]
    return re.sub(r"((?:\S+ ){9}\S+) ", r"\1.\n", " ".join(made))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "  \n\t ", "?!", "one", prose(1, 30_000), *[prose(i, 80) for i in range(2, 40)]]
    texts += [texts[8], texts[8], texts[9] + " more"]
    rows = [(i, t, None if i % 5 == 0 else "xx", None if i % 7 == 0 else f"s{i % 3}", i, "b")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12]], SCHEMA).repartition(3)


def test_scores_are_probabilities_of_the_words(docs):
    got = context_tree.score_texts(docs, "doc_id", "text", F.col("doc_id") % 4 != 1).toPandas()
    rows = docs.toPandas()
    assert sorted(got.doc_id) == sorted(rows.doc_id)
    train = [w for t in rows[rows.doc_id % 4 != 1].text for w in [*(t or "").lower().split(), None]]
    counts = {w: train.count(w) for w in set(train)}
    by_id = got.drop_duplicates("doc_id").set_index("doc_id")
    for i, text in ((0, None), (4, "one"), (9, rows.set_index("doc_id").text[9])):
        words = [*(text or "").lower().split(), None]
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(train) + len(counts) + 1)) for w in words)
        assert by_id.base_score[i] == pytest.approx(base)
        assert (by_id.n_tokens[i], by_id.n_known[i]) == (len(words), sum(w in counts for w in words))
    assert (got.score < 0).all() and (got.train_tokens == len(train)).all()


def test_the_tree_gives_every_context_a_distribution():
    keys, counts = context_tree.distinct(next(context_tree.grams([b"abracadabra\n" * 5]))[0])
    tables, above = context_tree.climb(context_tree.leaf_nodes(keys, counts), context_tree.DEPTH, 0)
    for context in (b"racad", b"zzzra", b"12345"):
        all_bytes = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert np.exp2(-context_tree.code_lengths(all_bytes, tables)).sum() == pytest.approx(1)


def test_the_tree_learns_from_its_whole_depth(spark):
    """Each word ends with the letter it starts with, as far back as contexts reach."""
    draw = random.Random(5)
    rows = [(i, " ".join(c + "m" * (context_tree.DEPTH - 1) + c for c in draw.choices("abcdefghijklnopqrstu", k=200))) for i in range(40)]
    got = context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text",
                                   F.col("doc_id") % 4 != 1).where("held_out").toPandas()
    assert got.bits_per_byte.max() < 0.7


def test_scoring_learns_without_training_rows_or_rows(spark, docs):
    nothing = context_tree.score_texts(docs, "doc_id", "text", F.lit(False)).toPandas()
    assert len(nothing) == docs.count() and (nothing.train_tokens == 0).all()
    assert context_tree.score_texts(docs.limit(0), "doc_id", "text", F.lit(True)).count() == 0


def test_languages_on_held_out_texts_and_mixtures(spark):
    """Two invented languages with different syllables."""
    def text(kind, seed, n=40):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(("ba", "du", "ki") if kind == "a" else ("zo", "ye", "wu"), k=3))
                        for _ in range(n))

    train = spark.createDataFrame([(text(k, i), k) for i in range(60) for k in "ab"], "text string, lang string")
    langs, table = languages.learn_languages(train, "text", "lang")
    odd = {"a": text("a", 99), "b": text("b", 98), "mixed": text("a", 97, 30) + " " + text("b", 96, 10),
           "none": None, "empty": "", "signs": "12 _ ½ !"}
    frame = spark.createDataFrame(list(odd.items()), "name string, text string")
    got = {r["name"]: (r["lang_pred"], r["score"])
           for r in languages.identify(frame, "text", langs, table).collect()}
    assert got["a"][0] == "a" and got["b"][0] == "b" and got["mixed"][0] == "a"
    assert 0.6 < got["mixed"][1] < 0.9 < got["a"][1]
    assert {got[k] for k in ("none", "empty", "signs")} == {("und", 0.0)}


def test_languages_are_learned_from_distinct_texts(spark):
    """Made-up languages: one has few texts in many copies, and still gives all of them."""
    texts = [" ".join(random.Random(i).choices(["zuka", "woxi", "qefy", "juvo"], k=30)) for i in range(3)]
    rows = [(t, "few") for t in texts for _ in range(400)] + [(prose(950 + i, 30), "many") for i in range(20)]
    frame = spark.createDataFrame(rows, "text string, lang string")
    once = languages.learn_languages(frame.distinct(), "text", "lang", 20)
    got = languages.learn_languages(frame, "text", "lang", 20)
    assert got[0] == once[0] == ["few", "many"] and np.array_equal(got[1], once[1])


def test_unidentified_texts_go_and_columns_stay(docs):
    kept = languages.drop_unidentified(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(
        r[0] for r in docs.where("doc_id >= 4").select("doc_id").collect())


def test_simhash_groups_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 7)
    got = simhash.group_near_duplicates(docs, "doc_id", "text", 4, 12).toPandas().drop_duplicates("doc_id")
    prints = {i: int(p, 16) for i, p in zip(got.doc_id, got.fingerprint, strict=True)}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 12:
                    root[a] = min(root[a], root[b])
    assert dict(zip(got.doc_id, got.component_id, strict=True)) == root
    assert prints[0] == prints[1] == prints[2] == 0
    kept = simhash.keep_first_of_groups(docs, 4, 12)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(set(root.values()))


def test_documents_without_an_id_of_their_own_stay(spark):
    texts = [prose(900 + i, 80) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]),
            (None, texts[3]), (9, texts[4]), (9, texts[4])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in simhash.keep_first_of_groups(frame, 4, 4).collect()]
    assert sorted(got, key=str) == sorted([*rows[:2], *rows[3:5], rows[7]], key=str)


def test_sketches_recover_the_exact_difference(docs, monkeypatch):
    monkeypatch.setattr(version_sketch, "RANGE_BYTES", 30_000)
    got = version_sketch.compare_versions(docs.dropDuplicates(["doc_id"]), "doc_id", "text").toPandas().set_index("doc_id")
    rows = docs.toPandas().drop_duplicates("doc_id").sort_values("doc_id", ascending=False)
    texts = [t or "" for t in rows.text]
    parts = lambda t: {p for p in re.split(version_sketch.PARAGRAPH_END, t) if p}
    near = lambda a, b: len(parts(a) & parts(b)) / len(parts(a) | parts(b)) if parts(a) | parts(b) else 1.0
    for k, (i, text) in enumerate(zip(rows.doc_id, texts, strict=True)):
        following, half = texts[(k + 1) % len(texts)], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got.edited_sha256[i] == hashlib.sha256(edited.encode()).hexdigest()
        assert got.near_edited[i] == pytest.approx(near(text, edited))
        assert got.near_next[i] == pytest.approx(near(text, following))


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PART", 50)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 24))
    found = [(c + draw.normal(size=24) * 0.12).tolist() for c in centres for _ in range(8)]
    found += [found[0]] * 30 + [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0] * 3]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(found)], "vec_id long, embedding array<double>")
    got = vector_links.link_vectors(frame, "vec_id", "embedding", 0.95).toPandas().sort_values("vec_id")
    sound = np.array(found[:-6])
    sound /= np.linalg.norm(sound, axis=1)[:, None]
    links = (sound @ sound.T >= 0.95).sum(axis=1) - 1
    n = got.n_links.to_numpy()
    assert (n[:-6] <= links).all() and n.sum() >= 0.9 * links.sum() and not n[-6:].any()
    assert (got.kept == (got.vec_id == got.component_id)).all()


def test_vectors_link_in_tables_of_any_shape(spark):
    """Two distinct vectors are enough, and near copies of a rarer length are found too."""
    two = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.01]]
    for found, links in ((two, [1, 1]), (two * 3, [5] * 6), (
            [*two, *np.eye(5).tolist(), [1.0, 0.0, 0.0, 0.0, 0.01]], [1, 1, 1, 0, 0, 0, 0, 1])):
        frame = spark.createDataFrame(list(enumerate(found)), "vec_id long, embedding array<double>")
        got = vector_links.link_vectors(frame, "vec_id", "embedding", 0.95).toPandas().sort_values("vec_id")
        assert got.n_links.tolist() == links


def test_url_rules_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "RANGE_KEYS", 20)
    rules = [*url_rules.RULES, ("exa", "/", "block"), ("example.com", "/en/us/", "allow"), ("org", "/", "block")]
    hosts = ["example.com", "WWW.Example.com", "a.net", "exa", "example.org", "com", "b.www.example.com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/us/x?q=/fr/", "/fr/1#a", "/es")]
    urls += ["http://example.com/en/1"] * 80 + [None, "", "no-scheme.com/en/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, "page_id", "url", frame).collect()}
    for i, url in enumerate(urls):
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert got[i] == (max(fits)[2:] if fits else (None, "allow")), url


def test_main_text_leaves_the_parts_beside_it():
    """A page made up for the test, with open tags, references and reader comments."""
    body = "".join(f"<p>Paragraph {i} of the story, long enough to count,<br> with <b>some <i>weight</b>.\n" for i in range(6))
    page = f"""<html><head><title>T</title><script>if (a < b) {{ "</p>" }}</script></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies here.</div>
      <div id=content><h1>Title &amp; more</h1>{body}<p>End.</p><div class="comments"><p>Reader: a long comment that
      goes on and on about the story.</p></div></div><aside>Other stories</aside><form><p>Sign up</p></form>
      <footer>&copy; us</footer>"""
    text = main_text.main_text(page).split("\n\n")
    assert text[0] == "Title & more" and text[-1] == "End." and len(text) == 8
    assert text[1] == "Paragraph 0 of the story, long enough to count, with some weight."
    assert [main_text.main_text(x) for x in (None, "", "<", "plain")] == ["", "", "<", "plain"]
    assert main_text.main_text("<div>" * 50_000 + "deep") == "deep"


def test_main_text_keeps_short_parts_beside_the_main_block():
    """Pages made up for the test: the long paragraphs stand in a block of their own."""
    long = "<div>" + "<p>" + "</p><p>".join(prose(800 + i, 120) for i in range(4)) + "</p></div>"
    story = f"<h1>Title</h1><p>By us</p>{long}<h2>More</h2><ul><li>one<li>two</ul><table><tr><td>3</table>"
    for page in (f"<nav>Home</nav><article>{story}</article><footer>Us</footer>",
                 f"<nav>Home</nav><main><div>{story}</div></main><footer>Us</footer>",
                 f"<nav>Home</nav><div><div>{story}</div></div><footer>Us</footer>",
                 f"<nav>Home</nav><div>{story}<div class=share>Share</div></div><footer>Us</footer>", story):
        text = main_text.main_text(f"<html><head><title>T</title></head><body>{page}</body></html>").split("\n\n")
        assert text[:2] == ["Title", "By us"] and text[-4:] == ["More", "one", "two", "3"] and len(text) == 10


def test_main_text_keeps_articles_in_named_wrappers():
    """Pages made up for the test: the wrapper's name or element suggests a part beside the article."""
    story = "<p>" + "</p><p>".join(prose(810 + i, 60) for i in range(4)) + "</p>"
    want = main_text.main_text(story)
    comments = "<div class=comments><p>" + prose(820, 600) + "</p></div>"
    for wrapper in ("form", "div class='content has-sidebar'", "div class=elementor-widget-container"):
        end = f"</{wrapper.split()[0]}>"
        assert main_text.main_text(f"<body><nav>Home</nav><{wrapper}>{story}{end}<footer>Us</footer>") == want
        assert main_text.main_text(f"<main><h1>Title</h1><{wrapper}>{story}{end}</main>") == "Title\n\n" + want
        page = f"<body><{wrapper}><article>{story}</article>{comments}<form>Sign up</form>{end}"
        assert main_text.main_text(page) == want
    assert main_text.main_text(f"<body><div><h1>Title</h1>{story}</div>{comments}") == "Title\n\n" + want
    advert = "<div class=ad>" + prose(821, 9) + "</div>"
    assert main_text.main_text(f"<body>{advert}<article><h1>Title</h1><p>Short.</article>") == "Title\n\nShort."


def test_main_text_keeps_sections_named_like_side_parts():
    """Pages made up for the test: names of an article's own sections, and real side parts among them."""
    text = prose(830, 40).replace("\n", " ")
    links = "<a href=/1>" + prose(831, 20) + "</a>"
    kept = [f"<section id=discussion><p>{text}</section>", f'<section id="related-work"><p>{text}</section>',
            f'<section class="search-methods"><p>{text}</section>', '<h2 id="search">Search</h2>', '<h2 id=comments>Notes</h2>']
    gone = [f"<div class=related>{links}</div>", f"<div class=search><form>{text}</form></div>",
            f"<section class=comments><p>{text}</section>", f"<div class=ad>{text}</div>",
            f"<div id=discussion><p>Ann <time>May 1</time><p>{text}<p>Bo <time>May 2</time><p>{text}</div>",
            f"<div id=discussion><div class=comment>{text}</div></div>"]
    story = "<h1>Title</h1>" + "".join(f"<p>{prose(840 + i, 60)}</p>" for i in range(4))
    for part in kept:
        page = f"<body><nav>Home</nav><article>{story}{part}<p>The end.</article><footer>Us</footer>"
        assert main_text.main_text(page).split("\n\n")[5:] == [re.sub("<.*?>", "", part), "The end."]
    for part in gone:
        page = f"<body><nav>Home</nav><article>{story}{part}<p>The end.</article><footer>Us</footer>"
        assert main_text.main_text(page).split("\n\n")[5:] == ["The end."], part


def test_repeated_passages_go_and_all_else_stays(spark):
    passage = prose(500, 60)
    own = {i: prose(600 + i, 45) for i in range(4)}
    texts = {0: own[0] + "\n" + passage, 1: own[1] + "\n" + passage + "\nlast line", 2: passage,
             3: own[3] + "\nshort line", 4: "short line\n" + own[2], 5: None, 6: "", 7: passage + "\n" + passage}
    frame = spark.createDataFrame([(i, t, t) for i, t in texts.items()], "doc_id long, text string, line string")
    got = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(frame).collect()}
    assert got == {**texts, 1: own[1] + "\nlast line", 2: "", 7: ""}


def line(seed: int, words: int) -> str:
    return prose(seed, words).replace("\n", " ")


def test_repeated_passages_go_to_their_last_line(spark):
    """A short line after a long paragraph, or before one, belongs to the passage."""
    passage = "\n".join([line(700, 5), line(701, 200), prose(702, 60), line(703, 200), line(704, 5)])
    frame = spark.createDataFrame([(0, passage), (1, "first line\n" + passage + "\nlast line")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(frame).collect()}
    assert got == {0: passage, 1: "first line\nlast line"}


def test_passages_around_a_frequent_line_are_found(spark):
    """The line stands in other surroundings first; each passage around it still repeats."""
    frequent = line(710, 30)
    passages = [f"{line(720 + i, 12)}\n{frequent}\n{line(740 + i, 12)}" for i in range(8)]
    rows = [(0, f"{line(711, 12)}\n{frequent}\n{line(712, 12)}"), *enumerate(passages, 1), *enumerate(passages, 11)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(frame).collect()}
    assert got == {i: text if i < 11 else "" for i, text in rows}


def test_mix_meets_its_targets_and_repeats(docs):
    plan = mixing.plan_mix(docs, "doc_id", "text", "source").toPandas()
    assert len(plan) == docs.count() and (plan.copies <= 2).all()
    targets = plan.drop_duplicates(["source_size", "target"])
    assert targets.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (targets.target <= 2 * targets.source_size + 1e-6).all()
    mixed = mixing.repeat_to_weights(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()
    assert mixing.repeat_to_weights(docs.limit(0)).count() == 0


def test_pieces_equal_the_models_own_encoding(docs):
    model = pieces.default_model()
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    coder = pieces.PieceTransducer(open(model, "rb").read())
    for text in ("", " ", "two  spaces ", "a\nb\tc", "日本語 ①\r\n", "▁x▁", "      five", "aaaa" * 50, "👩‍👧 é é"):
        assert coder.encode(text).tolist() == own.encode(text)
        assert coder.decode(coder.encode(text)) == text.replace("▁", " ")
    rows = pieces.encode_texts(docs, "doc_id", "text", model).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    assert all(r["decoded"] == texts[r["doc_id"]] and r["pieces"] == own.encode(texts[r["doc_id"]]) for r in rows)


def test_pipeline_runs_on_odd_tables(spark):
    import corpus_pipeline
    out = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert out.where("n_pieces > 0").count() > 0
