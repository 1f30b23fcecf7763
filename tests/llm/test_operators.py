"""Small cases of the corpus operators, against brute force. All texts are made up."""

import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from issuepulse.llm import decontamination, languages, mixing, near_duplicates, pages, quality, secrets, toxicity, vectors
from issuepulse.llm.common import sample_of_each_label
from issuepulse.llm.components import connected_components
from issuepulse.llm.page_examples import LABELLED_PAGES
from issuepulse.llm.token_counts import WORD_END, PieceCounter

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids, texts and sources, an empty, a blank and a very long text, repeated rows."""
    long = prose(1, 30_000)
    rows = [(1, prose(2, 90), "en", "a", 1), (1, prose(2, 90), "en", "a", 1), (None, prose(3, 70), None, None, None),
            (2, None, "en", "b", None), (3, "", "en", "b", 0), (4, " \n", "en", "a", 2), (5, long, "en", "b", 9),
            (6, long + " end", "en", None, 9), (7, "one", "en", "b", 3)]
    return spark.createDataFrame(rows, DOCS)


def test_targets_share_what_full_sources_leave():
    assert mixing.target_words([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    got = mixing.target_words([10, 500, 490], [1, 2, 3])
    assert got[0] == 30 and sum(got) == pytest.approx(1000) and got[2] / got[1] == pytest.approx(1.5)


def test_permutation_reaches_every_place_once():
    for n in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 7)) == list(range(n))


def test_shards_add_up_to_the_totals():
    totals = np.array([37, 5, 100, 0])
    counts = [mixing.shard_slots(s, 15, 10, totals, 3) for s in range(15)]
    assert (sum(c for c, _ in counts) == totals).all()
    assert all((b == sum((c for c, _ in counts[:s]), np.zeros(4))).all() for s, (_, b) in enumerate(counts))


def test_mix_takes_the_target_and_keeps_texts(spark, odd_docs):
    usage = mixing.mix_usage(odd_docs, block_words=64).toPandas()
    assert len(usage) == 9 and (usage["taken"] <= 3 * usage["size"]).all()
    by_source = usage.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 1
    mixed = mixing.mix_sources(odd_docs, block_words=64).toPandas()
    assert mixed["n_words"].sum() == usage["taken"].sum()
    words = {r.doc_id: (r.text or "").split() for r in odd_docs.collect()}
    for r in mixed.itertuples():
        key = None if math.isnan(r.doc_id) else int(r.doc_id)
        assert r.text.split() == words[key][r.first_word:r.first_word + r.n_words]
    assert mixing.mix_usage(odd_docs.where("false")).count() == 0


def test_texts_are_cut_at_the_ends_of_blocks():
    assert mixing.block_texts("  a b\n c d  e ", 3, 4) == ["a ", "b\n c d  e "]
    assert mixing.block_texts("a b c", 0, 1) == ["a ", "b ", "c"]
    assert mixing.block_texts("", 5, 4) == mixing.block_texts(" ", 4, 4) == []


def test_near_copies_equal_brute_force(spark):
    rng, texts = random.Random(4), []
    for i in range(12):
        base = prose(100 + i, 150).split()
        for edits in (0, 0, 2, 5, 9):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if len(a & b) >= 0.8 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == dict(enumerate(group))


def test_copies_with_a_repeated_line_are_found(spark):
    texts = [t for i in range(12) for t in (prose(300 + i, 84), prose(300 + i, 84) + (" " + prose(400 + i, 12)) * 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(24)}


def test_copies_of_odd_rows(spark, odd_docs):
    got = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(got) == 9
    assert {(r.doc_id, r.group_id, r.kept) for r in got if r.doc_id in (2, 3, 5, 6)} == {
        (2, 2, True), (3, 3, True), (5, 5, True), (6, 5, False)}
    kept = near_duplicates.drop_copies(odd_docs.withColumn("component", F.lit(1)).withColumn("label", F.lit(2)))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7]
    assert near_duplicates.near_duplicates(odd_docs.where("false")).count() == 0


def test_sketches_estimate_the_probability_jaccard():
    elements = np.arange(1, 201, dtype=np.uint64)
    text = np.repeat([0, 1], [150, 150])
    which = np.concatenate([elements[:150], elements[50:]])
    sketch = near_duplicates.prob_min_hash(text, which, np.ones(300), 2, 2000)
    assert (sketch[0] == sketch[1]).mean() == pytest.approx(0.5, abs=0.05)


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(30, 31), (31, 30)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 21)}, 30: 30, 31: 30}


def test_secrets_and_checksums(spark):
    # Invented credentials; the last of the tokens has a wrong checksum.
    body = "A" * 30
    good = body + _base62(zlib.crc32(body.encode()))
    text = f"é İ PassWord = \"abcdefgh1\" token:short AKIA{'Z' * 12} ghp_{good} ghp_{body}000000 {'0a' * 16}"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(secrets.secret_spans("text").alias("s"))
    found, *none = [[(s.kind, text[s.start:s.end]) for s in r.s] for r in rows.collect()]
    assert found == [("assign", 'PassWord = "abcdefgh1'), ("access", "AKIA" + "Z" * 12), ("checked_token", "ghp_" + good),
                     ("hex", "0a" * 16)] and none == [[], []]
    hidden = spark.createDataFrame([(text,), (None,)], "text string").select(secrets.redact_secrets("text")).collect()
    assert hidden[0][0].count("<secret>") == 4 and hidden[1][0] is None


def _base62(n):
    digits = ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = secrets.BASE62[d] + digits
    return digits


def test_piece_counts_equal_greedy_splitting():
    rng = random.Random(3)
    vocabulary = {(c,) for c in range(4)} | {(c, WORD_END) for c in range(3)} | {
        tuple(rng.randrange(4) for _ in range(rng.randint(2, 5))) for _ in range(25)}
    counter = PieceCounter(vocabulary)
    for _ in range(3000):
        word, at, n = (*(rng.randrange(5) for _ in range(rng.randint(1, 12))), WORD_END), 0, 0
        while at < len(word):
            size = next((k for k in range(len(word) - at, 0, -1) if word[at:at + k] in vocabulary), 0)
            n, at = n + 1, at + size
            if not size:
                n = 1
                break
        assert counter.count(word) == n, word


def test_edited_test_items_are_found(spark):
    item = prose(50, 40).split()
    edited = list(item)
    for i in (5, 17, 30):
        edited[i] = "changed"
    del edited[22]
    docs = spark.createDataFrame([(1, prose(6, 300) + " " + " ".join(edited) + " " + prose(7, 50)), (2, prose(8, 400)),
                                  (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string")
    got = decontamination.leaked_items(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.last_word) for r in got] == [(1, 9, 300, 338)]
    assert got[0].score == pytest.approx((36 - 4) / 40)
    assert [r.doc_id for r in decontamination.drop_leaking(docs, items).orderBy("doc_id").collect()] == [2, 3, 4]
    assert decontamination.leaked_items(docs, items.where("false")).count() == 0


@pytest.mark.parametrize("copies", [20, 21, 1000])
def test_an_edited_item_is_found_in_any_number_of_copies(spark, copies):
    item = prose(51, 38).split()
    edited = ["changed" if i in (5, 11, 18, 25, 31) else w for i, w in enumerate(item)]
    # One document more holds the item as it is, so its other seeds occur too.
    docs = spark.createDataFrame([(i, f"{prose(i, 20)} {' '.join(edited if i else item)}") for i in range(copies + 1)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontamination.leaked_items(docs, items).count() == copies + 1


def test_short_test_items_are_found_as_they_are(spark):
    docs = spark.createDataFrame([(1, "So: who wrote this play? Who wrote this play!"), (2, "who wrote this long play"),
                                  (3, "and who wrote"), (4, "this play")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who wrote this play?"), (8, "who wrote this play"), (9, "!")], "item_id long, text string")
    got = decontamination.leaked_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.score, r.first_word, r.last_word) for r in got) == [(1, 7, 1, 1, 4), (1, 8, 1, 1, 4)]


def test_best_labels_equal_all_paths():
    rng = np.random.default_rng(2)
    counts = np.array([3, 0, 5, 1])
    scores = rng.normal(size=(9, 2)) * 3
    got = languages.best_labels(scores, counts, penalty=2.0)
    for start, n in ((0, 3), (3, 5), (8, 1)):
        paths = [[(p >> i) & 1 for i in range(n)] for p in range(2**n)]
        value = [sum(scores[start + i, s] for i, s in enumerate(p)) - 2 * sum(a != b for a, b in zip(p, p[1:])) for p in paths]
        assert paths[int(np.argmax(value))] == got[start:start + n].tolist()


def test_rare_languages_are_learned(spark):
    rows = [(i, "the house and the river", "en") for i in range(3000)] + [(i, "talo ja joki", "fi") for i in range(3000, 3003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = sample_of_each_label(docs, "text", F.col("lang"), 100, F.lit(True), F.col("doc_id"))
    labels = [label for _, label in sample]
    assert labels.count("fi") == 3 and 60 < labels.count("en") < 140
    assert languages.fit_languages(docs, F.lit(True), max_documents=100).languages == ["en", "fi"]


def test_language_spans_of_mixed_text(spark):
    model = languages.LanguageModel([("the house and the river with this " * 20, "en"), ("дом и река это всегда " * 20, "ru"),
                                     ("das haus und der fluss ich nicht " * 20, "de")])
    rows = spark.createDataFrame([("the river and the house " * 4 + "дом и река " * 5,), (None,), ("12 !",)], "text string")
    got = [[(s.lang, s.n_words) for s in r[0]] for r in rows.select(languages.language_spans("text", model)).collect()]
    assert got == [[("en", 20), ("ru", 15)], [], []]


def test_pages(spark):
    weights = pages.learn_weights(LABELLED_PAGES)
    page = ("<html><head><title>x</title></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>A&amp;B</h1><p>One  two<br>three <b>four</b></p><div class=ad>Buy</div><p>Five&nbsp;six</article>"
            "<div id=comments><p>Nice text, thank you very much</p></div><footer>End</footer>")
    assert pages.main_text(page, weights) == "A&B\nOne two three four\nFive six"
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string").select(pages.page_text("html"))
    assert [r[0] for r in rows.collect()][1:] == ["", "", ""]


def test_sections_and_numbered_lists_of_an_article_are_kept():
    page = ("<body><nav><ol><li>Home</li></ol></nav><article><h1>Knots</h1><section><h2>Bowline</h2><p>It holds well.</p></section>"
            "<section><ol><li>Make a loop.</li><li>Pull it tight.</li></ol></section></article>"
            "<section id=comments><ol><li>Thank you for this</li></ol></section></body>")
    assert pages.main_text(page, pages.learn_weights(LABELLED_PAGES)) == (
        "Knots\nBowline\nIt holds well.\nMake a loop.\nPull it tight.")


@pytest.mark.parametrize("element", ["article", "div class=post"])
def test_links_of_an_article_are_kept(element):
    page = (f"<body><ul><li><a>Home</a><li><a>Sport</a></ul><{element}><h1>Soup</h1><p><a>Cooks</a> like it hot.</p>"
            f"<p>Read more in our <a>archive</a>.</p><ul><li><a>Bread</a></li><li><a>Salt</a></li></ul></{element.split()[0]}>"
            "<ul><li><a>Imprint</a></li></ul></body>")
    assert pages.main_text(page, pages.learn_weights(LABELLED_PAGES)) == (
        "Soup\nCooks like it hot.\nRead more in our archive.\nBread\nSalt")


def test_trees_learn_a_rule_that_needs_two_features():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.3)).astype(float)
    model = quality.BoostedTrees(x[:2000], y[:2000])
    assert ((model.predict(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.97


def test_quality_of_empty_texts(spark):
    x = quality.text_statistics(["", "a b!! c\nc", "\n"], quality._sign_classes())
    assert x.shape == (3, 14) and np.isfinite(x).all()


def test_misspelled_and_quoted_terms():
    # An invented insult stands for the terms of a lexicon.
    automaton = toxicity.TermAutomaton(["grumbler"])
    assert automaton.match("grumblers") == ("grumbler", 0)
    assert all(automaton.match(w) == ("grumbler", 1) for w in ("grumbla", "grumblr", "grumbber", "grrumbler", "gr*mbler")[1:])
    assert all(automaton.match(w) is None for w in ("grum", "tumbler", "xgrumbler", "great"))
    plain, quoted, wrong = (toxicity.term_evidence(t, automaton, {})[0] for t in (
        "you grumbler go home", 'he said "what a grumbler" to them', "you grumblr go"))
    assert plain == 1 and quoted < 0.3 and 0.3 < wrong < 1


def test_misspelled_terms_may_carry_endings():
    automaton = toxicity.TermAutomaton(["grumbler"])  # an invented insult
    assert automaton.match("gr0mblers") == ("grumbler", 1)
    # Made-up documents; one clean one holds a misspelling that toxic ones often use.
    toxic = [f"{prose(i, 20)} you {'gr0mblers' if i % 2 else 'grumblers'} {prose(900 + i, 20)}" for i in range(60)]
    clean = [prose(2000 + i, 40) for i in range(120)] + ["gr0mblers grumbly " + prose(1, 40)]
    ordinary = toxicity.ToxicityModel(toxic, clean).ordinary
    assert "gr0mblers" not in ordinary


def test_rare_but_clear_terms_are_learned():
    # An invented insult in 24 of 2,500 made-up toxic documents and in no clean one.
    toxic = [f"{prose(i, 3)} {'grumbler' if i < 24 else ''} {prose(5000 + i, 3)}" for i in range(2500)]
    clean = [prose(10_000 + i, 6) for i in range(5000)]
    assert "grumbler" in toxicity.learn_terms(toxic, clean)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:10] + rng.normal(size=(10, 16)) * 0.08, base[:5] * 2])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    bad = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, base[0].tolist(), None), (104, [], 0),
           (105, [None] * 16, 0)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    np.fill_diagonal(linked, False)
    component = np.arange(len(x))
    for _ in x:
        component = np.where(linked, component[None, :], component[:, None]).min(axis=1)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.linked_vectors(table).collect()}
    assert got == {**{i: (int(linked[i].sum()), int(c), i == c) for i, c in enumerate(component)},
                   **{i: (0, i, True) for i in range(100, 106)}}
    assert vectors.linked_vectors(table.where("false")).count() == 0


def test_pipeline_stages_take_odd_rows(spark, odd_docs, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for docs in (odd_docs, odd_docs.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == odd_docs.columns, name
        mixed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        assert not re.search("null", str(mixed.schema["text"].dataType)) and mixed.count() >= 0
