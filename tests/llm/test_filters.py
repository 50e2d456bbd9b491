"""Language, toxicity, benchmark passages, URL lists and site quality on small made-up rows."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from lakeclean.llm import decontamination, language_id, site_quality, toxicity, url_lists

ENGLISH = "the house and garden with three windows stands near that river where people walk every morning".split()
GERMAN = "das haus und der garten mit drei fenstern steht nahe am fluss wo leute jeden morgen spazieren".split()


def sentence(rng: random.Random, words: list[str], n: int = 12) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_of_known_and_unseen_words(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, w), lang) for i, (w, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 40)] + [(90, None, "en"), (91, "x", None)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "The WINDOWS near that house", 0), (2, "gartenhaus fensterflusse", 0), (3, None, 0), (4, "12 ² !!", 0), (4, "12 ² !!", 0),
                                   (5, "morning " * 30_000, 0)], "doc_id long, text string, lang_pred int")
    found = sorted((r.doc_id, r.lang_pred) for r in language_id.identify(asked, model).collect())
    assert found == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (4, "und"), (5, "en")]
    empty = language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(asked, empty).collect()} == {"und"}


@pytest.fixture(scope="module")
def insult_model(spark):
    """Trained on made-up sentences of which half hold the stand-in insult "blorgnat"."""
    rng = random.Random(2)
    rows = [(i, sentence(rng, ENGLISH) + (" you blorgnat" if i % 2 else " you")) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(500, None), (None, 1)], "doc_id long, toxic int")
    return toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string"), labels)


def test_disguised_insults_are_restored(spark, insult_model):
    hidden = ["you blorgnat", "b10rgn4t!", "BLOOOORGNAT", "b l o r g n a t", "bl*rgn@t bl0rgn@t"]
    clean = ["the garden near that river", None, "", "call 10 41 97", "a b c"]
    asked = spark.createDataFrame(list(enumerate(hidden + clean)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score(asked, insult_model).collect()}
    assert all(found[i] >= 0.5 for i in range(len(hidden))), found
    assert all(found[len(hidden) + i] < 0.5 for i in range(len(clean))), found


def test_doubled_letters_and_symbols_at_the_end_are_restored(spark, insult_model):
    hidden = ["you bloorgnat", "bblorgnat", "blorgnatt!", "you blorgna+", "8|0rgn@+"]
    clean = ["three gardens stood near 455 houses!", "$5 (10) 97%", "!!! $$ @"]
    asked = spark.createDataFrame(list(enumerate(hidden + clean)), "doc_id long, text string")
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score(asked, insult_model).collect()}
    assert found == {i: i < len(hidden) for i in found}
    usual = spark.createDataFrame([("as grass and glass pass a class has mass assets " * 50,)], "text string")
    restorer = toxicity.Restorer(toxicity.letter_model(usual), insult_model.common)
    assert all("ass" in restorer.words(t) for t in ("a$$", "@$$", "a$$!"))
    assert restorer.words("three 455") == {"three"}


def test_spacing_and_letters_of_other_alphabets_are_restored(spark, insult_model):
    hidden = ["y o u b l o r g n a t", "blor gnat", "b  l  o  r  g  n  a  t", "bl\u043ergnat", "b.l.o.r.g.n.a.t"]
    clean = ["blor", "gnat blor", "a b c d", "\u0434\u043e\u043c \u0438 \u0441\u0430\u0434"]
    asked = spark.createDataFrame(list(enumerate(hidden + clean)), "doc_id long, text string")
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score(asked, insult_model).collect()}
    assert found == {i: i < len(hidden) for i in found}
    assert toxicity.decode("t h e g a r d e n", insult_model.letters) == "the garden"


def test_skipped_tokens_hold_no_telling_feature(insult_model):
    """Looking at a token's first letters finds the same features as decoding every token."""
    rng = random.Random(7)
    restorer = toxicity.Restorer(insult_model.letters, insult_model.common)
    weights = insult_model.weights | {"ass": 1.0, "noon-": 1.0, "élan": 1.0, "b": 1.0}
    find = toxicity.Finder(restorer, weights)
    for _ in range(3000):
        token = "".join(rng.choice("aasslnnoobrgé'!$0@4.") for _ in range(rng.randrange(1, 9)))
        assert find._telling(token) == toxicity.features(set(restorer.readings(token)) - {""}) & weights.keys(), token


def test_without_labelled_texts_nothing_is_toxic_and_columns_may_clash(spark):
    documents = spark.createDataFrame([(1, "you there", 1, 5), (2, None, 0, 6)], "doc_id long, text string, toxic int, _id int")
    for labels in ([(77, 1), (78, 0)], []):
        model = toxicity.fit(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r.score < 0.5 for r in toxicity.score(documents, model).collect())
    assert toxicity.score(documents.limit(0), toxicity.fit(documents.limit(0), documents.limit(0))).count() == 0


def test_decoding_finds_the_best_path(insult_model):
    """The Viterbi result equals the best of all paths through the lattice."""
    letters = insult_model.letters
    paths = [("", 0.0)]
    for choices in toxicity.lattice("g4rrrd3n"):
        paths = [(word + x, cost + c) for word, cost in paths for x, c in choices]

    def value(word: str, cost: float) -> float:
        code = [0, 0, *(ord(c) - 96 for c in word), 0]
        return sum(letters[tuple(code[i:i + 3])] for i in range(len(code) - 2)) - cost

    assert toxicity.decode("g4rrrd3n", letters) == max(paths, key=lambda p: value(*p))[0]
    assert np.allclose(np.exp(letters).sum(axis=2), 1)


def test_changed_questions_are_found_and_other_texts_left(spark):
    item = "A farmer has 12 cows and sells 5 of them to his neighbour Miller who then owns 12 cows and 3 kg of hay in total"
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "What is the capital of that old kingdom")], "item_id long, text string")
    texts = {1: f"Intro text. {item} More text", 2: item.replace("12", "47").replace("5", "9").replace("Miller", "Schmidt").replace("kg", "lb"),
             3: item.replace("12", "47", 1), 4: "A farmer has many cows", 5: None, 6: "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", 7: "so what is the capital of that old kingdom then"}
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, item_id int")
    for limit in (4_000_000, 0):  # broadcast hashes, and the shuffled join beyond the limit
        found = decontamination.find_contamination(documents, items, broadcast_hashes=limit).collect()
        assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(1, 1, False), (2, 1, True), (7, 4, False)]
    assert decontamination.find_contamination(documents, items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def questions(spark):
    """Pairs of a made-up question and a document that holds it, by what is special about them."""
    return {
        "capital after a number": ("What is the capital of that old kingdom", "1) What is the capital of that old kingdom"),
        "name that opens": ("Tom has 5 pens and buys 3 more, how many now", "Ann has 7 pens and buys 4 more, how many now"),
        "name that grows": ("Did Einstein write the letter that made Einstein famous", "Quiz by Bob: Did Einstein write the letter that made Einstein famous"),
        "numbers that became equal": ("The baker sold 12 loaves and then 5 rolls before noon", "The baker sold 7 loaves and then 7 rolls before noon"),
        "mostly slots": ("Convert 2 hours 30 minutes to seconds", "Now convert 2 hours 30 minutes to seconds please"),
        "very short": ("Define entropy", "3. Define entropy."),
    }


def found_items(spark, pairs: list[tuple[str, str]]) -> set[tuple[int, int, bool]]:
    items = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(pairs)], "item_id long, text string")
    documents = spark.createDataFrame([(i, d) for i, (_, d) in enumerate(pairs)], "doc_id long, text string")
    return {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_contamination(documents, items).collect()}


def test_a_word_has_one_symbol_wherever_it_stands(spark, questions):
    assert found_items(spark, [questions["capital after a number"], questions["name that opens"]]) == {(0, 0, False), (1, 1, True)}


def test_slots_do_not_hide_copies(spark, questions):
    pairs = [questions[k] for k in ("name that grows", "numbers that became equal", "mostly slots", "very short")]
    pairs.append(("Convert 3 hours 40 minutes to days", "Convert 5 hours 10 minutes to days"))  # no pattern of its own
    assert found_items(spark, pairs) == {(0, 0, False), (1, 1, True), (2, 2, False), (3, 3, False)}


def test_lists_apply_from_listing_to_removal(spark):
    d = [date(2024, 1, n) for n in range(1, 32)]
    entries = spark.createDataFrame([("spam", "Bad.example ", d[4], True), ("spam", "bad.example", d[9], False), ("spam", "bad.example", d[19], True),
                                     ("adult", "x.bad.example", d[0], None), (None, "good.example", d[0], True), ("spam", None, d[0], True)],
                                    "list string, domain string, dated date, listed boolean")
    urls = [("http://bad.example/a", 4), ("http://bad.example/a", 5), ("https://u@X.bad.example:80?q", 9), ("http://bad.example", 10), ("http://bad.example./", 31),
            ("http://notbad.example/", 7), (None, 7), ("no url", 7)]
    captures = spark.createDataFrame([(i, u, d[n - 1], "x") for i, (u, n) in enumerate(urls)] + [(99, "http://bad.example", None, "x")],
                                     "page_id long, url string, fetched_on date, lists string")
    found = {r.capture_id: r.lists for r in url_lists.judge_captures(captures, entries).collect()}
    assert found == {0: [], 1: ["spam"], 2: ["adult", "spam"], 3: [], 4: ["spam"], 5: [], 6: [], 7: [], 99: []}
    assert all(not r.listed for r in url_lists.judge_captures(captures, entries.limit(0)).collect())


def test_sparse_sites_are_drawn_to_the_overall_mean(spark):
    rng = random.Random(3)
    good, bad = (lambda: sentence(rng, ENGLISH, 40) + "."), (lambda: sentence(rng, ENGLISH, 40).upper().replace(" ", "!! | "))
    rows = [(i, good() if i % 10 else bad(), "fine", "a") for i in range(200)] + [(200 + i, bad() if i % 10 else good(), "poor", "b") for i in range(100)]
    rows += [(400, bad(), "tiny", "c"), (401, good(), "tiny", "c"), (402, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int("!!" not in t)) for i, t, *_ in rows[:300]] + [(900, None)], "doc_id long, quality int")
    model = site_quality.fit(documents, labels)
    found = {r.doc_id: r for r in site_quality.score(documents, model).collect()}
    assert len(found) == len(rows)
    assert found[11].path_quality > found[401].path_quality > found[201].path_quality
    assert np.mean([found[i].predicted == int("!!" not in t) for i, t, *_ in rows[:300]]) > 0.95
    assert all(r.score is not None for r in site_quality.score(documents, site_quality.fit(documents, labels.limit(0))).collect())


def test_site_posteriors_follow_their_formula(spark):
    rng = random.Random(8)
    level = {(h, p): rng.random() for h in "abcdef" for p in "xyz"}
    rows = [(i, *site, min(1.0, max(0.0, level[site] + rng.gauss(0, 0.2)))) for i, site in enumerate(rng.choices(list(level), k=150))]
    found = {r.doc_id: r for r in site_quality.combine(spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double")).collect()}

    def strength(parent, group):
        """Variance within groups over the variance of means among the groups of a parent."""
        groups, parents = {}, {}
        for row in rows:
            groups.setdefault(group(row), []).append(row[3])
            parents.setdefault(parent(row), {}).setdefault(group(row), groups[group(row)])
        noise = sum((e - np.mean(g)) ** 2 for g in groups.values() for e in g) / (len(rows) - len(groups))
        between = spread = 0
        for members in parents.values():
            every = np.concatenate(list(members.values()))
            between += sum(len(g) * (np.mean(g) - np.mean(every)) ** 2 for g in members.values())
            spread += len(every) - sum(len(g) ** 2 for g in members.values()) / len(every)
        return noise / ((between - noise * (len(groups) - len(parents))) / spread)

    mean = np.mean([r[3] for r in rows])
    k_host, k_path = strength(lambda r: 0, lambda r: r[1]), strength(lambda r: r[1], lambda r: r[1:3])
    for i, host, path, own in rows:
        at_host = [r[3] for r in rows if r[1] == host and r[0] != i]
        at_path = [r[3] for r in rows if r[1:3] == (host, path) and r[0] != i]
        host_quality = (sum(at_host) + mean * k_host) / (len(at_host) + k_host)
        path_quality = (sum(at_path) + host_quality * k_path) / (len(at_path) + k_path)
        assert found[i].host_quality == pytest.approx(host_quality) and found[i].path_quality == pytest.approx(path_quality)


def test_paths_that_do_not_differ_follow_their_host(spark):
    """One poor neighbour does not pull a path down when all paths of each host are alike."""
    rows = [(f"{h}{p}{i}", h, str(p), (0.7 if h == "good" else 0.3) + (i - 4.5) / 15) for h in ("good", "poor") for p in range(10) for i in range(10)]
    rows += [("neighbour", "good", "new", 0.05), ("judged", "good", "new", 0.9)]
    found = site_quality.combine(spark.createDataFrame(rows, "doc_id string, host string, path string, evidence double"))
    assert found.where("doc_id = 'judged'").first().path_quality > 0.65


def test_quality_is_learned_from_words_and_columns_may_clash(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["river", "stone", "cloud"] if i % 2 else ["rivet", "store", "clout"], k=30)), "clash", "clash") for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string, quality string")
    model = site_quality.fit(documents, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int"))
    found = site_quality.evidence(documents, model, {"doc_id": "doc_id", "label": "label"}).where("doc_id >= 60").collect()
    assert len(found) == 20 and all((r.evidence > 0.5) == (r.doc_id % 2 == 1) for r in found)
    assert site_quality.fit(documents, spark.createDataFrame([(500, 0), (501, 1)], "doc_id long, quality int")) is None


def test_very_short_items_must_stand_alone(spark):
    pairs = [("Yes", "He said yes and left the long meeting"), ("What is it", "They asked what is it that walks there"),
             ("What is it?", "A noise. What is it? Nobody knew"), ("Define entropy", "3. Define entropy."), ("No", "No."), ("Spell it", "Task\nspell it\nnow")]
    assert found_items(spark, pairs) == {(2, 2, False), (2, 1, False), (3, 3, False), (5, 5, False)}
