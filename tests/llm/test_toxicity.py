"""Toxicity: folding, exceptions and accuracy on held-out texts."""

import random

from tarmac.llm.toxicity import Lexicon, compile_lexicon, fold, learn_lexicon, score_toxicity, weigh


def test_disguised_words_and_exceptions():
    automaton = compile_lexicon(Lexicon({" idiot ": 3.0, " idio": 1.0, " trash ": 2.0, " lowei": 4.0}))
    for text, total in {
        "You IDIOT!": 3, "an 1d10t": 3, "іdіоt": 3, "id​iot.": 3, "idiom": 1, "trash": 2, "a trash can": 0, "": 0,
        "trash, trash can": 2, "loweischaft loweient": 8, "slowei": 0, "idiot idiot": 6,
    }.items():
        assert weigh(automaton, fold(text))[0] == total, text


def test_very_many_exceptions_in_one_text():
    automaton = compile_lexicon(Lexicon({" trash ": 2.0}))
    assert weigh(automaton, fold("trash can " * 200_000 + "trash " * 3)) == (6, 400_003)


def test_held_out_accuracy(spark):
    pick = random.Random(2)  # invented words stand for insults
    rows = []
    for i in range(1500):
        words = [f"{a}{b}" for a, b in (pick.sample(["ka", "lo", "mir", "ten", "su", "vop"], 2) for _ in range(pick.choice([5, 80, 400])))]
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(["grubnak", "zzornful", "grubnish", "Vexlump!"]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000, None, ""), (5001, "", "")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 3] + [(5001, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, learn_lexicon(docs, labels)).collect()}
    assert len(got) == 1502 and got[5000].predicted == got[5001].predicted == 0
    assert sum(got[i].predicted == x for i, _, x in rows if i % 3 == 0) >= 495


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, learn_lexicon(docs, labels)).first().predicted == 0
    assert score_toxicity(docs.limit(0), Lexicon({})).collect() == []
