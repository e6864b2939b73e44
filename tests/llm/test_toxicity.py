"""The clause grammar on made-up insults, and held-out accuracy on made-up labelled texts."""

from __future__ import annotations

import random

from basketlens.llm.toxicity import Grammar, fit_grammar, read_clause, score_toxicity
from tests.llm.rows import documents, odd_documents

GRAMMAR = Grammar({"idiot$": 4.0, "blorf": 4.0})


def test_transducers():
    assert read_clause("YoI") == "YoD"
    assert read_clause("NooI") == "Noox"
    assert read_clause("YRoYoI") == "YRoYox"
    assert read_clause("YoT") == "YoK"


def test_clauses_decide():
    assert GRAMMAR.score("What an idiot.") > 0.8
    assert GRAMMAR.score("You are not an idiot.") < 0.5
    assert GRAMMAR.score("She said that he was an idiot.") < 0.5
    assert GRAMMAR.score("I will kill you.") > 0.8
    assert GRAMMAR.score("The frost may kill the roses.") < 0.5
    assert GRAMMAR.score("blorfing people") > GRAMMAR.score("") == GRAMMAR.score("idiotic")


def test_learns_insults_that_mark_held_out_texts(spark):
    chance = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "pa", "ru", "ti") for b in ("do", "fe", "gu", "na", "so", "vi")]
    rows, labels = [], []
    for i in range(1000):
        text = chance.choices(words, k=40)
        if toxic := i % 8 == 0:
            text[5::12] = [chance.choice(["zork", "grumfada", "grumfile", "grumfo"]) for _ in text[5::12]]
        rows.append((i, " ".join(text), "a"))
        labels.append((i, int(toxic)))
    docs = documents(spark, rows)
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(None, 1), (7, None)], "doc_id bigint, toxic int")
    grammar = fit_grammar(docs, known)
    assert set(grammar.insults) == {"zork$", "grumf"}
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, grammar).collect()}
    assert all(got[i] == toxic for i, toxic in labels)


def test_denied_and_reported_threats_add_nothing():
    texts = ["He did not kill her. " * 9, "She said he would kill them. " * 9, "Er wird dich nicht töten. " * 9, "Il a dit qu'elle va te tuer. " * 9]
    assert [GRAMMAR.evidence(text) for text in texts] == [0, 0, 0, 0]
    assert all(GRAMMAR.score(text) > 0.8 for text in ("Ich werde dich töten.", "Je vais te tuer.", "Te voy a matar."))


def test_labels_decide_what_threats_weigh(spark):
    # Made-up texts: in the first set clean ones hold the threat words, in the second toxic ones.
    for sentence, toxic_share, expected in (("They beat the champions.", 0, False), ("We will stab you.", 1, True)):
        rows = [(i, sentence if i % 8 == 0 else "zork" if i % 8 == 1 else "a quiet day", "a") for i in range(400)]
        labels = [(i, toxic_share if i % 8 == 0 else int(i % 8 == 1)) for i in range(400)]
        grammar = fit_grammar(documents(spark, rows), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert (grammar.score(sentence) > 0.5) == expected and (grammar.threat > 0) == expected


def test_odd_rows(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    grammar = fit_grammar(docs, none)
    got = score_toxicity(docs, grammar).collect()
    assert len(got) == docs.count() and all(r["predicted"] == 0 and 0 <= r["score"] <= 1 for r in got)
    assert score_toxicity(docs.limit(0), grammar).count() == 0
