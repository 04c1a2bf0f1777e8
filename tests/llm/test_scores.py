import os

import numpy as np
import pytest

from tests.llm.rows import ODD_ROWS, documents
from workforce.llm import quality, toxicity
from workforce.llm.word_automaton import Term, WordAutomaton


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_agrees_with_edit_distance():
    terms = [Term("nasty"), Term("rotten"), Term("bad"), Term("scound", stem=True)]
    automaton, pick = WordAutomaton(terms), np.random.default_rng(0)
    words = ["nasty", "nsty", "nnasty", "natsy", "bad", "bat", "scoundrel", "scondrel", "rotte", "rottens", "rottenly"]
    words += ["".join(pick.choice(list("nastyroe"), pick.integers(3, 8))) for _ in range(3000)]
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(w) for w in words])
    found = {w: (t, e) for w, t, e in zip(*(x.tolist() for x in automaton.find(points, ends - [len(w) for w in words], ends)))}
    for k, word in enumerate(words):
        edits = {
            t: min(distance(term.text, word[:n]) for n in range(len(word) + 1)) if term.stem else distance(term.text, word)
            for t, term in enumerate(terms)
        }
        near = [(d, t) for t, d in edits.items() if d <= terms[t].edits]
        assert found.get(k) == ((min(near)[1], min(near)[0] == 1) if near else None), word


@pytest.fixture(scope="module")
def small_model():
    # Invented insults among neutral words.
    pick = np.random.default_rng(4)
    plain = lambda: [f"{a}{b}{c}" for a, b, c in pick.choice(["ka", "lo", "mi", "ru", "te"], (30, 3))]
    clean = [" ".join(plain()) for _ in range(200)]
    toxic = [" ".join([*plain(), "vexbrute", *plain()]) for _ in range(40)]
    return toxicity.fit_model(toxic, clean)


def test_rare_insults_of_a_rich_vocabulary_count():
    # Invented insults, of letters from many scripts, among neutral words.
    pick = np.random.default_rng(5)
    plain = lambda: [f"{a}{b}{c}" for a, b, c in pick.choice(["ka", "lo", "mi", "ru", "te"], (10, 3))]
    insults = ["".join(chr(c) for c in pick.integers(0xAC00, 0xAC00 + 400, 6)) for _ in range(150)]
    clean = [" ".join(plain()) for _ in range(4500)]
    toxic = [" ".join([*plain(), insult, *plain()]) for insult in insults for _ in range(10)]
    assert min(toxicity.fit_model(toxic, clean).scores([f"you {insult}" for insult in insults])) > 0.5


def test_misspelled_insults_count_and_quoted_ones_less(small_model):
    scores = small_model.scores(["you vexbrute", "you VEXBRUT kamiru", 'he said "vexbrute" to them', "kalomi rute", ""])
    assert min(scores[:2]) > 0.5 > max(scores[2:]) and scores[0] > scores[2]


def test_toxic_documents_go_and_others_stay_whole(spark, small_model):
    rows = [(1, "a vexbrute"), (2, "nothing here"), *ODD_ROWS]
    docs = documents(spark, rows)
    kept = toxicity.without_toxic(docs, small_model)
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id != 1)
    scored = toxicity.score_toxicity(docs, small_model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)


def test_nothing_to_learn_from(spark):
    docs, none = documents(spark, ODD_ROWS), spark.createDataFrame([], "doc_id long, label int")
    assert toxicity.fit_toxicity(docs, none).scores(["any text"])[0] < 0.5
    weights = quality.fit_quality(docs, none)
    scores = quality.score_quality(docs, weights).collect()
    assert len(scores) == len(ODD_ROWS) and {r.score for r in scores} == {0.5}
    assert quality.score_quality(documents(spark, []), weights).count() == 0


@pytest.mark.parametrize("job, label, limit, least", [(toxicity.toxicity_scores, "toxic", 0.5, 0.95), (quality.quality_scores, "quality", 0.7, 0.97)])
def test_held_out_accuracy(spark, job, label, limit, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores, labels = job(spark, folder).toPandas(), spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    assert (scores["predicted"] == (scores["score"] >= limit)).all()
    both = scores[scores["held_out"]].merge(labels, on="doc_id").dropna(subset=[label])
    assert len(both) > 500 and (both["predicted"] == both[label]).mean() >= least
