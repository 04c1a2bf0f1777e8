import os

import numpy as np
import pytest

from tests.llm.rows import ODD_ROWS
from workforce.llm.languages import LanguageModel, document_languages, fit_languages, identify_languages

# Two invented languages, each with syllables of its own.
SYLLABLES = {"aa": ["ka", "lomi", "rute", "sova"], "bb": ["shen", "grolt", "pfi", "zwer"]}


def words(lang, n, seed):
    pick = np.random.default_rng(seed)
    return " ".join("".join(pick.choice(SYLLABLES[lang], 3)) for _ in range(n))


@pytest.fixture(scope="module")
def learned(spark):
    rows = [(k, words(lang, 60, k), lang) for k, lang in enumerate(["aa"] * 30 + ["bb"] * 20)] + [(99, None, "cc"), (None, "kalomi", None)]
    return fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), passages=15, length=100)


def test_texts_go_to_the_language_that_compresses_them_best(learned):
    assert list(learned.passages) == ["aa", "bb"]
    assert all(len(p) <= 15 * 101 for p in learned.passages.values())
    for lang in SYLLABLES:
        for text in (words(lang, 20, 7), words(lang, 20, 8).upper(), words(lang, 30_000, 9)):
            told, score = learned.tell(text)
            assert told == lang and 0.5 <= score <= 1
    mixed = learned.tell(words("aa", 200, 1) + " " + words("bb", 200, 2))
    assert mixed[1] < learned.tell(words("aa", 400, 1))[1]


def test_sizes_are_those_of_single_compressions(learned):
    import zstandard

    text = words("bb", 50, 3)
    plain = []
    for passages in learned.passages.values():
        words_ = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        plain.append(len(zstandard.ZstdCompressor(level=learned.level, dict_data=words_, write_content_size=False).compress(text.encode())))
    assert np.allclose(learned.sizes(text), plain, atol=3)


def test_every_row_gets_an_answer(spark, learned):
    rows = [*ODD_ROWS, (12, "123 !? 456")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, score string, _text int")
    told = identify_languages(docs, learned).collect()
    assert sorted(str(r.doc_id) for r in told) == sorted(str(i) for i, _ in rows)
    unknown = {r.doc_id for r in told if r.lang_pred == "und"}
    assert unknown == {7, 8, 9, 12} and all(r.score == 0 and not r.accepted for r in told if r.doc_id in unknown)
    assert {r.lang_pred for r in told} <= {"aa", "bb", "und"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fit_languages(docs).passages == {} and LanguageModel({}).tell("any text") == ("und", 0.0)
    assert identify_languages(docs, LanguageModel({})).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    told = document_languages(spark, folder).toPandas().merge(spark.read.parquet(f"{folder}/documents.parquet").toPandas(), on="doc_id")
    held_out = told[told["held_out"]]
    assert len(held_out) > 1500 and (held_out["lang"] == held_out["lang_pred"]).mean() > 0.99
