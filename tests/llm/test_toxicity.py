from itertools import product

import pytest

from tradelens.llm import jobs, toxicity


@pytest.fixture(scope="module")
def letters(spark):
    prose = "you are such a loser and an idiot they said while the stupid rain fell on the hill " * 50
    return toxicity.language_model(toxicity.character_counts(spark.createDataFrame([(prose,), (None,)], "text string")))


# Disguised insults, made up for the test.
@pytest.mark.parametrize(
    "noisy,plain",
    [
        ("what a l0ser", "what a loser"),
        ("1d10t!", "idiot!"),
        ("an I.D.I.O.T here", "an idiot here"),
        ("s t u p i d", "stupid"),
        ("loooooser", "loser"),
        ("$tup1d rain", "stupid rain"),
        ("1d107", "idiot"),
        ("an idio7 here", "an idiot here"),
        ("worthle$$, a$$!", "worthless, ass!"),
        ("they said&&& so###", "they said&&& so###"),
        ("", ""),
    ],
)
def test_disguised_words_are_restored(letters, noisy, plain):
    assert toxicity.restore(noisy, letters) == plain


# Disguised words, made up for the test.
@pytest.mark.parametrize("noisy", ["l0s3r", "1d107", "looo5eer", "st2upid", "6ain", "h*ll", "ssttuuppiidd", "1|1", "w4s", "x"])
def test_the_likeliest_of_all_spellings_is_found(letters, noisy):
    likeliest: dict[str, float] = {}
    for choice in product(*toxicity.lattice(noisy)):
        plain = "".join(spelling for spelling, _ in choice)
        symbols = [0, 0, 0, *(ord(letter) - 96 if letter.isalpha() else 0 for letter in plain), 0]
        score = sum(float(letters[tuple(symbols[i : i + 4])]) for i in range(len(plain) + 1))
        score += sum(written for _, written in choice)
        likeliest[plain] = max(score, likeliest.get(plain, score))
    assert likeliest[toxicity.restore_word(noisy, letters)] == pytest.approx(max(likeliest.values()), abs=1e-6)


# Insults made up for the test.
@pytest.mark.parametrize("text", ["so worthle$$", "an idio7!", "idiot7", "idiot!!1", "i d i o 7", "i d i o t !"])
def test_signs_after_a_word_do_not_hide_it(letters, text):
    model = toxicity.ToxicityModel(letters, {"idiot": 6.0, "worthless": 6.0}, -3.0)
    assert model.score(text) > 0.9 > 0.1 > model.score("fine rain 7 $$ !")


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.score_toxicity(spark, root).join(labels, "doc_id").filter("held_out").collect()
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    flagged = [r.toxic for r in rows if r.predicted]
    assert right > 0.93 and sum(flagged) / len(flagged) > 0.95


def test_odd_rows(spark):
    rows = [(i, "bad word" if i % 2 else "fine text", i % 2, 1.0) for i in range(98)] + [(None, None, 1, 0.0), (99, "", None, 0.0)]
    docs = spark.createDataFrame([(a, f"{b} {a}" if b else b, s) for a, b, _, s in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(a, c) for a, _, c, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert scores[1] > 0.9 > 0.1 > scores[2] and set(scores) == {r[0] for r in rows}
    unlabelled = toxicity.fit(docs, labels.limit(0))
    assert {r.score for r in toxicity.score(docs, unlabelled).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), model).count() == 0
