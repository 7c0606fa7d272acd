"""Held-out accuracy on made-up languages, qualities and insults."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from changefeed.llm.compression_quality import score_quality, train_quality
from changefeed.llm.language_codes import codewords, identify_languages, keep_identified, train_language_codes
from changefeed.llm.recurrent_network import AttentiveRecurrentNet
from changefeed.llm.toxicity import score_toxicity, train_toxicity
from changefeed.llm.word_vectors import WordVectors, spell

SYLLABLES = {"aa": ("ka", "lo", "mi"), "bb": ("ter", "sun", "gra"), "cc": ("éu", "oi", "que"), "dd": ("шо", "на", "ве")}


def test_codewords_differ():
    for languages in (1, 2, 4, 9):
        code = codewords(languages)
        assert len(np.unique(code, axis=0)) == languages


def test_languages_of_held_out_texts(make_documents, prose, odd_documents):
    rows = [(i, prose(i, 30, SYLLABLES[lang]), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    documents = make_documents(rows)
    model = train_language_codes(documents.where("doc_id % 3 != 1"))
    found = {row["doc_id"]: row for row in identify_languages(documents, model).collect()}
    held_out = [(found[i]["lang_pred"], lang) for i, _, lang in rows if i % 3 == 1]
    assert np.mean([a == b for a, b in held_out]) > 0.98
    mixed = make_documents([(1, f"{prose(1, 40, SYLLABLES['aa'])} {prose(2, 40, SYLLABLES['bb'])}"), (2, "12 !?"), (3, None)])
    odd = {row["doc_id"]: row for row in identify_languages(mixed, model).collect()}
    assert [odd[i]["lang_pred"] for i in (2, 3)] == ["und", "und"] and odd[1]["score"] < 0.95
    assert identify_languages(odd_documents, model).count() == odd_documents.count()
    assert keep_identified(make_documents([])).count() == 0


def test_quality_of_held_out_texts(spark, make_documents, prose, odd_documents):
    rows = [(i, prose(i, 150) if i % 2 else prose(i, 150, ("ka| ", "lo### ", "mi%% "))) for i in range(240)]
    documents = make_documents(rows)
    labels = documents.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = train_quality(documents, labels.where("doc_id % 5 != 0"))
    scores = {row["doc_id"]: row["predicted"] for row in score_quality(documents, model).collect()}
    assert np.mean([scores[i] == i % 2 for i in range(0, 240, 5)]) > 0.95
    assert all(0 <= row["score"] <= 1 for row in score_quality(odd_documents, model).collect())
    assert train_quality(documents, labels.limit(0)) is None and score_quality(odd_documents, None).count() == odd_documents.count()


def test_toxicity_of_held_out_texts(make_documents, prose, odd_documents):
    def text(i):
        words = prose(i, 40 + i).split()
        if i % 4 == 0:
            for at in (3, 17, 30):
                words[at] = "blarghead" + ("", "ka", "mi")[at % 3]  # an insult made up for the test
        return " ".join(words)

    documents = make_documents((i, text(i)) for i in range(400))
    labels = documents.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    model = train_toxicity(documents, labels.where("doc_id % 5 != 0"))
    scores = {row["doc_id"]: row["predicted"] for row in score_toxicity(documents, model).collect()}
    assert np.mean([scores[i] == (i % 4 == 0) for i in range(0, 400, 5)]) > 0.95
    assert all(0 <= row["score"] <= 1 for row in score_toxicity(odd_documents, model).collect())
    assert train_toxicity(documents, labels.limit(0)) is None
    assert score_toxicity(make_documents([]), model).count() == 0
    # Misspelt so that neither the words nor their beginnings occur in any training document.
    unseen = make_documents((i, text(i).replace("blarghead", "zlarghead" if i % 8 else "xxblargheads")) for i in range(400, 480))
    scores = {row["doc_id"]: row["predicted"] for row in score_toxicity(unseen, model).collect()}
    assert np.mean([scores[i] == (i % 4 == 0) for i in scores]) > 0.95


def test_word_vectors_depend_on_the_word_alone():
    data = np.frombuffer("ab abc éab".encode(), dtype=np.uint8)
    hashes = np.array([1, 2, 3], dtype=np.uint64) << np.uint64(50)
    words = spell(data, np.array([0, 3, 7]), np.array([2, 6, 11]), hashes)
    alone = spell(data[3:6], np.array([0]), np.array([3]), hashes[1:2])
    assert words.lengths.tolist() == [2, 3, 4] and words.letters[2:5].tolist() == alone.letters.tolist()
    random, vectors = np.random.default_rng(0), WordVectors(2)
    assert not vectors.read(words).any()
    vectors.weights = {name: random.normal(size=value.shape) for name, value in vectors.weights.items()}
    slopes = random.normal(size=(3, 4))
    found = vectors.gradients(words, slopes)
    for name, at in (("word", (words.word[1], 1)), ("letters", (words.letters[3], 0))):
        before = (vectors.read(words) * slopes).sum()
        vectors.weights[name][at] += 1
        assert abs((vectors.read(words) * slopes).sum() - before - found[name][at]) < 1e-5


def test_network_gradients_match_differences():
    random, net = np.random.default_rng(0), AttentiveRecurrentNet(2, 3)
    net.weights = {name: value.astype(np.float64) for name, value in net.weights.items()}
    inputs, mask, targets = random.normal(size=(4, 5, 2)), np.ones((4, 5)), np.array([0.0, 1, 1, 0])
    mask[1, 3:] = 0
    slopes = net.gradients(inputs, mask, targets, np.ones(4))

    def loss():
        return np.logaddexp(0, -(2 * targets - 1) * net.logits(inputs, mask)).sum()

    for name, value in net.weights.items():
        at = tuple(random.integers(0, size) for size in value.shape)
        value[at] += 0.01
        above = loss()
        value[at] -= 0.02
        below = loss()
        value[at] += 0.01
        assert abs((above - below) / 0.02 - slopes[name][at]) < 1e-3, name
