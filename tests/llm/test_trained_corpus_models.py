"""Held-out accuracy of the trained operators on made-up texts."""

import numpy as np

from newsgrid.llm import language, toxicity

LETTERS = {"en": "etaoinshr", "de": "enisrätuß", "fr": "esaitnéèç"}


def sentence(rng, letters, n=12):
    return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))


def test_language_of_held_out_texts(spark, odd_documents, no_documents):
    rng = np.random.default_rng(5)
    rows = [(i, sentence(rng, LETTERS[k]), k) for i, k in enumerate(np.tile(list(LETTERS), 80).tolist())]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(documents.where("doc_id >= 180"), language.train(documents.where("doc_id < 180"))).collect()
    assert np.mean([r["lang_pred"] == rows[r["doc_id"]][2] for r in found]) > 0.95
    odd = language.identify(odd_documents, language.train(odd_documents))
    assert odd.count() == odd_documents.count()
    assert {r["lang_pred"] for r in odd.where("doc_id in (11, 12, 13)").collect()} == {"und"}
    assert odd.where("score is null or score < 0 or score > 1").count() == 0
    assert [r["lang_pred"] for r in language.identify(odd_documents, language.train(no_documents)).select("lang_pred").distinct().collect()] == ["und"]


def test_toxic_sentences_are_found_from_document_labels(spark, odd_documents, no_documents):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(400):
        parts = [sentence(rng, LETTERS["en"]) for _ in range(4)]
        if i % 4 == 0:
            parts[i // 4 % 4] += " vilé " + str(rng.choice(["slurred", "cursed"]))
        rows.append((i, ". ".join(parts), int(i % 4 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(documents, documents.where("doc_id < 300").select("doc_id", "toxic"))
    for r in toxicity.score(documents.where("doc_id >= 300"), model).collect():
        _, text, toxic = rows[r["doc_id"]]
        assert (r["score"] >= 0.7) == bool(toxic)
        assert len(r["sentences"]) == toxic
        assert all("vilé" in text[s["start"]:s["start"] + s["length"]] for s in r["sentences"])
    odd = toxicity.score(odd_documents, model)
    assert odd.count() == odd_documents.count()
    assert odd.where("score is null or score >= 0.7").count() == 0
    assert toxicity.score(no_documents, toxicity.train(no_documents, documents.select("doc_id", "toxic"))).count() == 0
