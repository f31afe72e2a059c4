from cellmeter.llm.language_id import KnownLanguages, in_known_language

ENGLISH = [
    "The river rises in the hills and runs through three villages before it meets the sea.",
    "She opened the window, and the noise of the market filled the room at once.",
    "Nobody had expected the train to arrive on time, so the platform was still empty.",
    "After the rain the children ran out to look for snails in the wet grass.",
    "He wrote the letter twice, because the first one said more than he wanted to say.",
    "The old bridge was closed in the spring, and the shops near it lost their customers.",
]
OTHERS = [
    "東京の朝は早く、駅へ向かう人々の足音が静かな通りに響いていた。",
    "Утром в деревне было тихо, и только старый пёс лаял у ворот.",
]


def kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score")
    found = in_known_language(docs, KnownLanguages.learn(docs))
    assert found.columns == docs.columns
    return sorted(r.doc_id for r in found.collect())


def test_texts_in_other_languages_go(spark):
    for labelled in (1, 6):
        rows = [(i, text, "en" if i < labelled else None) for i, text in enumerate(ENGLISH)]
        rows += [(10 + i, text, None) for i, text in enumerate(OTHERS)]
        rows += [(20, "Hello", None), (21, None, "en"), (22, "", None), (23, "12 + 3", "en"), (24, " ".join(ENGLISH * 200), None)]
        assert kept(spark, rows) == [0, 1, 2, 3, 4, 5, 20, 24]


def test_without_labels_letters_are_enough(spark):
    assert kept(spark, [(0, ENGLISH[0], None), (1, OTHERS[0], None), (2, "123", None)]) == [0, 1]
    assert kept(spark, []) == []
