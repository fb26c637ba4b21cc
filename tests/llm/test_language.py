from farebox.llm.language import LanguageModel


def test_texts_without_a_letter_have_no_language():
    texts = ["", "½ ² ①", "12 + 3\n", "—", "٣"]
    assert LanguageModel(["north"], None).predict(texts) == (["und"] * 5, [0.0] * 5)
