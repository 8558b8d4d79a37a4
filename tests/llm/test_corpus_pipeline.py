import pytest

import corpus_pipeline


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_letters_stay_with_and_without_labels(spark, lang):
    rows = [(1, "some plain words", lang, "web"), (2, "12 !? 3", lang, "web"), (3, None, lang, "web"), (4, "ещё слова", None, "web"), (5, "", lang, None)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]
