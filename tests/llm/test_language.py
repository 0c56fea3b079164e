import pytest

from quayside.llm.language import (
    fit_dictionaries,
    identify_languages,
    filter_identified,
)
from quayside.llm.queries import document_languages
from tests.llm.corpus import SYLLABLES, documents, prose
from tests.support import collect_sorted_rows, get_sample_dir


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    rows = [(n, prose(n, 150, lang), lang) for lang in SYLLABLES for n in range(20)]
    rows += [
        (90, None, "north"),
        (91, "123", "digits"),
        (92, "unlabelled", None),
        *[rows[0]] * 50,
    ]
    return fit_dictionaries(documents(spark, rows))


def test_identifies_unseen_texts_regardless_of_case_length_or_punctuation(
    spark, dictionaries
):
    texts = [
        (lang, prose("new", size, lang))
        for lang in SYLLABLES
        for size in (12, 300, 30_000)
    ]
    texts += [(lang, text.upper().replace(" ", "!! ")) for lang, text in texts[:2]]
    predictions_df = identify_languages(
        documents(spark, enumerate(text for _, text in texts)), dictionaries
    )
    assert dictionaries.keys() == SYLLABLES.keys()
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (n, lang, False) for n, (lang, _) in enumerate(texts)
    ]


def test_rejects_texts_without_letters_or_in_unknown_language(spark, dictionaries):
    clean_text = prose("clean", 80)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 !? 🚢"),
            (4, "αβγ δεζ ηθικ λμν ξοπρ"),
            (5, clean_text),
            (5, clean_text),
        ],
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, dictionaries).filter("doc_id < 5"),
        "lang_pred",
        "score",
        "rejected",
    ) == [
        ("east", 0.0, True),
        *[("und", 0.0, True)] * 3,
    ]
    assert collect_sorted_rows(
        filter_identified(docs_df, dictionaries)
    ) == collect_sorted_rows(docs_df.filter("doc_id = 5"))


def test_handles_zero_or_one_language_and_empty_corpus(spark, dictionaries):
    docs_df = documents(spark, [(None, prose(1, 40))])
    assert fit_dictionaries(documents(spark, [])) == {}
    assert collect_sorted_rows(identify_languages(docs_df, {})) == [
        (None, "und", 0.0, True)
    ]
    assert collect_sorted_rows(
        identify_languages(docs_df, {"north": dictionaries["north"]}),
        "lang_pred",
        "rejected",
    ) == [("north", False)]
    assert identify_languages(documents(spark, []), dictionaries).isEmpty()


def test_identifies_held_out_sample_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    metric_exprs = (
        "avg(int(lang = lang_pred))",
        "avg(int(rejected))",
        "every(score BETWEEN 0 AND 1)",
    )
    accuracy, rejection_rate, scores_in_range = (
        predictions_df.filter("held_out").selectExpr(*metric_exprs).first()
    )
    assert accuracy > 0.97 and rejection_rate < 0.02 and scores_in_range
