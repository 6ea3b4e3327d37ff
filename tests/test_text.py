import unicodedata

import pytest
from pyspark.sql import functions as F

from itinera.functions.text import drop_accents, plain_words
from itinera.jobs.mining import CORPUS_FILE, publish_corpus, urgent_corpus
from itinera.layouts import TRIP
from itinera.operators.text import cleaning
from itinera.operators.text.frequencies import dominant_phrases
from itinera.operators.text.stopwords import default_stop_lists
from itinera.sources.csv_files import read_corpus_texts
from tests.rows import make_extract_df, make_df, make_trip, tuples

# Synthetic cases: (input text, expected words, expected words with links dropped or None if unchanged).
CLEANING_CASES = [
    ("Reunião URGENTE, às 14h30!", "reuniao urgente as h", None),
    ("a<b>c</b> d", "ac d", None),
    ("a<b\n<i>c> d<e\rf>g <h", "a b c dg h", None),
    ("Ofício nº 12 prazo_curto", "oficio no prazo curto", None),
    ("STRAẞE Maß ﬁm ½x™ ação ＜ｂ＞ Æon", "strasse mass fim xtm acao on", None),
    ("2022", "", None),
    (
        "ver HTTPS://x.example/a\xa0já @joao\t&amp;e #tag",
        "ver https x example a ja joao amp e tag",
        "ver ja e tag",
    ),
]


@pytest.mark.parametrize("drop_links", [False, True])
def test_extract_normalised_words(spark, drop_links):
    texts = make_df(spark, text=[text for text, _, _ in CLEANING_CASES])
    cleaned = texts.select(
        F.array_join(plain_words(F.col("text"), drop_links), " ")
    ).collect()
    assert [row[0] for row in cleaned] == [
        drop_links and without_links or words
        for _, words, without_links in CLEANING_CASES
    ]


def test_strip_accents_matches_unicode_normalisation(spark):
    blocks = (
        range(1, 0x530),
        range(0x1E00, 0x2190),
        range(0xFB00, 0xFB07),
        range(0x1D400, 0x1D434),
        [0x1F600],
    )
    texts = [f"a{chr(code)}b" for block in blocks for code in block]
    decomposed = (unicodedata.normalize("NFKD", text) for text in texts)
    expected = [
        "".join(c for c in text if unicodedata.category(c)[0] != "M")
        for text in decomposed
    ]
    assert [
        row[0]
        for row in make_df(spark, text=texts)
        .select(drop_accents(F.col("text")))
        .collect()
    ] == expected


@pytest.mark.parametrize("max_inline", [1, 100])
def test_removes_stopwords_with_inlined_or_joined_list(spark, monkeypatch, max_inline):
    monkeypatch.setattr(cleaning, "MAX_INLINE_STOPWORDS", max_inline)
    documents = make_df(
        spark, key=[1, 2, 3, 4], words=[["z", "de", "a", "z"], ["de", "d'o"], [], None]
    )
    filtered_df = cleaning.without_stopwords(
        documents, "key", make_df(spark, word=["de", "d'o", "${x}"])
    )
    assert tuples(filtered_df) == [(1, ["z", "a", "z"]), (2, []), (3, []), (4, None)]


def test_finds_frequent_phrase_among_many_rare_phrases(spark):
    text_expr = "IF(id % 200 = 0, 'just', IF(id < 99, 'nearly', string(id))) AS text"
    documents = spark.range(0, 20_000, 1, 5).selectExpr(text_expr)
    assert tuples(dominant_phrases(documents)) == [("just", 100, 20_000)]


def test_republishing_overwrites_corpus_file_and_counts(spark, warehouse):
    for justification in ("Primeira versão", "O itinerário da viagem mudou"):
        trips = make_extract_df(
            spark,
            TRIP,
            [make_trip("1", urgente="SIM", justificativa_urgencia=justification)] * 2,
        )
        publish_corpus(urgent_corpus(trips, default_stop_lists(spark)), warehouse)
    assert (
        tuples(read_corpus_texts(spark, *warehouse.snapshot().paths(CORPUS_FILE)))
        == [("itinerario mudou",)] * 2
    )
    assert tuples(warehouse.read("top_phrases")) == [(1, "itinerario mudou", 2)]
    assert tuples(warehouse.read("word_cloud")) == [
        ("itinerario", 2, 1),
        ("mudou", 2, 1),
    ]
    assert tuples(urgent_corpus(trips, default_stop_lists(spark), thorough=True)) == [
        (1, "mudou"),
        (3, "mudou"),
    ]
