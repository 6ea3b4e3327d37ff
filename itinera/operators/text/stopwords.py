"""Stop word lists as (word, list_name) rows. The `dominio` list holds words specific to the travel domain."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.text import fold_case_and_accents
from itinera.operators.ranking import with_sequence_number

DOMAIN_LIST_NAME = "dominio"

# Domain stop words: common in any travel justification and uninformative about why the trip is urgent.
TRAVEL_WORDS = """
    viagem viajar viagens turismo turista destino passeio ferias aventura explorar explorador visitar viajante
    itinerário roteiro hospedagem hotel hostel albergue voo aeroporto aviao bagagem mala mochila passaporte visto
    fronteira imigração embarque desembarque guia mapa atracao monumento cultura experiencia seguro agencia cambio
    moeda transporte carro onibus trem navio cruzeiro praia montanha cidade pais conforme devido devida dia dias
    diaria diarias junto sendo sido
""".split()


def default_stop_lists(spark: SparkSession) -> DataFrame:
    """Return the defaults for users without custom lists: Spark's Portuguese and English lists and `TRAVEL_WORDS`."""
    builtin_lists = {
        language: StopWordsRemover.loadDefaultStopWords(language)
        for language in ("portuguese", "english")
    }
    rows = [
        (word, name)
        for name, words in {**builtin_lists, DOMAIN_LIST_NAME: TRAVEL_WORDS}.items()
        for word in words
    ]
    return spark.createDataFrame(rows, "word string, list_name string")


def merge_stop_lists(stop_lists_df: DataFrame, fold_domain: bool = False) -> DataFrame:
    """Return the distinct `word`s across all lists, case- and accent-folded like cleaned text, with spaces removed.

    Domain entries are normalised only if `fold_domain` is set; otherwise, those with accents or capitals never match.
    """
    normalised = F.replace(fold_case_and_accents(F.col("word")), F.lit(" "))
    word = (
        normalised
        if fold_domain
        else F.when(F.col("list_name") == DOMAIN_LIST_NAME, F.col("word")).otherwise(
            normalised
        )
    )
    return stop_lists_df.select(word.alias("word")).where("word <> ''").distinct()


def listed_stopwords(stopwords_df: DataFrame) -> DataFrame:
    """Return each stop word with its alphabetical `rank` and whether it `can_match` a token in cleaned text."""
    ranked_df = with_sequence_number(stopwords_df, ["word"], "rank")
    return ranked_df.selectExpr(
        "word", "int(rank) AS rank", r"word RLIKE r'^[a-z]+\z' AS can_match"
    )
