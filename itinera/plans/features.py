"""Feature extraction for the corpus: document-term matrix and LSA vectors."""

from pyspark.sql import DataFrame, SparkSession

from itinera.functions.literals import create_single_row_df
from itinera.operators.text import tfidf as weighting
from itinera.operators.text.lsa import fit_embedding
from itinera.operators.text.tfidf import to_documents, fit_tfidf, load_tfidf
from itinera.sources.folder import read_table
from itinera.sources.warehouse import Warehouse


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus as (doc_id, text), dropping rows with missing text."""
    return to_documents(read_table(spark, folder, "phrase_corpus"))


def read_new_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the phrases in `phrase_vectors` as (doc_id, text). They are not part of the corpus."""
    return to_documents(
        read_table(spark, folder, "phrase_vectors").select("doc_id", "phrase"), "phrase"
    )


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index and counts of each term with a document frequency between 1% and 90%."""
    documents = read_documents(spark, folder)
    return weighting.vocabulary(documents, documents.count())


def estimate_k_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape of the document-term matrix and the range of candidate cluster counts."""
    shape = weighting.Shape.of(read_documents(spark, folder))
    schema = ", ".join(
        f"{name} bigint" for name in (*shape._fields, "t", "min_k", "max_k")
    )
    return create_single_row_df(spark, (*shape, *shape.cluster_counts()), schema)


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document-term matrix with term counts and L2-normalised TF-IDF weights."""
    documents = read_documents(spark, folder)
    return fit_tfidf(documents).matrix(documents)


def tfidf_new_documents(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Fit a TF-IDF model on the corpus, save it, and apply the saved model to the phrases in `phrase_vectors`."""
    with Warehouse(spark, target).change() as transaction:
        transaction.replace(
            "tfidf_model", fit_tfidf(read_documents(spark, folder)).to_table(spark)
        )
    return (
        load_tfidf(transaction.read("tfidf_model"))
        .matrix(read_new_phrases(spark, folder))
        .drop("term_count")
    )


def lsa_vectors(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Embed each document as a 50-dimensional LSA unit vector, and save the model's terms and components."""
    embedding = fit_embedding(read_documents(spark, folder))
    with Warehouse(spark, target).change() as transaction:
        transaction.replace("lsa_model", embedding.model.to_table(spark))
    return embedding.documents.select("doc_id", "vector")


def lsa_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the variance explained by each of the 50 LSA components."""
    return fit_embedding(read_documents(spark, folder)).explained_variance
