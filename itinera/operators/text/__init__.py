"""Text processing: tokenisation, word counts, TF-IDF weights and LSA embeddings."""
