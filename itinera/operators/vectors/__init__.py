"""Neighbour search, clustering and cluster evaluation on dense vectors."""
