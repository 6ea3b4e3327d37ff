"""Every query whose result SQL can state, against DuckDB: on generated tables, and on a folder of awkward rows."""

import pytest

from itinera.plans import (
    clustering,
    clustering_sql,
    features,
    features_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from itinera.session import run_concurrently
from tests.comparison import assert_matches_sql

QUERIES = [
    (quality.profile_extracts, quality_sql.COLUMN_PROFILES_SQL),
    (quality.audit_agencies, quality_sql.SUSPICIOUS_AGENCIES_SQL),
    (quality.check_domains, quality_sql.INVALID_CELLS_SQL),
    (quality.check_unique_keys, quality_sql.DUPLICATE_KEYS_SQL),
    (quality.check_foreign_keys, quality_sql.ORPHANS_SQL),
    (quality.quarantine_rejected_rows, quality_sql.REJECTED_ROWS_SQL),
    (maintenance.assign_serial_ids, maintenance_sql.SERIAL_IDS_SQL),
    (maintenance.cascade_delete_trips, maintenance_sql.ROWS_AFTER_DELETION_SQL),
    (maintenance.set_service_fees, maintenance_sql.SERVICE_FEES_SQL),
    (maintenance.clamp_negative_amounts, maintenance_sql.CLAMPED_AMOUNTS_SQL),
    (maintenance.nullify_unknown_places, maintenance_sql.NULLIFIED_PLACES_SQL),
    (maintenance.merge_new_places, maintenance_sql.MERGED_PLACES_SQL),
    (reports.publish_travel_reports, reports_sql.PUBLISHED_REPORTS_SQL),
    (reports.load_and_publish_reports, reports_sql.PUBLISHED_REPORTS_SQL),
    (reports.top_agencies_by_spend, reports_sql.SPEND_PER_TICKET_SQL),
    (reports.top_agencies_by_spend_corrected, reports_sql.SPEND_SQL),
    (reports.top_agencies_by_urgency, reports_sql.URGENT_PAYMENT_COUNTS_SQL),
    (reports.top_agencies_by_urgency_corrected, reports_sql.URGENT_TICKET_COUNTS_SQL),
    (reports.top_travellers, reports_sql.TRAVELLERS_BY_TICKETS_SQL),
    (reports.top_travellers_corrected, reports_sql.TRAVELLERS_BY_TRIPS_SQL),
    (reports.top_destinations, reports_sql.TOP_DESTINATIONS_SQL),
    (reports.average_fare_to, reports_sql.AVERAGE_FARES_SQL),
    (reports.fares_by_destination_and_urgency, reports_sql.FARES_BY_DESTINATION_SQL),
    (reports.trip_payments, reports_sql.URGENT_TRIP_PAYMENTS_SQL),
    (reports.trip_details, reports_sql.CLASSIC_TRIP_DETAILS_SQL),
    (reports.trip_details_corrected, reports_sql.TRIP_DETAILS_SQL),
    (reports.trip_cost_summary, reports_sql.TRIP_COSTS_SQL),
    (reports.reconcile_trip_totals, reports_sql.UNRECONCILED_TOTALS_SQL),
    (reports.monthly_spend_rollup, reports_sql.MONTHLY_SPEND_SQL),
    (text.mine_urgent_justifications, text_sql.URGENT_CORPUS_SQL),
    (text.clean_justifications, text_sql.NORMALIZED_JUSTIFICATIONS_SQL),
    (text.clean_justifications_corrected, text_sql.CONTENT_JUSTIFICATIONS_SQL),
    (text.build_stopwords, text_sql.STOPWORDS_SQL),
    (text.tag_and_lemmatize, text_sql.LEMMAS_SQL),
    (text.word_frequencies, text_sql.TOP_WORDS_SQL),
    (text.phrase_frequencies, text_sql.TOP_PHRASES_SQL),
    (text.word_cloud_weights, text_sql.WORD_CLOUD_SQL),
    (text.approx_frequent_phrases, text_sql.DOMINANT_PHRASES_SQL),
    (text.top_words_by_agency, text_sql.AGENCY_WORDS_SQL),
    (text.corpus_file_round_trip, text_sql.DUPLICATE_TEXTS_SQL),
    (features.vocabulary, features_sql.VOCABULARY_SQL),
    (features.estimate_k_range, features_sql.CLUSTER_COUNT_RANGE_SQL),
    (features.tfidf, features_sql.TFIDF_SQL),
    (features.tfidf_new_documents, features_sql.NEW_DOCUMENT_WEIGHTS_SQL),
    (clustering.nearest_neighbours, clustering_sql.NEAREST_NEIGHBOURS_SQL),
    (clustering.k_distance_curve, clustering_sql.DISTANCE_CURVE_SQL),
    (clustering.core_points, clustering_sql.CORE_POINTS_SQL),
    (clustering.dbscan_vectors, clustering_sql.DENSITY_CLUSTERS_SQL),
    (streams.stream_upsert_trips, streams_sql.CURRENT_TRIPS_SQL),
    (streams.stream_load_tickets, streams_sql.DAILY_TICKET_TOTALS_SQL),
    (streams.stream_agency_spend, streams_sql.AGENCY_SPEND_SQL),
    (streams.stream_urgent_payments, streams_sql.URGENT_SPEND_SQL),
    (streams.stream_fee_requests, streams_sql.REQUESTED_FEES_SQL),
    (streams.stream_urgent_word_counts, streams_sql.WORD_COUNTS_SQL),
    (streams.stream_theme_assignment, streams_sql.THEME_TOTALS_SQL),
]


@pytest.mark.parametrize(
    ("query", "statement"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_its_sql(spark, small_folder, odd_folder, query, statement):
    def check(folder: str) -> None:
        assert_matches_sql(query(spark, folder), statement, folder)

    run_concurrently(spark, [lambda: check(small_folder), lambda: check(odd_folder)])
