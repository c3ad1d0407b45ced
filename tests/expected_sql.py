"""Maps each query to the reference SQL that produces its expected result."""

from batchmine.queries import (
    catalog,
    catalog_sql,
    classifier,
    classifier_sql,
    network,
    network_sql,
    propagation,
    propagation_sql,
    temperatures,
    temperatures_sql,
    words,
    words_sql,
)

EXPECTED_SQL = {
    words.word_count_job: words_sql.WORD_COUNTS,
    words.collocation_job: words_sql.COLLOCATIONS,
    words.read_lines: words_sql.TEXT_FILE_LINES,
    words.tokenize: words_sql.WORD_POSITIONS,
    words.remove_stop_words: words_sql.FILTERED_WORD_POSITIONS,
    words.word_count: words_sql.WORD_COUNTS,
    words.word_count_by_stop_list: words_sql.WORD_COUNTS_BY_STOP_LIST,
    words.top_words_per_file: words_sql.TOP_WORDS_PER_FILE,
    words.word_frequency_distribution: words_sql.WORD_FREQUENCY_DISTRIBUTION,
    words.word_rank_coverage: words_sql.WORD_RANK_COVERAGE,
    words.stop_word_candidates: words_sql.STOP_WORD_CANDIDATES,
    words.stream_word_count: words_sql.WORD_COUNTS_WITH_FIRST_BATCH,
    temperatures.monthly_average_job: temperatures_sql.ARCHIVE_MONTHLY_AVERAGES,
    temperatures.filter_min_quality: temperatures_sql.READINGS_MEETING_MIN_QUALITY,
    temperatures.monthly_average: temperatures_sql.MONTHLY_AVERAGES,
    temperatures.station_quality_report: temperatures_sql.STATION_QUALITY,
    temperatures.quality_floor_sweep: temperatures_sql.AVERAGES_BY_QUALITY_THRESHOLD,
    temperatures.station_temperature_rollup: temperatures_sql.STATION_ROLLUP,
    temperatures.monthly_anomalies: temperatures_sql.MONTHLY_ANOMALIES,
    temperatures.station_gap_filling_job: temperatures_sql.GAP_FILLED_STATION_SERIES,
    temperatures.rolling_annual_average: temperatures_sql.ROLLING_ANNUAL_AVERAGES,
    temperatures.station_temperature_trend: temperatures_sql.STATION_TRENDS,
    temperatures.monthly_average_upsert: temperatures_sql.AVERAGES_OF_LATEST_VERSIONS,
    temperatures.stream_monthly_average: temperatures_sql.AVERAGES_WITH_LATE_READINGS,
    catalog.book_author_lookup_job: catalog_sql.EXPORTABLE_BOOKS_WITH_AUTHORS,
    catalog.book_author_large_join_job: catalog_sql.EXPORTABLE_BOOKS_WITH_AUTHORS,
    catalog.broadcast_join: catalog_sql.BOOKS_WITH_AUTHORS,
    catalog.repartition_join: catalog_sql.BOOKS_WITH_AUTHORS,
    catalog.write_tsv: catalog_sql.EXPORTED_BOOK_LINES,
    catalog.read_tsv: catalog_sql.EXPORTABLE_AUTHORS,
    catalog.tsv_round_trip: catalog_sql.EXPORTABLE_BOOKS,
    catalog.author_bibliography: catalog_sql.BIBLIOGRAPHIES,
    catalog.catalog_join_audit: catalog_sql.JOIN_PROBLEMS,
    catalog.top_authors_per_decade: catalog_sql.TOP_AUTHORS_PER_DECADE,
    catalog.author_title_words: catalog_sql.TOP_TITLE_WORDS,
    catalog.stream_book_author_join: catalog_sql.BOOKS_WITH_AUTHORS_AND_BATCH,
    network.out_degree_distribution_job: network_sql.OUT_DEGREE_DISTRIBUTION_FROM_LINES,
    network.read_edges: network_sql.EDGES_FROM_LINES,
    network.read_signed_edges: network_sql.SIGNED_EDGES_FROM_LINES,
    network.edge_file_audit: network_sql.EDGE_LINE_KINDS_PER_FILE,
    network.write_tuples: network_sql.OUT_DEGREES,
    network.vertex_ids: network_sql.VERTICES,
    network.source_vertices: network_sql.SOURCES,
    network.vertex_count: network_sql.VERTEX_COUNT,
    network.out_degrees: network_sql.OUT_DEGREES,
    network.out_degree_distribution: network_sql.OUT_DEGREE_DISTRIBUTION,
    network.vertex_degrees: network_sql.VERTEX_DEGREES,
    network.graph_summary: network_sql.GRAPH_SUMMARY,
    network.signed_degree_distributions: network_sql.SIGNED_DEGREE_DISTRIBUTIONS,
    network.degree_tail_fit: network_sql.DEGREE_TAIL_EXPONENTS,
    network.friend_foe_ranking: network_sql.MOST_LIKED_AND_DISLIKED,
    network.edge_reciprocity: network_sql.RECIPROCITY,
    network.signed_triangle_census: network_sql.TRIANGLES_BY_FOE_LINKS,
    network.clustering_coefficients: network_sql.CLUSTERING_COEFFICIENTS,
    network.connected_components: network_sql.CONNECTED_COMPONENTS,
    network.friend_pagerank: network_sql.FRIEND_PAGERANK,
    network.friend_suggestion_job: network_sql.FRIEND_SUGGESTIONS,
    network.current_edge_upsert: network_sql.LATEST_EDGE_SIGNS,
    network.stream_out_degree_distribution: network_sql.OUT_DEGREE_HISTOGRAM,
    network.stream_daily_edge_activity: network_sql.DAILY_ACTIVITY,
    propagation.message_propagation_job: propagation_sql.RECEIVERS_IN_EDGE_FILES,
    propagation.propagate: propagation_sql.RECEIVERS,
    propagation.select_initiators: propagation_sql.SAMPLED_INITIATORS,
    propagation.sample_edges: propagation_sql.LIVE_EDGES,
    propagation.forward_messages: propagation_sql.INITIATOR_MESSAGES,
    propagation.receive_messages: propagation_sql.STATE_AFTER_ONE_DELIVERY,
    propagation.campaign_propagation: propagation_sql.CAMPAIGN_HOPS,
    propagation.propagation_round_report: propagation_sql.MESSAGES_PER_HOP,
    propagation.propagation_until_quiet: propagation_sql.HOPS_WITHOUT_LIMIT,
    propagation.propagation_sweep: propagation_sql.REACH_BY_SCOPE_AND_PROBABILITY,
    propagation.initiator_attribution: propagation_sql.CREDITS_PER_INITIATOR,
    propagation.hop_distances: propagation_sql.FRIEND_HOP_DISTANCES,
    classifier.classifier_training_job: classifier_sql.MODEL_FROM_LINES,
    classifier.classification_job: classifier_sql.PREDICTIONS_FROM_LINES,
    classifier.classifier_evaluation_job: classifier_sql.ACCURACY_FROM_LINES,
    classifier.read_labeled_documents: classifier_sql.DOCUMENTS_FROM_LINES,
    classifier.save_model: classifier_sql.MODEL_FILE_LINES,
    classifier.load_model: classifier_sql.MODEL_FROM_LINES,
    classifier.read_predictions: classifier_sql.PREDICTIONS_FROM_LINES,
    classifier.labeled_terms: classifier_sql.TERM_OCCURRENCES,
    classifier.term_counts: classifier_sql.TERM_COUNTS,
    classifier.label_totals: classifier_sql.LABEL_SUMMARY,
    classifier.train_naive_bayes: classifier_sql.MODEL,
    classifier.score_documents: classifier_sql.TEST_SCORES,
    classifier.best_label: classifier_sql.BEST_TEST_SCORES,
    classifier.classify: classifier_sql.TEST_PREDICTIONS,
    classifier.classify_new_documents: classifier_sql.PREDICTIONS_WITH_CONFIDENCE,
    classifier.classify_with_priors: classifier_sql.PREDICTIONS_WITH_PRIORS,
    classifier.classify_plain_text: classifier_sql.LANGUAGE_PREDICTIONS,
    classifier.indicative_terms: classifier_sql.INDICATIVE_TERMS,
    classifier.accuracy: classifier_sql.TEST_ACCURACY,
    classifier.confusion_matrix: classifier_sql.CONFUSION_MATRIX,
    classifier.label_precision_recall: classifier_sql.PRECISION_AND_RECALL,
    classifier.smoothing_sweep: classifier_sql.ACCURACY_BY_SMOOTHING,
    classifier.cross_validation: classifier_sql.ACCURACY_BY_FOLD,
    classifier.document_frequency_cut: classifier_sql.ACCURACY_BY_DOCUMENT_FREQUENCY,
    classifier.learning_curve: classifier_sql.ACCURACY_BY_BATCH,
    classifier.model_merge: classifier_sql.MODEL,
    classifier.stream_classification: classifier_sql.NON_TRAINING_PREDICTIONS,
}
