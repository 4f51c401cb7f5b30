"""Registry of the jobs and reports available to the CLI, keyed by name."""

from hoistway.plans import (
    alterations,
    devices,
    embeddings,
    evaluation,
    exported,
    features,
    incidents,
    ingest,
    inspections,
    keys,
    licence_updates,
    licences,
    model_inputs,
    new_inspections,
    order_deliveries,
    orders,
    prediction,
    rebuild,
    register,
    risk,
)
from hoistway.streaming.deliveries import start_ingest, stream_ingest_files
from hoistway.streaming.inspections import (
    start_current_inspections,
    stream_current_inspections,
)
from hoistway.streaming.orders import (
    start_clean_orders,
    start_order_coverage,
    stream_clean_orders,
    stream_order_coverage,
)

JOBS = {
    "ingest": ingest.run_ingest,
    "load": ingest.run_load,
    "merge-licences": licence_updates.run_merge_licences,
    "expiry-calendar": licences.run_expiry_calendar,
    "register": register.run_register,
    "register-inspections": devices.run_register_inspections,
    "frequent-alterations": alterations.run_frequent_alterations,
    "clean-inspections": inspections.run_clean_inspections,
    "indicators": inspections.run_indicators,
    "clean-orders": orders.run_clean_orders,
    "process-orders": order_deliveries.run_process_orders,
    "export-orders": orders.run_export_orders,
    "impute-risk": risk.run_impute_risk,
    "features": features.run_features,
    "history-features": features.run_history_features,
    "encode-inspections": new_inspections.run_encode_inspections,
    "embeddings": embeddings.run_embeddings,
    "finetune": embeddings.run_finetune,
    "rebuild": rebuild.run_rebuild,
    "train": evaluation.run_train,
    "score-export": exported.run_score_export,
    "fit": prediction.run_fit,
    "predict": prediction.run_predict,
    "stream-ingest": start_ingest,
    "stream-clean-orders": start_clean_orders,
    "stream-current-inspections": start_current_inspections,
    "stream-order-coverage": start_order_coverage,
}

_REPORTS = (
    ingest.ingest_files,
    ingest.load_order_files,
    ingest.load_installed_files,
    ingest.load_inspection_files,
    ingest.load_alteration_files,
    ingest.load_incident_files,
    ingest.infer_file_schemas,
    ingest.header_spellings,
    licence_updates.merge_licence_deliveries,
    keys.shared_key_profile,
    keys.approx_key_profile,
    keys.unmatched_references,
    licences.active_licences,
    licences.licence_province_profile,
    licences.licence_status_profile,
    licences.licence_expiry_dates,
    licences.licence_expiry_by_month,
    licences.licence_expiry_report,
    register.device_register,
    register.licence_installation_match_counts,
    register.address_mismatches,
    register.address_mismatch_rate,
    register.street_number_conflicts,
    register.installation_status_type_profile,
    devices.register_inspections,
    devices.register_outcome_counts,
    devices.register_inspections_outer,
    devices.inspection_device_details,
    devices.mean_inspections_per_device,
    devices.device_overview,
    alterations.register_alterations,
    alterations.frequently_altered_devices,
    alterations.frequently_altered_rows,
    alterations.alteration_combinations,
    inspections.clean_inspections,
    inspections.inspection_indicators,
    inspections.inspection_level_counts,
    inspections.inspections_in_time_order,
    inspections.first_inspection_values,
    inspections.current_history_split,
    inspections.device_category_counts,
    inspections.repeated_inspections,
    orders.clean_orders,
    order_deliveries.process_order_deliveries,
    orders.orders_csv_round_trip,
    orders.readable_order_texts,
    orders.earliest_orders,
    orders.inspections_without_orders,
    orders.inspections_with_orders,
    orders.inspection_order_flags,
    orders.order_coverage_by_outcome,
    risk.impute_risk_scores,
    risk.unscored_orders,
    risk.device_risk_scores,
    risk.risk_score_coverage,
    risk.risk_by_inspection_type,
    incidents.cleaned_narratives,
    incidents.device_narratives,
    incidents.device_narrative_parts,
    incidents.incident_terms,
    incidents.incident_lemma_terms,
    incidents.incident_collocations,
    incidents.incident_cloud_weights,
    incidents.approx_incident_terms,
    features.device_features,
    features.device_history_features,
    new_inspections.encode_new_inspections,
    embeddings.device_embeddings,
    embeddings.embed_with_saved_encoder,
    embeddings.outcome_text_centroids,
    embeddings.training_batches,
    embeddings.batch_triplet_loss,
    embeddings.finetune_text_encoder,
    rebuild.rebuild_training_table,
    model_inputs.ordered_device_split,
    model_inputs.random_device_split,
    model_inputs.stratified_device_folds,
    model_inputs.standard_scaled_features,
    model_inputs.minmax_scaled_features,
    model_inputs.robust_scaled_features,
    model_inputs.principal_component_scores,
    model_inputs.feature_union_vectors,
    model_inputs.approx_feature_quartiles,
    evaluation.train_outcome_model,
    evaluation.compare_outcome_models,
    evaluation.forest_outcome_model,
    evaluation.union_model_cross_validation,
    evaluation.baseline_prediction_scores,
    exported.exported_table_scores,
    prediction.outcome_model_weights,
    prediction.predict_next_outcome,
    prediction.one_vs_rest_outcome_probabilities,
    stream_ingest_files,
    stream_current_inspections,
    stream_clean_orders,
    stream_order_coverage,
)

REPORTS = {report.__name__: report for report in _REPORTS}
