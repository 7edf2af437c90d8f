"""Every job by name. A job is a function of the session and the folder of tables that returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from gapwright.plans.crops import imputation as crop_imputation
from gapwright.plans.crops import samples as crop_samples
from gapwright.plans.flights import etl as flight_etl
from gapwright.plans.flights import exploration as flight_exploration
from gapwright.plans.flights import imputation as flight_imputation
from gapwright.plans.inventory import cleaning as inventory_cleaning
from gapwright.plans.inventory import features as inventory_features
from gapwright.plans.inventory import ingest as inventory_ingest
from gapwright.plans.inventory import investigation as inventory_investigation
from gapwright.plans.inventory import regression as inventory_regression
from gapwright.plans.inventory import study as inventory_study
from gapwright.plans.passengers import multiple as passenger_multiple
from gapwright.plans.passengers import single as passenger_single
from gapwright.plans.passengers import study as passenger_study
from gapwright.plans.quakes import exploration as quake_exploration
from gapwright.plans.shop import catalogue as shop_catalogue
from gapwright.plans.shop import histories as shop_histories
from gapwright.plans.shop import recommendations as shop_recommendations
from gapwright.plans.taxi import tips as taxi_tips
from gapwright.streaming import flights as flight_streams
from gapwright.streaming import shop as shop_streams

_JOBS = (
    inventory_ingest.inventory_zip_ingest,
    inventory_investigation.inventory_missing_report,
    inventory_investigation.inventory_co_missing,
    inventory_investigation.inventory_missing_by_type,
    inventory_investigation.inventory_type_counts,
    inventory_investigation.inventory_carrier_evidence,
    inventory_investigation.inventory_year_evidence,
    inventory_investigation.inventory_model_medians,
    inventory_investigation.inventory_value_counts,
    inventory_cleaning.inventory_clean,
    inventory_cleaning.inventory_retention_report,
    inventory_cleaning.inventory_cleaning_audit,
    inventory_cleaning.inventory_fill_carrier,
    inventory_cleaning.inventory_fill_year,
    inventory_cleaning.inventory_fill_model_median,
    inventory_cleaning.inventory_fill_model_median_approx,
    inventory_cleaning.inventory_standardize_status,
    inventory_cleaning.inventory_standardize_manufacturer,
    inventory_cleaning.inventory_standardize_model,
    inventory_features.inventory_histograms,
    inventory_features.inventory_boxcox_fit,
    inventory_features.inventory_boxcox_transform,
    inventory_features.inventory_boxcox_histograms,
    inventory_features.inventory_size_classes,
    inventory_features.inventory_status_shares_by_size,
    inventory_regression.inventory_train_test_split,
    inventory_regression.inventory_onehot_features,
    inventory_regression.inventory_linear_regression,
    inventory_regression.inventory_random_forest,
    inventory_study.inventory_study,
    flight_etl.flight_etl,
    flight_etl.flight_features_table,
    flight_exploration.flight_eda_report,
    flight_exploration.flight_profile_approx,
    flight_exploration.flight_missing_report,
    flight_exploration.flight_null_patterns,
    flight_exploration.flight_sample,
    flight_exploration.flight_box_summaries,
    flight_exploration.flight_category_counts,
    flight_exploration.flight_auto_histograms,
    flight_exploration.flight_density_grids,
    flight_exploration.flight_fast_share,
    flight_imputation.flight_holdout_mask,
    flight_imputation.flight_mice_complete,
    flight_imputation.flight_imputed_distributions,
    flight_imputation.flight_knn_fill_approx,
    flight_imputation.flight_knn_complete,
    flight_imputation.flight_regression_noise_fill,
    flight_imputation.flight_imputation_comparison,
    quake_exploration.quake_eda_report,
    quake_exploration.quake_inferred_types,
    quake_exploration.quake_duplicates,
    quake_exploration.quake_normality_test,
    quake_exploration.quake_correlation_matrix,
    quake_exploration.quake_depth_density_by_type,
    quake_exploration.quake_histograms,
    quake_exploration.quake_depth_magnitude_grid,
    passenger_single.passenger_null_patterns,
    passenger_single.passenger_complete_case_correlation,
    passenger_single.passenger_age_simple_fill,
    passenger_single.passenger_category_fill,
    passenger_single.passenger_age_noise_fill,
    passenger_single.passenger_knn_fill,
    passenger_single.passenger_knn_category_fill,
    passenger_single.passenger_age_histograms,
    passenger_multiple.passenger_mice_datasets,
    passenger_multiple.passenger_boosted_datasets,
    passenger_multiple.passenger_pmm_pooled,
    passenger_multiple.passenger_pooled_correlations,
    passenger_multiple.passenger_imputed_distributions,
    passenger_multiple.passenger_pmm_distributions,
    passenger_multiple.passenger_age_box_summaries,
    passenger_multiple.passenger_imputer_tuning,
    passenger_study.passenger_age_imputation_study,
    taxi_tips.taxi_induce_mar,
    taxi_tips.taxi_tip_pmm_fill,
    taxi_tips.taxi_tip_imputation_comparison,
    crop_samples.crop_parse_lines,
    crop_samples.crop_label_codes,
    crop_samples.crop_stratified_split,
    crop_samples.crop_logistic_regression,
    crop_imputation.crop_induce_mcar,
    crop_imputation.crop_impute_by_method,
    crop_imputation.crop_knn_scaled_fill,
    crop_imputation.crop_correlation_error,
    crop_imputation.crop_imputation_comparison,
    shop_catalogue.product_texts,
    shop_catalogue.product_embedding_build,
    shop_catalogue.product_transformer_embeddings,
    shop_catalogue.product_csv_roundtrip,
    shop_histories.shop_event_ingest,
    shop_histories.user_recent_events,
    shop_histories.user_history_texts,
    shop_recommendations.user_recommendations,
    shop_recommendations.user_recommendations_approx,
    shop_recommendations.embedding_top_k,
    flight_streams.stream_flight_etl,
    flight_streams.stream_flight_missing_monitor,
    shop_streams.stream_user_recent_events,
    shop_streams.stream_user_recommendations,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
