"""The jobs. Each takes a session and the folder of the input tables, and returns its result as a DataFrame.

A job that delivers tables also takes an ``output_dir``; without one it writes under the shared
checkpoint folder. A ``.sql`` file beside a job states its result in plain SQL, and the tests compare the two.
"""

from tickerpress.plans.companies.baselines import (
    block_sentiment_returns,
    sentiment_confusion,
    sentiment_return_regression,
    sentiment_roc_auc,
    sentiment_roc_curve,
)
from tickerpress.plans.companies.direction import (
    direction_feature_importance,
    direction_mean_importance,
    direction_pooled_confusion,
    direction_predictions_4h,
    direction_roc_curve_4h,
    direction_stopping_curve,
    direction_study_4h,
    direction_study_minute,
)
from tickerpress.plans.companies.follow_up import selected_feature_study
from tickerpress.plans.companies.hourly import hourly_news_panel, raw_news_study
from tickerpress.plans.companies.panels import (
    article_price_asof,
    bar_news_asof,
    news_price_panel_4h,
    news_price_panel_minute,
    panel_block_folds,
    panel_high_returns,
    panel_random_split,
    return_coverage,
)
from tickerpress.plans.companies.regression import (
    regression_predictions,
    return_regression_study,
    row_return_regression,
)
from tickerpress.plans.companies.reports import (
    company_leaderboard,
    company_trigger_report,
)
from tickerpress.plans.companies.selection import (
    lasso_coefficients,
    lasso_cv_curve,
    lasso_study_4h,
    lasso_study_minute,
    lasso_top_feature_votes,
)
from tickerpress.plans.companies.study import company_study_run, run_company_study
from tickerpress.plans.funds.daily import (
    fund_daily_bars,
    fund_daily_features,
    fund_scaled_features,
    fund_sentiment_asof,
    sentiment_classification_report,
)
from tickerpress.plans.funds.direction import (
    fund_direction_predictions,
    fund_direction_study,
    fund_roc_curve,
)
from tickerpress.plans.markets.bars import (
    approx_return_quartiles,
    bar_rolling_features,
    bars_chronological_export,
    bars_resample_4h,
    bars_resample_minute,
)
from tickerpress.plans.markets.downloads import (
    downloads_to_company_bars,
    hourly_bars_ingest,
    hourly_company_table,
    wide_bars_to_blocks,
)
from tickerpress.plans.markets.quotes import (
    quote_daily_returns,
    sector_return_panel,
    sector_sentiment_correlation,
    world_index_table,
)
from tickerpress.plans.news.corpus import (
    approx_source_profile,
    approx_top_terms,
    article_block_grid,
    article_csv_roundtrip,
    article_dedup,
    block_article_counts,
    corpus_profile,
    minute_sentiment_mix,
    word_count_histogram,
)
from tickerpress.plans.news.embeddings import (
    article_feature_vectors,
    embed_all_articles,
    embed_unique_articles,
    encode_articles,
    lagged_embeddings_4h,
    lagged_embeddings_minute,
)
from tickerpress.plans.news.sentiment import (
    article_sentiment_scoring,
    daily_sentiment,
    sentiment_from_logits,
    sentiment_score_agreement,
)
from tickerpress.plans.news.triggers import (
    top_activations,
    trigger_articles,
    trigger_sentiment_histogram,
    trigger_top_terms,
)
from tickerpress.plans.text.headlines import (
    headline_document_frequency,
    headline_ingest,
    headline_search,
    headline_sparse_vectors,
    headline_term_matrix,
    headline_tokens,
)
from tickerpress.plans.text.speeches import (
    speech_clean_text,
    speech_documents,
    speech_term_matrix,
)
from tickerpress.plans.text.vocabulary import term_matrix_wide_export, vocabulary_stems

__all__ = [
    "approx_return_quartiles",
    "approx_source_profile",
    "approx_top_terms",
    "article_block_grid",
    "article_csv_roundtrip",
    "article_dedup",
    "article_feature_vectors",
    "article_price_asof",
    "article_sentiment_scoring",
    "bar_news_asof",
    "bar_rolling_features",
    "bars_chronological_export",
    "bars_resample_4h",
    "bars_resample_minute",
    "block_article_counts",
    "block_sentiment_returns",
    "company_leaderboard",
    "company_study_run",
    "company_trigger_report",
    "corpus_profile",
    "daily_sentiment",
    "direction_feature_importance",
    "direction_mean_importance",
    "direction_pooled_confusion",
    "direction_predictions_4h",
    "direction_roc_curve_4h",
    "direction_stopping_curve",
    "direction_study_4h",
    "direction_study_minute",
    "downloads_to_company_bars",
    "embed_all_articles",
    "embed_unique_articles",
    "encode_articles",
    "fund_daily_bars",
    "fund_daily_features",
    "fund_direction_predictions",
    "fund_direction_study",
    "fund_roc_curve",
    "fund_scaled_features",
    "fund_sentiment_asof",
    "headline_document_frequency",
    "headline_ingest",
    "headline_search",
    "headline_sparse_vectors",
    "headline_term_matrix",
    "headline_tokens",
    "hourly_bars_ingest",
    "hourly_company_table",
    "hourly_news_panel",
    "lagged_embeddings_4h",
    "lagged_embeddings_minute",
    "lasso_coefficients",
    "lasso_cv_curve",
    "lasso_study_4h",
    "lasso_study_minute",
    "lasso_top_feature_votes",
    "minute_sentiment_mix",
    "news_price_panel_4h",
    "news_price_panel_minute",
    "panel_block_folds",
    "panel_high_returns",
    "panel_random_split",
    "quote_daily_returns",
    "raw_news_study",
    "regression_predictions",
    "return_coverage",
    "return_regression_study",
    "row_return_regression",
    "run_company_study",
    "sector_return_panel",
    "sector_sentiment_correlation",
    "selected_feature_study",
    "sentiment_classification_report",
    "sentiment_confusion",
    "sentiment_from_logits",
    "sentiment_return_regression",
    "sentiment_roc_auc",
    "sentiment_roc_curve",
    "sentiment_score_agreement",
    "speech_clean_text",
    "speech_documents",
    "speech_term_matrix",
    "term_matrix_wide_export",
    "top_activations",
    "trigger_articles",
    "trigger_sentiment_histogram",
    "trigger_top_terms",
    "vocabulary_stems",
    "wide_bars_to_blocks",
    "word_count_histogram",
    "world_index_table",
]
