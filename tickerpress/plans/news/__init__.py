"""Jobs on scraped articles: corpus profiling, sentiment, embeddings and trigger articles."""
