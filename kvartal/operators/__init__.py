"""DataFrame -> DataFrame operators: cleaning, statistics, profiling, market, warehouse, ingestion, extraction."""
