"""Table maintenance: repairs, monthly publishing, compaction and incremental summaries."""
