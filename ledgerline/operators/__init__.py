"""DataFrame-to-DataFrame operators: staging, summaries, enrichment, marts,
data checks, business rules and loan arithmetic."""
