"""DataFrame-to-DataFrame operators: cleaning, rankings, tone, trends, events,
data quality, serving rules, graphs, models."""
