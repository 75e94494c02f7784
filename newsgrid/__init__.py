"""newsgrid: news-tone analytics on Spark.

Cleans raw mention, document and event feeds into typed tables, ranks the
leading themes, sources and events, and computes mention counts and average
tone by theme, source, day and event, with trend, event, data-quality,
serving, graph, model and streaming jobs around that core.  Every job is a
function of a SparkSession and a data folder in ``newsgrid.plans.queries``;
the operators it composes live in ``newsgrid.operators``.
"""
