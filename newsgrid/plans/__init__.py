"""Jobs over a data folder: table access, named queries, stored-stage pipelines, settings."""
