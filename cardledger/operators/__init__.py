"""DataFrame operators: ingest, entities, reports, customer metrics, geo."""
