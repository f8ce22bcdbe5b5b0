"""End-to-end jobs composed from the operators: ingest, reports, shares, maintenance."""
