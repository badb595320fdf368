"""DataFrame -> DataFrame operators: filters, detectors, chains, alerts and reports."""
