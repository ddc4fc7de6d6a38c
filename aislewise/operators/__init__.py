"""DataFrame -> DataFrame operators: decoding, enrichment, metrics,
shoppers, allergy, dashboards and general table operators."""
