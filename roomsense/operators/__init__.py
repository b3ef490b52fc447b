"""DataFrame-to-DataFrame operators: filters, flattening, measure tagging, timeline statistics and
gap filling, session interval joins, catalogue checks, correlations, reshaping, distributions,
overview lists and data-quality reports."""
