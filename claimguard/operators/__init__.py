"""DataFrame-to-DataFrame operators: latest state, enrichment, rules, reports and analyses."""
