"""Jobs that read sources, apply operators and write tables. The caller supplies all input and output locations."""
