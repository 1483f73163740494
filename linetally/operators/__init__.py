"""DataFrame-to-DataFrame operators: words, logs, sequences, graphs, layouts, sketches."""
