"""DataFrame-to-DataFrame transforms for words, events, records, lag, windows, ordering and sketches."""
