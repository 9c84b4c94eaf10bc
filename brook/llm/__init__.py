"""Text-corpus preparation: cleaning, deduplication, tokenising, packing and search at scale."""
