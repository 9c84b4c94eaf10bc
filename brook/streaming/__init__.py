"""Running streams: start and drain queries, console and broker sinks, idempotent per-batch tables."""
