"""Structured Streaming jobs that update features, blended scores and monitors as files arrive."""
