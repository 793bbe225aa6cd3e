"""Tables updated incrementally by Structured Streaming as source files arrive."""
