"""Structured Streaming forms of the feed loads: files arrive in a landing folder and are processed once."""
