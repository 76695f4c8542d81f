"""Structured Streaming jobs: running GWAS leads and incremental loads."""
