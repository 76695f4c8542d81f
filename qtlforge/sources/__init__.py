"""Readers and writers: delivered tables, delimited text files, GWAS uploads."""
