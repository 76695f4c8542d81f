"""The warehouse build and the analysis queries."""
