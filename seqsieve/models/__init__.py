"""Models trained on sequences to capture what a manually curated pattern list misses."""
