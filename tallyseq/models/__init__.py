"""Models fitted to expression data with iterative distributed algorithms."""
