"""DataFrame-in, DataFrame-out operators; each suits ``DataFrame.transform`` style composition."""
