"""DataFrame operators: harmonizing, rates, profiling, sampling, model, requests, monitoring."""
