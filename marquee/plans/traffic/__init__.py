"""Volume, error and latency reports from the request log and the raw server log."""
