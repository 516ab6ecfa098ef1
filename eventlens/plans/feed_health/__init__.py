"""Click feed throughput, latency and out-of-order metrics for tuning watermark settings."""
