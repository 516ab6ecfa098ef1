"""Marketing analytics for app campaigns and item ads."""
