"""Analytics beyond the standard reports. Each order line is counted once."""
