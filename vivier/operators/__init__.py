"""DataFrame transformations that turn job board responses into reports and alerts."""
