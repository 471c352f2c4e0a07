"""DataFrame operators over panels of daily series."""
